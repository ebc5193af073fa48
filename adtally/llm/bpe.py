"""BPE encoding and decoding, with long texts encoded in parallel and combined by a tree merge.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded by
different tasks. Adjacent chunks are then merged bottom-up. A split only affects nearby token ids,
so a window around the boundary is re-encoded, and doubled until it matches the ids on both sides.
The validity of a BPE encoding depends only on adjacent ids (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so the result is the same as encoding the whole text at once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which Spark moves
without per-element overhead. Use :func:`unpack_token_ids` to convert them to arrays.
"""

import unicodedata
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    lit,
    md5,
    octet_length,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from adtally.llm.arrays import RaggedArray
from adtally.llm.joins import text_or_empty
from adtally.llm.vocabulary import ID_TYPE, Vocabulary
from adtally.llm.workers import map_batches, prepare_workers

LEAF_SIZE = 32_768

_INITIAL_WINDOW_CHARS = 32
# One matching id is enough for the BPE merges. The rest cover the pre-tokenizer regex's lookahead.
_MIN_MATCHING_IDS = 4


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Encode each ``text`` in full with a ``tokenizers`` file, without adding special tokens.

    Returns the ``keep`` columns, ``n_tokens`` and ``ids`` for every input row, including duplicates
    and rows with a null id. A null or empty text has no tokens. Texts of up to ``leaf_size`` bytes
    are encoded in their current partition; only longer ones are shuffled.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    keyed_df = docs.select(struct(*keep).alias("key"), text_or_empty().alias("text"))
    is_short = octet_length("text") <= leaf_size
    short_df = _encode_chunks(keyed_df.filter(is_short), vocabulary, carried=["key"])
    long_df = _encode_with_tree_merge(keyed_df.filter(~is_short), vocabulary, leaf_size)
    return short_df.union(long_df).select(
        "key.*", count_token_ids("ids").alias("n_tokens"), "ids"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into ``text``, including special tokens. Null ids decode to ""."""
    vocabulary = _broadcast_vocabulary(encoded_df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(
            RaggedArray.from_binary(ids.fill_null(b""), ID_TYPE)
        )

    return encoded_df.withColumn("text", decode_ids("ids"))


def count_token_ids(ids_column: str) -> Column:
    """Return the number of token ids in a binary column."""
    return (octet_length(ids_column) / ID_TYPE.itemsize).cast("bigint")


def unpack_token_ids(ids_column: str) -> Column:
    """Convert a binary column of token ids to an array of integers."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        token_ids = RaggedArray.from_binary(packed.fill_null(b""), np.int32)
        return pa.ListArray.from_arrays(token_ids.offsets, token_ids.values)

    return unpack(ids_column)


def halves(text: str, leaf_size: int) -> list[str]:
    """Recursively split ``text`` in half until no chunk exceeds ``leaf_size`` characters."""
    if len(text) <= leaf_size:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], leaf_size) + halves(text[middle:], leaf_size)


def merge_chunks(
    chunks: Sequence[EncodedChunk], vocabulary: Vocabulary
) -> EncodedChunk:
    """Merge consecutive chunks pairwise in a balanced binary tree."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(chunks[:middle], vocabulary)
    right = merge_chunks(chunks[middle:], vocabulary)
    window_chars = max(_INITIAL_WINDOW_CHARS, vocabulary.longest_special_token)
    while (ids := _merge_at_boundary(left, right, window_chars, vocabulary)) is None:
        window_chars *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedChunk, right: EncodedChunk, window_chars: int, vocabulary: Vocabulary
) -> np.ndarray | None:
    """Merge two chunks' ids by re-encoding ``window_chars`` characters on each side of the split.

    Returns None if the window is too small. Each half of the window is also encoded separately. It
    shares one end with the window and the other with its chunk, so ids that match in all three
    encodings are at the same position in the text.
    """
    tail_text = left.text[-window_chars:]
    head_text = right.text[:window_chars]
    tail_ids, head_ids, window_ids = vocabulary.encode_directly(
        [tail_text, head_text, tail_text + head_text]
    )
    n_leading = _common_prefix_length(tail_ids, window_ids)
    n_trailing = _common_prefix_length(head_ids[::-1], window_ids[n_leading:][::-1])
    n_invalid_left = len(tail_ids) - n_leading
    n_invalid_right = len(head_ids) - n_trailing
    if tail_text != left.text and not _window_matches_chunk(
        tail_text, tail_ids[::-1], left.ids[::-1], n_invalid_left
    ):
        return None
    if head_text != right.text and not _window_matches_chunk(
        head_text, head_ids, right.ids, n_invalid_right
    ):
        return None
    boundary_ids = window_ids[n_leading : len(window_ids) - n_trailing]
    return np.concatenate(
        [
            left.ids[: len(left.ids) - n_invalid_left],
            boundary_ids,
            right.ids[n_invalid_right:],
        ]
    )


def _window_matches_chunk(
    half_text: str, half_ids: np.ndarray, chunk_ids: np.ndarray, n_invalid: int
) -> bool:
    """Check that a half-window matches its chunk beyond the ids invalidated by the split.

    Ids are compared from the boundary outwards. A half-window of only combining marks never
    matches, because Unicode normalisation can reorder them over any distance.
    """
    if all(unicodedata.category(char).startswith("M") for char in half_text):
        return False
    return _common_prefix_length(half_ids, chunk_ids) >= n_invalid + _MIN_MATCHING_IDS


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Vocabulary(tokenizer_path))


def _encode_chunks(
    chunks_df: DataFrame, vocabulary: Broadcast, carried: list[str]
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.select(carried).columns,
            vocabulary.value.encode(batch["text"]).to_binary(),
        ]

    return map_batches(
        chunks_df, encode_batch, _schema(chunks_df.select(*carried), "ids binary")
    )


def _encode_with_tree_merge(
    df: DataFrame, vocabulary: Broadcast, leaf_size: int
) -> DataFrame:
    """Encode the leaves in parallel, then merge them per text. Duplicate rows are encoded once."""
    df = df.select(struct("key", md5("text")).alias("tree"), "text")
    leaf_schema = _schema(df.select("tree"), "leaf int, text string")
    leaves_df = map_batches(
        df, partial(_split_into_leaves, leaf_size=leaf_size), leaf_schema
    )
    leaves_df = leaves_df.groupBy("tree", "leaf", "text").agg(
        count("*").alias("copies")
    )
    trees_df = (
        _encode_chunks(leaves_df, vocabulary, carried=leaves_df.columns)
        .groupBy("tree", "copies")
        .agg(sort_array(collect_list(struct("leaf", "text", "ids"))).alias("leaves"))
    )
    merge_batch = partial(_merge_leaves, vocabulary=vocabulary)
    merged_df = map_batches(
        trees_df, merge_batch, _schema(trees_df.drop("leaves"), "ids binary")
    )
    return merged_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "tree.key", "ids"
    )


def _split_into_leaves(batch: pa.RecordBatch, leaf_size: int) -> list:
    leaves = (
        (row_index, leaf_index, leaf)
        for row_index, text in enumerate(batch["text"].to_pylist())
        for leaf_index, leaf in enumerate(halves(text, leaf_size))
    )
    row_indices, leaf_indices, texts = map(list, zip(*leaves, strict=True))
    return [batch["tree"].take(row_indices), leaf_indices, texts]


def _merge_leaves(batch: pa.RecordBatch, vocabulary: Broadcast) -> list:
    trees = (
        [
            EncodedChunk(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
            for leaf in leaves
        ]
        for leaves in batch["leaves"].to_pylist()
    )
    ids = [merge_chunks(chunks, vocabulary.value).ids.tobytes() for chunks in trees]
    return [batch["tree"], batch["copies"], ids]


def _schema(carried: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*carried.schema, *StructType.fromDDL(extra_ddl)])
