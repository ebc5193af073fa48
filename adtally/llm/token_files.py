"""Read and write token ids as Huffman-encoded binary files, sorted by ascending ``doc_id``.

All files share one Huffman code, built from corpus-wide token counts. Each file is self-contained
and uses the following little-endian format:

    header   magic, ids per block (u32), n (u32), n symbols (u32), n code lengths (u8)
    frames   documents, blocks, payload bytes (u64 each), then
             doc_id (i64), null flag (u8) and number of ids (i64) per document,
             the offset of each block's first bit in the payload (i64), and the payload
    end      an all-zero frame header

The ``_manifest`` table is written last. It lists each file with its starting token offset.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from adtally.llm.arrays import RaggedArray, lengths_to_offsets
from adtally.llm.bpe import count_token_ids
from adtally.llm.cuts import sample_range_boundaries
from adtally.llm.files import create_output_folder, new_file, open_file
from adtally.llm.huffman import HuffmanCode
from adtally.llm.vocabulary import ID_TYPE
from adtally.llm.workers import map_batches, map_partitions
from adtally.storage import Storage, literal_path
from adtally.workspace import get_shared_root

MAGIC = b"HUFFIDS1"
MAX_ID = 2**24 - 1

_HEADER = struct.Struct("<8sII")
_FRAME_HEADER = struct.Struct("<QQQ")
_PACKED_SCHEMA = "file int, doc_id bigint, content bigint, n_tokens bigint, payload binary, checkpoints binary"
# The last key is a tiebreaker, so that a file boundary can fall between duplicate rows.
_SORT_COLUMNS = ("doc_id", "content", "place")


def write_token_files(
    encoded_df: DataFrame,
    folder: str,
    end_id: int | None = None,
    max_bits: int = 18,
    block_tokens: int = 256,
    tokens_per_file: int = 2**24,
) -> None:
    """Write the binary ``ids`` of each ``doc_id``, followed by ``end_id``, to a new ``folder``.

    Every row is written. Null ``ids`` are treated as empty, a null ``doc_id`` sorts first, and rows
    with the same ``doc_id`` are ordered by a hash of their ids. Rows are never split across files.
    Each file has up to about ``tokens_per_file`` ids, even when rows are long or share a
    ``doc_id``. Codewords are limited to ``max_bits`` bits, and ids must not exceed ``MAX_ID``.
    ``encoded_df`` is evaluated once and is only shuffled after Huffman encoding.
    """
    spark = encoded_df.sparkSession
    folder = create_output_folder(spark, folder)
    end_bytes = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()
    ids = concat(coalesce("ids", lit(b"")), lit(end_bytes))
    docs_df = encoded_df.select(col("doc_id").cast("bigint"), ids.alias("ids")).select(
        "*",
        count_token_ids("ids").alias("n_tokens"),
        xxhash64("ids").alias("content"),
        monotonically_increasing_id().alias("place"),
    )
    with Storage(spark, get_shared_root(spark)).staging() as staging_path:
        docs_df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            staging_path, compression="zstd"
        )
        docs_df = spark.read.schema(docs_df.schema).parquet(literal_path(staging_path))
        partial_counts = map_partitions(
            docs_df.select("ids"), _count_ids, "id bigint, n bigint"
        )
        counts = dict(partial_counts.groupBy("id").sum("n").collect())
        code = HuffmanCode.from_counts(counts, max_bits, block_tokens)
        boundaries = _compute_file_boundaries(
            docs_df, sum(counts.values()), tokens_per_file
        )
        packed_df = (
            map_batches(
                docs_df,
                partial(_encode_batch, code=code, cuts=boundaries),
                _PACKED_SCHEMA,
            )
            .repartitionById(len(boundaries) + 1, "file")
            .sortWithinPartitions("doc_id", "content")
        )
        write_partition = partial(_write_file, code=code, folder=folder)
        files_df = map_partitions(
            packed_df, write_partition, "name string, n_tokens bigint"
        )
        token_offset = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
        files_df.withColumn("start", token_offset).write.parquet(f"{folder}/_manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Each file is decoded by its own task, one frame at a time. The read fails if a file is truncated
    or is not a token file.
    """
    folder = Storage(spark, folder).describe(folder).path
    manifest_df = spark.read.parquet(literal_path(f"{folder}/_manifest"))
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(f"{folder}/{file['name']}", file["start"])

    return map_partitions(
        files_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        ids = RaggedArray.from_binary(batch["ids"], ID_TYPE).values
        if ids.max(initial=0) > MAX_ID:
            raise ValueError(f"Token id {ids.max()} is above {MAX_ID}")
        counts = np.bincount(ids, minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield [np.flatnonzero(totals), totals[totals > 0]]


def _compute_file_boundaries(
    docs_df: DataFrame, n_tokens: int, tokens_per_file: int
) -> np.ndarray:
    """Return the sort key at which each file after the first starts.

    Row weights are floored at the mean token count to avoid too many short rows in one file.
    """
    mean_tokens = max(n_tokens / max(docs_df.count(), 1), 1)
    weight = greatest("n_tokens", lit(mean_tokens))
    return _sort_keys(
        sample_range_boundaries(
            docs_df, _SORT_COLUMNS, weight, tokens_per_file
        ).toArrow()
    )


def _sort_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the sort keys as a NumPy record array whose ordering matches Spark's."""
    doc_ids, *tiebreakers = rows.select(_SORT_COLUMNS).columns
    return np.rec.fromarrays([doc_ids.is_valid(), doc_ids.fill_null(0), *tiebreakers])


def _encode_batch(batch: pa.RecordBatch, code: HuffmanCode, cuts: np.ndarray) -> list:
    payloads, checkpoints = code.encode(RaggedArray.from_binary(batch["ids"], ID_TYPE))
    file_indices = np.searchsorted(cuts, _sort_keys(batch), side="right")
    passthrough_columns = batch.select(["doc_id", "content", "n_tokens"]).columns
    return [
        file_indices,
        *passthrough_columns,
        payloads.to_binary(),
        checkpoints.to_binary(),
    ]


def _write_file(
    batches: Iterable[pa.RecordBatch], code: HuffmanCode, folder: str
) -> Iterator[list]:
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.huff"
    n_written = 0
    with new_file(f"{folder}/{file_name}") as file:
        file.write(_HEADER.pack(MAGIC, code.block_tokens, len(code.symbols)))
        file.writelines([code.symbols, code.lengths])
        for batch in batches:
            payloads = RaggedArray.from_binary(batch["payload"], np.uint8)
            relative_offsets = RaggedArray.from_binary(batch["checkpoints"], "<i8")
            checkpoints = (
                relative_offsets.values + 8 * payloads.offsets[relative_offsets.owners]
            )
            doc_ids, n_tokens = batch["doc_id"], batch["n_tokens"].to_numpy()
            is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
            file.write(
                _FRAME_HEADER.pack(len(doc_ids), len(checkpoints), len(payloads.values))
            )
            file.writelines([doc_ids.fill_null(0).to_numpy(), is_null, n_tokens])
            file.writelines([checkpoints, payloads.values])
            n_written += n_tokens.sum()
        file.write(_FRAME_HEADER.pack(0, 0, 0))
    yield [[file_name], [n_written]]


def _read_file(path: str, token_offset: int) -> Iterator[list]:
    with open_file(path) as file:

        def read_array(count: int, dtype: np.dtype | str = "u1") -> np.ndarray:
            n_bytes = count * np.dtype(dtype).itemsize
            if file.tell() + n_bytes > file.size():
                raise ValueError(f"{path} is cut short")
            return np.frombuffer(file.read(n_bytes), dtype)

        magic, block_tokens, n_symbols = _HEADER.unpack(read_array(_HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        code = HuffmanCode(
            read_array(n_symbols, ID_TYPE), read_array(n_symbols), block_tokens
        )
        while any(frame_header := _FRAME_HEADER.unpack(read_array(_FRAME_HEADER.size))):
            n_docs, n_blocks, n_bytes = frame_header
            doc_ids = pa.array(read_array(n_docs, "<i8"), mask=read_array(n_docs, "?"))
            n_tokens, checkpoints = read_array(n_docs, "<i8"), read_array(
                n_blocks, "<i8"
            )
            ids = code.decode(read_array(n_bytes), checkpoints, n_tokens)
            yield [
                doc_ids,
                token_offset + lengths_to_offsets(n_tokens)[:-1],
                n_tokens,
                ids.to_binary(),
            ]
            token_offset += len(ids.values)
