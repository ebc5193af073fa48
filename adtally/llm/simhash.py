"""SimHash fingerprinting and all-pairs search within a Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007). The 64 bits are split into blocks. Fingerprints
within the radius differ in at most that many blocks, so they collide in the hash table keyed by the
remaining blocks. The search is exact.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
)

from adtally.llm.arrays import distinct
from adtally.llm.joins import salted_left_join, text_or_empty
from adtally.llm.tiles import replicate_to_tiles, group_by_tile
from adtally.llm.words import shingles, hash_whitespace_tokens
from adtally.llm.workers import map_partitions, prepare_workers
from adtally.operators.graphs import connected_components
from adtally.workspace import materialize

FINGERPRINT_BITS = 64
# Gives over 90% recall on text pairs whose 5-word shingles have a Jaccard similarity >= 0.75.
# The false positive rate for unrelated fingerprints is 1 in 10**8 pairs.
HAMMING_RADIUS = 10
TILE_SIDE = 4096

_STRIP_ROWS = 128
# Above this limit, extra tables are only worthwhile to split buckets of over 2**15 fingerprints.
_TABLE_COUNT_LIMIT = 64
_BUCKET_BITS = 15
# Lookup table from each byte value to the +1/-1 votes of its eight bits.
_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)
_BYTE_OFFSETS = 256 * np.arange(8)


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    shingle_words: int = 2,
) -> DataFrame:
    """Set ``output_col`` to the 64-bit SimHash fingerprint of the full text in ``text_col``.

    A shingle is ``shingle_words`` consecutive words, or the whole text if it is shorter. With
    unigrams, the most frequent words would make all texts in a language look similar. Each shingle
    has weight ``1 + floor(log2(count))``. Tied bits are set to 0, so a null, empty or blank text
    has fingerprint 0. All rows and other columns are preserved.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        votes = np.array(
            [
                _sum_bit_votes(shingle_hashes)
                for shingle_hashes in shingles(
                    hash_whitespace_tokens(texts), shingle_words
                )
            ]
        )
        return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))

    return docs.withColumn(output_col, fingerprint(text_or_empty(text_col)))


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(first.bitwiseXOR(second)) / FINGERPRINT_BITS


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of ``fingerprint`` values within Hamming distance ``radius``.

    Null fingerprints are ignored.
    """
    return _search_pairs(
        fingerprints, radius, tile_side, _to_ordered_pairs, "a bigint, b bigint"
    )


def cluster_near_duplicates(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Set ``class_id`` and ``n_links`` on each (``doc_id``, ``fingerprint``) row.

    ``class_id`` is the smallest ``doc_id`` in the row's connected component, where edges connect
    fingerprints within Hamming distance ``radius``. ``n_links`` counts the other fingerprints
    within that distance. Pairs are aggregated within each tile rather than emitted individually.
    A row with a null fingerprint forms a singleton cluster.
    """
    docs = materialize(
        fingerprints.select("doc_id", "fingerprint", struct("*").alias("row"))
    )
    edges = materialize(
        _search_pairs(
            docs, radius, tile_side, _to_star_edges, "a bigint, b bigint, n bigint"
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    degrees = edges.groupBy(col("a").alias("fingerprint")).agg(
        F.sum("n").alias("n_links")
    )
    duplicate_nodes = materialize(
        docs.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_rows"))
        .join(components.join(degrees, "fingerprint"), "fingerprint", "left")
        .filter("component IS NOT NULL OR n_rows > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    cluster_ids = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    cluster_lookup = salted_left_join(
        duplicate_nodes, cluster_ids, "component", spread_by="fingerprint"
    )
    output_row = (
        col("row")
        .withField("class_id", coalesce("class_id", "doc_id"))
        .withField("n_links", coalesce("n_links", lit(0)))
    )
    clustered_docs = salted_left_join(
        docs, cluster_lookup, "fingerprint", spread_by="doc_id"
    )
    return clustered_docs.select(output_row.alias("row")).select("row.*")


def table_masks(radius: int, n_fingerprints: int) -> np.ndarray:
    """Return each table's key bitmask, wide enough to separate ``n_fingerprints`` random values.

    A large radius would need thousands of such tables, so shorter keys are used instead. This
    requires more comparisons but finds the same pairs.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS // 4 - 1}")
    n_blocks = radius + 1
    while (
        missing_bits := n_fingerprints.bit_length()
        - FINGERPRINT_BITS * (n_blocks - radius) / n_blocks
    ) > 0:
        if (
            comb(n_blocks + 1, radius) > _TABLE_COUNT_LIMIT
            and missing_bits <= _BUCKET_BITS
        ):
            break
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, n_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _sum_bit_votes(shingle_hashes: np.ndarray) -> np.ndarray:
    hashes, counts = distinct(shingle_hashes)
    _, weights = np.frexp(counts)
    bin_idx = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    byte_weights = np.bincount(bin_idx.ravel(), weights.repeat(8), minlength=8 * 256)
    return (byte_weights.reshape(8, 256) @ _SIGNS).ravel()


def _search_pairs(
    fingerprints: DataFrame,
    radius: int,
    tile_side: int,
    build_output: Callable[[np.ndarray, np.ndarray], list],
    schema: str,
) -> DataFrame:
    """Find the pairs within ``radius`` in each tile and convert them with ``build_output``.

    To avoid duplicates, a pair is emitted only by the first table in which it collides.
    """
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    masks = table_masks(radius, distinct_fingerprints.count())
    key = col("fingerprint").bitwiseAND(col("mask")).alias("key")
    members = distinct_fingerprints.select(
        "*", posexplode(lit(masks)).alias("table", "mask")
    ).select(
        struct("table", key).alias("bucket"), "fingerprint", lit(False).alias("settled")
    )
    tiles = group_by_tile(
        replicate_to_tiles(members, "fingerprint", tile_side), col("fingerprint")
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            left = np.array(tile["left"], np.int64)
            right = left if tile["right"] is None else np.array(tile["right"], np.int64)
            earlier_masks = masks[: tile["bucket"]["table"]]
            for start in range(0, len(left), _STRIP_ROWS):
                left_chunk = left[start : start + _STRIP_ROWS]
                candidates = left[start:] if right is left else right
                diff_bits = (left_chunk[:, None] ^ candidates).ravel()
                match_idx = np.flatnonzero(
                    np.bitwise_count(diff_bits.view(np.uint64)) <= radius
                )
                for mask in earlier_masks:
                    match_idx = match_idx[diff_bits[match_idx] & mask != 0]
                left_idx, right_idx = np.divmod(match_idx, len(candidates))
                is_new_pair = (left_idx < right_idx) | (right is not left)
                if is_new_pair.any():
                    yield build_output(
                        left_chunk[left_idx[is_new_pair]],
                        candidates[right_idx[is_new_pair]],
                    )

    return map_partitions(tiles, compare_tiles, schema)


def _to_ordered_pairs(first: np.ndarray, second: np.ndarray) -> list:
    return [np.minimum(first, second), np.maximum(first, second)]


def _to_star_edges(first: np.ndarray, second: np.ndarray) -> list:
    """Return each fingerprint in the pairs with its component's minimum and its own degree."""
    endpoints = np.concatenate([first, second])
    nodes, src_idx, degrees = np.unique(
        endpoints, return_inverse=True, return_counts=True
    )
    dst_idx = np.roll(src_idx, len(first))
    roots = np.arange(len(nodes))
    while (roots[src_idx] != roots[dst_idx]).any():
        np.minimum.at(roots, src_idx, roots[dst_idx])
        roots = roots[roots]
    return [nodes, nodes[roots], degrees]
