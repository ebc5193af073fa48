"""Near-duplicate detection using MinHash LSH with tensored banding.

A signature is a small set of half-bands, and each pair of half-bands keys one hash table, as in
Andoni and Indyk, "Efficient Algorithms for Substring Near Neighbor Problem" (2006). By default, 84
minhashes yield 378 tables with six minhashes per key; independent bands would need 2,268.

To avoid enumerating every candidate pair:

1. Texts with identical shingle sets are collapsed into a single node.
2. Each node is verified against one pivot per bucket, which connects large duplicate clusters in
   linear time.
3. Buckets that still span multiple components are compared in tiles, using a similarity bound with
   no false negatives. The few pairs that pass this filter are then verified.

The resulting components are the same as if every pair of texts sharing a bucket had been verified.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from adtally.functions.measures import sum_columns
from adtally.llm.arrays import RaggedArray, distinct, splitmix64
from adtally.llm.joins import (
    KEY_TYPE,
    salted_left_join,
    select_deduplicated_rows,
    broadcast_if_small,
    row_key,
    text_or_empty,
)
from adtally.llm.tiles import TILE_SIDE, replicate_to_tiles, group_by_tile
from adtally.llm.words import extend, shingles, hash_whitespace_tokens
from adtally.llm.workers import map_batches, map_partitions
from adtally.operators.graphs import connected_components
from adtally.workspace import materialize

_SIGNATURE_SCHEMA = (
    f"key {KEY_TYPE}, n_shingles bigint, digest binary, half_bands array<bigint>"
)
_SKETCH_BITS_PER_SHINGLE = 4
_SKETCH_WORDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent.
    """

    shingle_words: int = 5
    percent: int = 75
    half_bands: int = 28
    rows_per_half: int = 3
    tile_side: int = TILE_SIDE

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts share no bucket (5e-6 at the default threshold)."""
        match_prob = similarity**self.rows_per_half
        return (1 - match_prob) ** (self.half_bands - 1) * (
            1 - match_prob + self.half_bands * match_prob
        )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return shingles(hash_whitespace_tokens(texts), self.shingle_words)

    def signatures(self, shingle_hashes: RaggedArray) -> np.ndarray:
        """Compute one row of half-band hashes for each sequence of shingles."""
        has_words = shingle_hashes.lengths > 0
        starts = shingle_hashes.offsets[:-1][has_words]
        seeds = np.arange(1, self.half_bands * self.rows_per_half + 1, dtype=np.uint64)
        band_hashes = np.zeros((len(shingle_hashes), self.half_bands), np.uint64)
        for band_idx, multipliers in enumerate(
            (splitmix64(seeds) | 1).reshape(self.half_bands, -1)
        ):
            for multiplier in multipliers:
                min_hashes = np.minimum.reduceat(
                    shingle_hashes.values * multiplier, starts
                )
                band_hashes[has_words, band_idx] = extend(
                    band_hashes[has_words, band_idx], splitmix64(min_hashes)
                )
        return band_hashes.view(np.int64)

    def is_link(self, total_size: np.ndarray, n_different: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold given two sets' total size and symmetric difference size."""
        return 100 * (total_size - n_different) >= self.percent * (
            total_size + n_different
        )


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents whose texts match, directly or transitively.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for
    every row. Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than
    the shingle size yields one shingle; a null, empty or blank text yields none and matches
    nothing. Null ids sort last, and identical rows get the same result. Shingles are compared by
    their 64-bit hashes.
    """
    return _mark_duplicates(docs, minhash).drop("key")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row per :func:`group_near_duplicates` group."""
    return select_deduplicated_rows(docs, _mark_duplicates(docs, minhash))


def _mark_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    keyed_texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    signatures = materialize(
        map_batches(
            keyed_texts,
            partial(_compute_signatures, minhash=minhash),
            _SIGNATURE_SCHEMA,
        )
    )
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(struct(col("key.doc_id").isNull(), "key")).alias("rank"),
            first("half_bands").alias("half_bands"),
            count("*").alias("n_rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    duplicate_nodes = materialize(
        nodes.join(_find_components(keyed_texts, nodes, minhash), "node", "left")
        .filter("component IS NOT NULL OR n_rows > 1")
        .select("digest", "rank", coalesce("component", "node").alias("component"))
    )
    canonical_keys = duplicate_nodes.groupBy("component").agg(
        F.min("rank")["key"].alias("winner")
    )
    canonical_keys = salted_left_join(
        duplicate_nodes, canonical_keys, "component", spread_by="digest"
    ).select("digest", "winner")
    canonical_key = coalesce("winner", "key")
    return salted_left_join(
        signatures, canonical_keys, "digest", spread_by="key"
    ).select(
        "key",
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
    )


def _find_components(
    keyed_texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` with at least one match."""
    members = _bucket_members(nodes)
    pivot_pairs = members.filter("node != pivot").selectExpr("node AS a", "pivot AS b")
    pivot_pairs = materialize(pivot_pairs.distinct())
    candidate_nodes = nodes.join(
        pivot_pairs.select(explode(array("a", "b")).alias("node")), "node", "semi"
    )
    texts = keyed_texts.join(
        broadcast_if_small(candidate_nodes.select("rank.key", "node")), "key"
    ).select("node", "text")
    texts = materialize(texts.distinct())

    components = materialize(
        connected_components(_verify_pairs(pivot_pairs, texts, minhash))
    )
    cross_pairs = _find_cross_component_pairs(
        members.filter("n_members > 2"), components, texts, minhash
    )
    cross_pairs = materialize(cross_pairs.join(pivot_pairs, ["a", "b"], "left_anti"))
    if cross_pairs.isEmpty():
        return components
    return connected_components(
        _verify_pairs(cross_pairs, texts, minhash).union(components)
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_members`` and ``pivot`` for buckets with multiple nodes.

    Nodes can only share a bucket key if they share both of its half-bands, so half-bands that occur
    once are filtered out before pairing. This keeps most nodes out of the hash tables entirely.
    """
    half_bands = nodes.select("node", explode("half_bands").alias("half"))
    shared_half_bands = materialize(
        half_bands.groupBy("half").count().filter("count > 1").select("half")
    )
    half_bands_by_node = materialize(
        half_bands.join(shared_half_bands, "half", "left_semi")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"))
        .filter(size("halves") > 1)
    )
    remaining_half_bands = F.slice("halves", col("place") + 2, size("halves"))
    bucket_entries = (
        half_bands_by_node.select("*", posexplode("halves").alias("place", "first"))
        .select("node", "first", explode(remaining_half_bands).alias("second"))
        .select(col("first").bitwiseXOR(col("second")).alias("bucket"), "node")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        count("*").alias("n_members"), F.min("node").alias("pivot")
    )
    return materialize(
        bucket_entries.join(materialize(buckets.filter("n_members > 1")), "bucket")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the node ``pairs`` (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    pairs_with_texts = pairs
    for side in "ab":
        side_texts = texts.select(
            col("node").alias(side), col("text").alias(f"text_{side}")
        )
        candidate_texts = side_texts.join(
            broadcast_if_small(pairs.select(side).distinct()), side, "left_semi"
        )
        pairs_with_texts = pairs_with_texts.join(candidate_texts, side)
    return map_batches(
        pairs_with_texts,
        partial(_filter_similar_pairs, minhash=minhash),
        "a bigint, b bigint",
    )


def _find_cross_component_pairs(
    members: DataFrame, components: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidate pairs (``a`` > ``b``) that share a bucket but not a component."""
    labelled_members = members.join(components, "node", "left").select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    unresolved_buckets = materialize(
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    unresolved_members = materialize(
        _pool_buckets(materialize(labelled_members.join(unresolved_buckets, "bucket")))
    )
    schema = "node bigint, size bigint, sketch binary, halves binary"
    sketches = map_batches(
        texts, partial(_compute_bitmap_sketches, minhash=minhash), schema
    )
    tile_members = replicate_to_tiles(unresolved_members, "node", minhash.tile_side)
    tiles = group_by_tile(
        tile_members.join(sketches, "node"), struct("component", *sketches.columns)
    )
    compare_tiles = partial(_compare_tiles, minhash=minhash)
    return map_partitions(tiles, compare_tiles, "a bigint, b bigint").distinct()


def _pool_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same ``largest`` component into a pool when that saves comparisons.

    A large duplicate cluster and the few texts just below its similarity threshold collide in
    hundreds of tables. A pool is built from one row per node instead of one per node and table.
    """
    in_largest_component = col("component") == col("largest")
    n_comparisons = count_if(~in_largest_component) * count("*")
    bucket_costs = (
        members.groupBy("largest", "bucket")
        .agg(n_comparisons.alias("saving"))
        .drop("bucket")
    )
    distinct_members = materialize(
        members.select("largest", "node", "component").distinct()
    )
    savings = bucket_costs.union(
        distinct_members.groupBy("largest").agg(-n_comparisons)
    )
    pools = materialize(
        savings.groupBy("largest").agg(*sum_columns("saving")).filter("saving > 0")
    )

    def assign_bucket(df: DataFrame, is_pool: bool, key: str) -> DataFrame:
        bucket = struct(lit(is_pool).alias("is_pool"), col(key).alias("key"))
        return df.select(
            bucket.alias("bucket"),
            "node",
            "component",
            in_largest_component.alias("settled"),
        )

    pooled_members = assign_bucket(
        distinct_members.join(pools, "largest", "left_semi"), True, "largest"
    )
    return pooled_members.union(
        assign_bucket(members.join(pools, "largest", "left_anti"), False, "bucket")
    )


def _compute_signatures(batch: pa.RecordBatch, minhash: MinHash) -> list:
    shingle_hashes = minhash.shingles(batch["text"])
    shingle_sets = _to_shingle_sets(shingle_hashes)
    signatures = minhash.signatures(shingle_hashes)
    digests = [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
        for shingle_set in shingle_sets
    ]
    half_bands = pa.FixedSizeListArray.from_arrays(
        signatures.ravel(), minhash.half_bands
    )
    return [batch["key"], list(map(len, shingle_sets)), digests, half_bands]


def _to_shingle_sets(shingle_hashes: RaggedArray) -> list[np.ndarray]:
    return [distinct(doc_hashes)[0] for doc_hashes in shingle_hashes]


def _filter_similar_pairs(batch: pa.RecordBatch, minhash: MinHash) -> list:
    sets_a, sets_b = (
        _to_shingle_sets(minhash.shingles(batch[name])) for name in ("text_a", "text_b")
    )
    is_match = [
        minhash.is_link(
            len(set_a) + len(set_b), len(np.setxor1d(set_a, set_b, assume_unique=True))
        )
        for set_a, set_b in zip(sets_a, sets_b, strict=True)
    ]
    return batch.select(["a", "b"]).filter(is_match).columns


def _compute_bitmap_sketches(batch: pa.RecordBatch, minhash: MinHash) -> list:
    """Compute each node's shingle count, bitmap sketch and truncated half-band hashes.

    Each shingle toggles one bit, so the Hamming distance between two sketches is a lower bound on
    the size of the sets' symmetric difference. See Sandes et al., "Bitmap Filter: Speeding up Exact
    Set Similarity Joins with Bitwise Operations" (2020). Widths are powers of two so that a wide
    sketch can be XOR-folded to match a narrower one.
    """
    shingle_hashes = minhash.shingles(batch["text"])
    shingle_sets = _to_shingle_sets(shingle_hashes)
    sketches = []
    for shingle_set in shingle_sets:
        n_bits = max(
            64, 1 << (_SKETCH_BITS_PER_SHINGLE * len(shingle_set) - 1).bit_length()
        )
        toggle_counts = np.bincount(
            (shingle_set % n_bits).view(np.int64), minlength=n_bits
        )
        sketches.append(np.packbits(toggle_counts & 1).tobytes())
    half_bands = list(map(bytes, minhash.signatures(shingle_hashes).astype(np.uint32)))
    return [batch["node"], list(map(len, shingle_sets)), sketches, half_bands]


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[list]:
    for bucket, left, right in (
        tile for batch in batches for tile in zip(*batch.columns)
    ):
        blocks = [left.values, right.values] if right.is_valid else [left.values]
        *numeric_columns, sketches, half_bands = pa.concat_arrays(blocks).flatten()
        components, nodes, sizes = (column.to_numpy() for column in numeric_columns)
        right_offset = len(left) if right.is_valid else 0
        left_idx, right_idx = np.nonzero(
            components[: len(left), None] != components[right_offset:]
        )
        right_idx += right_offset
        is_candidate = minhash.is_link(
            sizes[left_idx] + sizes[right_idx],
            np.abs(sizes[left_idx] - sizes[right_idx]),
        )
        is_candidate &= left_idx < right_idx
        is_candidate[is_candidate] = _bucket_owns_pairs(
            half_bands,
            left_idx[is_candidate],
            right_idx[is_candidate],
            **bucket.as_py(),
        )
        if is_candidate.any():
            left_idx = left_idx[is_candidate]
            right_idx = right_idx[is_candidate]
            distances = _sketch_distances(sketches, left_idx, right_idx)
            is_candidate = minhash.is_link(
                sizes[left_idx] + sizes[right_idx], distances
            )
        if is_candidate.any():
            endpoints = nodes[left_idx[is_candidate]], nodes[right_idx[is_candidate]]
            yield [np.maximum(*endpoints), np.minimum(*endpoints)]


def _bucket_owns_pairs(
    half_bands: pa.Array,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    is_pool: bool,
    key: int,
) -> np.ndarray:
    """Return a mask of the pairs that this bucket is responsible for comparing.

    A pool owns every pair that shares any bucket. A regular bucket owns a pair only if it is the
    first bucket the pair shares.
    """
    half_bands = RaggedArray.from_binary(half_bands, np.uint32).values.reshape(
        len(half_bands), -1
    )
    is_shared = half_bands[left_idx] == half_bands[right_idx]
    first_shared = is_shared.argmax(axis=1)
    is_shared[np.arange(len(left_idx)), first_shared] = False
    if is_pool:
        return is_shared.any(axis=1)
    return (
        half_bands[left_idx, first_shared]
        ^ half_bands[left_idx, is_shared.argmax(axis=1)]
        == key % 2**32
    )


def _sketch_distances(
    sketches: pa.Array, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance of each pair of sketches, folded to the narrower width."""
    words = RaggedArray.from_binary(sketches, np.uint64)
    widths = np.minimum(words.lengths[left_idx], words.lengths[right_idx])
    distances = np.zeros(len(left_idx), np.int64)
    for width in distinct(widths)[0]:
        is_foldable = words.lengths >= width
        foldable = words.take(np.flatnonzero(is_foldable))
        row_idx = np.cumsum(is_foldable) - 1
        folded = np.bitwise_xor.reduceat(
            foldable.values.reshape(-1, width), foldable.offsets[:-1] // width
        )
        pair_idx = np.flatnonzero(widths == width)
        for chunk in np.array_split(
            pair_idx, 1 + len(pair_idx) * width // _SKETCH_WORDS_PER_BATCH
        ):
            diff_bits = (
                folded[row_idx[left_idx[chunk]]] ^ folded[row_idx[right_idx[chunk]]]
            )
            distances[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances
