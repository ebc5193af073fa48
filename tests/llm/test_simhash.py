"""Tests that fingerprints match a reference weighted SimHash and block tables find all near duplicates."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from adtally.llm.simhash import (
    hamming_similarity,
    cluster_near_duplicates,
    find_near_duplicate_pairs,
    table_masks,
    with_fingerprint,
)
from adtally.llm.words import shingles, hash_whitespace_tokens
from adtally.sources.tables import local_table
from tests.llm.support import (
    make_docs,
    replace_words,
    in_order,
    random_text,
    with_clashing_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    counts = Counter(
        shingles(
            hash_whitespace_tokens(pa.array([text], pa.string())), 2
        ).values.tolist()
    )
    bit_weights = [
        sum(
            n.bit_length() * (1 if term >> bit & 1 else -1)
            for term, n in counts.items()
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def make_clustered_fingerprints():
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(400)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def make_fingerprints_df(spark, rows):
    return with_clashing_columns(
        local_table(spark, rows, "doc_id bigint, fingerprint bigint")
    )


def test_fingerprints_match_reference_simhash(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (3, "one"),
        (None, "a b c"),
        (4, random_text(60_000, 1, 60)),
    ]
    result = with_fingerprint(make_docs(spark, rows)).select("doc_id", "fingerprint")
    assert in_order(result.collect()) == in_order(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )
    assert reference_simhash(None) == reference_simhash("") == 0


def test_similarity_decreases_with_edit_rate(spark):
    text = random_text(1000, 1)
    rows = [
        (n_edits, replace_words(text, n_edits, seed))
        for n_edits in (0, 10, 200, 1000)
        for seed in range(9)
    ]
    docs = make_docs(spark, rows)
    avg_similarity = avg(
        hamming_similarity(col("fingerprint"), lit(reference_simhash(text)))
    )
    means = dict(with_fingerprint(docs).groupBy("doc_id").agg(avg_similarity).collect())
    assert 1 == means[0] > means[10] > 0.9 > means[200] > 0.6 > means[1000] > 0.4


@pytest.mark.parametrize(
    ("radius", "tile_side"), [(0, 256), (3, 10), (8, 30), (10, 4096)]
)
def test_finds_each_near_duplicate_pair_once(spark, radius, tile_side):
    fingerprints = make_clustered_fingerprints()
    result = find_near_duplicate_pairs(
        make_fingerprints_df(spark, enumerate([None, *fingerprints])), radius, tile_side
    )
    assert sorted(map(tuple, result.collect())) == find_pairs_within_radius(
        fingerprints, radius
    )


@pytest.mark.parametrize("radius", [3, 10])
def test_clusters_and_edge_counts_match_brute_force(spark, radius):
    fingerprints = make_clustered_fingerprints()
    pairs, clusters = find_pairs_within_radius(fingerprints, radius), {
        fp: {fp} for fp in fingerprints
    }
    for a, b in pairs:
        clusters |= dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
    edge_counts = Counter(fp for pair in pairs for fp in pair)
    rows = [*enumerate(fingerprints), (0, fingerprints[0]), (None, fingerprints[1])]
    expected = [
        (doc_id, min(map(fingerprints.index, clusters[fp])), edge_counts[fp])
        for doc_id, fp in rows
    ]
    result = cluster_near_duplicates(
        make_fingerprints_df(spark, [*rows, (-1, None), (-2, None)]),
        radius,
        tile_side=10,
    )
    assert in_order(
        result.select("doc_id", "class_id", "n_links").collect()
    ) == in_order([*expected, (-1, -1, 0), (-2, -2, 0)])


@pytest.mark.parametrize("tile_side", [200, 4096])
def test_finds_all_pairs_in_skewed_bucket(spark, tile_side):
    fingerprints = random.Random(0).sample(range(2**30), 600)
    fingerprints = [
        fp & ~int(table_masks(10, len(fingerprints))[0]) for fp in fingerprints
    ]
    result = find_near_duplicate_pairs(
        make_fingerprints_df(spark, enumerate(fingerprints)), 10, tile_side
    )
    assert sorted(map(tuple, result.collect())) == find_pairs_within_radius(
        fingerprints, 10
    )


def test_clusters_near_duplicates_but_not_unrelated_texts(spark):
    texts = [random_text(500, seed) for seed in range(100)]
    near_duplicates = [replace_words(text, 8, seed) for seed, text in enumerate(texts)]
    fingerprints_df = with_fingerprint(
        make_docs(spark, enumerate(texts + near_duplicates))
    )
    cluster_ids = dict(
        cluster_near_duplicates(fingerprints_df).select("doc_id", "class_id").collect()
    )
    assert all(cluster_ids[doc_id] == doc_id for doc_id in range(100))
    assert sum(cluster_ids[100 + doc_id] == doc_id for doc_id in range(100)) >= 90


def test_table_count_grows_with_fingerprint_count():
    assert [
        len(table_masks(3, n)) for n in (10**4, 10**7, 10**9, 3 * 10**10)
    ] == [4, 10, 20, 35]


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicates(with_fingerprint(make_docs(spark, []))).collect() == []
    )
