"""Tests that tensored MinHash LSH banding finds the same connected components as brute force."""

from itertools import combinations

import pytest

from adtally.llm.minhash import (
    MinHash,
    _pool_buckets,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import make_docs, replace_words, in_order, random_text, words


def brute_force_clusters(rows):
    shingles = {
        doc_id: {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
        for doc_id, text in rows
        for tokens in [words(text)]
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 75 * len(
            shingles_a | shingles_b
        ):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    ]


def test_connected_components_match_brute_force(spark):
    long_text = random_text(100_000, 1)
    base_text = random_text(200, 2)
    shared_prefix = random_text(60, 3)
    tokens = random_text(900, 4).split()
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
    ]
    texts += [replace_words(long_text, 500, 0), replace_words(long_text, 4000, 1)]
    # Add many documents with similarity near the threshold, so that pivot comparisons miss edges.
    texts += [replace_words(base_text, 4 + seed % 2, seed) for seed in range(120)]
    texts += [
        f"{shared_prefix} {random_text(8 + seed % 9, seed)}" for seed in range(60)
    ]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 400, 10)]
    rows = list(enumerate(texts, start=-5))
    result = group_near_duplicates(make_docs(spark, rows), MinHash(tile_side=16))
    assert in_order(result.collect()) == in_order(brute_force_clusters(rows))


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_ranked(spark):
    tokens_a = random_text(104, 1).split()
    tokens_b = random_text(104, 2).split()
    rows = [
        (1, tokens_a),
        (2, tokens_a[:79]),
        (3, tokens_b),
        (4, tokens_b[:78]),
        (None, tokens_a),
    ]
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (5, "same id"),
        (None, "alone"),
        (6, None),
        (7, None),
    ]
    docs = make_docs(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [(doc_id,) for doc_id in (1, 3, 4, 5, 5, None, 6, 7)]
    assert in_order(deduplicated_df.select("doc_id").collect()) == in_order(
        expected_ids
    )


def test_nodes_sharing_many_buckets_are_pooled_once(spark, capsys):
    shared_members = [
        (bucket, node, node // 9, 0) for bucket in range(50) for node in range(10)
    ]
    members = [*shared_members, (99, 20, 20, 20), (99, 21, 21, 20)]
    schema = "bucket bigint, node bigint, component bigint, largest bigint"
    pooled_df = _pool_buckets(spark.createDataFrame(members, schema))
    expected = [((False, 99), 20, 20, True), ((False, 99), 21, 21, False)]
    expected += [((True, 0), node, node // 9, node < 9) for node in range(10)]
    assert sorted(pooled_df.collect()) == expected
    # No aggregation follows the joins, so they produce no more rows than the final result.
    pooled_df.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_miss_probability_is_negligible_at_threshold():
    assert MinHash().miss_probability(0.75) == pytest.approx(4.6e-6, rel=0.05)
    assert MinHash().miss_probability(0.1) > 0.999


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_docs(spark, [])).collect() == []
