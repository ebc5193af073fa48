"""Tests that block-max search is exact and the k-NN classifier detects held-out toxic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.arrays import RaggedArray
from adtally.llm.block_max import BlockMaxIndex
from adtally.llm.toxicity import fit_toxicity, fit_platt_scaling
from adtally.sources.tables import local_table
from tests.llm.support import make_docs, random_text, with_clashing_columns

# Invented placeholders for real insults.
INSULTS = ("grumbledork", "Snarfwit", "blötkopp", "zonk")


def text_of(doc_id):
    insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 8 == 0 else []
    return "! ".join([random_text(80, doc_id), *insults])


def make_labels_df(spark, rows):
    return with_clashing_columns(local_table(spark, rows, "doc_id bigint, toxic int"))


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(
        spark,
        [(doc_id, text_of(doc_id)) for doc_id in [0, *range(600)]] + [(None, None)],
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (1, None), (0, 1), (8, 0), (9999, 1)]
    return make_labels_df(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + edge_cases
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_toxicity(docs, labels)


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_top_k_matches_brute_force(k):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.1).astype(
        float
    )
    terms = RaggedArray.of([np.flatnonzero(vector) for vector in vectors])
    index = BlockMaxIndex(terms, vectors[vectors > 0], n_terms=30, block_size=8)
    for query in vectors[:200]:
        dot_products = vectors @ query
        expected_ids = [
            i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
        ]
        actual_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids,
            dot_products[expected_ids].tolist(),
        )


def test_classifies_held_out_texts_correctly(model, docs):
    rows = model.score(docs.filter("doc_id >= 400")).collect()
    assert len(rows) == 200
    assert all(
        row.predicted == (row.doc_id % 8 == 0) and 0 < row.score < 1 for row in rows
    )


def test_evidence_lists_nearest_neighbours_by_cosine_similarity(spark, model):
    texts = ["grumbledork grumbledork zonk Snarfwit", *map(text_of, range(400))]
    dense = np.zeros((len(texts), len(model.voters.terms.hashes)))
    for row, (terms, weights) in enumerate(
        zip(*model.voters.terms.vectors(pa.array(texts)))
    ):
        dense[row, terms] = weights
    cosines = dense[1:] @ dense[0]
    evidence = model.score(make_docs(spark, [(1, texts[0])])).first().evidence
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        sorted(cosines)[:-16:-1]
    )
    assert all(
        neighbour.toxic and neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
        for neighbour in evidence
    )


def test_drops_only_toxic_rows_from_edge_case_input(spark, model):
    long_text = random_text(200_000, 1)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "twice"),
        (3, "twice"),
        (0, long_text),
    ]
    docs = make_docs(
        spark,
        [*clean_rows, (5, long_text + " (ZONK, blötkopp)"), (None, "grumbledorks")],
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == clean_rows
    assert model.score(make_docs(spark, [])).collect() == []


def test_terms_from_clean_examples_prevent_false_positive(spark):
    # In this synthetic corpus, "zonk" is an insult unless it names a card game.
    suffixes = ["zonk", "zonk", "card game", "card game", "card game", "", "", ""]
    rows = [
        (doc_id, f"{random_text(80, doc_id)} {suffixes[doc_id % 8]}")
        for doc_id in range(800)
    ]
    game_rows = [
        (doc_id, f"{random_text(80, doc_id)} zonk card game")
        for doc_id in range(802, 962, 8)
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 8 < 2)) for doc_id, _ in rows + game_rows]
    )
    model = fit_toxicity(make_docs(spark, rows + game_rows), labels)
    scores_df = model.score(
        make_docs(spark, [(1, "you zonk"), (2, "the card game zonk")])
    )
    assert dict(scores_df.select("doc_id", "predicted").collect()) == {1: 1, 2: 0}


def test_fit_respects_sample_and_postings_limits(docs, labels):
    assert (
        len(
            fit_toxicity(docs, labels, max_examples=200, max_postings=60).voters.doc_ids
        )
        < 15
    )


@pytest.mark.parametrize("rows", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, docs, rows):
    scores_df = fit_toxicity(docs, make_labels_df(spark, rows)).score(docs)
    assert {(row.score, row.predicted) for row in scores_df.collect()} == {(0.0, 0)}


def test_platt_scaling_recovers_true_coefficients():
    raw_scores = np.linspace(0, 1, 11)
    probabilities = 1 / (1 + np.exp(4 - 7 * raw_scores))
    sample_weights = 10**6 * np.concatenate([probabilities, 1 - probabilities])
    coefficients = fit_platt_scaling(
        np.tile(raw_scores, 2), np.repeat([1.0, 0.0], 11), sample_weights
    )
    assert coefficients == pytest.approx((7, -4), abs=1e-3)
