"""Tests that sharded suffix tree scores match a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from adtally.llm.suffix_tree import fit_suffix_tree
from adtally.llm.word_shards import ShardEntries, ShardLayout
from adtally.workspace import get_shared_root
from tests.llm.support import make_docs, random_text, words

END = None


def generate_phrases(n_phrases, seed):
    """Generate synthetic text in which the word after "b" depends on the word preceding "b"."""
    rng = random.Random(seed)
    choices = ["a b c", "X b y", "the", "the", "the"]
    return " ".join(
        rng.choice([*choices, f"rare{rng.randrange(300)}"]) for _ in range(n_phrases)
    )


def steps(text):
    tokens = [END] * 3 + words(text) + [END]
    return [(tuple(tokens[i - 3 : i]), tokens[i]) for i in range(3, len(tokens))]


class ReferenceSuffixTree:
    def __init__(self, texts, least):
        self.after = defaultdict(Counter)
        for history, token in (ngram for text in texts for ngram in steps(text)):
            for start in range(4):
                self.after[history[start:]][token] += 1
        divergent_contexts = [
            context
            for context in self.after
            if context and self.diverges(context, least)
        ]
        self.retained = {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def diverges(self, context, least):
        counts = self.after[context]
        parent_counts = self.after[context[1:]]
        total = counts.total()
        parent_total = parent_counts.total()
        gain = sum(
            c * math.log(c / total / (parent_counts[word] / parent_total))
            for word, c in counts.items()
        )
        return total >= least and gain > len(counts) * math.log(total) / 2

    def chance(self, context, token):
        counts = self.after[context]
        if not context:
            return (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        if context not in self.retained:
            return self.chance(context[1:], token)
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        backoff_mass = discount * len(counts) * self.chance(context[1:], token)
        return (max(counts[token] - discount, 0) + backoff_mass) / counts.total()

    def row(self, *texts):
        ngram_counts = Counter(ngram for text in texts for ngram in steps(text)).items()
        return (
            sum(n for _, n in ngram_counts),
            sum(n for (_, token), n in ngram_counts if token in self.after[()]),
            sum(
                n * math.log10(self.chance((), token)) for (_, token), n in ngram_counts
            ),
            sum(n * math.log10(self.chance(*ngram)) for ngram, n in ngram_counts),
            self.after[()].total(),
        )


TRAINING_TEXTS = [
    None,
    "",
    generate_phrases(40_000, 0),
    *(generate_phrases(seed % 40, seed // 2) for seed in range(400)),
]
MIN_COUNT = math.ceil(0.002 * sum(len(steps(text)) for text in TRAINING_TEXTS))


@pytest.fixture(scope="module")
def model(spark):
    return fit_suffix_tree(
        make_docs(spark, enumerate(TRAINING_TEXTS)), min_count=MIN_COUNT
    )


def test_scores_match_reference_tree(spark, model):
    reference = ReferenceSuffixTree(TRAINING_TEXTS, least=MIN_COUNT)
    rows = [
        (1, None),
        (2, ""),
        (3, "unseen A b y"),
        (4, generate_phrases(30_000, -1)),
        (None, "x b"),
    ]
    result = model.score(
        make_docs(spark, [*rows, (5, "a b"), (5, "a b"), (5, "the")])
    ).collect()
    expected = {doc_id: reference.row(text) for doc_id, text in rows} | {
        5: reference.row("a b", "a b", "the")
    }
    assert {row.doc_id: row[1:] for row in result} == {
        doc_id: pytest.approx(row, rel=1e-9) for doc_id, row in expected.items()
    }
    assert model.contexts.count() == 1 + len(reference.retained)
    assert ("a", "b") in reference.retained and ("b", "c") not in reference.retained
    *_, base_score, score, _ = expected[4]
    assert score > 0.7 * base_score


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    texts = ["the " * 100_000] * 12 + ["a b c", "x b y"] * 20 + ["too rare"] * 19
    reference = ReferenceSuffixTree(texts, least=20)
    eval_texts = ["a b c", "a b y", "too rare"]
    model = fit_suffix_tree(make_docs(spark, enumerate(texts)))
    result = sorted(model.score(make_docs(spark, enumerate(eval_texts))).collect())
    assert [row[1:] for row in result] == [
        pytest.approx(reference.row(text), rel=1e-9) for text in eval_texts
    ]
    assert ("a", "b") in reference.retained and ("too",) not in reference.retained
    assert model.contexts.count() == 1 + len(reference.retained)


def test_saturated_prefilter_does_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr("adtally.llm.contexts._MOST_SLOT_BITS", 6)
    texts = [*TRAINING_TEXTS, *[random_text(500, 1, 100)] * 20]
    reference = ReferenceSuffixTree(texts, least=20)
    eval_texts = [generate_phrases(500, -1), texts[-1], random_text(500, 2, 100)]
    model = fit_suffix_tree(make_docs(spark, enumerate(texts)))
    result = sorted(model.score(make_docs(spark, enumerate(eval_texts))).collect())
    assert [row[1:] for row in result] == [
        pytest.approx(reference.row(text), rel=1e-9) for text in eval_texts
    ]


def test_shard_capacity_accounts_for_tokens_at_every_depth(spark):
    texts = [random_text(99, seed % 2, 50) for seed in range(40)]
    model = fit_suffix_tree(make_docs(spark, enumerate(texts)), tokens_per_shard=400)
    assert model.layout.n_shards * 400 >= 4 * model.n_tokens > 32 * 400
    (row,) = model.score(make_docs(spark, [(1, texts[0])])).collect()
    assert row[1:] == pytest.approx(
        ReferenceSuffixTree(texts, least=20).row(texts[0]), rel=1e-9
    )


def test_scoring_does_not_emit_a_row_per_document_shard_pair(spark, model, monkeypatch):
    docs = make_docs(
        spark, enumerate(generate_phrases(200, seed) for seed in range(1000))
    )
    n_rows = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def counting_map_in_arrow(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                n_rows.add(len(batch))
                yield batch

        return map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", counting_map_in_arrow)
    assert model.score(docs.coalesce(2)).count() == 1000
    assert 1000 <= n_rows.value < 5 * 1000


def test_fit_deletes_intermediate_count_files(spark, model):
    files = Path(get_shared_root(spark)).glob("**/table-*/*.parquet")
    columns = [pq.read_schema(file).names for file in files if file.is_file()]
    assert model.contexts.columns in columns
    assert ["shard", "counts", "contexts"] not in columns


def test_shard_ranges_select_correct_hashes_at_boundaries():
    layout = ShardLayout.even(37, 1)
    boundaries = [
        (end * 2**32 // 37 + step << 32) for end in range(38) for step in (0, 1)
    ]
    hashes = np.array(
        [(boundary - offset) % 2**64 for boundary in boundaries for offset in (0, 1)],
        np.uint64,
    )
    for shards in layout.split(37):
        expected = np.flatnonzero(layout.shards_of(hashes) == shards.start)
        assert np.array_equal(layout.places_in(shards, hashes), expected)


def test_next_token_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(TRAINING_TEXTS[3:], least=20)
    for history in [("c", "a", "b"), (END, END, END), ("no", "such", "words")]:
        probabilities = [
            reference.chance(history, token)
            for token in [*reference.after[()], "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_hot_key_is_spread_across_many_tasks():
    word_hash = np.array([12345], np.uint64)
    layout = ShardLayout.balanced(3 * 10**9, 10**6, word_hash, np.array([10**9]))
    entries = ShardEntries(word_hash, np.zeros(1, np.int64), np.ones(1, np.int64))
    assert (
        len(
            {
                partition
                for sender in range(5000)
                for partition, _ in layout.deal(entries, sender)
            }
        )
        > 600
    )


def test_pack_round_trip_preserves_large_values():
    entries = ShardEntries(
        np.array([1, 1, 2**64 - 1], np.uint64), np.arange(3), np.array([0, 2**62, 9])
    )
    assert all(map(np.array_equal, ShardEntries.unpack(entries.pack()), entries))


def test_fit_and_score_handle_empty_input(spark, model):
    assert model.score(make_docs(spark, [])).collect() == []
    (row,) = (
        fit_suffix_tree(make_docs(spark, []))
        .score(make_docs(spark, [(1, "a b")]))
        .collect()
    )
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 0)
