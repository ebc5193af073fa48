"""Tests that data mixing meets per-source targets and orders documents by the weight schedules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from adtally.llm.mixing import plan_mix, schedule, assign_schedules_round_robin
from tests.llm.support import make_docs, in_order, random_text, uses_python


def level(*weights):
    return [schedule((0, weight), (1, weight)) for weight in weights]


def make_mix_plan(docs, schedules, **kwargs):
    return plan_mix(docs, assign_schedules_round_robin(docs, schedules), **kwargs)


def make_source_docs(spark, docs_per_source):
    rows = [
        (random_text(10, seed), source)
        for source, n in docs_per_source.items()
        for seed in range(n)
    ]
    return make_docs(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_excess_from_capped_sources_is_redistributed(spark):
    docs = make_source_docs(spark, {"B": 2, "a": 9, "é": 59, None: 30})
    report = make_mix_plan(docs, level(5, 2, 1, 1)).report()
    assert not uses_python(report)
    totals_df = report.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("taken")
    )
    assert in_order(totals_df.collect()) == in_order(
        [
            ("B", 20, 60.0, 60, 30),
            ("a", 90, 270.0, 270, 30),
            ("é", 590, 335.0, 340, 10),
            (None, 300, 335.0, 340, 20),
        ]
    )


def test_cumulative_source_counts_match_schedule_integrals(spark):
    docs = make_source_docs(spark, {"falling": 400, "late": 400, "rising": 400})
    late_schedule = schedule((0, 0), (0.5, 0), (0.5, 2), (1, 2))
    mix = make_mix_plan(
        docs,
        [schedule((0, 2), (1, 0)), late_schedule, schedule((0, 0), (0.3, 0.6), (1, 2))],
    )
    position_rows = (
        mix.report().select(explode("positions"), "doc_id", "source").collect()
    )
    for progress in (0.25, 0.5, 0.75, 1):
        cumulative_counts = Counter(
            source for position, _, source in position_rows if position <= progress
        )
        assert cumulative_counts["falling"] == pytest.approx(
            400 * (2 * progress - progress**2), abs=1
        )
        assert cumulative_counts["late"] == pytest.approx(
            400 * max(2 * progress - 1, 0), abs=1
        )
        assert cumulative_counts["rising"] == pytest.approx(400 * progress**2, abs=1)
    ordered_df = mix.arrange(docs)
    positions = {doc_id: position for position, doc_id, _ in position_rows}
    assert ordered_df.columns == docs.columns
    assert [positions[row.doc_id] for row in ordered_df.collect()] == sorted(
        positions.values()
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_source_docs(spark, {"a": 30, "b": 70})
    baseline, repartitioned, reseeded = (
        in_order(make_mix_plan(df, level(3, 1), seed=seed).draws.collect())
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_edge_case_rows_get_expected_allocations(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (None, "x y", "a"),
        (3, "z", "a"),
        (3, "z", "a"),
    ]
    rows += [
        (3, "same id", "a"),
        (4, random_text(200_000, 0), "long"),
        (5, "unwanted", "zero"),
    ]
    docs = make_docs(spark, rows)
    mix = make_mix_plan(docs, level(1, 1, 1, 0))
    assert in_order(
        mix.report().select("doc_id", "size", "taken").collect()
    ) == in_order(
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 6),
            (3, 1, 3),
            (3, 2, 6),
            (4, 200_000, 200_000),
            (5, 1, 0),
        ]
    )
    assert Counter(row.doc_id for row in mix.arrange(docs).collect()) == {
        None: 3,
        3: 6,
        4: 1,
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_docs(spark, [])
    mix = make_mix_plan(docs, level(1))
    assert mix.report().collect() == mix.arrange(docs).collect() == []


@pytest.mark.parametrize(
    "knots", [[(0.5, 1), (0, 1)], [(0, 1), (2, 1)], [(0, -1), (1, 1)]]
)
def test_rejects_invalid_schedule(knots):
    with pytest.raises(ValueError):
        schedule(*knots)
