"""Tests for sessions, attribution, graphs and click rings, on the regular and hot-key paths."""

from itertools import pairwise
from random import Random

import pytest

from adtally.operators import journeys
from adtally.operators.graphs import connected_components, compute_pagerank
from adtally.operators.rings import detect_click_rings
from adtally.operators.sizing import BROADCAST_LIMIT_BYTES, HOT_KEY_ROWS
from adtally.operators.topic_audit import find_offset_gaps
from adtally.plans import journeys_sql, streams_sql
from adtally.sources.tables import event_messages
from adtally.workspace import materialize
from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import (
    NOON,
    Event,
    to_multiset,
    connect_duckdb,
    make_events_df,
    collect_multiset,
)

EDGE_CASE_EVENTS = make_edge_case_tables()["ad_events"]


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_sessions_match_sql_for_hot_keys(awkward_events, awkward_dir, hot_rows):
    sessions = journeys.user_sessions(awkward_events, hot_rows=hot_rows)
    conn = connect_duckdb(awkward_dir)
    assert collect_multiset(sessions) == to_multiset(
        conn.sql(journeys_sql.USER_SESSIONS).fetchall()
    )


def test_click_is_attributed_to_view_within_30_minutes(spark):
    view_ts = NOON - 900
    clicks = [Event(view_ts + delay, 1) for delay in (-1, 0, 0, 1800, 1801)]
    events = make_events_df(spark, [Event(view_ts - 5000), Event(view_ts), *clicks])
    attributed = journeys.attribute_clicks(events)
    assert collect_multiset(
        attributed, "click_ts", "view_ts", "verdict"
    ) == to_multiset(
        [(view_ts - 1, None, "no_view"), (view_ts, view_ts, "first")]
        + [(view_ts + 1800, view_ts, "repeat"), (view_ts + 1801, None, "no_view")]
    )


@pytest.mark.parametrize("hot_rows", [100, HOT_KEY_ROWS])
def test_view_labels_match_brute_force(awkward_events, hot_rows):
    labelled = journeys.label_views(awkward_events, hot_rows=hot_rows)
    assert collect_multiset(labelled) == to_multiset(
        brute_force.label_views(EDGE_CASE_EVENTS)
    )


@pytest.mark.parametrize(
    ("hot_rows", "limit"), [(100, 0), (HOT_KEY_ROWS, BROADCAST_LIMIT_BYTES)]
)
def test_pagerank_matches_brute_force(spark, hot_rows, limit):
    pages = ["page0", "way out", "page0", "dead end"]
    events = [
        Event(NOON + step, page_id=page, user_id="walker")
        for step, page in enumerate(pages)
    ]
    events += [Event(page_id="island", user_id="loner"), *EDGE_CASE_EVENTS]
    transitions = journeys.build_page_transitions(
        make_events_df(spark, events), hot_rows=hot_rows
    )
    ranks = compute_pagerank(transitions, broadcast_limit=limit)
    assert collect_multiset(ranks) == to_multiset(
        brute_force.compute_page_ranks(events)
    )


def test_connected_components_of_long_chains(spark):
    nodes = Random(1).sample(range(1000), 150)
    edges = [*pairwise(nodes[:100]), *pairwise(nodes[100:])]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_multiset(components) == to_multiset(
        brute_force.find_connected_components(edges).items()
    )


@pytest.mark.parametrize(("seed", "longest_tail"), [(1, 3), (2, 5), (3, 32)])
def test_click_rings_match_brute_force_on_skewed_data(
    spark, seed, longest_tail, monkeypatch
):
    monkeypatch.setattr("adtally.operators.rings.TAILS_PER_TILE", 4)
    rng = Random(seed)
    minutes = range(120)
    weights = [1 / (minute + 1) for minute in minutes]
    clicks = [
        Event(
            NOON + 60 * minute + rng.randrange(60),
            1,
            page_id=page,
            user_id=f"{page}{user}",
        )
        for page in "abc"
        for user in range(60)
        for minute in rng.choices(
            minutes, weights, k=rng.choice([2, 4, 4, 6, 6, 12, 150])
        )
    ]
    rings = detect_click_rings(make_events_df(spark, clicks), longest_tail)
    assert collect_multiset(rings) == to_multiset(brute_force.find_click_rings(clicks))


@pytest.mark.parametrize(("size", "n_spots"), [(50_000, 3), (10_000, 50)])
def test_large_ring_is_counted_without_enumerating_pairs(spark, size, n_spots):
    shared_ts_expr = f"sequence(0, {n_spots * 60 - 1}, 60)"
    pair_ts_expr = "-60 - 60 * int(id / 2)"
    clicks = spark.range(size).selectExpr(
        "format_string('user%05d', id) AS user_id",
        f"explode(array_append({shared_ts_expr}, {pair_ts_expr})) AS timestamp",
        "1 AS event_type",
        "'banner0' AS banner_id",
        "'page0' AS page_id",
    )
    assert collect_multiset(detect_click_rings(clicks).drop("user_id")) == {
        ("user00000", size, size - 1): size
    }


def test_ring_detection_materialized_rows_scale_linearly_with_users(spark, monkeypatch):
    def count_materialized_rows(n_users):
        rng, counts = Random(0), []

        def materialize_and_count(df):
            materialized = materialize(df)
            counts.append(materialized.count())
            return materialized

        monkeypatch.setattr(
            "adtally.operators.rings.materialize", materialize_and_count
        )
        clicks = [
            Event(NOON + 60 * minute, 1, user_id=str(user))
            for user in range(n_users)
            for minute in rng.sample(range(40), 8)
        ]
        detect_click_rings(make_events_df(spark, clicks))
        return sum(counts)

    assert count_materialized_rows(4000) < 4.5 * count_materialized_rows(1000)


def test_offset_gaps_across_blocks(spark, awkward_dir):
    gaps = find_offset_gaps(event_messages(spark, awkward_dir), block_bits=2)
    conn = connect_duckdb(awkward_dir)
    assert collect_multiset(gaps) == to_multiset(
        conn.sql(streams_sql.STREAM_OFFSET_GAPS).fetchall()
    )
