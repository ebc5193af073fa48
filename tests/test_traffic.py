"""Tests for the definitions and invariants of view, click and distinct-user metrics."""

import pytest
from pyspark.sql import functions as F

from adtally.operators import traffic
from tests.support.tables import (
    NOON,
    Event,
    to_multiset,
    make_events_df,
    collect_multiset,
)


def test_hourly_window_includes_last_second(spark):
    events_df = make_events_df(
        spark, [Event(NOON), Event(NOON + 3599, 1), Event(NOON + 3600)]
    )
    assert collect_multiset(
        traffic.compute_hourly_stats(events_df, "page_id")
    ) == to_multiset(
        [
            ("page0", "2024-03-01T12:00:00", "2024-03-01T12:59:59", 1, 1, 1),
            ("page0", "2024-03-01T13:00:00", "2024-03-01T13:59:59", 1, 0, 1),
        ]
    )


def test_daily_stats_handles_nulls_and_unknown_event_types(spark):
    events = [
        Event(page_id="untyped", event_type=None),
        Event(page_id="unknown type", event_type=2),
        Event(page_id="no user", user_id=None),
        Event(page_id=None),
        Event(timestamp=None),
        *(Event(user_id=user_id) for user_id in ("ann", "ann", "Ann", "ann ", "")),
    ]
    assert collect_multiset(
        traffic.daily_stats(make_events_df(spark, events), "page_id")
    ) == to_multiset(
        [
            ("untyped", "2024-03-01", 0, None, 1),
            ("unknown type", "2024-03-01", 0, 2, 1),
            ("no user", "2024-03-01", 1, 0, 0),
            (None, "2024-03-01", 1, 0, 1),
            ("page0", None, 1, 0, 1),
            ("page0", "2024-03-01", 5, 0, 4),
        ]
    )


@pytest.mark.parametrize("field", ["banner_id", "Page_id", None])
def test_rejects_unsupported_grouping_fields(awkward_events, field):
    with pytest.raises(ValueError, match="Grouping field"):
        traffic.compute_hourly_stats(awkward_events, field)


def test_hourly_metrics_sum_to_daily_totals_except_distinct_users(awkward_events):
    hourly_df = traffic.compute_hourly_stats(awkward_events, "page_id")
    daily_df = traffic.daily_stats(awkward_events, "page_id")
    reconciled_rows = traffic.reconcile_reports(
        hourly_df, daily_df, "page_id"
    ).collect()
    for row in reconciled_rows:
        assert (row.hourly_views, row.hourly_clicks) == (row.n_views, row.n_clicks)
        assert row.hourly_users_max <= row.distinct_users <= row.hourly_users_sum
    assert any(row.distinct_users < row.hourly_users_sum for row in reconciled_rows)


@pytest.mark.parametrize(
    ("operator", "grouping", "n_groupings"),
    [
        (traffic.daily_stats_all_fields, "grouping_field", 3),
        (traffic.traffic_cube, "level", 8),
    ],
)
def test_each_grouping_set_preserves_total_views(
    awkward_events, operator, grouping, n_groupings
):
    expected_views = awkward_events.filter("event_type = 0").count()
    view_totals = (
        operator(awkward_events).groupBy(grouping).agg(F.sum("n_views")).collect()
    )
    assert [total for _, total in view_totals] == [expected_views] * n_groupings


def test_detects_spikes_and_drops_against_previous_week_baseline(spark):
    baseline_views = {0: 1, 1: 1, 2: 11, 3: 10}
    current_views = {0: 13, 1: 12}
    events = [
        Event(NOON + day * 86400 + hour * 3600)
        for day, views_by_hour in enumerate(
            [{0: 500}, *[baseline_views] * 6, current_views]
        )
        for hour, count in views_by_hour.items()
        for _ in range(count)
    ]
    result_df = traffic.detect_traffic_anomalies(make_events_df(spark, events))
    assert result_df.count() == 24
    assert collect_multiset(
        result_df.filter("verdict != 'normal'").drop("placement_id")
    ) == to_multiset(
        [
            ("2024-03-08T12:00:00", 13, 1, "spike"),
            ("2024-03-08T14:00:00", 0, 11, "drop"),
        ]
    )
