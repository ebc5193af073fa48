"""Compare sketch estimates with exact results on tables large enough to cause approximation error."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from adtally.plans import audience, streams
from adtally.plans.common_sql import DATE, HOUR_START, HOURLY_METRICS, MESSAGES, TIME
from adtally.plans.traffic_sql import DAILY_STATS_PAGE
from tests.support.tables import connect_duckdb


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_tables, awkward_dir):
    return str(sample_tables / "sf0.1") if request.param == "sample" else awkward_dir


@pytest.fixture
def exact(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda sql: connection.sql(sql).fetchall()


def assert_errors_within_tolerance(errors):
    """Assert 99% of (error, true size) pairs are within max(5%, 2) and all within max(15%, 3)."""
    assert errors
    assert all(abs(error) <= max(0.15 * size, 3) for error, size in errors)
    assert sum(
        abs(error) <= max(0.05 * size, 2) for error, size in errors
    ) >= 0.99 * len(errors)


def assert_last_column_is_close(result, exact_rows):
    rows = result.collect()
    expected = {row[:-1]: row[-1] for row in exact_rows}
    assert len(rows) == len(expected)
    assert {row[:-1] for row in rows} == expected.keys()
    assert_errors_within_tolerance(
        [(row[-1] - expected[row[:-1]], expected[row[:-1]]) for row in rows]
    )


def test_approx_daily_users_within_tolerance(spark, data_dir, exact):
    estimated = audience.daily_users_approx(spark, data_dir)
    assert_last_column_is_close(estimated, exact(DAILY_STATS_PAGE))


def test_approx_streaming_hourly_users_within_tolerance(spark, data_dir, exact):
    expected = exact(f"""
        WITH {MESSAGES} SELECT page_id, {HOUR_START}, {HOURLY_METRICS}
        FROM messages WHERE timestamp IS NOT NULL GROUP BY ALL""")
    assert_last_column_is_close(
        streams.hourly_users_stream_approx(spark, data_dir), expected
    )


def test_reach_from_stored_sketches_within_tolerance(spark, data_dir, exact):
    week_start = f"strftime(date_trunc('week', {TIME}), '%Y-%m-%d')"
    expected = exact(f"""
        SELECT placement_id, period, start, count(DISTINCT {HOUR_START}), count(DISTINCT user_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS period,
                unnest([{DATE}, {week_start}, NULL]) AS start
            FROM ad_events WHERE timestamp IS NOT NULL AND user_id IS NOT NULL)
        GROUP BY ALL""")
    assert_last_column_is_close(
        audience.reach_summary_rollup(spark, data_dir), expected
    )


def test_approx_banner_overlap_within_tolerance(spark, data_dir, exact):
    audiences = exact(
        """
        SELECT banner_id, list(user_id) FROM ad_events
        WHERE event_type = 0 AND banner_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""
    )
    users = {banner: set(viewers) for banner, viewers in audiences}
    rows = audience.banner_overlap_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(users), 2))
    errors = []
    for a, b, union, intersection in rows:
        assert 0 <= intersection <= union
        exact_union = len(users[a] | users[b])
        exact_intersection = len(users[a] & users[b])
        errors.append(
            (
                max(abs(union - exact_union), abs(intersection - exact_intersection)),
                exact_union,
            )
        )
    assert_errors_within_tolerance(errors)


def test_finds_heavy_hitters_when_users_exceed_sketch_capacity(spark, data_dir, exact):
    counts = exact(
        "SELECT user_id, count(*) FROM ad_events WHERE user_id IS NOT NULL GROUP BY ALL"
    )
    total = sum(count for _, count in counts)
    heavy_hitters = {
        (user, count, total) for user, count in counts if count > total / 1000
    }
    assert (
        set(map(tuple, audience.heavy_users_approx(spark, data_dir).collect()))
        == heavy_hitters
    )


def test_delay_quantiles_within_rank_tolerance(spark, data_dir, exact):
    groups = exact(f"""
        WITH {MESSAGES} SELECT partition_id, strftime(received_at, '%Y-%m-%d'),
            list(floor(epoch(received_at))::BIGINT - timestamp)
        FROM messages WHERE timestamp IS NOT NULL GROUP BY ALL""")
    delays_by_group = {
        (partition, date): sorted(delays) for partition, date, delays in groups
    }
    rows = streams.stream_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(delays_by_group)
    for row in rows:
        delays = delays_by_group[row[:2]]
        assert (row.n_messages, row.n_over_600) == (
            len(delays),
            sum(d > 600 for d in delays),
        )
        rank_tolerance = 0.005 * len(delays) + 1
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(delays)
                <= max_rank + rank_tolerance
            )
