"""Tests that task count, not task size, grows with input and hot keys are not double-counted."""

import random
import uuid

import pyarrow.parquet as pq
import pytest

from adtally.operators import sizing
from adtally.plans import (
    audience_sql,
    journeys_sql,
    quality_sql,
    reports_sql,
    stores_sql,
    traffic_sql,
)
from adtally.plans.catalogue import all_queries
from tests.support.tables import (
    NOON,
    Event,
    make_arrow_table,
    to_multiset,
    connect_duckdb,
    make_batch_file_row,
    write_tables,
)

N_EVENTS, HELD_ROWS = 240, 20


def generate_skewed_events():
    """Generate events spanning two weeks, about 1/3 from a crawler and 1/6 with a null user ID."""
    rng = random.Random(0)
    return [
        Event(
            NOON + rng.choice([0, 1, 14]) * 86400 + rng.randrange(3) * 1000,
            rng.choice([0, 0, 0, 1, 1, None]),
            *(
                rng.choice([f"{prefix}0", f"{prefix}1", None])
                for prefix in ("banner", "slot", "page")
            ),
            rng.choice(
                ["crawler", "crawler", None, "ann", "bob", f"user{rng.randrange(20)}"]
            ),
            rng.choice([1, 2]),
        )
        for _ in range(N_EVENTS)
    ]


TABLES = {
    "ad_events": generate_skewed_events(),
    "batch_files": [make_batch_file_row(1), make_batch_file_row(2, NOON + 3600)],
}


@pytest.fixture(scope="module")
def one_file(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), TABLES)


@pytest.fixture(scope="module")
def three_files(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("split")
    batch_files_table = make_arrow_table("batch_files", TABLES["batch_files"])
    pq.write_table(batch_files_table, data_dir / "batch_files.parquet")
    (data_dir / "ad_events.parquet").mkdir()
    for part in range(3):
        events_table = make_arrow_table("ad_events", TABLES["ad_events"][part::3])
        pq.write_table(events_table, data_dir / "ad_events.parquet" / f"{part}.parquet")
    return str(data_dir)


@pytest.fixture
def in_small_tasks(spark, three_files, monkeypatch):
    def run_query(query_name, columns):
        monkeypatch.setattr(sizing, "HELD_ROWS", HELD_ROWS)
        monkeypatch.setattr(sizing, "HOT_KEY_ROWS", N_EVENTS // 4)
        sc = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            rows = (
                all_queries()[query_name](spark, three_files).select(*columns).collect()
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        assert max(stage.numTasks for stage in stages if stage) >= N_EVENTS / HELD_ROWS
        return to_multiset(rows)

    return run_query


@pytest.fixture
def agrees_with_sql(in_small_tasks, one_file):
    def assert_matches_sql(query_name, reference_sql):
        connection = connect_duckdb(one_file)
        expected = connection.sql(reference_sql)
        assert in_small_tasks(query_name, expected.columns) == to_multiset(
            expected.fetchall()
        )

    return assert_matches_sql


def test_cube(agrees_with_sql):
    agrees_with_sql("traffic_cube", traffic_sql.TRAFFIC_CUBE)


def test_day_close(agrees_with_sql):
    agrees_with_sql("scheduled_day_close", reports_sql.SCHEDULED_DAY_CLOSE)


def test_sessions(agrees_with_sql):
    agrees_with_sql("user_sessions", journeys_sql.USER_SESSIONS)


def test_net_traffic(agrees_with_sql):
    agrees_with_sql("net_traffic_report", stores_sql.NET_TRAFFIC_REPORT)


def test_click_prediction(spark, in_small_tasks, one_file, monkeypatch):
    baseline_df = all_queries()["click_prediction"](spark, one_file)
    expected = to_multiset(baseline_df.collect())
    monkeypatch.setattr("adtally.models.click_prediction._COMMON_BYTES", 350)
    assert (
        expected and in_small_tasks("click_prediction", baseline_df.columns) == expected
    )


def test_filtered_statistics(agrees_with_sql):
    agrees_with_sql("qc_filtered_stats", quality_sql.QC_FILTERED_STATS)


def test_daily_statistics(agrees_with_sql):
    agrees_with_sql("daily_stats_both", traffic_sql.DAILY_STATS_BOTH)


def test_slot_audience(agrees_with_sql):
    agrees_with_sql("page_slot_audience", audience_sql.PAGE_SLOT_AUDIENCE)


def test_calendar_statistics(agrees_with_sql):
    agrees_with_sql("weekly_monthly_stats", traffic_sql.WEEKLY_MONTHLY_STATS)
