"""Tests for cluster behaviour that small results do not reveal: query plans and shared storage."""

import re
from types import SimpleNamespace

import pytest

from adtally import workspace
from adtally.plans import audience, batches, journeys, quality, traffic


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, ordered from the scan upwards."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]


@pytest.mark.parametrize(
    "query", [traffic.hourly_stats_placement, traffic.daily_stats_placement]
)
def test_stats_prune_columns_and_partition_hot_keys_by_user(plan_of, query):
    plan = plan_of(query)
    assert (
        "struct<timestamp:int,event_type:int,placement_id:string,user_id:string>"
        in plan
    )
    user_shuffle_keys, group_shuffle_keys = get_shuffle_keys(plan)
    assert "user_id" in user_shuffle_keys and "user_id" not in group_shuffle_keys


@pytest.mark.parametrize(
    "query",
    [
        traffic.daily_stats_both,
        traffic.weekly_monthly_stats,
        traffic.traffic_cube,
        traffic.hourly_traffic_anomalies,
        quality.qc_filtered_stats,
        quality.event_field_profile,
        quality.missing_hours_placement,
        audience.rolling_reach,
        audience.placement_audience_overlap,
        audience.new_returning_users,
    ],
)
def test_plan_has_one_scan_and_no_joins_python_udfs_or_single_partition(plan_of, query):
    plan = plan_of(query)
    assert plan.count("ReadSchema") == 1
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)


def test_batch_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(file_id", plan_of(batches.batch_stats_placement)
    )


def test_approx_user_counts_do_not_shuffle_by_user_id(plan_of):
    [keys] = get_shuffle_keys(plan_of(audience.daily_users_approx))
    assert "user_id" not in keys


def test_attribution_partitions_by_time_slice(plan_of):
    assert "slice" in get_shuffle_keys(plan_of(journeys.click_attribution))[-1]


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)
