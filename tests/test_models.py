"""Tests for the models: brute-force comparisons, holdout evaluation and data leakage checks."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from adtally.models.click_factors import fit_click_rate_factors
from adtally.models.click_prediction import predict_clicks
from adtally.models.forecast import forecast_views
from adtally.models.recommendation import recommend_banners
from adtally.models.segments import DAY_PARTS, segment_users
from adtally.operators.sizing import BROADCAST_LIMIT_BYTES
from adtally.plans import models
from adtally.plans.common_sql import HOUR_START
from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import (
    Event,
    to_multiset,
    connect_duckdb,
    make_events_df,
    collect_multiset,
    seconds,
)

EDGE_CASE_EVENTS = make_edge_case_tables()["ad_events"]
SPLIT_TIME = seconds("2024-03-08T00:00:00")


@pytest.fixture
def data_dir(sample_tables):
    return str(sample_tables / "sf0.1")


@pytest.mark.parametrize("limit", [0, BROADCAST_LIMIT_BYTES])
def test_click_factors_match_brute_force(awkward_events, limit):
    factors = fit_click_rate_factors(awkward_events, broadcast_limit=limit)
    assert collect_multiset(factors) == to_multiset(
        brute_force.compute_click_factors(EDGE_CASE_EVENTS)
    )


def test_click_predictions_meet_holdout_auc_and_calibration_thresholds(spark, data_dir):
    scored = (
        models.click_prediction(spark, data_dir)
        .select("clicked", "probability")
        .toPandas()
    )
    n_positive = scored.clicked.sum()
    n_negative = (~scored.clicked).sum()
    rank_sum = scored.probability.rank()[scored.clicked].sum()
    auc = (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert auc >= 0.66
    assert 0.8 <= scored.probability.mean() / scored.clicked.mean() <= 1.2


def test_all_holdout_views_are_scored_without_label_leakage(awkward_events):
    scored = predict_clicks(awkward_events, SPLIT_TIME)
    holdout_views = [
        view
        for view in brute_force.label_views(EDGE_CASE_EVENTS)
        if view[4] >= SPLIT_TIME
    ]
    assert collect_multiset(scored.drop("probability")) == to_multiset(holdout_views)
    assert all(0 <= row.probability <= 1 for row in scored.collect())
    without_future_clicks = awkward_events.where(
        f"event_type = 0 OR timestamp < {SPLIT_TIME + 1800}"
    )
    rescored = predict_clicks(without_future_clicks, SPLIT_TIME)
    assert collect_multiset(rescored.drop("clicked")) == collect_multiset(
        scored.drop("clicked")
    )


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    conn = connect_duckdb(data_dir)
    counts = conn.sql(
        f"""
        SELECT placement_id, {HOUR_START}, count(*) FROM ad_events
        WHERE event_type = 0 AND placement_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""
    )
    hourly_views, train_views = Counter(), Counter()
    for placement, hour, count in counts.fetchall():
        hourly_views[placement, hour] = count
        if "2024-02-21" <= hour < "2024-03-10":
            train_views[placement] += count
    rows = models.traffic_forecast(spark, data_dir).collect()
    assert Counter(row.placement_id for row in rows) == dict.fromkeys(train_views, 72)
    assert all(row.views == hourly_views[row[:2]] and row.forecast >= 0 for row in rows)
    baseline_error = sum(
        abs(row.views - train_views[row.placement_id] / 432) for row in rows
    )
    assert sum(abs(row.views - row.forecast) for row in rows) <= 0.8 * baseline_error


def test_forecast_ignores_events_after_split(awkward_events):
    full_data_forecast, train_only_forecast = (
        collect_multiset(forecast_views(events, date(2024, 3, 8), 14, 2).drop("views"))
        for events in (
            awkward_events,
            awkward_events.where(col("timestamp") < SPLIT_TIME),
        )
    )
    assert full_data_forecast and full_data_forecast == train_only_forecast


def test_segments_are_compact_and_converged(spark, data_dir):
    users = models.audience_segments(spark, data_dir).toPandas()
    shares = users[list(DAY_PARTS)].to_numpy()
    centroids = users.groupby("segment")[list(DAY_PARTS)].mean().to_numpy()
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    inertia = squared_distances[np.arange(len(users)), users.segment].sum()
    assert users.user_id.is_unique and np.allclose(shares.sum(axis=1), 1)
    assert inertia <= 0.25 * ((shares - shares.mean(axis=0)) ** 2).sum()
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98


def test_segmentation_raises_when_not_converged(awkward_events):
    with pytest.raises(RuntimeError, match="not settled"):
        segment_users(awkward_events, max_steps=1)


def test_segmentation_with_fewer_users_than_segments(spark):
    timestamps = {
        "owl": [-1, 0],
        "twin": [86399, 21599],
        "lark": [21600, None],
        "x": [None],
        None: [0],
    }
    events = [Event(ts, user_id=user) for user in timestamps for ts in timestamps[user]]
    users = {
        row.user_id: row[1:]
        for row in segment_users(make_events_df(spark, events)).collect()
    }
    assert users.keys() == {"owl", "twin", "lark"}
    assert users["owl"] == users["twin"]
    assert (users["owl"][:4], users["lark"][:4]) == ((0.5, 0, 0, 0.5), (0, 1, 0, 0))
    assert users["owl"][4] != users["lark"][4]


def split_banners_by_user(clicks):
    """Split each user's clicked banners into training (before SPLIT_TIME) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for ts, user, banner in (click for click in clicks if None not in click):
        (train if ts < SPLIT_TIME else holdout)[user].add(banner)
    return train, holdout


def assert_three_new_banners_each(rows, clicked_by_user):
    candidates = set().union(*clicked_by_user.values())
    recs = defaultdict(list)
    for user, rank, banner in sorted(rows):
        recs[user].append(banner)
        assert rank == len(recs[user])
    assert recs.keys() <= clicked_by_user.keys()
    for user, clicked in clicked_by_user.items():
        assert (
            len(recs[user])
            == len(set(recs[user]) & candidates - clicked)
            == min(3, len(candidates - clicked))
        )


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    conn = connect_duckdb(data_dir)
    clicks_sql = (
        "SELECT timestamp, user_id, banner_id FROM ad_events WHERE event_type = 1"
    )
    train, holdout = split_banners_by_user(conn.sql(clicks_sql).fetchall())
    user_counts = Counter(banner for banners in train.values() for banner in banners)
    ranked_banners = sorted(
        user_counts, key=lambda banner: (-user_counts[banner], banner)
    )
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                [banner for banner in ranked_banners if banner not in clicked][:3]
            )
        )
        for user, clicked in train.items()
    )
    rows = models.banner_recommendation(spark, data_dir).collect()
    assert_three_new_banners_each(rows, train)
    assert (
        sum(row.banner_id in holdout[row.user_id] for row in rows)
        >= 1.05 * baseline_hits
    )


def test_recommendations_ignore_holdout_clicks_and_fill_top_three_when_possible(
    awkward_events,
):
    clicks = (
        (e.timestamp, e.user_id, e.banner_id)
        for e in EDGE_CASE_EVENTS
        if e.event_type == 1
    )
    rows = recommend_banners(awkward_events, SPLIT_TIME).collect()
    assert_three_new_banners_each(rows, split_banners_by_user(clicks)[0])
    train_events = awkward_events.where(col("timestamp") < SPLIT_TIME)
    assert collect_multiset(recommend_banners(train_events, SPLIT_TIME)) == to_multiset(
        rows
    )
