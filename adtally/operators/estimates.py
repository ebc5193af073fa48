"""Audience estimates in bounded memory, for volumes where shuffling user ids is too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from adtally.functions import clock
from adtally.functions.measures import daily_metric_aggs, is_view
from adtally.functions.sketches import (
    PRECISION_BITS,
    user_theta_sketch_agg,
    user_hll_sketch_agg,
)
from adtally.schemas import check_grouping_field
from adtally.workspace import materialize

BANNERS_PER_TILE = 16

_BUCKETS_PER_CANDIDATE = 64


def compute_approx_daily_stats(events: DataFrame, field: str) -> DataFrame:
    """Compute daily statistics with exact views and clicks and approximate distinct users."""
    views, clicks, _ = daily_metric_aggs()
    stats = events.groupBy(check_grouping_field(field), clock.epoch_day()).agg(
        views, clicks, hll_sketch_estimate(user_hll_sketch_agg()).alias("approx_users")
    )
    return clock.label_days(stats)


def build_hourly_user_sketches(events: DataFrame, field: str) -> DataFrame:
    """Build one HLL sketch of ``users`` per key and ``hour``.

    The sketches are enough to estimate reach after the raw events are deleted.
    """
    return (
        events.dropna(subset=["timestamp", "user_id"])
        .groupBy(check_grouping_field(field), clock.epoch_hour())
        .agg(user_hll_sketch_agg().alias("users"))
    )


def roll_up_reach(hourly_sketches: DataFrame, field: str) -> DataFrame:
    """Merge :func:`build_hourly_user_sketches` output into daily, weekly and all-time reach."""
    day = clock.hour_to_epoch_day()
    period_starts = {
        "day": day,
        "week": clock.week_start(day),
        "all": lit(None).cast("bigint"),
    }
    periods = [
        struct(
            lit(name).alias("period"),
            clock.format_epoch_day(start).alias("period_start"),
        )
        for name, start in period_starts.items()
    ]
    return (
        hourly_sketches.groupBy(field, "hour")
        .agg(hll_union_agg("users").alias("users"))
        .select(field, "users", inline(array(*periods)))
        .groupBy(field, "period", "period_start")
        .agg(
            count("*").alias("n_hours"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_banner_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of viewers for every pair of banners.

    Events are aggregated to one Theta sketch per banner. The result has a row per banner pair, so
    the upper triangle of the pair matrix is split into tiles of a few sketches each, with the tile
    coordinates as the join key.
    """
    banner_sketches = materialize(
        events.filter(is_view())
        .dropna(subset=["banner_id", "user_id"])
        .groupBy("banner_id")
        .agg(user_theta_sketch_agg().alias("users"))
    )
    last_bucket = math.ceil(banner_sketches.count() / BANNERS_PER_TILE) - 1
    bucket = pmod(xxhash64("banner_id"), lit(max(last_bucket, 0) + 1))
    row_sketches = banner_sketches.select(
        struct("banner_id", "users").alias("one"),
        bucket.alias("tile_row"),
        explode(sequence(bucket, lit(last_bucket))).alias("tile_column"),
    )
    column_sketches = banner_sketches.select(
        struct("banner_id", "users").alias("other"),
        explode(sequence(lit(0), bucket)).alias("tile_row"),
        bucket.alias("tile_column"),
    )
    id_cols = ("one.banner_id", "other.banner_id")
    sketch_cols = ("one.users", "other.users")
    union_size = theta_sketch_estimate(theta_union(*sketch_cols, PRECISION_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection(*sketch_cols))
    return (
        row_sketches.join(
            column_sketches.hint("shuffle_hash"), ["tile_row", "tile_column"]
        )
        .filter(
            (col("tile_row") < col("tile_column")) | (col(id_cols[0]) < col(id_cols[1]))
        )
        .select(
            least(*id_cols).alias("banner_a"),
            greatest(*id_cols).alias("banner_b"),
            union_size.alias("approx_union"),
            intersection_size.alias("approx_shared"),
        )
        .withColumn("approx_shared", least("approx_shared", "approx_union"))
    )


def find_heavy_users(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: users with more than ``min_share`` of the events that have a user id.

    The first pass counts events in a fixed number of hash buckets, merging partial counts by
    bucket. A heavy hitter's bucket must also exceed the threshold, which fewer than
    ``1 / min_share`` buckets can. The second pass computes exact counts only for users in those
    buckets, at most one bucket in 64.
    """
    bucket = pmod(
        xxhash64("user_id"), lit(math.ceil(_BUCKETS_PER_CANDIDATE / min_share))
    )
    user_events = events.select("user_id", bucket.alias("bucket")).dropna()
    bucket_counts = materialize(user_events.groupBy("bucket").count())
    total_events = bucket_counts.agg(F.sum("count")).first()[0] or 0
    return (
        user_events.join(
            broadcast(bucket_counts.filter(col("count") > total_events * min_share)),
            "bucket",
            "left_semi",
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("approx_events"),
            lit(total_events).cast("bigint").alias("total_events"),
        )
        .filter(col("approx_events") > total_events * min_share)
    )
