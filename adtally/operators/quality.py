"""Data quality checks for events: null fields, format violations, duplicates and missing hours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
)

from adtally.functions import clock
from adtally.functions.measures import (
    is_view,
    to_indicator,
    additive_metric_aggs,
    sum_columns,
)
from adtally.operators.traffic import compute_stats_by_field
from adtally.operators.user_load import UserSkewProfile
from adtally.schemas import DAILY, EVENT_FIELDS, GROUPING_FIELDS, check_grouping_field
from adtally.workspace import materialize

# Expected format of each upstream field.
FIELD_PATTERNS = {
    "event_type": "[01]",
    "banner_id": "banner[0-9]+",
    "placement_id": "placement[0-4]",
    "page_id": "page[0-9]+",
    "user_id": "[A-Za-z0-9]{10}",
}


def is_complete(field: str) -> Column:
    """Check that ``user_id`` and the grouping ``field`` are set. Only null counts as missing."""
    return col("user_id").isNotNull() & col(check_grouping_field(field)).isNotNull()


def survival_rate() -> Column:
    """Return the fraction of events retained, ``n_kept / n_events``."""
    return (col("n_kept") / col("n_events")).alias("survival_rate")


def compute_hourly_survival(events: DataFrame) -> DataFrame:
    """Count the events that pass :func:`is_complete` per hour and grouping field."""
    field_aggs = [
        struct(
            lit(field).alias("grouping_field"),
            count("*").alias("n_events"),
            count_if(col("user_id").isNull()).alias("missing_user"),
            count_if(col(field).isNull()).alias("missing_key"),
            count_if(is_complete(field)).alias("n_kept"),
        )
        for field in GROUPING_FIELDS
    ]
    return (
        events.groupBy(clock.epoch_hour())
        .agg(array(*field_aggs).alias("per_field"))
        .select(clock.format_epoch_hour().alias("start_time_utc"), inline("per_field"))
        .select("*", survival_rate())
    )


def compute_stats_with_survival(
    events: DataFrame,
    fields: Sequence[str],
    period: str,
    batch_type: str,
    skew_profile: UserSkewProfile | None = None,
) -> DataFrame:
    """Compute report metrics over complete events per field, key and ``period`` in a single scan.

    ``n_events`` counts all events and ``n_kept`` the complete ones. Rows with no complete events
    exist only for these counts. ``skew_profile`` sizes tasks as in :func:`compute_stats_by_field`.
    """
    has_user = col("user_id").isNotNull()
    count_aggs = [count("*").alias("n_events"), count_if(has_user).alias("n_kept")]
    aggs = additive_metric_aggs(batch_type, has_user) + count_aggs
    stats = compute_stats_by_field(events, fields, period, aggs, load=skew_profile)
    return stats.withColumn("n_kept", nvl2("key_value", "n_kept", lit(0)))


def aggregate_survival_by_field(stats: DataFrame, period: str) -> DataFrame:
    """Roll up the counts from :func:`compute_stats_with_survival` by field and ``period``."""
    counts = stats.groupBy("grouping_field", period).agg(
        *sum_columns("n_events", "n_kept")
    )
    return counts.select("*", survival_rate())


def compute_filtered_daily_stats(events: DataFrame) -> DataFrame:
    """Compute daily statistics over complete events, with survival rates, per grouping field."""
    dated_events = events.select("*", clock.epoch_day())
    return (
        compute_stats_with_survival(
            dated_events, GROUPING_FIELDS, "day", DAILY, UserSkewProfile.of(events)
        )
        .filter(col("n_kept") > 0)
        .select("*", survival_rate())
        .drop("n_events", "n_kept")
        .transform(clock.label_days)
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and format violations per day and field.

    Rows are grouped by value first, so each value is matched against its regex only once per day.
    """
    field_name = col("field_name")
    value = col("value")
    row_count = col("count")
    matches_pattern = coalesce(
        *(
            when(field_name == field, value.rlike(rf"\A{pattern}\z"))
            for field, pattern in FIELD_PATTERNS.items()
        )
    )
    profile = (
        events.select(
            clock.epoch_day(), *(col(field).cast("string") for field in FIELD_PATTERNS)
        )
        .unpivot("day", list(FIELD_PATTERNS), "field_name", "value")
        .groupBy("day", "field_name", "value")
        .count()
        .groupBy("day", "field_name")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("n_null"),
            count(value).alias("n_distinct"),
            F.sum(when(~matches_pattern, row_count).otherwise(0)).alias("n_unusual"),
        )
    )
    return clock.label_days(profile)


def audit_duplicates(events: DataFrame, field: str) -> DataFrame:
    """Measure how much duplicate rows inflate the daily metrics.

    There is no event ID, so rows that match on all six fields are treated as one event. Duplicates
    are counted separately within a file (``file_id``) and across files.

    Nearly all rows are unique, so hash counts identify candidate duplicates and only those are
    grouped by all fields. A hash collision just adds an extra candidate.
    """
    row_hash = xxhash64(*EVENT_FIELDS)
    duplicate_hashes = materialize(
        events.groupBy(row_hash.alias("shared")).count().filter("count > 1")
    )
    n_copies = count("*")
    n_files = count_distinct("file_id")
    duplicate_counts = (
        events.join(duplicate_hashes, row_hash == col("shared"), "left_semi")
        .groupBy(*EVENT_FIELDS)
        .agg(
            (n_copies - n_files).alias("repeats_in_file"),
            (n_files - 1).alias("repeats_across_files"),
        )
    )
    # Count each raw row once, then subtract each event's duplicates to get deduplicated totals.
    count_columns = ["n_rows", "repeats_in_file", "repeats_across_files"]
    row_count, in_file_duplicates, cross_file_duplicates = map(col, count_columns)
    deduplicated_count = row_count - in_file_duplicates - cross_file_duplicates
    return (
        events.withColumn("n_rows", lit(1).cast("bigint"))
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy(check_grouping_field(field), clock.epoch_day())
        .agg(
            *sum_columns("n_rows"),
            F.sum(deduplicated_count).alias("n_events"),
            *sum_columns("repeats_in_file", "repeats_across_files"),
            F.sum(row_count * to_indicator(is_view())).alias("n_views"),
            F.sum(row_count * col("event_type")).alias("n_clicks"),
            F.sum(deduplicated_count * to_indicator(is_view())).alias("views_once"),
            F.sum(deduplicated_count * col("event_type")).alias("clicks_once"),
        )
        .transform(clock.label_days)
    )


def missing_hours(events: DataFrame) -> DataFrame:
    """Find the hours in which a placement had no events on a day it was active.

    ``site_silent`` distinguishes a site-wide outage from a single placement failure. One
    aggregation reduces each placement and day to a 24-bit mask of the hours with events.
    """
    activity_masks = (
        events.dropna(subset="timestamp")
        .select("*", clock.hour_of_day(clock.epoch_hour()))
        .groupBy("placement_id", clock.epoch_day())
        .agg(expr("bit_or(shiftleft(1, hour_of_day))").alias("own_hours"))
        .withColumn("site_hours", bit_or("own_hours").over(Window.partitionBy("day")))
    )
    return (
        activity_masks.dropna(subset="placement_id")
        .withColumn("hour_of_day", explode(clock.hours_of_day()))
        .filter(bit_get("own_hours", "hour_of_day") == 0)
        .select(
            "placement_id",
            clock.format_epoch_day().alias("date"),
            "hour_of_day",
            (bit_get("site_hours", "hour_of_day") == 0).alias("site_silent"),
        )
    )
