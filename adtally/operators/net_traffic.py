"""Classify raw events and compute billable views and clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack, when

from adtally.functions import clock
from adtally.functions.measures import is_click, is_view, sum_columns
from adtally.operators.batches import get_current_batches
from adtally.operators.journeys import flag_duplicates_and_attributed_clicks
from adtally.operators.user_load import UserSkewProfile
from adtally.schemas import EVENT_FIELDS

# Reasons a row is not billable, in evaluation order.
DEDUCTIONS = ("superseded", "invalid", "repeated", "unearned")
NET = "net"


def classify_events(files: DataFrame, events: DataFrame) -> DataFrame:
    """Assign a ``class`` to each event, counting identical rows within a class in ``copies``.

    A row is ``superseded`` unless its file is the latest delivery of a batch name, and ``invalid``
    if it has a null field or is neither a view nor a click. Among the rest, duplicates after the
    first are ``repeated``, and a click is ``unearned`` unless it is the first within 30 minutes
    after a matching view. All remaining rows are ``net``.
    """
    current_batches = get_current_batches(files).select(
        "file_id", lit(True).alias("is_current")
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_FIELDS))
    rejection_reason = when(col("is_current").isNull(), "superseded").when(
        ~(is_complete & (is_view() | is_click())), "invalid"
    )
    columns = ["file_id", *EVENT_FIELDS]
    joined_events = events.join(current_batches, "file_id", "left")
    rejected_events = (
        joined_events.filter(rejection_reason.isNotNull())
        .groupBy(*columns, rejection_reason)
        .count()
    )
    valid_events = joined_events.filter(rejection_reason.isNull()).select(*columns)

    n_originals = when(col("is_repeat"), 0).otherwise(1).cast("bigint")
    event_class = when(is_view() | col("is_earned"), NET).otherwise("unearned")
    class_counts = stack(
        lit(2), event_class, n_originals, lit("repeated"), col("count") - n_originals
    )
    flagged_events = flag_duplicates_and_attributed_clicks(
        valid_events, UserSkewProfile.of(events)
    )
    classified_events = flagged_events.select(
        *columns, class_counts.alias("class", "copies")
    )
    return classified_events.filter("copies > 0").union(rejected_events)


def compute_banner_net_traffic(classified_events: DataFrame) -> DataFrame:
    """Compute row counts, deductions and net metrics per banner and epoch ``day``."""
    is_net = col("class") == NET

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    keys = ["banner_id", "day"]
    dated_events = classified_events.select("*", clock.epoch_day())
    totals = dated_events.groupBy(*keys).agg(
        F.sum("copies").alias("n_rows"),
        *(
            count_rows_where(col("class") == name).alias(f"n_{name}")
            for name in DEDUCTIONS
        ),
        count_rows_where(is_net & is_view()).alias("net_views"),
        count_rows_where(is_net & is_click()).alias("net_clicks"),
    )
    # Count distinct users separately to avoid shuffling every partial sum for each user.
    skew_profile = UserSkewProfile.of(classified_events)
    distinct_users = (
        skew_profile.spread(dated_events.filter(is_net), "day")
        .select(*keys, "user_id", "salt")
        .distinct()
    )
    user_counts = distinct_users.groupBy(*keys).agg(
        skew_profile.users_who().alias("net_users")
    )
    metrics = totals.withColumn("net_users", lit(0)).unionByName(
        user_counts, allowMissingColumns=True
    )
    return metrics.groupBy(*keys).agg(*sum_columns(*metrics.drop(*keys).columns))
