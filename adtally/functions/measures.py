"""Aggregate expressions for the report metrics: views, clicks and distinct users."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from adtally.schemas import CLICK, HOURLY, VIEW

# Maps hourly metric column names to their daily equivalents, where they differ.
DAILY_METRIC_NAMES = {"views": "n_views", "clicks": "n_clicks"}


def is_view() -> Column:
    """Return whether an event is a view, or null if ``event_type`` is null."""
    return col("event_type") == VIEW


def is_click() -> Column:
    """Return whether an event is a click, or null if ``event_type`` is null."""
    return col("event_type") == CLICK


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 otherwise, so summing gives a non-null count."""
    return when(condition, 1).otherwise(0)


def metric_aggs(
    views_alias: str,
    clicks_alias: str,
    users_alias: str,
    condition: Column | None = None,
) -> list[Column]:
    """Build the three metric aggregates with the given aliases and optional filter ``condition``.

    Clicks are the sum of ``event_type``: null if all types are null, and unknown types contribute
    their numeric value. Users are counted regardless of event type. Spark shuffles the distinct
    count by group *and* user after a partial aggregation, so neither a hot group nor a hot user
    causes task skew.
    """
    event_type = col("event_type")
    user_id = col("user_id")
    if condition is not None:
        event_type = when(condition, event_type)
        user_id = when(condition, user_id)
    return [
        count_if(event_type == VIEW).alias(views_alias),
        F.sum(event_type).alias(clicks_alias),
        count_distinct(user_id).alias(users_alias),
    ]


def hourly_metric_aggs(condition: Column | None = None) -> list[Column]:
    """Return the metric aggregates with hourly report column names."""
    return metric_aggs("views", "clicks", "distinct_users", condition)


def daily_metric_aggs(condition: Column | None = None) -> list[Column]:
    """Return the metric aggregates with daily report column names."""
    return metric_aggs("n_views", "n_clicks", "distinct_users", condition)


def report_metric_aggs(
    batch_type: str, condition: Column | None = None
) -> list[Column]:
    """Return the hourly or daily metric aggregates, depending on ``batch_type``."""
    return (
        hourly_metric_aggs(condition)
        if batch_type == HOURLY
        else daily_metric_aggs(condition)
    )


def additive_metric_aggs(
    batch_type: str, condition: Column | None = None
) -> list[Column]:
    """Return the view and click aggregates, which, unlike distinct users, are additive."""
    views, clicks, _ = report_metric_aggs(batch_type, condition)
    return [views, clicks]


def sum_columns(*names: str) -> list[Column]:
    """Sum each of the given columns, preserving its name."""
    return [F.sum(name).alias(name) for name in names]
