"""Republish historical reports by event time once all late data has arrived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from adtally.operators.traffic import daily_stats, compute_hourly_stats
from adtally.schemas import DAILY, HOURLY
from adtally.sinks.reports import ReportFolder


def publish_history(events: DataFrame, field: str, reports: ReportFolder) -> None:
    """Publish one hourly breakdown and one daily report per event date, skipping null timestamps.

    Use a separate output folder: the batch jobs report the same hours, grouped by source file.
    """
    timestamped_events = events.dropna(subset="timestamp")
    hourly = compute_hourly_stats(timestamped_events, field)
    reports.publish_periods(
        HOURLY, field, hourly, substring_index("start_time_utc", "T", 1)
    )
    reports.publish_periods(
        DAILY, field, daily_stats(timestamped_events, field), col("date")
    )
