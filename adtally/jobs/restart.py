"""Backfill reports after service downtime.

Pending reports are identified from the output's run log. Successes are logged, so a second
restart is a no-op.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally.functions.measures import additive_metric_aggs
from adtally.jobs.output import ReportOutput, hourly_period, with_period_columns
from adtally.operators.batches import filter_by_file_ids
from adtally.operators.run_history import (
    find_daily_rerun_batches,
    find_unreported_batches,
)
from adtally.operators.traffic import compute_stats_by_field
from adtally.operators.user_load import UserSkewProfile
from adtally.schemas import DAILY, HOURLY
from adtally.sinks.reports import Report
from adtally.sources.tables import local_table
from adtally.workspace import materialize


def restart_hourly(
    files: DataFrame, events: DataFrame, field: str, output: ReportOutput
) -> DataFrame:
    """Generate the hourly reports by ``field`` that the log does not show as completed.

    Returns the report rows, each with its ``file_name`` and the ``reason`` for the backfill.
    """
    pending_batches = find_unreported_batches(files, output.log.lines(), field)
    pending_batches = pending_batches.select("*", hourly_period("batch_timestamp"))
    stats = _generate_reports(HOURLY, pending_batches, events, field, output)
    return stats.select(
        "file_name", field, "reason", "views", "clicks", "distinct_users"
    )


def restart_daily(
    files: DataFrame, events: DataFrame, field: str, output: ReportOutput
) -> DataFrame:
    """Generate daily reports by ``field`` that are unfinished or older than one of their batches.

    Returns the report rows, each with the ``reason`` for the backfill. A day with no loaded
    events stays pending, since logging a success would make its files eligible for deletion.
    """
    loaded_files = files.join(events.select("file_id").distinct(), "file_id")
    files = files.join(loaded_files, "folder", "left_semi")
    pending_batches = find_daily_rerun_batches(files, output.log.lines(), field)
    stats = _generate_reports(
        DAILY,
        pending_batches.withColumnRenamed("folder", "period"),
        events,
        field,
        output,
    )
    date = col("period").alias("date")
    return stats.select(date, field, "reason", "n_views", "n_clicks", "distinct_users")


def _generate_reports(
    batch_type: str,
    pending_batches: DataFrame,
    events: DataFrame,
    field: str,
    output: ReportOutput,
) -> DataFrame:
    """Publish the pending reports and return their rows.

    ``pending_batches`` has one row per file to read, with its ``period`` and ``batch_timestamp``.
    """
    # Snapshot the pending batches now, because the log they are derived from is about to change.
    with output.logging_failed_call(batch_type, [field], "the restart"):
        output.reports.recover(batch_type, field)
        batches = pending_batches.orderBy("period").collect()
    pending_batches = local_table(events.sparkSession, batches, pending_batches.schema)
    if batch_type == DAILY:
        output.log_incomplete(
            Counter(batch.batch_timestamp for batch in batches).items()
        )

    reports = {
        Report(batch_type, field, batch.period): batch.batch_timestamp
        for batch in batches
    }
    with output.logging_outcome(reports):
        batch_events = filter_by_file_ids(
            events, [batch.file_id for batch in batches]
        ).join(pending_batches, "file_id")
        metric_aggs = additive_metric_aggs(batch_type)
        skew_profile = UserSkewProfile.of(batch_events)
        stats = materialize(
            compute_stats_by_field(
                batch_events, [field], "period", metric_aggs, load=skew_profile
            )
        )
        output.reports.publish(reports, with_period_columns(stats, batch_type))
    periods = pending_batches.drop("file_id").distinct()
    return stats.join(periods, "period").withColumnRenamed("key_value", field)
