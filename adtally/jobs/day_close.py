"""Run the scheduled end-of-day close, with one rerun for late-arriving batches.

After midnight, the schedule checks for the day's 24 batches, retries a few times and publishes even
if some are missing. Events are profiled and aggregated once, regardless of how many runs are due.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    monotonically_increasing_id,
    when,
)

from adtally import log_texts
from adtally.functions.measures import additive_metric_aggs
from adtally.jobs.output import ReportOutput
from adtally.operators.batches import BATCHES_PER_DAY, compute_day_close_runs
from adtally.operators.traffic import compute_stats_by_field
from adtally.operators.user_load import UserSkewProfile
from adtally.schemas import DAILY, GROUPING_FIELDS
from adtally.sinks.reports import Report
from adtally.workspace import materialize


def close_days(files: DataFrame, events: DataFrame, output: ReportOutput) -> DataFrame:
    """Publish and log the daily reports for each run, and return the report rows of all runs.

    A second run overwrites the reports of the first. Runs with fewer than 24 batches log a
    warning, which is also included in the returned rows along with ``run_no`` and ``retries``.
    """
    with output.logging_failed_call(DAILY, GROUPING_FIELDS, "the scheduled days"):
        runs = materialize(
            compute_day_close_runs(files).withColumn(
                "run", monotonically_increasing_id()
            )
        )
        scheduled_runs = runs.drop("file_ids").orderBy("date").collect()
        run_events = events.join(
            runs.select("run", explode("file_ids").alias("file_id")), "file_id"
        )
        additive_aggs = additive_metric_aggs(DAILY)
        skew_profile = UserSkewProfile.of(events)
        stats = materialize(
            compute_stats_by_field(
                run_events, GROUPING_FIELDS, "run", additive_aggs, load=skew_profile
            )
        )
    report_rows = stats.join(runs, "run")

    for run_no in (1, 2):
        runs_by_day = {
            f"{run.date}T00:00:00": run
            for run in scheduled_runs
            if run.run_no == run_no
        }
        output.log_incomplete(
            (day_start, run.n_batches) for day_start, run in runs_by_day.items()
        )
        reports = {
            Report(DAILY, field, run.date): day_start
            for day_start, run in runs_by_day.items()
            for field in GROUPING_FIELDS
        }
        with output.logging_outcome(reports):
            run_stats = report_rows.filter(col("run_no") == run_no)
            output.reports.publish(reports, run_stats.withColumn("period", col("date")))

    message = format_string(log_texts.INCOMPLETE_DAY, "n_batches")
    warning = when(col("n_batches") != BATCHES_PER_DAY, message).alias("warning")
    keys = ["date", "run_no", "grouping_field", "key_value"]
    return report_rows.select(
        *keys, "retries", warning, "n_views", "n_clicks", "distinct_users"
    )
