"""End-to-end report jobs. Each run publishes to a new output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.functions.batch_names import format_batch_name, parse_batch_hour
from adtally.jobs.calls import ReportService
from adtally.jobs.day_close import close_days
from adtally.jobs.history import publish_history
from adtally.jobs.output import ReportOutput
from adtally.jobs.redelivery import BatchReports
from adtally.jobs.reports import ReportJobs
from adtally.jobs.restart import restart_daily, restart_hourly
from adtally.operators.batches import get_latest_deliveries
from adtally.operators.run_history import clean_records
from adtally.operators.traffic import daily_stats, reconcile_reports
from adtally.schemas import DAILY, HOURLY
from adtally.sources import landing
from adtally.sources.replay import land_deliveries
from adtally.sources.tables import (
    ad_events,
    batch_files,
    batch_lines,
    local_table,
    run_log_lines,
    run_requests,
)
from adtally.workspace import new_folder


def hourly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on every raw CSV batch and return the published rows."""
    output = _create_output(spark)
    ReportJobs(spark, output).every_batch(_restore_landing(spark, data_dir))
    published = output.reports.read_all_fields(HOURLY)
    return published.select(format_batch_name("start_time_utc").alias("file_name"), "*")


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on every day folder of raw CSV batches and return the published rows."""
    return _read_daily_rows(_run_daily_job(spark, data_dir))


def filtered_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, dropping events with a null user or key and logging filter pass rates."""
    return _read_daily_rows(_run_daily_job(spark, data_dir, drop_incomplete=True))


def flat_folder_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days from a single flat folder of CSV batches and return the published rows."""
    landing_dir = new_folder(spark, "landing")
    output = _create_output(spark)
    latest_deliveries = get_latest_deliveries(batch_files(spark, data_dir), "file_name")
    land_deliveries(
        latest_deliveries, batch_lines(spark, data_dir), landing_dir, flat=True
    )
    counts_by_report = ReportJobs(spark, output).named_days(landing_dir)
    batch_counts = (
        (report.period, report.grouping_field, n)
        for report, n in counts_by_report.items()
    )
    batch_counts = local_table(
        spark, batch_counts, "date string, grouping_field string, n_batches bigint"
    )
    published = _read_daily_rows(output)
    return (
        batch_counts.join(published, ["date", "grouping_field"], "left")
        .select(*published.columns[:3], "n_batches", *published.columns[3:])
        .fillna(0, ["n_views", "distinct_users"])
    )


def scheduled_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's reports as of its post-midnight run, and again after late deliveries."""
    return close_days(
        batch_files(spark, data_dir), ad_events(spark, data_dir), _create_output(spark)
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the raw CSV batches and return its log, without log timestamps."""
    records = clean_records(_run_daily_job(spark, data_dir).log.lines())
    return records.select(
        "status", "message", "batch_type", "grouping_id", "batch_timestamp"
    )


def csv_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily placement metrics by event time, directly from the raw CSV batches."""
    files_by_folder = landing.list_landing(spark, _restore_landing(spark, data_dir))
    valid_batches = [
        file for files in files_by_folder.values() for file in files if not file.fault
    ]
    events = landing.read_events(
        spark, [part for batch in valid_batches for part in batch.parts]
    )
    return daily_stats(events, "placement_id")


def hourly_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process operators' run requests for the hourly job and return each request's outcome."""
    return _create_report_service(spark, data_dir).serve_hourly(
        run_requests(spark, data_dir)
    )


def daily_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process operators' run requests for the daily job and return each request's log records."""
    return _create_report_service(spark, data_dir).serve_daily(
        run_requests(spark, data_dir)
    )


def hourly_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the hourly placement reports that are missing according to the run log."""
    files = batch_files(spark, data_dir)
    events = ad_events(spark, data_dir)
    return restart_hourly(
        files, events, "placement_id", _create_output_with_run_history(spark, data_dir)
    )


def daily_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the daily page reports that are missing, or stale because of a late batch."""
    files = batch_files(spark, data_dir)
    events = ad_events(spark, data_dir)
    return restart_daily(
        files, events, "page_id", _create_output_with_run_history(spark, data_dir)
    )


def redelivered_batch_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish page reports from the first deliveries, then overwrite them with any redeliveries."""
    files = batch_files(spark, data_dir)
    events = ad_events(spark, data_dir)
    store = BatchReports(spark, new_folder(spark, "batch-reports"), "page_id")
    store.publish(
        files.groupBy("file_name").agg(F.min("file_id").alias("file_id")), events
    )
    store.publish(files, events)
    return store.read()


def hourly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly and daily page reports, then read them back and reconcile them."""
    reports = _create_output(spark).reports
    publish_history(ad_events(spark, data_dir), "page_id", reports)
    hourly, daily = (
        reports.read(batch_type, "page_id") for batch_type in (HOURLY, DAILY)
    )
    return reconcile_reports(hourly, daily, "page_id")


def _create_output(spark: SparkSession) -> ReportOutput:
    return ReportOutput(spark, new_folder(spark, "reports"))


def _create_output_with_run_history(spark: SparkSession, data_dir: str) -> ReportOutput:
    output = _create_output(spark)
    output.log.import_lines(run_log_lines(spark, data_dir))
    return output


def _run_daily_job(
    spark: SparkSession, data_dir: str, drop_incomplete: bool = False
) -> ReportOutput:
    output = _create_output(spark)
    ReportJobs(spark, output, drop_incomplete).every_day(
        _restore_landing(spark, data_dir)
    )
    return output


def _read_daily_rows(output: ReportOutput) -> DataFrame:
    published = output.reports.read_all_fields(DAILY)
    return published.select("date", *published.drop("date").columns)


def _create_report_service(spark: SparkSession, data_dir: str) -> ReportService:
    files = batch_files(spark, data_dir)
    events = ad_events(spark, data_dir)
    return ReportService(files, events, _create_output(spark))


def _restore_landing(spark: SparkSession, data_dir: str) -> str:
    """Rebuild all day folders from the latest delivery of each file.

    Batch files are deduplicated by name across all folders; other files only within their folder.
    """
    dedup_scope = when(parse_batch_hour().isNull(), col("folder"))
    latest_deliveries = get_latest_deliveries(
        batch_files(spark, data_dir), "file_name", dedup_scope
    )
    landing_dir = new_folder(spark, "landing")
    land_deliveries(latest_deliveries, batch_lines(spark, data_dir), landing_dir)
    return landing_dir
