"""Completeness, timeliness and validity checks for the hourly batch files."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import batches
from adtally.sources.tables import ad_events, batch_files, batch_lines


def batch_stats_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest loaded batch by placement and actual event hour."""
    files = batch_files(spark, data_dir)
    events = ad_events(spark, data_dir)
    return batches.compute_latest_batch_stats(files, events, "placement_id")


def batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and empty batches per day folder, with a warning unless all 24 are present."""
    event_file_ids, raw_file_ids = (
        read_table(spark, data_dir).select("file_id")
        for read_table in (ad_events, batch_lines)
    )
    return batches.check_folder_completeness(
        batch_files(spark, data_dir), event_file_ids.union(raw_file_ids)
    )


def batch_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expected hourly batch as on time, picked up by a retry, late or missing."""
    return batches.compute_delivery_delays(batch_files(spark, data_dir))


def batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's file name and header, and count its lines by error type."""
    return batches.validate_files(
        batch_files(spark, data_dir), batch_lines(spark, data_dir)
    )


def batch_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's rows whose event time falls outside the hour in its file name."""
    return batches.audit_event_times(
        batch_files(spark, data_dir), ad_events(spark, data_dir)
    )


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily placement metrics as first reported and as restated with late-arriving rows."""
    files = batch_files(spark, data_dir)
    events = ad_events(spark, data_dir)
    return batches.restate_late_rows(files, events, "placement_id")
