"""Data quality checks for ``ad_events``, and the effect that cleaning would have on the metrics."""

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs.upkeep import log_filter_pass_rates
from adtally.operators import quality
from adtally.sinks.run_log import RunLog
from adtally.sources.tables import ad_events
from adtally.workspace import new_folder


def qc_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and log the share of events with a user and a key, per hour and grouping field."""
    return log_filter_pass_rates(
        ad_events(spark, data_dir), RunLog(spark, new_folder(spark, "run-log"))
    )


def qc_filtered_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics over events with a non-null user and key, plus the filter pass rate."""
    return quality.compute_filtered_daily_stats(ad_events(spark, data_dir))


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and unusual values per day and field to detect upstream issues."""
    return quality.profile_fields(ad_events(spark, data_dir))


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily placement metrics before and after deduplication."""
    return quality.audit_duplicates(ad_events(spark, data_dir), "placement_id")


def missing_hours_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an active placement had no events, and flag site-wide gaps."""
    return quality.missing_hours(ad_events(spark, data_dir))
