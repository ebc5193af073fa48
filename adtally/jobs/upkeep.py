"""Maintenance jobs: log data quality metrics and list batches that are eligible for deletion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from adtally import log_texts
from adtally.functions.decoding import CSV_DIALECT
from adtally.operators.quality import compute_hourly_survival
from adtally.operators.run_history import check_removal_eligibility
from adtally.schemas import HOURLY, INFO
from adtally.sinks.run_log import RunLog
from adtally.workspace import materialize


def log_filter_pass_rates(events: DataFrame, log: RunLog) -> DataFrame:
    """Log and return the hourly pass rates of the missing-field filter."""
    pass_rates = materialize(compute_hourly_survival(events))
    batch_pass_rates = pass_rates.withColumnRenamed("start_time_utc", "batch_timestamp")
    log.append_frame(build_pass_rate_records(batch_pass_rates, HOURLY))
    return pass_rates


def build_pass_rate_records(pass_rates: DataFrame, batch_type: str) -> DataFrame:
    """Build an INFO record with the pass rate for each grouping field and ``batch_timestamp``."""
    message = format_string(
        log_texts.SURVIVAL_RATE_MSG, "survival_rate", "n_kept", "n_events"
    )
    return pass_rates.select(
        lit(INFO).alias("status"),
        message.alias("message"),
        lit(batch_type).alias("batch_type"),
        col("grouping_field").alias("grouping_id"),
        "batch_timestamp",
    )


def write_removable_deliveries(
    files: DataFrame, log_lines: DataFrame, events: DataFrame, path: str
) -> DataFrame:
    """Write a CSV list of the deliveries eligible for deletion to the new folder ``path``.

    Returns the eligibility status of every delivery. Deleting the files is left to their owner.
    """
    eligibility = materialize(check_removal_eligibility(files, log_lines, events))
    removable_files = eligibility.filter(col("verdict") == "removable").drop("verdict")
    removable_files.write.options(**CSV_DIALECT).csv(path, header=True)
    return eligibility
