"""Derive report and batch status from the run log.

``log_lines`` holds the raw log: ``line`` and a ``line_id`` of any type that sorts in log order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    nullif,
    when,
)

from adtally.functions import clock
from adtally.functions.batch_names import parse_batch_hour
from adtally.functions.decoding import parse_json_objects
from adtally.operators.batches import (
    get_current_batches,
    get_latest_deliveries,
    filter_valid_batch_names,
)
from adtally.schemas import (
    DAILY,
    ERROR,
    FAILED,
    GROUPING_FIELDS,
    HOURLY,
    LOG_SCHEMA,
    SUCCESS,
    check_grouping_field,
)

_REPORT_KEYS = ("batch_type", "grouping_id", "batch_timestamp")


def clean_records(log_lines: DataFrame) -> DataFrame:
    """Add ``readable`` and the six parsed fields, nulling placeholders and invalid timestamps."""
    validated_timestamps = {
        name: when(clock.parse_time(name).isNotNull(), col(name))
        for name in ("log_timestamp", "batch_timestamp")
    }
    return parse_json_objects(log_lines, "line", LOG_SCHEMA).withColumns(
        {"grouping_id": nullif("grouping_id", lit("null")), **validated_timestamps}
    )


def summarise_report_status(log_lines: DataFrame) -> DataFrame:
    """Return each report's attempt counts, latest status and whether it recovered from a failure.

    Duplicate log lines count as one attempt, at the position of the last occurrence.
    """
    attempts = (
        _get_outcomes(log_lines)
        .groupBy("line", "status", *_REPORT_KEYS)
        .agg(F.max("line_id").alias("line_id"))
    )
    succeeded = col("status") == SUCCESS
    return (
        attempts.groupBy(*_REPORT_KEYS)
        .agg(
            count_if(succeeded).alias("n_success"),
            count_if(~succeeded).alias("n_failures"),
            F.max("line_id").alias("last_line_id"),
            max_by("status", "line_id").alias("last_status"),
        )
        .withColumn(
            "recovered", (col("last_status") == SUCCESS) & (col("n_failures") > 0)
        )
    )


def find_unreported_batches(
    files: DataFrame, log_lines: DataFrame, field: str
) -> DataFrame:
    """Find current batches whose latest hourly run for ``field`` did not succeed.

    ``reason`` is ``failed``, or ``never_run`` if the batch has no logged run.
    """
    latest_outcomes = _get_latest_outcomes(log_lines, HOURLY).filter(
        col("grouping_id") == check_grouping_field(field)
    )
    return (
        get_current_batches(files)
        .withColumn("batch_timestamp", clock.format_epoch_hour())
        .join(latest_outcomes, "batch_timestamp", "left")
        .withColumn("reason", _rerun_reason())
        .dropna(subset="reason")
        .select("file_id", "file_name", "batch_timestamp", "reason")
    )


def find_daily_rerun_batches(
    files: DataFrame, log_lines: DataFrame, field: str
) -> DataFrame:
    """Find current batches in the day folders whose daily report for ``field`` needs a rerun.

    ``reason`` is ``never_run``, ``failed``, or ``outdated`` if the latest successful run is not
    known to have occurred after the folder's latest batch arrived.
    """
    latest_outcomes = _get_latest_outcomes(log_lines, DAILY).filter(
        col("grouping_id") == check_grouping_field(field)
    )
    latest_arrival = F.max("arrived_at").over(Window.partitionBy("folder"))
    is_up_to_date = (clock.parse_time("log_timestamp") >= latest_arrival).eqNullSafe(
        True
    )
    return (
        get_latest_deliveries(filter_valid_batch_names(files), "folder", "file_name")
        .withColumn("batch_timestamp", _folder_start_timestamp())
        .join(latest_outcomes, "batch_timestamp", "left")
        .withColumn("reason", _rerun_reason().when(~is_up_to_date, "outdated"))
        .dropna(subset="reason")
        .select("file_id", "folder", "batch_timestamp", "reason")
    )


def check_removal_eligibility(
    files: DataFrame, log_lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the removal eligibility and event count of each delivered file.

    ``verdict`` is ``removable`` once the folder's latest daily runs for all grouping fields have
    succeeded after the file arrived; otherwise ``not_a_batch``, ``unreported`` or ``arrived_later``.
    """
    fully_reported_days = (
        _get_latest_outcomes(log_lines, DAILY)
        .filter((col("status") == SUCCESS) & col("grouping_id").isin(*GROUPING_FIELDS))
        .withColumn("reported_at", clock.parse_time("log_timestamp"))
        .groupBy("batch_timestamp")
        .agg(
            count("reported_at").alias("n_reports"),
            F.min("reported_at").alias("reported_at"),
        )
        .filter(col("n_reports") == len(GROUPING_FIELDS))
    )
    removal_status = (
        when(parse_batch_hour().isNull(), "not_a_batch")
        .when(col("reported_at").isNull(), "unreported")
        .when(col("arrived_at") > col("reported_at"), "arrived_later")
        .otherwise("removable")
    )
    return (
        files.withColumn("batch_timestamp", _folder_start_timestamp())
        .join(fully_reported_days, "batch_timestamp", "left")
        .join(events.groupBy("file_id").count(), "file_id", "left")
        .select(
            "file_id",
            "folder",
            "file_name",
            removal_status.alias("verdict"),
            coalesce("count", lit(0)).alias("n_events"),
        )
    )


def _folder_start_timestamp() -> Column:
    return concat("folder", lit("T00:00:00"))


def _rerun_reason() -> Column:
    status = col("status")
    return when(status.isNull(), "never_run").when(status != SUCCESS, "failed")


def _get_outcomes(log_lines: DataFrame) -> DataFrame:
    records = parse_json_objects(log_lines, "line", LOG_SCHEMA)
    return records.filter(col("status").isin(SUCCESS, ERROR, FAILED))


def _get_latest_outcomes(log_lines: DataFrame, batch_type: str) -> DataFrame:
    return (
        _get_outcomes(log_lines)
        .filter(col("batch_type") == batch_type)
        .groupBy("grouping_id", "batch_timestamp")
        .agg(
            *(
                max_by(name, "line_id").alias(name)
                for name in ("status", "log_timestamp")
            )
        )
    )
