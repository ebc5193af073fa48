"""Process any number of operator report requests in a single pass over loaded events.

Each request uses the files that had arrived by its request time. Rejected requests are logged first
and do not affect the others. If several requests target the same report, the latest is published.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    format_string,
    inline,
    lit,
    row_number,
    struct,
    substring_index,
    when,
)

from adtally import log_texts
from adtally.functions import clock
from adtally.functions.batch_names import parse_batch_hour
from adtally.functions.measures import report_metric_aggs
from adtally.jobs.output import (
    LOG_DAYS,
    ReportOutput,
    hourly_period,
    with_period_columns,
)
from adtally.operators.batches import BATCHES_PER_DAY, filter_by_file_ids
from adtally.schemas import DAILY, ERROR, GROUPING_FIELDS, HOURLY, SUCCESS, WARNING
from adtally.sinks.reports import Report
from adtally.sources.tables import REQUEST_SCHEMA, local_table
from adtally.workspace import materialize

_REPORT_KEY_COLUMNS = ["period", "grouping_field"]


class ReportService:
    """Serves report requests from a catalogue of delivered ``files`` and their typed ``events``."""

    def __init__(self, files: DataFrame, events: DataFrame, output: ReportOutput):
        self._spark = files.sparkSession
        self._files = files
        self._events = events
        self._output = output

    def hourly(self, input_file: str, field: str) -> DataFrame:
        """Process one hourly request for ``<folder>/<file name>`` as of the current time."""
        return self.serve_hourly(self._request(HOURLY, input_file, field, None))

    def daily(
        self, input_folder: str, field: str, log_day: str | None = None
    ) -> DataFrame:
        """Process one daily request as of the current time."""
        return self.serve_daily(self._request(DAILY, input_folder, field, log_day))

    def serve_hourly(self, requests: DataFrame) -> DataFrame:
        """Process the hourly ``requests`` and return one row per request.

        ``outcome`` is ``bad_field``, ``bad_name``, ``not_found`` or ``done``. For completed
        requests, ``report_rows`` is the report's row count.
        """
        with self._output.logging_failed_call(
            HOURLY, GROUPING_FIELDS, "the waiting calls"
        ):
            validated = materialize(
                self._judge_hourly(requests.filter(col("batch_type") == HOURLY))
            )
        outcome = col("outcome")
        accepted = validated.filter(outcome == "done")
        self._log(validated.filter(outcome != "done"))
        row_counts = self._publish(
            HOURLY, accepted, accepted.select("version", "grouping_field", "file_id")
        )
        self._log(accepted)
        return validated.join(row_counts, "version", "left").select(
            "request_id",
            "outcome",
            "status",
            when(outcome.isin("done", "not_found"), col("message")).alias("message"),
            "batch_timestamp",
            when(outcome == "done", coalesce("count", lit(0))).alias("report_rows"),
        )

    def serve_daily(self, requests: DataFrame) -> DataFrame:
        """Process the daily ``requests`` and return one row per resulting log record.

        An accepted request produces a SUCCESS row with the report's row count, plus a WARNING row
        unless it has exactly 24 batches. A rejected request produces an ERROR row without
        details; the reason is written to the run log.
        """
        requests = requests.filter(col("batch_type") == DAILY)
        available_files = (
            self._seen_by(requests, col("folder"))
            .groupBy("request_id", "file_name")
            .agg(F.max("file_id").alias("file_id"))
            .select(
                "request_id",
                "file_id",
                parse_batch_hour().isNotNull().alias("is_batch"),
            )
        )
        with self._output.logging_failed_call(
            DAILY, GROUPING_FIELDS, "the waiting calls"
        ):
            validated = materialize(_validate_daily_requests(requests, available_files))
        accepted = validated.filter(col("status") == SUCCESS)
        batches = available_files.filter("is_batch").join(accepted, "request_id")
        sources = batches.select("version", "grouping_field", "file_id")
        warnings = accepted.filter(col("n_batches") != BATCHES_PER_DAY).withColumns(
            {
                "status": lit(WARNING),
                "message": format_string(log_texts.INCOMPLETE_DAY, "n_batches"),
                "grouping_field": lit(None).cast("string"),
            }
        )
        records = warnings.unionByName(validated)
        status = col("status")
        self._log(records.filter(status != SUCCESS))
        row_counts = self._publish(DAILY, accepted, sources)
        self._log(accepted)
        return records.join(row_counts, "version", "left").select(
            "request_id",
            "status",
            when(status != ERROR, col("message")).alias("message"),
            when(status != ERROR, col("grouping_field")).alias("grouping_id"),
            when(status != ERROR, col("batch_timestamp")).alias("batch_timestamp"),
            when(status == SUCCESS, coalesce("count", lit(0))).alias("report_rows"),
        )

    def _request(
        self, batch_type: str, path: str, field: str, log_day: str | None
    ) -> DataFrame:
        request = (
            0,
            datetime.now(UTC).replace(tzinfo=None),
            batch_type,
            path,
            field,
            log_day,
        )
        return local_table(self._spark, [request], REQUEST_SCHEMA)

    def _log(self, records: DataFrame) -> None:
        """Append records to the run log in request order."""
        ordered = records.orderBy("requested_at", "request_id")
        self._output.log.append_frame(
            ordered.withColumnRenamed("grouping_field", "grouping_id")
        )

    def _seen_by(self, requests: DataFrame, path: Column) -> DataFrame:
        """Join each request to the files available at its input path as of ``requested_at``."""
        has_arrived = col("arrived_at") <= col("requested_at")
        return requests.join(self._files, (col("input_path") == path) & has_arrived)

    def _judge_hourly(self, requests: DataFrame) -> DataFrame:
        latest_files = (
            self._seen_by(requests, concat_ws("/", "folder", "file_name"))
            .groupBy("request_id")
            .agg(F.max("file_id").alias("file_id"))
        )
        batch_timestamp = clock.format_epoch_hour(
            parse_batch_hour(substring_index("input_path", "/", -1))
        )

        def build_result(
            outcome: str, status: str, template: str, arg_column: str
        ) -> Column:
            return struct(
                lit(outcome).alias("outcome"),
                lit(status).alias("status"),
                format_string(template, arg_column).alias("message"),
            )

        bad_field = build_result(
            "bad_field", ERROR, log_texts.UNKNOWN_FIELD_MSG, "grouping_field"
        )
        bad_name = build_result(
            "bad_name", ERROR, log_texts.INVALID_BATCH_NAME, "input_path"
        )
        not_found = build_result(
            "not_found", ERROR, log_texts.FILE_NOT_FOUND, "input_path"
        )
        validation_result = (
            when(~_has_valid_grouping_field(), bad_field)
            .when(col("period").isNull(), bad_name)
            .when(col("file_id").isNull(), not_found)
            .otherwise(build_result("done", SUCCESS, log_texts.DONE[HOURLY], "period"))
        )
        return (
            requests.join(latest_files, "request_id", "left")
            .withColumn("batch_timestamp", batch_timestamp)
            .select("*", hourly_period("batch_timestamp"))
            .select("*", inline(array(validation_result)))
            .select("*", _report_version("file_id"))
        )

    def _publish(
        self, batch_type: str, requests: DataFrame, sources: DataFrame
    ) -> DataFrame:
        """Compute all report versions in one scan and publish the latest version of each report.

        ``sources`` maps versions to file IDs and grouping fields. Returns row counts per version.
        """
        sources = sources.distinct()
        source_rows = sources.collect()
        latest_requests = _get_latest_requests(requests).select(
            "version", *_REPORT_KEY_COLUMNS, "batch_timestamp"
        )
        request_rows = latest_requests.collect()
        reports = {
            Report(
                batch_type, request.grouping_field, request.period
            ): request.batch_timestamp
            for request in request_rows
        }
        key_values = (
            when(col("grouping_field") == name, col(name)) for name in GROUPING_FIELDS
        )
        with self._output.logging_failure(reports):
            stats = materialize(
                filter_by_file_ids(
                    self._events, {source.file_id for source in source_rows}
                )
                .join(local_table(self._spark, source_rows, sources.schema), "file_id")
                .groupBy("version", coalesce(*key_values).alias("key_value"))
                .agg(*report_metric_aggs(batch_type))
            )
            latest_stats = stats.join(
                local_table(self._spark, request_rows, latest_requests.schema),
                "version",
            )
            self._output.reports.publish(
                reports, with_period_columns(latest_stats, batch_type)
            )
        return stats.groupBy("version").count()


def _validate_daily_requests(
    requests: DataFrame, available_files: DataFrame
) -> DataFrame:
    # The latest file ID per name never decreases over time, so equal sums imply the same files.
    folder_stats = available_files.groupBy("request_id").agg(
        count_if("is_batch").alias("n_batches"),
        F.sum(when(col("is_batch"), col("file_id").cast("decimal(20)"))).alias(
            "id_sum"
        ),
    )
    log_day = coalesce("log_day", lit("today"))
    day_offset = coalesce(
        *(when(log_day == name, days) for name, days in LOG_DAYS.items())
    )
    logged_day = clock.epoch_day(clock.epoch_seconds("requested_at")) + day_offset
    folder_missing = col("n_batches").isNull()
    error_message = (
        when(
            ~_has_valid_grouping_field(),
            format_string(log_texts.UNKNOWN_FIELD_MSG, "grouping_field"),
        )
        .when(
            day_offset.isNull(), format_string(log_texts.UNKNOWN_LOG_DAY_MSG, "log_day")
        )
        .when(folder_missing, format_string(log_texts.FOLDER_NOT_FOUND, "input_path"))
    )
    validated = requests.join(folder_stats, "request_id", "left").withColumns(
        {
            "period": col("input_path"),
            "batch_timestamp": clock.format_epoch_seconds(
                logged_day * clock.SECONDS_PER_DAY
            ),
            "status": when(error_message.isNull(), SUCCESS).otherwise(ERROR),
            "message": coalesce(
                error_message, format_string(log_texts.DONE[DAILY], "input_path")
            ),
        }
    )
    return validated.select("*", _report_version("n_batches", "id_sum"))


def _has_valid_grouping_field() -> Column:
    return col("grouping_field").isin(*GROUPING_FIELDS).eqNullSafe(True)


def _get_latest_requests(requests: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_REPORT_KEY_COLUMNS).orderBy(
        desc("requested_at"), desc("request_id")
    )
    return requests.withColumn("recency", row_number().over(window)).filter(
        "recency = 1"
    )


def _report_version(*snapshot_columns: str) -> Column:
    """Assign a shared ``version`` to requests for the same report with the same input files."""
    return (
        F.min("request_id")
        .over(Window.partitionBy(*_REPORT_KEY_COLUMNS, *snapshot_columns))
        .alias("version")
    )
