"""The output folder of the report jobs: reports under ``stats``, the run log under ``logs``."""

import traceback
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, translate

from adtally import log_texts
from adtally.operators.batches import BATCHES_PER_DAY
from adtally.schemas import DAILY, ERROR, SUCCESS, WARNING
from adtally.sinks.reports import Report, ReportFolder
from adtally.sinks.run_log import LogRecord, RunLog

# Timestamp format for hours in report names and log messages.
HOURLY_PERIOD_FORMAT = "%Y-%m-%dT%H-%M-%S"

# Offset in days from a daily job's run date to the date it is logged under.
LOG_DAYS = {"yesterday": -1, "today": 0, "tomorrow": 1}

# Maps each report to the batch_timestamp of its log records.
type LoggedReports = Mapping[Report, str | None]


class ReportOutput:
    """Holds the published reports and their run log."""

    def __init__(self, spark: SparkSession, root: str, single_file: bool = False):
        self.reports = ReportFolder(spark, f"{root}/stats", single_file)
        self.log = RunLog(spark, f"{root}/logs")

    @contextmanager
    def logging_failure(self, reports: LoggedReports) -> Iterator[None]:
        """If the block raises, log the traceback for each report and re-raise."""
        try:
            yield
        except Exception:
            self._log_each(
                reports, ERROR, log_texts.FAILED_WITH_TRACEBACK, traceback.format_exc()
            )
            raise

    def logging_failed_call(
        self,
        batch_type: str,
        fields: Iterable[str],
        subject: str,
        batch_timestamp: str | None = None,
    ) -> AbstractContextManager[None]:
        """Like :meth:`logging_failure`, but log under ``subject`` before the reports are known."""
        reports = (Report(batch_type, field, subject) for field in fields)
        return self.logging_failure(dict.fromkeys(reports, batch_timestamp))

    @contextmanager
    def logging_outcome(self, reports: LoggedReports) -> Iterator[None]:
        """Like :meth:`logging_failure`, but also log SUCCESS per report if the block completes."""
        with self.logging_failure(reports):
            yield
        self._log_each(reports, SUCCESS, log_texts.DONE)

    def log_empty(self, reports: LoggedReports) -> None:
        """Log a warning for empty reports, which are valid but unusual for a high-traffic site."""
        self._log_each(reports, WARNING, log_texts.EMPTY)

    def log_incomplete(self, batch_counts: Iterable[tuple[str | None, int]]) -> None:
        """Log a warning for each (``batch_timestamp``, batch count) that is not a complete day."""
        self.log.append(
            LogRecord(
                WARNING,
                log_texts.INCOMPLETE_DAY % n_batches,
                DAILY,
                None,
                batch_timestamp,
            )
            for batch_timestamp, n_batches in batch_counts
            if n_batches != BATCHES_PER_DAY
        )

    def _log_each(
        self,
        reports: LoggedReports,
        status: str,
        templates: dict[str, str],
        *details: str,
    ) -> None:
        self.log.append(
            LogRecord(
                status,
                templates[report.batch_type] % (report.period, *details),
                report.batch_type,
                report.grouping_field,
                batch_timestamp,
            )
            for report, batch_timestamp in reports.items()
        )


def hourly_period(batch_timestamp: Column | str) -> Column:
    """Convert a ``yyyy-MM-ddTHH:00:00`` start time to the hourly report's ``period``."""
    return translate(batch_timestamp, ":", "-").alias("period")


def with_period_columns(stats: DataFrame, batch_type: str) -> DataFrame:
    """Add the date (daily) or start and end time (hourly) columns derived from ``period``."""
    if batch_type == DAILY:
        return stats.withColumn("date", col("period"))
    date_and_hour = substring_index("period", "-", 3)
    return stats.withColumns(
        {
            "start_time_utc": concat(date_and_hour, lit(":00:00")),
            "end_time_utc": concat(date_and_hour, lit(":59:59")),
        }
    )
