"""Hourly and daily jobs that read CSV batches, publish reports and write log records.

A report covers all events in its batch or day folder, regardless of their timestamps. Each run
reads the CSV files once, no matter how many reports it generates.
"""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import chain
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally import log_texts
from adtally.functions.batch_names import parse_batch_name
from adtally.functions.clock import TIME_FORMAT
from adtally.functions.measures import additive_metric_aggs
from adtally.jobs.output import (
    HOURLY_PERIOD_FORMAT,
    LOG_DAYS,
    ReportOutput,
    with_period_columns,
)
from adtally.jobs.upkeep import build_pass_rate_records
from adtally.operators import quality
from adtally.operators.traffic import compute_stats_by_field
from adtally.schemas import DAILY, ERROR, GROUPING_FIELDS, HOURLY
from adtally.sinks.reports import Report
from adtally.sinks.run_log import LogRecord
from adtally.sources import landing
from adtally.sources.landing import BAD_HEADER, BAD_NAME, LandedFile
from adtally.sources.tables import local_table
from adtally.storage import Storage
from adtally.workspace import materialize

DEFAULT_INPUT = "data/sample_data/"

_REJECTION_MESSAGES = {
    BAD_NAME: log_texts.INVALID_BATCH_NAME,
    BAD_HEADER: log_texts.INVALID_HEADER,
}

# Maps each report period to the batch_timestamp of its log records.
type _LoggedAs = Mapping[str, str | None]
# Maps each report date to its files. The None key holds files that belong to no report.
type _Days = Mapping[str | None, list[LandedFile]]


class InvalidRequestError(ValueError):
    """Raised for an invalid job argument or missing input. The reason is written to the run log."""


class ReportJobs:
    """Generates reports from CSV batches and publishes them to ``output``.

    With ``drop_incomplete``, events missing a user or the grouping field are filtered out, and
    the pass rate is logged for each report.
    """

    def __init__(
        self, spark: SparkSession, output: ReportOutput, drop_incomplete: bool = False
    ):
        self._spark = spark
        self._output = output
        self._drop_incomplete = drop_incomplete

    def hourly(self, input_file: str, field: str) -> Report:
        """Publish the report for one batch file, grouped by ``field``.

        Raises :class:`InvalidRequestError` if the field, file name or header is invalid, or if
        the file is missing.
        """
        hour = parse_batch_name(posixpath.basename(input_file))
        reject_request = partial(self._refuse, HOURLY, field, _format_time(hour))
        if field not in GROUPING_FIELDS:
            reject_request(log_texts.UNKNOWN_FIELD_MSG % field)
        if hour is None:
            reject_request(log_texts.INVALID_BATCH_NAME % input_file)
        with self._output.logging_failed_call(
            HOURLY, [field], input_file, _format_time(hour)
        ):
            storage = Storage(self._spark, input_file)
            entries = (
                [storage.describe(input_file)] if storage.exists(input_file) else []
            )
            batches = landing.validate_entries(storage, entries)
        if not batches:
            reject_request(log_texts.FILE_NOT_FOUND % input_file)
        if validation_error := batches[0].fault:
            reject_request(_REJECTION_MESSAGES[validation_error] % input_file)
        return self._report_hours(batches, [field])[0]

    def daily(
        self, input_folder: str, field: str, log_day: str = "today"
    ) -> list[Report]:
        """Publish daily reports for one folder, grouped by ``field`` and logged under ``log_day``.

        A folder named after a date produces one report. Any other folder produces one report per
        date in its batch names. Raises :class:`InvalidRequestError` if an argument is invalid or
        the folder is missing.
        """
        if log_day not in LOG_DAYS:
            self._refuse(DAILY, field, None, log_texts.UNKNOWN_LOG_DAY_MSG % log_day)
        batch_timestamp = _format_time(
            datetime.now(UTC).date() + timedelta(days=LOG_DAYS[log_day])
        )
        reject_request = partial(self._refuse, DAILY, field, batch_timestamp)
        if field not in GROUPING_FIELDS:
            reject_request(log_texts.UNKNOWN_FIELD_MSG % field)
        with self._output.logging_failed_call(
            DAILY, [field], input_folder, batch_timestamp
        ):
            files_by_day = self._days_in(input_folder)
        if files_by_day is None:
            reject_request(log_texts.FOLDER_NOT_FOUND % input_folder)
        return list(self._report_days(files_by_day, [field], lambda _: batch_timestamp))

    def named_days(
        self, input_folder: str = DEFAULT_INPUT, fields: Sequence[str] = GROUPING_FIELDS
    ) -> dict[Report, int]:
        """Publish daily reports for each date found in the batch names of a flat folder.

        Each report is logged under its own date. Returns the batch count for each report.
        """
        with self._output.logging_failed_call(DAILY, fields, input_folder):
            files = landing.list_folder(
                Storage(self._spark, input_folder), input_folder
            )
        return self._report_days(
            landing.group_by_batch_date(files), fields, _parse_day_start
        )

    def every_batch(
        self, root: str, fields: Sequence[str] = GROUPING_FIELDS
    ) -> list[Report]:
        """Publish hourly reports for all batches in a landing folder and log invalid files."""
        with self._output.logging_failed_call(HOURLY, fields, root):
            files = list(chain(*landing.list_landing(self._spark, root).values()))
        make_error_record = partial(LogRecord, ERROR, batch_type=HOURLY)
        self._output.log.append(
            make_error_record(
                _REJECTION_MESSAGES[file.fault] % file.label,
                batch_timestamp=_format_time(file.hour),
            )
            for file in files
            if file.fault
        )
        return self._report_hours([file for file in files if not file.fault], fields)

    def every_day(
        self, root: str, fields: Sequence[str] = GROUPING_FIELDS
    ) -> list[Report]:
        """Publish daily reports for all days in a landing folder, each logged under its date."""
        with self._output.logging_failed_call(DAILY, fields, root):
            files_by_day = landing.list_landing(self._spark, root)
        return list(self._report_days(files_by_day, fields, _parse_day_start))

    def _days_in(self, folder: str) -> _Days | None:
        storage = Storage(self._spark, folder)
        if not (folder and storage.exists(folder)):
            return None
        files = landing.list_folder(storage, folder)
        name = storage.describe(folder).name
        return (
            {name: files}
            if _parse_day_start(name)
            else landing.group_by_batch_date(files) or {None: []}
        )

    def _report_hours(
        self, batches: Sequence[LandedFile], fields: Sequence[str]
    ) -> list[Report]:
        # Deduplicate batches with the same name: the later day folder holds the latest delivery.
        latest_by_hour = {batch.hour: batch for batch in batches}
        periods = {
            batch: hour.strftime(HOURLY_PERIOD_FORMAT)
            for hour, batch in latest_by_hour.items()
        }
        log_timestamps = {
            period: _format_time(batch.hour) for batch, period in periods.items()
        }
        return self._report(HOURLY, periods, log_timestamps, fields)

    def _report_days(
        self,
        files_by_day: _Days,
        fields: Sequence[str],
        get_log_timestamp: Callable[[str], str | None],
    ) -> dict[Report, int]:
        """Publish daily reports and return the batch count for each.

        Unrelated files are ignored. Invalid headers and incomplete days are logged without
        failing the job.
        """
        self._output.log.append(
            LogRecord(
                ERROR,
                log_texts.INVALID_HEADER % file.label,
                DAILY,
                None,
                get_log_timestamp(batch_date),
            )
            for day, files in files_by_day.items()
            for file in files
            if file.fault == BAD_HEADER
            for batch_date in [file.hour.date().isoformat() if day is None else day]
        )
        batches_by_day = {
            day: {file.hour: file for file in files if not file.fault}.values()
            for day, files in files_by_day.items()
            if day is not None
        }
        if files_by_day and not batches_by_day:
            self._output.log_incomplete([(get_log_timestamp(""), 0)])
        self._output.log_incomplete(
            (get_log_timestamp(day), len(batches))
            for day, batches in batches_by_day.items()
        )
        periods = {
            batch: day for day, batches in batches_by_day.items() for batch in batches
        }
        reports = self._report(
            DAILY,
            periods,
            {day: get_log_timestamp(day) for day in batches_by_day},
            fields,
        )
        return {report: len(batches_by_day[report.period]) for report in reports}

    def _report(
        self,
        batch_type: str,
        periods: Mapping[LandedFile, str],
        log_timestamps: _LoggedAs,
        fields: Sequence[str],
    ) -> list[Report]:
        reports = {
            Report(batch_type, field, period): batch_timestamp
            for period, batch_timestamp in log_timestamps.items()
            for field in fields
        }
        with self._output.logging_outcome(reports):
            events = landing.read_batches(self._spark, periods)
            if self._drop_incomplete:
                stats = self._stats_of_survivors(
                    events, batch_type, log_timestamps, fields
                )
            else:
                stats = compute_stats_by_field(
                    events, fields, "period", additive_metric_aggs(batch_type)
                )
                stats = materialize(stats) if len(fields) > 1 else stats
            empty_reports = self._output.reports.publish(
                reports, with_period_columns(stats, batch_type)
            )
            self._output.log_empty(
                {report: reports[report] for report in empty_reports}
            )
        return list(reports)

    def _stats_of_survivors(
        self,
        events: DataFrame,
        batch_type: str,
        log_timestamps: _LoggedAs,
        fields: Sequence[str],
    ) -> DataFrame:
        stats = materialize(
            quality.compute_stats_with_survival(events, fields, "period", batch_type)
        )
        timestamps_df = local_table(
            self._spark, log_timestamps.items(), "period string, batch_timestamp string"
        )
        pass_rates = quality.aggregate_survival_by_field(stats, "period").join(
            timestamps_df, "period"
        )
        self._output.log.append_frame(build_pass_rate_records(pass_rates, batch_type))
        return stats.filter(col("n_kept") > 0)

    def _refuse(
        self, batch_type: str, field: str, batch_timestamp: str | None, reason: str
    ) -> NoReturn:
        self._output.log.append(
            [LogRecord(ERROR, reason, batch_type, field, batch_timestamp)]
        )
        raise InvalidRequestError(reason)


def _format_time(time: date | None) -> str | None:
    return None if time is None else time.strftime(TIME_FORMAT)


def _parse_day_start(day: str) -> str | None:
    """Return the midnight timestamp for a ``yyyy-MM-dd`` date, or None if it cannot be parsed."""
    try:
        return _format_time(date.fromisoformat(day))
    except ValueError:
        return None
