"""Load raw text into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from adtally.functions import clock
from adtally.functions.batch_names import parse_batch_hour
from adtally.functions.decoding import parse_csv_lines, passes_fast_validation
from adtally.operators.batches import has_standard_header
from adtally.operators.run_history import clean_records
from adtally.schemas import EVENT_SCHEMA, LOG_SCHEMA, to_ddl
from adtally.sinks.append_table import AppendTable
from adtally.sources.landing import BAD_HEADER, BAD_NAME


class EventStore:
    """Stores the events of all delivered files, partitioned by ``batch_date`` and ``hour_of_day``.

    A malformed line is stored as a flagged event with the values that could be parsed. Its raw
    text is quarantined, as are the header (without a ``line_id``) and all lines of a file with an
    invalid name or header.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.events = AppendTable(
            spark,
            f"{root}/events",
            f"line_id bigint, file_id bigint, batch_hour string, {to_ddl(EVENT_SCHEMA)},"
            " malformed boolean, batch_date string, hour_of_day int",
            keys=["file_id", "line_id"],
            partition_by=["batch_date", "hour_of_day"],
        )
        self.quarantine = AppendTable(
            spark,
            f"{root}/quarantine",
            "file_id bigint, file_name string, line_id bigint, line string, reason string",
            keys=["file_id", "line_id"],
        )

    def load(self, files: DataFrame, lines: DataFrame) -> None:
        """Load the deliveries in ``files``. Idempotent: reloading a delivery adds no rows."""
        checked_files = files.withColumn("hour", parse_batch_hour()).select(
            "file_id",
            "file_name",
            "header_line",
            when(col("hour").isNull(), BAD_NAME)
            .when(~has_standard_header(), BAD_HEADER)
            .alias("rejection"),
            clock.format_epoch_hour().alias("batch_hour"),
            clock.format_epoch_day(clock.hour_to_epoch_day()).alias("batch_date"),
            clock.hour_of_day(),
        )
        parse_error = col("fault")
        rejection = col("rejection")
        is_blank = parse_error.eqNullSafe("blank")
        file_lines = lines.join(checked_files, "file_id")
        accepted_lines = parse_csv_lines(file_lines.filter(rejection.isNull()))
        self.events.add(
            accepted_lines.filter(~is_blank).withColumn(
                "malformed", parse_error.isNotNull()
            )
        )

        flagged_lines = parse_csv_lines(
            file_lines.filter(
                rejection.isNotNull() | ~passes_fast_validation(file_lines.line)
            )
        )
        bad_lines = flagged_lines.withColumn(
            "reason", coalesce(rejection, when(~is_blank, parse_error))
        )
        bad_files = checked_files.withColumns(
            {"line": col("header_line"), "reason": rejection}
        )
        self.quarantine.add(
            bad_lines.unionByName(bad_files, allowMissingColumns=True).dropna(
                subset="reason"
            )
        )


class LogStore:
    """Stores the run log in a ``records`` table and quarantines lines that are not JSON objects."""

    def __init__(self, spark: SparkSession, root: str):
        self.records = AppendTable(
            spark,
            f"{root}/records",
            f"line_id bigint, {to_ddl(LOG_SCHEMA)}",
            keys=["line_id"],
        )
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine", "line_id bigint, line string", keys=["line_id"]
        )

    def load(self, lines: DataFrame) -> None:
        """Load raw log lines. Idempotent: reloading a ``line_id`` adds no rows."""
        parsed_lines = clean_records(lines)
        self.records.add(parsed_lines.filter(col("readable")))
        self.quarantine.add(parsed_lines.filter(~col("readable")))

    def read(self) -> DataFrame:
        """Return every loaded line with its ``readable`` flag and parsed fields."""
        records = self.records.read().select(
            "line_id", lit(True).alias("readable"), *LOG_SCHEMA.names
        )
        corrupt_records = self.quarantine.read().select(
            "line_id", lit(False).alias("readable")
        )
        return records.unionByName(corrupt_records, allowMissingColumns=True)
