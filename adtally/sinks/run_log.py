"""Append-only run log, stored as a directory of JSON Lines files with six fields per record."""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
)

from adtally.functions.clock import TIME_FORMAT
from adtally.schemas import ERROR, LOG_FIELDS, WARNING
from adtally.storage import Storage, literal_path, unique_name

logger = logging.getLogger(__name__)

_CONSOLE_LEVELS = {ERROR: logging.ERROR, WARNING: logging.WARNING}


def _now() -> str:
    return datetime.now(UTC).strftime(TIME_FORMAT)


@dataclass(frozen=True)
class LogRecord:
    """A log record. ``batch_timestamp`` is the start of the reported hour or day; times are UTC."""

    status: str
    message: str
    batch_type: str
    grouping_id: str | None = None
    batch_timestamp: str | None = None
    log_timestamp: str = field(default_factory=_now)

    def to_json(self) -> str:
        """Serialize the record as a single JSON line."""
        return json.dumps(
            {name: getattr(self, name) for name in LOG_FIELDS}, separators=(",", ":")
        )


class RunLog:
    """A log that multiple jobs can share. Each append writes a new segment, named in time order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark, folder)

    def append(self, records: Iterable[LogRecord]) -> None:
        """Append a few records and log them to the console. Works even if Spark cannot run jobs."""
        records = list(records)
        for record in records:
            logger.log(_CONSOLE_LEVELS.get(record.status, logging.INFO), record.message)
        if records:
            text = "".join(f"{record.to_json()}\n" for record in records)
            self._storage.write_text(self._new_segment(), text)

    def append_frame(self, records_df: DataFrame) -> None:
        """Append one record per row, setting ``log_timestamp`` to the current time.

        ``records_df`` must contain all other log fields.
        """
        timestamped_df = records_df.withColumn("log_timestamp", lit(_now())).select(
            *LOG_FIELDS
        )
        timestamped_df.write.json(self._new_segment(), ignoreNullFields=False)

    def import_lines(self, lines_df: DataFrame) -> None:
        """Append raw lines from another log, ordered by ``line_id``."""
        # JSON treats tabs and line breaks alike, so use tabs to keep each record on one line.
        single_line = translate("line", "\r\n", "\t\t")
        lines_df.orderBy("line_id").select(single_line).write.text(self._new_segment())

    def lines(self) -> DataFrame:
        """Read every raw ``line`` of the log, with a ``line_id`` that sorts in log order."""
        self._storage.make_folder(self._storage.root)
        text_df = self._spark.read.text(
            literal_path(self._storage.root), recursiveFileLookup=True
        )
        position = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("row"),
        )
        return text_df.select(position.alias("line_id"), col("value").alias("line"))

    def _new_segment(self) -> str:
        return f"{self._storage.root}/{unique_name()}.jsonl"
