"""Process each CSV batch as soon as it arrives in the landing directory."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from adtally import log_texts
from adtally.functions import clock
from adtally.functions.batch_names import parse_batch_name
from adtally.jobs.incremental import IncrementalStats
from adtally.sources.landing import CsvPart, check_header, read_events
from adtally.storage import Entry, Storage, parallel_map
from adtally.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class FolderStats(StreamJob):
    """Hourly statistics by ``field`` over a stream from :func:`adtally.sources.landing.watch`.

    The stream contains file paths instead of rows, so each file's name and header are validated
    before its data is read. Batches are large and infrequent, so they are pre-aggregated and merged
    into stored tables without per-event state. Late events are never dropped. A batch redelivered
    in a numbered directory is added to the original delivery.
    """

    def __init__(self, spark: SparkSession, root: str, field: str):
        super().__init__(spark, root)
        self._stats = IncrementalStats(spark, root, field, "hour")

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"files": source.writeStream.foreachBatch(self._merge_files)}

    def read(self) -> DataFrame:
        return clock.label_hours(self._stats.table.read().drop("day"))

    def _merge_files(self, new_files_df: DataFrame, batch_id: int) -> None:
        if files := [
            Entry(row.uri, False, row.length) for row in new_files_df.collect()
        ]:
            parts = parallel_map(
                partial(_validate_batch_file, Storage(self.spark, files[0].path)), files
            )
            self._stats.merge(
                read_events(self.spark, list(filter(None, parts))), batch_id
            )


def _validate_batch_file(storage: Storage, file: Entry) -> CsvPart | None:
    """Return a valid file as a ``CsvPart``; otherwise log a warning and return ``None``.

    The file must have the standard header, and it or its parent directory must have a batch name.
    """
    has_batch_name = any(parse_batch_name(name) for name in file.path.split("/")[-2:])
    if has_batch_name and (part := check_header(storage, file)):
        return part
    logger.warning(
        log_texts.INVALID_HEADER if has_batch_name else log_texts.INVALID_BATCH_NAME,
        file.path,
    )
    return None
