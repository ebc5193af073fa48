"""Base class for streaming jobs: a root directory, checkpointing and two trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.session import fallback_settings

# RocksDB keeps state on executor disks instead of the heap, and each micro-batch uploads only
# its changelog to the checkpoint. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``root`` and resumes from them."""

    # Default trigger interval. Jobs that merge into tables work best with larger micro-batches.
    interval = "5 minutes"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for ``source``, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far. Safe to call while the job is running."""

    def running(
        self, source: DataFrame, every: str | None = None
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Run the job's queries in the background until the context exits."""
        return self._running(
            self.writers(source), processingTime=every or self.interval
        )

    def catch_up(self, source: DataFrame) -> None:
        """Process all new data, then stop. Queries run sequentially, as one may feed the next."""
        for name, writer in self.writers(source).items():
            with self._running({name: writer}, availableNow=True) as [query]:
                query.awaitTermination()

    @contextmanager
    def _running(
        self, writers: dict[str, DataStreamWriter], **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            with fallback_settings(self.spark, _STATE_SETTINGS):
                for name, writer in writers.items():
                    checkpoint_dir = f"{self.root}/checkpoints/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_dir
                        )
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()
