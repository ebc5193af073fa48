"""A Parquet table of metrics by key and period, with atomic, exactly-once upserts.

Overwriting partitions in place could lose data if the job failed mid-write, and would not record
whether an upsert was applied. Instead, affected partitions are written to a new directory, followed
by a small commit file mapping each period to its current path. Concurrent writers are unsupported.
"""

import json
import posixpath
from collections import deque
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from adtally.sinks.periods import Period, read_periods, write_periods
from adtally.storage import Storage

# Retain superseded partitions for this many commits, since readers may have already listed them.
COMMITS_OF_GRACE = 12


class _Commit(NamedTuple):
    number: int
    version: int | None
    folders: dict[str, str]


class ServingTable:
    """A table partitioned by ``period``, which is one of the key columns and may be null.

    ``keys`` and ``figures`` are DDL strings for the key and metric columns. An instance only
    cleans up superseded partitions that it wrote itself, never those from an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        figures: str,
        period: Period = "day",
    ):
        self._spark = spark
        self._storage = Storage(spark, path)
        self._schema = StructType.fromDDL(f"{keys}, {figures}")
        self.keys = StructType.fromDDL(keys).names
        self.period = period
        self._superseded = deque()

    @property
    def version(self) -> int | None:
        """The version of the latest upsert, or None if there has been none."""
        return self._last_commit().version

    def has_reached(self, version: int) -> bool:
        """Return whether the upsert with this ``version`` has already been applied."""
        current_version = self.version
        return current_version is not None and version <= current_version

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, pruning partitions to ``periods`` if given."""
        paths = [
            f"{self._storage.root}/{folder}"
            for period, folder in self._last_commit().folders.items()
            if periods is None or period in periods
        ]
        return read_periods(self._spark, paths, self._schema)

    def upsert(
        self,
        updates_df: DataFrame,
        periods: Collection[str],
        aggs: Sequence[Column],
        version: int,
    ) -> None:
        """Merge ``updates_df`` into the table, unless ``version`` has already been applied.

        All updates must fall within ``periods``. The aggregate expressions ``aggs`` compute each
        key's new metrics from its existing row and its updates.
        """
        if not self.has_reached(version):
            combined_df = self.read(periods).unionByName(
                updates_df, allowMissingColumns=True
            )
            new_partitions = self._write(combined_df.groupBy(*self.keys).agg(*aggs))
            self._commit(self._last_commit().folders | new_partitions, version)

    def replace(self, df: DataFrame, periods: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or only the given ``periods``, with ``df``."""
        folders = self._last_commit().folders
        retained = () if periods is None else folders.keys() - set(periods)
        self._commit(
            {name: folders[name] for name in retained} | self._write(df), self.version
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = self._storage.new_folder("data")
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        partitions = write_periods(
            typed_df, self.period, f"{self._storage.root}/{folder}"
        )
        return {
            name: f"{folder}/{posixpath.basename(path)}"
            for name, path in partitions.items()
        }

    def _commit(self, folders: dict[str, str], version: int | None) -> None:
        last_commit = self._last_commit()
        commit = _Commit(last_commit.number + 1, version, folders)
        self._storage.write_text(
            self._commit_path(commit.number), json.dumps(commit._asdict())
        )
        self._superseded.append({*last_commit.folders.values()} - {*folders.values()})
        if len(self._superseded) > COMMITS_OF_GRACE:
            for folder in self._superseded.popleft():
                self._storage.discard(folder)

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search, relying on consecutive commit numbers."""
        commit_number, step = 0, 1
        while step:
            if self._storage.exists(self._commit_path(commit_number + step)):
                commit_number = commit_number + step
                step = step * 2
            else:
                step //= 2
        if commit_number == 0:
            return _Commit(0, None, {})
        return _Commit(
            **json.loads(self._storage.read_text(self._commit_path(commit_number)))
        )

    def _commit_path(self, commit_number: int) -> str:
        return f"{self._storage.root}/commits/{commit_number:010d}.json"
