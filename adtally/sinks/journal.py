"""A journal of each increment's new rows, partitioned by period for lookup by later increments."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adtally.sinks.periods import Period, read_periods, write_periods
from adtally.storage import Storage, parallel_map, unique_name


class Journal:
    """Parquet rows at ``<path>/<period>/<append>``, tagged with their increment's ``version``.

    Retrying an increment appends its rows again, so readers must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, period: Period):
        self._spark = spark
        self._storage = Storage(spark, path)
        self._schema = StructType.fromDDL(f"{schema_ddl}, version bigint")
        self._period = period

    def read(self, periods: Collection[str]) -> DataFrame:
        """Return a snapshot of the given periods. Later appends are not visible in the result."""
        paths = (f"{self._storage.root}/{period}" for period in periods)
        return read_periods(
            self._spark, list(filter(self._storage.exists, paths)), self._schema
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` and return a DataFrame backed by the newly written files."""
        with self._drafts(df, version) as staged_paths:
            return read_periods(self._spark, self._move_in(staged_paths), self._schema)

    def exchange(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` and return a snapshot of the affected periods from before the write."""
        with self._drafts(df, version) as staged_paths:
            previous_df = self.read(staged_paths)
            self._move_in(staged_paths)
        return previous_df

    @contextmanager
    def _drafts(self, df: DataFrame, version: int) -> Iterator[dict[str, str]]:
        df = df.withColumn("version", lit(version).cast("bigint")).select(
            *self._schema.names
        )
        with self._storage.staging() as staging_dir:
            yield write_periods(df, self._period, staging_dir)

    def _move_in(self, staged_paths: dict[str, str]) -> list[str]:
        storage, append_id = self._storage, unique_name()
        moves = {
            src: f"{storage.root}/{period}/{append_id}"
            for period, src in staged_paths.items()
        }
        parallel_map(lambda move: storage.move(*move), moves.items())
        return list(moves.values())
