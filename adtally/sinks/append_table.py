"""An append-only Parquet table with idempotent loads."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from adtally.session import tune_small_file_writes
from adtally.sources.tables import read_table_or_empty
from adtally.storage import Storage


class AppendTable:
    """A table keyed by ``keys``. The first key must be non-null and increase over time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return read_table_or_empty(self._spark, self._path, self._schema)

    def add(self, df: DataFrame) -> None:
        """Append only rows with new keys, so a retry also completes a partial load."""
        df = self.unknown(df.select(*self._schema.names))
        with (
            tune_small_file_writes(self._spark) if self._partition_by else nullcontext()
        ):
            self.append(df.hint("rebalance", *self._partition_by))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking keys. Callers must filter with :meth:`unknown` first."""
        writer = df.select(*self._schema.names).write.partitionBy(*self._partition_by)
        writer.parquet(self._path, mode="append")

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return rows whose keys are not stored, pruning files by the input's min/max bounds."""
        if not Storage(self._spark, self._path).exists(self._path):
            return df
        pruning_cols = [
            name for name in (*self._partition_by, self._keys[0]) if name in df.columns
        ]
        # Collect the bounds as strings, since Python would apply a time zone to NTZ timestamps.
        bounds = (
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in pruning_cols
        )
        existing_df = self.read()
        for name, min_max in zip(pruning_cols, df.agg(*bounds).first()):
            low, high = (
                lit(bound).cast(self._schema[name].dataType) for bound in min_max
            )
            existing_df = existing_df.filter(col(name).between(low, high))
        join_condition = [df[key].eqNullSafe(existing_df[key]) for key in self._keys]
        return df.join(existing_df, join_condition, "left_anti")
