"""Compact user sketches that keep reach estimates available after raw batches are deleted."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.estimates import build_hourly_user_sketches, roll_up_reach
from adtally.schemas import check_grouping_field
from adtally.sources.tables import read_table_or_empty


class ReachStore:
    """A Parquet table of user sketches per ``field`` and hour.

    Merging sketches is commutative and idempotent, like a set union. Events can be added in any
    order, and adding them twice does not change the estimates, so loads are safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, field: str):
        self._spark = spark
        self._path = path
        self._field = check_grouping_field(field)

    def add(self, events: DataFrame) -> None:
        """Append one sketch for each key and hour in ``events``."""
        build_hourly_user_sketches(events, self._field).write.parquet(
            self._path, mode="append"
        )

    def read(self) -> DataFrame:
        """Return the estimated distinct users for each key per day, per week and over all time."""
        schema = f"{self._field} string, hour bigint, users binary"
        return roll_up_reach(
            read_table_or_empty(self._spark, self._path, schema), self._field
        )
