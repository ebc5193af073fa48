"""Hourly or daily Parquet partitions, so jobs read and rewrite only the affected periods.

Rows have a nullable ``hour`` or ``day`` column, counted from the Unix epoch. Each period is
identified by its directory name.
"""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from adtally.session import tune_small_file_writes, tune_file_listing
from adtally.sources.tables import local_table
from adtally.storage import Storage, literal_path

type Period = Literal["hour", "day"]

_NULL_PERIOD = "none"


def collect_periods(df: DataFrame, period: Period) -> list[str]:
    """Return the distinct period names in ``df``."""
    return df.agg(collect_set(_period_name(period))).first()[0]


def write_periods(df: DataFrame, period: Period, folder: str) -> dict[str, str]:
    """Write ``df`` to a new ``folder`` and return a mapping of period name to partition path."""
    rebalanced_df = df.withColumn("of_period", _period_name(period)).hint(
        "rebalance", "of_period"
    )
    with tune_small_file_writes(df.sparkSession):
        rebalanced_df.write.parquet(folder, partitionBy="of_period")
    return Storage(df.sparkSession, folder).partitions(folder)


def read_periods(
    spark: SparkSession, paths: Collection[str], schema: StructType
) -> DataFrame:
    """Read ``paths``, listing files eagerly. Return an empty DataFrame if no paths are given."""
    if not paths:
        return local_table(spark, [], schema)
    with tune_file_listing(spark):
        reader = spark.read.schema(schema)
        return reader.parquet(*map(literal_path, paths), recursiveFileLookup=True)


def _period_name(period: Period) -> Column:
    return coalesce(col(period).cast("string"), lit(_NULL_PERIOD))
