"""Size-based tuning: hot key detection, join strategy and partition counts.

Spark has size statistics for files and completed shuffles but not for checkpoints, so iterative
jobs measure their state once. State too large to broadcast uses a shuffle join, where adaptive
query execution handles skewed keys. These thresholds affect performance only, never results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from adtally.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
HOT_KEY_ROWS = 100_000
# Number of rows one task can hold in memory for a sort or hash table.
HELD_ROWS = 500_000

_ROW_OVERHEAD_BYTES = 96
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 2_000_000
_MOST_TASKS = 2**18


def split_hot_keys(
    df: DataFrame, key: str, hot_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split into (regular, hot) rows. A ``key`` is hot above the per-task limit of ``hot_rows``."""
    hot_keys = materialize(df.groupBy(key).count().filter(col("count") > hot_rows))
    if hot_keys.isEmpty():
        return df, df.limit(0)
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def estimate_table_bytes(*string_columns: str) -> Column:
    """Return an aggregate upper size estimate for rows of ``string_columns`` and a few numerics."""
    byte_lengths = (coalesce(octet_length(name), lit(0)) for name in string_columns)
    return coalesce(F.sum(sum(byte_lengths, lit(_ROW_OVERHEAD_BYTES))), lit(0))


def with_join_hint(df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Add a broadcast join hint if ``can_broadcast``, otherwise a sort-merge join hint."""
    return df.hint("broadcast" if can_broadcast else "merge")


def repartition_by_size(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from ``n_rows`` to avoid tiny tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, n_rows // _MIN_ROWS_PER_TASK), n_rows // _MAX_ROWS_PER_TASK, 2
    )
    return df.repartition(n_partitions, key)


def repartition_bounded(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition up to ``n_rows`` rows by ``keys``, adding partitions to keep their size bounded.

    Aggregations and windows whose keys include ``keys`` need no further shuffle. This helps when
    most groups have one or two rows: map-side aggregation would save little and would hold an
    entire input split in memory, which for Parquet means many millions of events.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, n_rows // _MIN_ROWS_PER_TASK), -(-n_rows // HELD_ROWS), 2
    )
    return df.repartition(min(n_partitions, _MOST_TASKS), *keys)
