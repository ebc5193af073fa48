"""Exact distinct user counts with bounded task sizes, regardless of data skew.

A regular user's rows are shuffled to one partition and counted there. Rows of hot users and rows
with a null user are salted across many partitions. Each hot user is assigned a bit in a bitmask,
so it is still counted once. Which users are classified as hot does not affect the results.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
)

from adtally.operators import sizing

# Limited by the 64-bit mask. Any user outside the top 64 has less than 1/64 of the events.
_MAX_HOT_USERS = 64
_SAMPLES_PER_HOT_USER = 100


@dataclass(frozen=True)
class UserSkewProfile:
    """The total event count and the hot users (``busy``), who have too many events for one task."""

    n_rows: int
    busy: tuple[str, ...] = ()

    @classmethod
    def of(cls, events: DataFrame) -> Self:
        """Count the events and detect hot users from a sample."""
        n_rows = events.count()
        if n_rows <= sizing.HOT_KEY_ROWS:
            return cls(n_rows)
        fraction = min(_SAMPLES_PER_HOT_USER / sizing.HOT_KEY_ROWS, 1.0)
        sample_counts = (
            events.select("user_id")
            .sample(fraction, seed=0)
            .dropna()
            .groupBy("user_id")
            .count()
        )
        hot_users = sample_counts.filter(
            col("count") > fraction * sizing.HOT_KEY_ROWS
        ).orderBy(desc("count"))
        return cls(n_rows, tuple(row.user_id for row in hot_users.take(_MAX_HOT_USERS)))

    def is_busy(self) -> Column:
        """Return whether a row belongs to a hot user; never null."""
        return (
            col("user_id").isin(*self.busy).eqNullSafe(True)
            if self.busy
            else lit(False)
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Add a ``salt`` column and repartition by ``keys``, ``user_id`` and ``salt``."""
        needs_salt = col("user_id").isNull() | self.is_busy()
        salted = df.withColumn(
            "salt", when(needs_salt, spark_partition_id()).otherwise(0)
        )
        return sizing.repartition_bounded(salted, self.n_rows, *keys, "user_id", "salt")

    def users_who(self, *conditions: Column) -> Column:
        """Count distinct users who satisfy each condition in at least one row.

        Each group must contain one row per user and salt.
        """
        conditions = conditions or (lit(True),)
        user_id = col("user_id")
        regular_user_count = count(
            when(reduce(and_, conditions, ~self.is_busy()), user_id)
        )
        if not self.busy:
            return regular_user_count
        bit_index = array_position(lit(list(self.busy)), user_id).cast("int") - 1
        user_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        masks = [
            bit_or(when(self.is_busy() & cond, user_bit).otherwise(0))
            for cond in conditions
        ]
        return regular_user_count + bit_count(
            reduce(lambda a, b: a.bitwiseAND(b), masks)
        )
