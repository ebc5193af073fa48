"""Mergeable, bounded-size sketches for approximate distinct user counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, theta_sketch_agg, when, xxhash64

# 2**14 registers or retained hashes give about 0.8% standard error. Small sets use less space.
PRECISION_BITS = 14


def _user_hash() -> Column:
    # Hash first because the sketch library ignores empty strings, which are valid user IDs here.
    return when(col("user_id").isNotNull(), xxhash64("user_id"))


def user_hll_sketch_agg() -> Column:
    """Aggregate ``user_id`` into a HyperLogLog sketch (max 16 KB) that supports union."""
    return hll_sketch_agg(_user_hash(), PRECISION_BITS)


def user_theta_sketch_agg() -> Column:
    """Aggregate ``user_id`` into a theta sketch (max 256 KB) that also supports intersection."""
    return theta_sketch_agg(_user_hash(), PRECISION_BITS)
