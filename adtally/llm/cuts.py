"""Find boundaries for range partitions of roughly equal weight, without sorting the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, struct, xxhash64

# At this sample size, a range deviates from its target weight by about one eighth.
_SAMPLES_PER_RANGE = 64
_SAMPLING_BUCKETS = 2**32


def sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], weight: Column, weight_per_range: float
) -> DataFrame:
    """Return the ``keys`` that start each range after the first, ascending with nulls first.

    Rows are sampled by key hash, in proportion to their ``weight``, and only the sample is sorted.
    The sample size depends on the number of ranges, not the number of rows. Rows with equal keys
    fall in the same range, so the keys should distinguish duplicate rows.
    """
    hash_fraction = pmod(xxhash64(*keys), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    n_samples = floor(weight * (_SAMPLES_PER_RANGE / weight_per_range) + hash_fraction)
    sampled_df = df.select(struct(*keys).alias("key"), n_samples.alias("n")).filter(
        "n > 0"
    )
    running_total = F.sum("n").over(Window.orderBy("key"))
    return (
        sampled_df.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .withColumn("is_cut", running_total % _SAMPLES_PER_RANGE < col("n"))
        .filter("is_cut")
        .orderBy("key")
        .select("key.*")
    )
