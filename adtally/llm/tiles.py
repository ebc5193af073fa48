"""Split pairwise comparisons within buckets into tiles that fit in a task at any bucket size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from adtally.workspace import materialize

TILE_SIDE = 256


def replicate_to_tiles(
    members_df: DataFrame, member_col: str, block_size: int = TILE_SIDE
) -> DataFrame:
    """Replicate each row of a ``bucket`` to every ``tile`` in which it is compared.

    Each bucket is hash-partitioned by ``member_col`` into blocks of about ``block_size`` rows, and
    a tile is a pair of blocks. Each pair of rows is compared in exactly one tile, except that pairs
    of ``settled`` rows are skipped. ``members_df`` is read twice.
    """
    is_settled = col("settled")
    bucket_sizes = materialize(
        members_df.groupBy("bucket")
        .agg(
            count_if(~is_settled).alias("n_open"),
            count_if(is_settled).alias("n_settled"),
        )
        .filter("n_open > 0 AND n_open + n_settled > 1")
    )
    n_open_blocks = ceil(col("n_open") / block_size)
    n_settled_blocks = ceil(col("n_settled") / block_size)
    member_hash = xxhash64(member_col)
    block_id = when(
        is_settled, n_open_blocks + pmod(member_hash, n_settled_blocks)
    ).otherwise(pmod(member_hash, n_open_blocks))
    n_partner_blocks = n_open_blocks + when(is_settled, 0).otherwise(n_settled_blocks)
    low = least(block_id, "partner")
    high = greatest(block_id, "partner")
    return (
        members_df.join(bucket_sizes, "bucket")
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .select(
            *members_df.columns,
            struct(low.alias("low"), high.alias("high")).alias("tile"),
            (block_id == low).alias("is_left"),
        )
    )


def group_by_tile(tiled_df: DataFrame, value: Column) -> DataFrame:
    """Return one row per tile: its ``bucket`` and the values in its ``left`` and ``right`` blocks.

    ``right`` is null for diagonal tiles, where the left block is compared with itself.
    """
    is_left = col("is_left")
    right = when(col("tile.low") != col("tile.high"), col("right"))
    return (
        tiled_df.groupBy("bucket", "tile")
        .agg(
            collect_list(when(is_left, value)).alias("left"),
            collect_list(when(~is_left, value)).alias("right"),
        )
        .select("bucket", "left", right.alias("right"))
    )
