"""Detect click rings: groups of accounts that repeatedly click the same ads at the same time.

A *spot* is a (banner, page, minute) tuple. Two users share an edge if they clicked in at least
three of the same spots, and a ring is a connected component of that graph.

A self-join on spot would produce too many pairs for popular spots. Instead, each user's spots are
sorted by ascending popularity and expanded into *suffixes* (the ``tail`` column). Users with
identical suffixes are grouped and weighted by group size, which collapses the popular spots.

Connectivity needs no pairwise comparison: suffixes sharing three spots connect to one
representative. Node degrees do, and rely on adjacent users having exactly one spot at which their
suffixes share exactly three spots. Suffixes sharing two spots are compared in tiles, and only the
sums are materialized.

Suffixes cover a user's most popular spots up to a fixed length. Any less popular *overflow* spots
are matched individually, so the result is exact for any length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from adtally.functions import clock
from adtally.functions.measures import is_click, sum_columns
from adtally.operators.graphs import connected_components
from adtally.workspace import materialize

MIN_SHARED_SPOTS = 3
TAILS_PER_TILE = 512


def detect_click_rings(events: DataFrame, longest_tail: int = 32) -> DataFrame:
    """Return each ring member with its ring ID (smallest user ID), ring size and degree."""
    if longest_tail < MIN_SHARED_SPOTS:
        raise ValueError(f"longest_tail must be at least {MIN_SHARED_SPOTS}")
    clicks = _get_shared_spot_clicks(events)
    top_spots = _collect_top_spots(clicks, longest_tail)
    # Each row connects user ``a`` to ring member ``b`` and adds ``n_links`` to the degree of ``a``.
    edges = materialize(
        _build_suffix_edges(top_spots).unionByName(
            _build_overflow_edges(clicks, top_spots)
        )
    )
    degrees = edges.groupBy(col("a").alias("user_id")).agg(*sum_columns("n_links"))
    members = connected_components(edges).toDF("user_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    return (
        members.join(ring_sizes, "ring_id")
        .join(degrees, "user_id")
        .select("user_id", "ring_id", "ring_size", "n_links")
    )


def _get_shared_spot_clicks(events: DataFrame) -> DataFrame:
    """Return (user, spot) pairs for multi-user spots. Spot IDs increase with popularity."""
    spot_keys = ["banner_id", "page_id", "minute"]
    clicks = materialize(
        events.filter(is_click())
        .withColumn("minute", clock.floor_div("timestamp", clock.SECONDS_PER_MINUTE))
        .select("user_id", *spot_keys)
        .dropna()
        .distinct()
    )
    spots = materialize(
        clicks.groupBy(*spot_keys)
        .count()
        .filter(col("count") > 1)
        .orderBy("count", *spot_keys)
        .withColumn("spot", monotonically_increasing_id())
    )
    return clicks.join(spots, spot_keys).select("user_id", "spot")


def _collect_top_spots(clicks: DataFrame, max_spots: int) -> DataFrame:
    """Collect a sorted array of the most popular ``spots`` per user with enough to form an edge."""
    popularity_window = Window.partitionBy("user_id").orderBy(desc("spot"))
    return materialize(
        clicks.withColumn("rank", row_number().over(popularity_window))
        # Spark also applies this limit before the shuffle, so no task gets all of a crawler's spots.
        .filter(col("rank") <= max_spots)
        .groupBy("user_id")
        .agg(sort_array(collect_list("spot")).alias("spots"))
        .filter(size("spots") >= MIN_SHARED_SPOTS)
    )


def _build_suffix_edges(top_spots: DataFrame) -> DataFrame:
    """Build edges between users who share at least three of their top spots."""
    spots, suffix = col("spots"), col("tail")
    start_positions = sequence(lit(1), size(spots) - (MIN_SHARED_SPOTS - 1))
    suffixes = top_spots.withColumn("start", explode(start_positions)).select(
        "user_id", F.slice(spots, "start", size(spots)).alias("tail")
    )
    suffix_groups = materialize(
        suffixes.groupBy(suffix).agg(
            F.min("user_id").alias("leader"), count("*").alias("size")
        )
    )
    second_spots = posexplode(F.slice(suffix, 2, size(suffix) - 2)).alias(
        "skipped", "second"
    )
    keyed_suffixes = suffix_groups.select("*", suffix[0].alias("first"), second_spots)
    shared_key_counts = materialize(
        keyed_suffixes.groupBy("first", "second").count().filter(col("count") > 1)
    )
    keyed_suffixes = materialize(
        keyed_suffixes.join(shared_key_counts, ["first", "second"])
    )

    intra_group_degree = when(
        size(suffix) == MIN_SHARED_SPOTS, col("size") - 1
    ).otherwise(0)
    intra_group_counts = suffix_groups.filter(col("size") > 1).select(
        suffix, "leader", intra_group_degree
    )
    counts_by_suffix = (
        _count_edges_between_suffixes(keyed_suffixes)
        .union(intra_group_counts)
        .groupBy(suffix, "leader")
    )
    member_edges = suffixes.join(
        materialize(counts_by_suffix.agg(*sum_columns("n_links"))), "tail"
    )
    return member_edges.selectExpr("user_id AS a", "leader AS b", "n_links").union(
        _build_star_edges(keyed_suffixes)
    )


def _count_edges_between_suffixes(keyed_suffixes: DataFrame) -> DataFrame:
    """Return ``n_links`` for each matching pair of suffixes. Aggregate before materializing."""
    n_buckets = ceil(col("count") / TAILS_PER_TILE)
    bucket = pmod(xxhash64("tail"), n_buckets).alias("own")
    replicated = keyed_suffixes.select(
        "*", bucket, explode(sequence(lit(0), n_buckets - 1)).alias("met")
    )
    left = replicated.withColumnsRenamed({"own": "row", "met": "column"}).alias("one")
    right = replicated.withColumnsRenamed({"met": "row", "own": "column"}).alias(
        "other"
    )
    tile_keys = ["first", "second", "row", "column"]
    shared_spots = array_intersect("one.tail", "other.tail")
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(
        keyed_suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        left.repartition(n_partitions, *tile_keys)
        .join(right.hint("merge"), tile_keys)
        .filter(col("one.leader") != col("other.leader"))
        .filter(
            (size(shared_spots) == MIN_SHARED_SPOTS)
            & (get(shared_spots, 1) == col("second"))
        )
        .selectExpr("one.tail", "one.leader", "other.size AS n_links")
    )


def _build_star_edges(keyed_suffixes: DataFrame) -> DataFrame:
    """Connect each suffix's ``leader`` to the smallest leader for each shared spot triple."""
    triple_keys = ["first", "second", "third"]
    third_spots = explode(
        F.slice("tail", col("skipped") + MIN_SHARED_SPOTS, size("tail"))
    )
    members = keyed_suffixes.withColumn("third", third_spots).select(
        *triple_keys, "leader"
    )
    centres = members.groupBy(*triple_keys).agg(
        F.min("leader").alias("centre"), count("*").alias("n")
    )
    star_edges = members.join(materialize(centres.filter(col("n") > 1)), triple_keys)
    return star_edges.select("leader", "centre", lit(0)).distinct()


def _build_overflow_edges(clicks: DataFrame, top_spots: DataFrame) -> DataFrame:
    """Build the edges that reach the threshold only when overflow spots are included.

    Users with the same three most popular spots (the ``camp`` column) are already connected, so
    a click farm whose accounts all have identical clicks produces no pairs here.
    """
    group_key = F.slice("spots", -MIN_SHARED_SPOTS, MIN_SHARED_SPOTS).alias("camp")
    users = top_spots.select(
        "user_id", col("spots")[0].alias("first_listed"), group_key
    )
    candidate_clicks = materialize(clicks.join(users, "user_id"))
    is_overflow = col("spot") < col("first_listed")
    endpoint_columns = ("busy_user", "user_id")
    candidate_pairs = (
        candidate_clicks.filter(is_overflow)
        .selectExpr("spot", "user_id AS busy_user", "camp AS own_camp")
        .join(candidate_clicks.select("spot", "camp").distinct(), "spot")
        .filter(col("camp") != col("own_camp"))
        .join(candidate_clicks, ["spot", "camp"])
        .filter(~is_overflow | (col("busy_user") < col("user_id")))
        .groupBy(
            least(*endpoint_columns).alias("low"),
            greatest(*endpoint_columns).alias("high"),
        )
        .count()
    )
    n_shared_top_spots = size(array_intersect("low_spots", "high_spots"))
    return (
        candidate_pairs.join(top_spots.toDF("low", "low_spots"), "low")
        .join(top_spots.toDF("high", "high_spots"), "high")
        .filter(
            n_shared_top_spots.between(
                MIN_SHARED_SPOTS - col("count"), MIN_SHARED_SPOTS - 1
            )
        )
        .selectExpr("stack(2, low, high, high, low) AS (a, b)", "1 AS n_links")
    )
