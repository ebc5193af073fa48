"""Exact audience metrics: reach, frequency, overlap and retention.

Each operator first reduces events to one row per user and a few narrow keys. Windows and arrays
come after that step and hold days, placements or frequencies, never users or events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from adtally.functions import clock
from adtally.functions.measures import is_click, is_view, sum_columns
from adtally.operators.user_load import UserSkewProfile
from adtally.schemas import check_grouping_field
from adtally.workspace import materialize


def rank_top_pages(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each day's top pages by distinct users, with their overall rank on the previous day.

    Ties are broken by most views, then by lowest page id. To avoid ranking a whole day, the top
    pages come from a partial top-k, and the previous rank is one plus the number of pages ahead.
    """
    page_stats = materialize(
        events.dropna(subset=["timestamp", "page_id"])
        .groupBy(clock.epoch_day(), "page_id")
        .agg(
            count_distinct("user_id").alias("distinct_users"),
            count_if(is_view()).alias("n_views"),
        )
    )
    sort_key = struct(-col("distinct_users"), -col("n_views"), "page_id")
    rank = row_number().over(Window.partitionBy("day").orderBy(sort_key))
    top_pages = materialize(
        page_stats.withColumn("place", rank).filter(col("place") <= top_k)
    )

    previous_pages = page_stats.select(
        (col("day") + 1).alias("day"), "page_id", sort_key.alias("own")
    )
    all_sort_keys = previous_pages.select("day", col("own").alias("rival"))
    top_sort_keys = previous_pages.join(top_pages, ["day", "page_id"], "left_semi")
    previous_ranks = (
        all_sort_keys.join(top_sort_keys, "day")
        .groupBy("day", "page_id")
        .agg(count_if(col("rival") <= col("own")).cast("int").alias("previous_place"))
    )
    return top_pages.join(previous_ranks, ["day", "page_id"], "left").select(
        clock.format_epoch_day().alias("date"),
        "place",
        "page_id",
        "distinct_users",
        "n_views",
        "previous_place",
    )


def compute_slot_audience(events: DataFrame) -> DataFrame:
    """Count the users who viewed, clicked or did both for each page and placement."""
    slot_keys = ("page_id", "placement_id")
    skew_profile = UserSkewProfile.of(events)
    per_user = (
        skew_profile.spread(events.filter(is_view() | is_click()), "page_id")
        .groupBy(*slot_keys, "user_id", "salt")
        .agg(count_if(is_view()).alias("views"), bool_or(is_click()).alias("clicked"))
    )
    viewed = col("views") > 0
    clicked = col("clicked")
    page_views = F.sum("views").over(Window.partitionBy("page_id"))
    return (
        per_user.groupBy(*slot_keys)
        .agg(
            *sum_columns("views"),
            skew_profile.users_who(viewed).alias("viewers"),
            skew_profile.users_who(clicked).alias("clickers"),
            skew_profile.users_who(viewed, clicked).alias("both_users"),
            skew_profile.users_who().alias("distinct_users"),
        )
        .withColumn("view_share", try_divide("views", page_views))
    )


def compute_rolling_reach(
    events: DataFrame, field: str, window_days: int = 7
) -> DataFrame:
    """Count each key's distinct users per day and over the trailing ``window_days``.

    A visit counts until the user's next visit, or for at most ``window_days``. A user's intervals
    never overlap, so they can be aggregated by start and length before being exploded into days.
    """
    day = col("day")
    next_visit = lead("day").over(Window.partitionBy(field, "user_id").orderBy("day"))
    intervals = (
        _get_distinct_user_days(events, field)
        .withColumn("length", least(next_visit - day, lit(window_days)))
        .groupBy(field, "day", "length")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("length") - 1)))
    )
    rolling_users_col = f"users_{window_days}d"
    reach = intervals.groupBy(field, (day + col("age")).alias("day")).agg(
        F.sum(when(col("age") == 0, col("count"))).alias("users_1d"),
        F.sum("count").alias(rolling_users_col),
    )
    return clock.label_days(reach.dropna(subset="users_1d")).withColumn(
        "stickiness", col("users_1d") / col(rolling_users_col)
    )


def compute_banner_frequency(events: DataFrame) -> DataFrame:
    """Count users and clickers per banner and view frequency, plus users at or above it."""
    cumulative_window = Window.partitionBy("banner_id").orderBy(desc("frequency"))
    return (
        events.filter(is_view() | is_click())
        .dropna(subset=["banner_id", "user_id"])
        .groupBy("banner_id", "user_id")
        .agg(
            count_if(is_view()).alias("frequency"), bool_or(is_click()).alias("clicked")
        )
        .filter(col("frequency") > 0)
        .groupBy("banner_id", "frequency")
        .agg(count("*").alias("n_users"), count_if("clicked").alias("clickers"))
        .withColumn("users_at_least", F.sum("n_users").over(cumulative_window))
    )


def compute_placement_overlap(events: DataFrame, block_size: int = 256) -> DataFrame:
    """Compute the daily shared users and Jaccard index of each overlapping pair of placements.

    Users are counted by their set of placements. Pairs are generated from the distinct sets,
    whose number depends on the page layout rather than on traffic. A large set, such as one from a
    client sending fake placements, is split into blocks of ``block_size`` and paired across tasks.
    """
    placement_sets = (
        _get_distinct_user_days(events.dropna(subset="placement_id"), "placement_id")
        .groupBy("day", "user_id")
        .agg(sort_array(collect_list("placement_id")).alias("met"))
        .groupBy("day", "met")
        .count()
    )

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size("met"), lit(block_size)))

    # Set the partition count explicitly, or AQE would coalesce tiles by their size before pairing.
    n_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        placement_sets.withColumn("left", explode_block_starts(lit(1)))
        .withColumn("right", explode_block_starts(col("left")))
        .withColumns(
            {side: F.slice("met", col(side), block_size) for side in ("left", "right")}
        )
        .drop("met")
        .repartition(n_partitions, "day", "left", "right")
    )
    placement_a = col("placement_a")
    placement_b = col("placement_b")
    shared_users = col("shared_users")

    def get_audience_size(placement: Column) -> Column:
        return F.max(when(placement_a == placement_b, shared_users)).over(
            Window.partitionBy("day", placement)
        )

    return (
        tiles.withColumn("placement_a", explode("left"))
        .withColumn("placement_b", explode("right"))
        .filter(placement_a <= placement_b)
        .groupBy("day", placement_a, placement_b)
        .agg(F.sum("count").alias("shared_users"))
        .select(
            clock.format_epoch_day().alias("date"),
            placement_a,
            placement_b,
            get_audience_size(placement_a).alias("users_a"),
            get_audience_size(placement_b).alias("users_b"),
            shared_users,
        )
        .filter(placement_a < placement_b)
        .withColumn(
            "jaccard", shared_users / (col("users_a") + col("users_b") - shared_users)
        )
    )


def count_new_and_returning_users(events: DataFrame, field: str) -> DataFrame:
    """Count daily new and returning users per key, with next-day retention and cumulative reach."""
    visit_window = Window.partitionBy(field, "user_id").orderBy("day")
    is_new = col("is_new")
    daily_counts = (
        _get_distinct_user_days(events, field)
        .select(
            field,
            "day",
            lag("day").over(visit_window).isNull().alias("is_new"),
            (lead("day").over(visit_window) == col("day") + 1).alias("comes_back"),
        )
        .groupBy(field, "day")
        .agg(
            count_if(is_new).alias("new_users"),
            count_if(~is_new).alias("returning_users"),
            count_if(is_new & col("comes_back")).alias("back_next_day"),
        )
    )
    cumulative_users = F.sum("new_users").over(Window.partitionBy(field).orderBy("day"))
    return clock.label_days(
        daily_counts.withColumn("cumulative_users", cumulative_users)
    )


def _get_distinct_user_days(events: DataFrame, field: str) -> DataFrame:
    return (
        events.dropna(subset=["timestamp", "user_id"])
        .select(check_grouping_field(field), "user_id", clock.epoch_day())
        .distinct()
    )
