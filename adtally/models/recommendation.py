"""Recommend banners to users based on their click history.

A banner's score for a user is the log of its number of clickers, plus its log *lift* with each
banner the user has clicked. Lift is the ratio of two banners' observed co-occurrence to that
expected from their popularity. Only lifts above 1 are kept, so a banner is either related to one
of the user's banners or scored by popularity alone. The top results are therefore always among
the related and the most popular banners, and no user is scored against the whole catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from adtally.functions.measures import is_click
from adtally.workspace import materialize

# Pseudo-observations that keep the lift of rare pairs near 1.
LIFT_PRIOR = 3.0


def recommend_banners(events: DataFrame, train_until: int, top_k: int = 3) -> DataFrame:
    """Return each clicker's ``top_k`` banners they have not yet clicked, ranked by ``place``.

    Only clicks before ``train_until`` (epoch seconds) are used.
    """
    user_clicks = materialize(
        events.filter(is_click() & (col("timestamp") < train_until))
        .dropna(subset=["user_id", "banner_id"])
        .select("user_id", "banner_id")
        .distinct()
    )
    # Users who clicked the same set of banners share recommendations, so score each set once.
    users = materialize(
        user_clicks.groupBy("user_id")
        .agg(sort_array(collect_list("banner_id")).alias("banners"))
        .withColumn("taste", unhex(sha2(to_json("banners"), 256)))
    )
    click_sets = materialize(
        users.groupBy("taste", "banners").agg(count("*").alias("n_users"))
    )
    clicked_banners = click_sets.select("taste", explode("banners").alias("liked"))
    popularity = user_clicks.groupBy("banner_id").agg(
        log(count("*")).alias("popularity")
    )

    related_banners = clicked_banners.join(
        _compute_log_lifts(click_sets), "liked"
    ).drop("liked")
    exclusions = clicked_banners.select(
        "taste", col("liked").alias("banner_id"), lit(True).alias("is_own")
    )
    candidates = related_banners.unionByName(
        _get_popular_candidates(click_sets, popularity, top_k)
    )
    score = col("lift") + col("popularity")
    rank_window = Window.partitionBy("taste").orderBy(score.desc(), "banner_id")
    recommendations = (
        candidates.unionByName(exclusions, allowMissingColumns=True)
        .groupBy("taste", "banner_id")
        .agg(F.sum("lift").alias("lift"), count("is_own").alias("own_clicks"))
        .filter(col("own_clicks") == 0)
        .join(popularity, "banner_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
    )
    return users.join(recommendations, "taste").select("user_id", "place", "banner_id")


def _get_popular_candidates(
    click_sets: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return enough top banners per click set to leave ``top_k`` after excluding clicked ones."""
    max_set_size = click_sets.agg(F.max(size("banners"))).first()[0] or 0
    top_banners = (
        popularity.orderBy(desc("popularity"), "banner_id")
        .limit(max_set_size + top_k)
        .agg(
            sort_array(collect_list(struct(-col("popularity"), "banner_id"))).alias(
                "top"
            )
        )
        .select(posexplode("top.banner_id").alias("position", "banner_id"))
    )
    positions = sequence(lit(0), size("banners") + (top_k - 1))
    return (
        click_sets.select("taste", explode(positions).alias("position"))
        .join(top_banners, "position")
        .select("taste", "banner_id", lit(0.0).alias("lift"))
    )


def _compute_log_lifts(click_sets: DataFrame) -> DataFrame:
    """Compute the positive log lift of each ``banner_id`` among the clickers of ``liked``.

    All pairs in a click set are generated once and weighted by its user count. Rebalancing
    distributes large sets across tasks.
    """
    cooccurrences = materialize(
        click_sets.select("banners", "n_users", explode("banners").alias("liked"))
        .hint("rebalance", "liked")
        .withColumn("banner_id", explode("banners"))
        .filter(col("banner_id") != col("liked"))
        .groupBy("liked", "banner_id")
        .agg(F.sum("n_users").alias("count"))
    )
    n_pairs = cooccurrences.agg(F.sum("count")).first()[0] or 1
    liked_total, banner_total = (
        F.sum("count").over(Window.partitionBy(name)) for name in ("liked", "banner_id")
    )
    log_lift = log(
        (col("count") + LIFT_PRIOR)
        / (liked_total / n_pairs * banner_total + LIFT_PRIOR)
    )
    return cooccurrences.select("liked", "banner_id", log_lift.alias("lift")).filter(
        col("lift") > 0
    )
