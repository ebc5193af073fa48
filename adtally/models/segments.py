"""Cluster users by the time of day of their ad events."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
    pmod,
)

from adtally.functions import clock
from adtally.workspace import materialize

# The four six-hour parts of a UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def compute_day_part_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each user's timestamped events that falls in each day part."""
    day_part = clock.floor_div(
        pmod("timestamp", lit(clock.SECONDS_PER_DAY)),
        clock.SECONDS_PER_DAY // len(DAY_PARTS),
    )
    shares = [
        (count_if(day_part == index) / count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    ]
    return (
        events.dropna(subset=["user_id", "timestamp"]).groupBy("user_id").agg(*shares)
    )


def segment_users(
    events: DataFrame, tolerance: float = 1e-3, max_steps: int = 500
) -> DataFrame:
    """Return :func:`compute_day_part_shares` with a k-means ``segment`` from 0 to 3.

    Each centroid is initialised to the one-hot vector of a day part, which makes the result
    deterministic and the labels interpretable: segment 0 starts from night, segment 3 from
    evening. Each iteration is one aggregation to four rows. The algorithm converges when no
    centroid moves by more than ``tolerance``, and raises ``RuntimeError`` if that takes more than
    ``max_steps`` iterations.
    """
    shares = materialize(compute_day_part_shares(events))
    centroids = np.eye(len(DAY_PARTS))
    for _ in range(max_steps):
        previous = centroids
        centroids = _update_centroids(shares, centroids)
        if np.abs(centroids - previous).max() <= tolerance:
            return shares.withColumn("segment", _nearest_centroid(centroids))
    raise RuntimeError(f"The segments have not settled after {max_steps} steps")


def _update_centroids(shares: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Set each centroid to its cluster mean, and reseed one empty cluster at the farthest user."""
    means = (
        shares.groupBy(_nearest_centroid(centroids))
        .agg(*(avg(name) for name in DAY_PARTS))
        .collect()
    )
    new_centroids = centroids.copy()
    for segment, *mean in means:
        new_centroids[segment] = mean
    empty_clusters = sorted(set(range(len(centroids))) - {row[0] for row in means})
    if means and empty_clusters:
        squared_error = array_min(_squared_distances(new_centroids))
        farthest_user = (
            shares.filter(squared_error > 1e-12)
            .orderBy(squared_error.desc(), *DAY_PARTS)
            .first()
        )
        if farthest_user:
            new_centroids[empty_clusters[0]] = [
                farthest_user[name] for name in DAY_PARTS
            ]
    return new_centroids


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: np.ndarray) -> str:
        return " + ".join(
            f"pow({name} - {coord:.17e}D, 2)"
            for name, coord in zip(DAY_PARTS, centroid)
        )

    return expr(
        f"array({', '.join(build_distance_sql(centroid) for centroid in centroids)})"
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
