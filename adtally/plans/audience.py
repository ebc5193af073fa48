"""Audience and reach queries: exact metrics, and approximations for when those are too costly."""

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs.reach import ReachStore
from adtally.operators import audience, estimates
from adtally.sources.tables import ad_events
from adtally.workspace import new_folder


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten pages by distinct users, with their previous day's rank."""
    return audience.rank_top_pages(ad_events(spark, data_dir))


def page_slot_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers, clickers and users who are both, per page and placement."""
    return audience.compute_slot_audience(ad_events(spark, data_dir))


def rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and trailing seven-day distinct users per page."""
    return audience.compute_rolling_reach(ad_events(spark, data_dir), "page_id")


def banner_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and clickers per banner and view frequency."""
    return audience.compute_banner_frequency(ad_events(spark, data_dir))


def placement_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user overlap between placements, which makes their user counts non-additive."""
    return audience.compute_placement_overlap(ad_events(spark, data_dir))


def new_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning users per placement and day, with retention and cumulative reach."""
    return audience.count_new_and_returning_users(
        ad_events(spark, data_dir), "placement_id"
    )


def daily_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily page metrics with approximate distinct users, without shuffling user IDs."""
    return estimates.compute_approx_daily_stats(ad_events(spark, data_dir), "page_id")


def reach_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall users per placement using only stored hourly sketches."""
    store = ReachStore(spark, new_folder(spark, "reach"), "placement_id")
    store.add(ad_events(spark, data_dir))
    return store.read()


def banner_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection of each banner pair, for campaign planning."""
    return estimates.estimate_banner_overlap(ad_events(spark, data_dir))


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as crawlers, that account for more than 0.1% of all events."""
    return estimates.find_heavy_users(ad_events(spark, data_dir))
