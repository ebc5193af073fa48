"""Traffic statistics by event time, over the whole history of ``ad_events``."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import traffic
from adtally.sources.tables import ad_events


def hourly_stats_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, clicks and exact distinct users per placement and hour."""
    return traffic.compute_hourly_stats(ad_events(spark, data_dir), "placement_id")


def hourly_stats_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, clicks and exact distinct users per page and hour."""
    return traffic.compute_hourly_stats(ad_events(spark, data_dir), "page_id")


def daily_stats_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, clicks and exact distinct users per placement and day."""
    return traffic.daily_stats(ad_events(spark, data_dir), "placement_id")


def daily_stats_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, clicks and exact distinct users per page and day."""
    return traffic.daily_stats(ad_events(spark, data_dir), "page_id")


def daily_stats_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per placement, per page and site-wide in a single scan."""
    return traffic.daily_stats_all_fields(ad_events(spark, data_dir))


def weekly_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page metrics per calendar week and month, as daily user counts are not additive."""
    return traffic.compute_calendar_stats(ad_events(spark, data_dir), "page_id")


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over day, placement and banner for drill-down analysis."""
    return traffic.traffic_cube(ad_events(spark, data_dir))


def banner_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each banner's click-through rate in a placement with the placement's overall rate."""
    return traffic.compute_banner_click_rates(ad_events(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in hourly placement views against a trailing seven-day baseline."""
    return traffic.detect_traffic_anomalies(ad_events(spark, data_dir))
