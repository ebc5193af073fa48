"""User journey queries: sessionization, click attribution, page flow and click ring detection."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import journeys, rings
from adtally.operators.graphs import compute_pagerank
from adtally.sources.tables import ad_events


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events with a 30-minute inactivity gap, and count views, clicks and pages."""
    return journeys.user_sessions(ad_events(spark, data_dir))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to its preceding view, flagging unattributed and repeat clicks."""
    return journeys.attribute_clicks(ad_events(spark, data_dir))


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank over page transitions to find where ads get the most traffic."""
    ranked = compute_pagerank(
        journeys.build_page_transitions(ad_events(spark, data_dir))
    )
    return ranked.withColumnsRenamed(
        {"node": "page_id", "weight_in": "moves_in", "weight_out": "moves_out"}
    )


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts whose coordinated clicks inflate click and user counts."""
    return rings.detect_click_rings(ad_events(spark, data_dir))
