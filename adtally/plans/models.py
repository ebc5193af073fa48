"""Models fitted to ``ad_events``. Predictive models are backtested from a given holdout date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.functions import clock
from adtally.models import click_factors
from adtally.models.click_prediction import predict_clicks
from adtally.models.forecast import forecast_views
from adtally.models.recommendation import recommend_banners
from adtally.models.segments import segment_users
from adtally.sources.tables import ad_events

# Default start dates of the backtest holdout periods.
CLICKS_HELD_OUT_FROM = date(2024, 3, 8)
TRAFFIC_HELD_OUT_FROM = date(2024, 3, 10)


def click_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each placement, banner and page's effect on click rate, controlling for the others."""
    return click_factors.fit_click_rate_factors(ad_events(spark, data_dir))


def click_prediction(
    spark: SparkSession, data_dir: str, held_out_from: date = CLICKS_HELD_OUT_FROM
) -> DataFrame:
    """Predict the click probability of each held-out view, alongside the actual outcome."""
    train_until = clock.day_number(held_out_from) * clock.SECONDS_PER_DAY
    return predict_clicks(ad_events(spark, data_dir), train_until)


def traffic_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = TRAFFIC_HELD_OUT_FROM
) -> DataFrame:
    """Forecast three days of hourly views per placement from the previous 18 days."""
    events = ad_events(spark, data_dir)
    return forecast_views(events, held_out_from, training_days=18, horizon_days=3)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by time-of-day ad activity, for campaign scheduling."""
    return segment_users(ad_events(spark, data_dir))


def banner_recommendation(
    spark: SparkSession, data_dir: str, held_out_from: date = CLICKS_HELD_OUT_FROM
) -> DataFrame:
    """Recommend three banners for each user with click history."""
    train_until = clock.day_number(held_out_from) * clock.SECONDS_PER_DAY
    return recommend_banners(ad_events(spark, data_dir), train_until)
