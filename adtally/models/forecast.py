"""Forecast hourly views per placement.

A forecast is the site's median views for the day type (weekday or weekend), times the hour's
median share of a day, times the placement's share of that hour. Medians keep the forecast robust
to spikes and outages.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
)

from adtally.functions import clock
from adtally.functions.measures import is_view
from adtally.workspace import materialize

# Weight, in site views, of the prior that shrinks a placement's hourly share towards its overall
# share.
SHARE_PRIOR_VIEWS = 2000

_SATURDAY = 5


def forecast_views(
    events: DataFrame, start: date, training_days: int, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` from ``start``, using only the preceding ``training_days``.

    Return one row per hour for each placement viewed in the training period, with the actual
    ``views`` and the ``forecast``.
    """
    hours_per_day = clock.HOURS_PER_DAY
    training_start_hour = (clock.day_number(start) - training_days) * hours_per_day
    forecast_start_hour = training_start_hour + training_days * hours_per_day
    forecast_end_hour = forecast_start_hour + horizon_days * hours_per_day
    hourly_views = materialize(
        events.filter(is_view() & col("placement_id").isNotNull())
        .filter(
            col("timestamp").between(
                training_start_hour * clock.SECONDS_PER_HOUR,
                forecast_end_hour * clock.SECONDS_PER_HOUR - 1,
            )
        )
        .groupBy("placement_id", clock.epoch_hour())
        .agg(count("*").alias("views"))
    )
    training_views = hourly_views.filter(col("hour") < forecast_start_hour)

    site_views = np.zeros((training_days, hours_per_day))
    for hour, views in training_views.groupBy("hour").agg(F.sum("views")).collect():
        site_views.flat[hour - training_start_hour] = views
    site_forecast = _forecast_site_views(site_views, start.weekday(), horizon_days)

    placements = (
        training_views.groupBy("placement_id", clock.hour_of_day())
        .agg(F.sum("views").alias("views"))
        .groupBy("placement_id")
        .agg(
            map_from_entries(collect_list(struct("hour_of_day", "views"))).alias(
                "by_hour"
            ),
            try_divide(F.sum("views"), lit(float(site_views.sum()))).alias(
                "overall_share"
            ),
        )
    )
    hour_of_day = clock.hour_of_day()
    placement_views = coalesce(try_element_at("by_hour", hour_of_day), lit(0))
    share = (placement_views + col("overall_share") * SHARE_PRIOR_VIEWS) / (
        get(lit(site_views.sum(axis=0)), hour_of_day) + SHARE_PRIOR_VIEWS
    )
    return (
        placements.select(
            "*", posexplode(lit(site_forecast)).alias("step", "site_views")
        )
        .withColumn("hour", col("step").cast("bigint") + forecast_start_hour)
        .join(hourly_views, ["placement_id", "hour"], "left")
        .select(
            "placement_id",
            clock.format_epoch_hour().alias("start_time_utc"),
            coalesce("views", lit(0)).alias("views"),
            (col("site_views") * share).alias("forecast"),
        )
    )


def _forecast_site_views(
    site_views: np.ndarray, start_weekday: int, horizon_days: int
) -> np.ndarray:
    """Forecast hourly site views from a matrix of past views by day (rows) and hour (columns)."""
    daily_views = site_views.sum(axis=1)
    has_views = daily_views > 0
    if not has_views.any():
        return np.zeros(horizon_days * site_views.shape[1])
    hourly_profile = np.median(
        site_views[has_views] / daily_views[has_views, None], axis=0
    )
    weekdays = (
        start_weekday + np.arange(-len(site_views), horizon_days)
    ) % clock.DAYS_PER_WEEK
    past_weekend_mask, future_weekend_mask = np.split(
        weekdays >= _SATURDAY, [len(site_views)]
    )
    daily_forecasts = []
    for is_weekend in future_weekend_mask:
        same_day_type = has_views & (past_weekend_mask == is_weekend)
        daily_forecasts.append(
            np.median(daily_views[same_day_type if same_day_type.any() else has_views])
        )
    return np.outer(daily_forecasts, hourly_profile).ravel()
