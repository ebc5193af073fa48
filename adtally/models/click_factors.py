"""Separate the effects of placement, banner and page on the click rate.

Clicks are modelled as ``views * base rate * placement factor * banner factor * page factor``,
fitted by iterative proportional scaling. Add-one smoothing keeps the factors of rare values near 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from adtally.functions.measures import is_click, is_view, sum_columns
from adtally.operators.sizing import (
    BROADCAST_LIMIT_BYTES,
    with_join_hint,
    repartition_by_size,
    estimate_table_bytes,
)
from adtally.workspace import cached, checkpoint, checkpoint_periodically, materialize

_SLOT_KEYS = ["placement_id", "banner_id"]
_FACTOR_COLUMNS = {
    "placement_id": "placement",
    "banner_id": "banner",
    "page_id": "page",
}


def fit_click_rate_factors(
    events: DataFrame,
    n_iterations: int = 10,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return one row per placement, banner and page, with its views, clicks and fitted ``factor``.

    Each iteration updates placements, banners and pages in that order. Only the number of pages
    grows with traffic, so an iteration scans them once, aggregating views weighted by page factors
    per placement and banner. The other two updates need only that aggregate.
    """
    if n_iterations < 1:
        raise ValueError("sweeps must be at least 1")
    cells = materialize(
        events.filter(is_view() | is_click())
        .dropna(subset=list(_FACTOR_COLUMNS))
        .groupBy(*_FACTOR_COLUMNS)
        .agg(
            count_if(is_view()).alias("views"),
            count_if(is_click()).alias("click_events"),
        )
        .filter(col("views") > 0)
    )
    slots = checkpoint(
        _compute_slot_weights(cells.withColumns({"banner": lit(1.0), "page": lit(1.0)}))
    )
    base_rate, n_bytes = slots.agg(
        F.sum("click_events") / F.sum("views"), estimate_table_bytes(*_SLOT_KEYS)
    ).first()
    can_broadcast = n_bytes <= broadcast_limit
    if can_broadcast:
        # A page has at most one cell per slot, which bounds skew, and partitioning by page once
        # avoids shuffling the cells again.
        cells = repartition_by_size(
            cells, "page_id", cells.count()
        ).sortWithinPartitions("page_id")

    def estimate_factor(field: str, other_factors: Column) -> Column:
        field_window = Window.partitionBy(field)
        expected_clicks = (
            F.sum(col("views") * other_factors).over(field_window) * base_rate
        )
        return (F.sum("click_events").over(field_window) + 1) / (expected_clicks + 1)

    placement_factor = estimate_factor("placement_id", col("banner"))
    banner_factor = estimate_factor("banner_id", col("placement"))
    page_factor = estimate_factor("page_id", col("placement") * col("banner"))
    with cached(cells):
        for iterations_left in reversed(range(n_iterations)):
            slots = slots.coalesce(1) if can_broadcast else slots
            fitted_slots = slots.withColumn("placement", placement_factor).withColumn(
                "banner", banner_factor
            )
            factors = checkpoint_periodically(
                fitted_slots.drop("views", "click_events"), iterations_left
            )
            fitted_cells = cells.join(
                with_join_hint(factors, can_broadcast), _SLOT_KEYS
            ).withColumn("page", page_factor)
            slots = _compute_slot_weights(fitted_cells)
        return materialize(_aggregate_by_field_value(fitted_cells))


def _aggregate_by_field_value(cells: DataFrame) -> DataFrame:
    factor_structs = [
        struct(
            lit(field).alias("field_name"),
            col(field).alias("key_value"),
            col(name).alias("factor"),
        )
        for field, name in _FACTOR_COLUMNS.items()
    ]
    return (
        cells.select(inline(array(*factor_structs)), "views", "click_events")
        .groupBy("field_name", "key_value")
        .agg(*sum_columns("views", "click_events"), F.max("factor").alias("factor"))
    )


def _compute_slot_weights(cells: DataFrame) -> DataFrame:
    """Aggregate clicks, page-weighted views and the banner factor per placement and banner."""
    return cells.groupBy(*_SLOT_KEYS).agg(
        *sum_columns("click_events"),
        F.sum(col("views") * col("page")).alias("views"),
        F.max("banner").alias("banner"),
    )
