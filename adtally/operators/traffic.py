"""Views, clicks and exact distinct users by grouping key and event-time period.

The period is part of the grouping key, so the input can cover any time range. Null keys and null
timestamps form their own groups, and rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    when,
)

from adtally.functions import clock
from adtally.functions.measures import (
    daily_metric_aggs,
    hourly_metric_aggs,
    is_click,
    is_view,
    additive_metric_aggs,
    sum_columns,
)
from adtally.operators.sizing import repartition_bounded
from adtally.operators.user_load import UserSkewProfile
from adtally.schemas import DAILY, GROUPING_FIELDS, check_grouping_field

SITE_TOTAL_KEY = "all"


def compute_hourly_stats(events: DataFrame, field: str) -> DataFrame:
    """Aggregate events by ``field`` and UTC hour."""
    grouped = events.groupBy(check_grouping_field(field), clock.epoch_hour())
    return clock.label_hours(grouped.agg(*hourly_metric_aggs()))


def daily_stats(events: DataFrame, field: str) -> DataFrame:
    """Aggregate events by ``field`` and UTC day."""
    grouped = events.groupBy(check_grouping_field(field), clock.epoch_day())
    return clock.label_days(grouped.agg(*daily_metric_aggs()))


def compute_stats_by_field(
    events: DataFrame,
    fields: Sequence[str],
    period_col: str,
    aggs: Sequence[Column],
    with_site_total: bool = False,
    load: UserSkewProfile | None = None,
) -> DataFrame:
    """Aggregate by ``period_col`` and each of ``fields`` separately, in a single scan.

    Returns ``grouping_field``, ``key_value``, the period, the additive ``aggs`` and
    ``distinct_users``. If the skew profile ``load`` is given, events are first repartitioned by
    user and period to bound task size. Omit it for text file sources: their input splits hold few
    rows, and profiling would parse the files again.
    """
    field_names = [
        *map(check_grouping_field, fields),
        *[SITE_TOTAL_KEY] * with_site_total,
    ]
    key_values = array(
        *(lit(None) if name == SITE_TOTAL_KEY else col(name) for name in field_names)
    )
    if load:
        df = load.spread(events, period_col)
        user_keys = ["user_id", "salt"]
        user_count = load.users_who()
    else:
        df = events
        user_keys = ["user_id"]
        user_count = count("user_id")
    group_keys = ["grouping_field", "key_value", period_col]
    per_user = (
        df.select("*", posexplode(key_values).alias("grouping_field", "key_value"))
        .groupBy(*group_keys, *user_keys)
        .agg(*aggs)
    )
    return (
        per_user.groupBy(*group_keys)
        .agg(
            *sum_columns(*per_user.columns[-len(aggs) :]),
            user_count.alias("distinct_users"),
        )
        .withColumn("grouping_field", lit(field_names)[col("grouping_field")])
    )


def daily_stats_all_fields(events: DataFrame) -> DataFrame:
    """Compute daily statistics by placement, by page and for the whole site."""
    dated_events = events.select("*", clock.epoch_day())
    aggs = additive_metric_aggs(DAILY)
    stats = compute_stats_by_field(
        dated_events,
        GROUPING_FIELDS,
        "day",
        aggs,
        with_site_total=True,
        load=UserSkewProfile.of(events),
    )
    return clock.label_days(stats)


def compute_calendar_stats(events: DataFrame, field: str) -> DataFrame:
    """Compute statistics and active day counts per calendar week (starting Monday) and month."""
    periods = stack(
        lit(2),
        lit("week"),
        clock.week_start("day"),
        lit("month"),
        clock.month_start("day"),
    )
    # A bitmask of active days avoids a second distinct count, which would triple the shuffle.
    active_days_mask = bit_or(expr("shiftleft(1L, int(day - first_day))"))
    dated_events = events.dropna(subset="timestamp").select("*", clock.epoch_day())
    field = check_grouping_field(field)
    skew_profile = UserSkewProfile.of(events)
    return (
        skew_profile.spread(dated_events, field)
        .select("*", periods.alias("period", "first_day"))
        .groupBy("period", "first_day", field, "user_id", "salt")
        .agg(*additive_metric_aggs(DAILY), active_days_mask.alias("days_seen"))
        .groupBy("period", "first_day", field)
        .agg(
            *sum_columns("n_views", "n_clicks"),
            skew_profile.users_who().alias("distinct_users"),
            bit_count(bit_or("days_seen")).cast("bigint").alias("active_days"),
        )
        .withColumn("first_day", clock.format_epoch_day("first_day"))
        .withColumnRenamed("first_day", "period_start")
    )


def traffic_cube(events: DataFrame) -> DataFrame:
    """Compute subtotals for every combination of day, placement and banner.

    ``level`` is a grouping ID bitmask: 4, 2 and 1 mark day, placement and banner as rolled up. It
    distinguishes subtotals from groups whose key is null in the data.

    ``DataFrame.cube`` would shuffle every user once per level. Instead, events are pre-aggregated
    per user at the finest grain and repartitioned by user, so all eight levels are deduplicated
    within each partition. Partitions are sized for the eightfold expansion to avoid spilling.
    """
    dimension_bits = {"day": 4, "placement_id": 2, "banner_id": 1}
    level = col("level")
    masked_dimensions = {
        name: when(level.bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    skew_profile = UserSkewProfile.of(events)
    aggs = sum_columns("n_views", "n_clicks")
    per_user = (
        skew_profile.spread(events.select("*", clock.epoch_day()), "day")
        .groupBy("user_id", "salt", *dimension_bits)
        .agg(*additive_metric_aggs(DAILY))
    )
    return (
        repartition_bounded(
            per_user, skew_profile.n_rows * 2 ** len(dimension_bits), "user_id", "salt"
        )
        .withColumn(
            "level", explode(sequence(lit(0), lit(sum(dimension_bits.values()))))
        )
        .withColumns(masked_dimensions)
        .groupBy(level, *dimension_bits, "user_id", "salt")
        .agg(*aggs)
        .groupBy(level, *dimension_bits)
        .agg(*aggs, skew_profile.users_who().alias("distinct_users"))
        .transform(clock.label_days)
    )


def reconcile_reports(hourly: DataFrame, daily: DataFrame, field: str) -> DataFrame:
    """Roll up the hourly report by day and compare it with the daily report.

    A key and date present in only one report is kept, with nulls for the other.
    """
    combined = hourly.select(
        field,
        substring_index("start_time_utc", "T", 1).alias("date"),
        "views",
        "clicks",
        col("distinct_users").alias("hourly_users"),
    ).unionByName(daily, allowMissingColumns=True)
    return combined.groupBy(field, "date").agg(
        count("views").alias("n_hours"),
        F.sum("views").alias("hourly_views"),
        F.sum("clicks").alias("hourly_clicks"),
        F.sum("hourly_users").alias("hourly_users_sum"),
        F.max("hourly_users").alias("hourly_users_max"),
        *(
            F.max(name).alias(name)
            for name in ("n_views", "n_clicks", "distinct_users")
        ),
    )


def compute_banner_click_rates(events: DataFrame) -> DataFrame:
    """Compute click-through rate per placement and banner, and lift over the placement's rate."""
    placement_window = Window.partitionBy("placement_id")
    total_clicks, total_views = (
        F.sum(name).over(placement_window) for name in ("click_events", "views")
    )
    return (
        events.filter(is_view() | is_click())
        .groupBy("placement_id", "banner_id")
        .agg(
            count_if(is_view()).alias("views"),
            count_if(is_click()).alias("click_events"),
        )
        .withColumn("click_rate", try_divide("click_events", "views"))
        .withColumn("placement_rate", try_divide(total_clicks, total_views))
        .withColumn("lift", try_divide("click_rate", "placement_rate"))
    )


def detect_traffic_anomalies(
    events: DataFrame, factor: int = 2, margin: int = 10
) -> DataFrame:
    """Compare each placement's hourly views with that hour's median over the previous seven days.

    An hour is a ``spike`` if its views exceed ``factor * baseline + margin`` and a ``drop`` if the
    baseline exceeds ``factor * views + margin``. A day is evaluated only if each of the previous
    seven days has views.
    """
    lookback_days = clock.DAYS_PER_WEEK
    counts_by_day = (
        events.filter(is_view())
        .dropna(subset=["timestamp", "placement_id"])
        .groupBy("placement_id", clock.epoch_hour())
        .count()
        .groupBy("placement_id", clock.hour_to_epoch_day())
        .agg(collect_list(struct(clock.hour_of_day(), "count")).alias("counts"))
        .withColumn("counts", map_from_entries("counts"))
    )
    lookback_window = (
        Window.partitionBy("placement_id")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    hours_with_history = (
        counts_by_day.withColumn(
            "history", collect_list("counts").over(lookback_window)
        )
        .filter(size("history") == lookback_days)
        .withColumn("hour_of_day", explode(clock.hours_of_day()))
    )

    def get_hourly_views(counts: Column) -> Column:
        return coalesce(try_element_at(counts, "hour_of_day"), lit(0))

    epoch_hour = col("day") * clock.HOURS_PER_DAY + col("hour_of_day")
    views = col("views")
    baseline = col("baseline")
    return hours_with_history.select(
        "placement_id",
        clock.format_epoch_hour(epoch_hour).alias("start_time_utc"),
        get_hourly_views(col("counts")).alias("views"),
        sort_array(transform("history", get_hourly_views))[lookback_days // 2].alias(
            "baseline"
        ),
    ).withColumn(
        "verdict",
        when(views > baseline * factor + margin, "spike")
        .when(baseline > views * factor + margin, "drop")
        .otherwise("normal"),
    )
