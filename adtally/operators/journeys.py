"""User journey analysis: sessionization, click attribution and page transitions.

A crawler can account for a large share of all events, so no window runs over a hot user's raw
rows. Those are pre-aggregated to one row per second or per half hour. Rows for all other users
skip that extra shuffle and go directly to the window.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from adtally.functions import clock
from adtally.functions.measures import is_click, is_view, sum_columns
from adtally.operators.sizing import HOT_KEY_ROWS, repartition_bounded, split_hot_keys
from adtally.operators.user_load import UserSkewProfile
from adtally.schemas import VIEW

# Session inactivity timeout, also used as the view-to-click attribution window.
SESSION_TIMEOUT_SECONDS = 1800

# Columns used to match a click to a view.
ATTRIBUTION_KEYS = ("user_id", "banner_id", "placement_id", "page_id")

SLICE_SECONDS = 12 * clock.SECONDS_PER_HOUR


def user_sessions(
    events: DataFrame,
    max_gap: int = SESSION_TIMEOUT_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Split each user's events into numbered sessions at gaps longer than ``max_gap`` seconds.

    Events in the same ``max_gap``-second bucket always share a session, so hot users are
    sessionized on each bucket's min and max timestamps, then joined back to their events.
    """
    event_ts = col("timestamp").cast("bigint")
    interval_columns = {
        "start_ts": event_ts,
        "end_ts": event_ts,
        "bucket": clock.floor_div(event_ts, max_gap),
    }
    valid_events = events.dropna(subset=["user_id", "timestamp"])
    regular_events, hot_events = split_hot_keys(valid_events, "user_id", hot_rows)
    regular_events = repartition_bounded(
        regular_events, events.count(), "user_id"
    ).withColumns(interval_columns)
    hot_events = hot_events.withColumns(interval_columns)
    buckets = _assign_session_numbers(
        hot_events.groupBy("user_id", "bucket").agg(*_time_bounds()), max_gap
    )
    hot_events = hot_events.join(
        buckets.drop("start_ts", "end_ts"), ["user_id", "bucket"]
    )
    return _aggregate_sessions(
        _assign_session_numbers(regular_events, max_gap)
    ).unionByName(_aggregate_sessions(hot_events))


def attribute_clicks(
    events: DataFrame, max_delay: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Attribute each click to the latest view of the same ad in the prior ``max_delay`` seconds.

    ``verdict`` is ``first`` for a view's earliest click, ``repeat`` for subsequent clicks and
    ``no_view`` for unattributed clicks. Duplicate rows are counted once.
    """
    # Views sort before clicks with the same timestamp.
    ad_window = _slice_window(*ATTRIBUTION_KEYS).orderBy("timestamp", "event_type")
    lookback_window = ad_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = _explode_time_slices(
        _prefilter_views_near_clicks(
            _select_valid_ad_events(events), max_delay
        ).distinct(),
        max_delay,
    ).select(
        "*",
        F.max(when(is_view(), col("timestamp")))
        .over(lookback_window)
        .alias("last_view"),
        lag(is_view()).over(ad_window).alias("follows_view"),
    )
    has_view = col("timestamp") - col("last_view") <= max_delay
    return timeline.filter(is_click() & _is_in_own_slice()).select(
        *ATTRIBUTION_KEYS,
        col("timestamp").alias("click_ts"),
        when(has_view, col("last_view")).alias("view_ts"),
        when(has_view & col("follows_view"), "first")
        .when(has_view, "repeat")
        .otherwise("no_view")
        .alias("verdict"),
    )


def flag_duplicates_and_attributed_clicks(
    events: DataFrame,
    skew_profile: UserSkewProfile,
    max_delay: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Deduplicate valid views and clicks per file, adding ``count``, ``is_repeat``, ``is_earned``.

    ``is_repeat`` flags an event in every file but the first that contains it. ``is_earned`` flags
    the first click within ``max_delay`` seconds after a view of the same ad.
    """
    ad_window = _slice_window(*ATTRIBUTION_KEYS).orderBy(
        "timestamp", "event_type", "file_id"
    )
    gap = col("timestamp") - lag("timestamp").over(ad_window)
    previous_type = lag("event_type").over(ad_window)
    flags = {
        "is_repeat": ((gap == 0) & (previous_type == col("event_type"))).eqNullSafe(
            True
        ),
        "is_earned": (
            is_click() & (previous_type == VIEW) & (gap <= max_delay)
        ).eqNullSafe(True),
    }
    regular_events = events.filter(~skew_profile.is_busy()).withColumn("count", lit(1))
    hot_events = events.filter(skew_profile.is_busy()).groupBy(*events.columns).count()
    sliced_events = _explode_time_slices(
        regular_events.unionByName(hot_events), max_delay
    )
    event_counts = (
        repartition_bounded(
            sliced_events, skew_profile.n_rows, *ATTRIBUTION_KEYS, "slice"
        )
        .groupBy(*events.columns, "slice")
        .agg(*sum_columns("count"))
    )
    return event_counts.withColumns(flags).filter(_is_in_own_slice()).drop("slice")


def label_views(
    events: DataFrame,
    max_delay: int = SESSION_TIMEOUT_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Label each distinct view as ``clicked`` if a matching click follows within ``max_delay``.

    Rows for the same user and slice are co-located so they compress well when shuffled or stored.
    Only hot users' rows are salted by ad.
    """
    regular_events, hot_events = split_hot_keys(
        _select_valid_ad_events(events), "user_id", hot_rows
    )
    event_ts = col("timestamp")
    event_type = col("event_type")
    partition_keys = ("user_id", "slice", "salt")
    ad_window = Window.partitionBy(
        xxhash64(*partition_keys), *ATTRIBUTION_KEYS, "slice", "salt"
    )
    descending_window = ad_window.orderBy(event_ts.desc(), event_type.desc())
    lookahead_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_click_ts = F.min(when(is_click(), event_ts)).over(lookahead_window)
    hot_events = hot_events.distinct().withColumn("salt", F.hash(*ATTRIBUTION_KEYS))
    sliced_events = _explode_time_slices(
        regular_events.withColumn("salt", lit(0)).unionByName(hot_events), -max_delay
    )
    timeline = repartition_bounded(
        sliced_events, events.count(), *partition_keys
    ).withColumns(
        {
            "clicked": (next_click_ts - event_ts <= max_delay).eqNullSafe(True),
            "is_copy": lead(event_ts).over(descending_window).eqNullSafe(event_ts),
        }
    )
    views = timeline.filter(is_view() & ~col("is_copy") & _is_in_own_slice())
    return views.select(*ATTRIBUTION_KEYS, event_ts.alias("view_ts"), "clicked")


def build_page_transitions(
    events: DataFrame,
    max_gap: int = SESSION_TIMEOUT_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build the page transition graph: ``source``, ``target`` and ``weight`` (transition count).

    A transition is two consecutive views of different pages by one user, at most ``max_gap``
    seconds apart; timestamp ties are ordered by page. A view with no incoming transition adds a
    self-loop of weight 0, so every viewed page appears as a target.
    """
    views = events.filter(is_view()).select("user_id", "timestamp", "page_id").dropna()
    regular_views, hot_views = split_hot_keys(views, "user_id", hot_rows)
    page = col("page_id")
    user_second_keys = ["user_id", "timestamp"]

    same_second_transitions = (
        hot_views.distinct()
        .select(
            lag(page)
            .over(Window.partitionBy(*user_second_keys).orderBy(page))
            .alias("source"),
            page,
        )
        .dropna()
    )
    page_bounds_per_second = hot_views.groupBy(*user_second_keys).agg(
        F.min(page).alias("page_id"), F.max(page).alias("last_page")
    )
    combined_views = regular_views.unionByName(
        page_bounds_per_second, allowMissingColumns=True
    )

    user_window = _slice_window("user_id").orderBy("timestamp", page)
    is_same_session = col("timestamp") - lag("timestamp").over(user_window) <= max_gap
    previous_page = lag(coalesce("last_page", page)).over(user_window)
    return (
        _explode_time_slices(combined_views, max_gap)
        .withColumn("source", when(is_same_session, previous_page).otherwise(page))
        .filter(_is_in_own_slice())
        .select("source", page)
        .unionByName(same_second_transitions)
        .groupBy("source", page.alias("target"))
        .agg(count_if(col("source") != page).alias("weight"))
    )


def _time_bounds() -> list[Column]:
    return [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]


def _assign_session_numbers(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Add ``session_no`` to each user's time intervals, which must not be nested."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    gap = col("start_ts") - lag("end_ts").over(user_window)
    cumulative_timeouts = count_if("after_pause").over(user_window)
    flagged_intervals = intervals.withColumn("after_pause", gap > max_gap)
    return flagged_intervals.withColumn("session_no", cumulative_timeouts + 1)


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    page_stats = events.groupBy("user_id", "session_no", "page_id").agg(
        *_time_bounds(),
        count("*").alias("n_events"),
        count_if(is_view()).alias("views"),
        count_if(is_click()).alias("click_events"),
    )
    entry_page = F.min(when(col("page_id").isNotNull(), struct("start_ts", "page_id")))
    return page_stats.groupBy("user_id", "session_no").agg(
        *_time_bounds(),
        *sum_columns("n_events", "views", "click_events"),
        count("page_id").alias("n_pages"),
        entry_page["page_id"].alias("entry_page"),
    )


def _select_valid_ad_events(events: DataFrame) -> DataFrame:
    ad_events = events.filter(is_view() | is_click())
    return ad_events.select(*ATTRIBUTION_KEYS, "timestamp", "event_type").dropna()


def _prefilter_views_near_clicks(events: DataFrame, max_delay: int) -> DataFrame:
    """Drop views with no matching click in the same or next time bucket, to reduce sort input.

    Only hashes are compared. A collision is harmless: it just retains an extra view.
    """
    bucket = clock.floor_div("timestamp", max_delay)
    bucket_hash = xxhash64(*ATTRIBUTION_KEYS, bucket)
    previous_bucket_hash = xxhash64(*ATTRIBUTION_KEYS, bucket - 1)
    click_hashes = events.filter(is_click()).select(
        explode(array(bucket_hash, previous_bucket_hash)).alias("near")
    )
    return events.join(click_hashes.distinct(), bucket_hash == col("near"), "left_semi")


def _explode_time_slices(events: DataFrame, overlap: int) -> DataFrame:
    """Replicate each row to every ``slice`` within ``overlap`` seconds after it (before, if < 0).

    Each time slice then contains all the context its own rows need. Filter out the replicas
    afterwards with :func:`_is_in_own_slice`.
    """
    event_ts = col("timestamp").cast("bigint")
    slice_bounds = (
        clock.floor_div(bound, SLICE_SECONDS)
        for bound in (event_ts, event_ts + overlap)
    )
    return events.withColumn("timestamp", event_ts).withColumn(
        "slice", explode(sequence(*slice_bounds))
    )


def _slice_window(*keys: str) -> WindowSpec:
    """Partition a window by ``keys`` and slice. The leading hash sorts much faster than strings."""
    return Window.partitionBy(xxhash64(*keys, "slice"), *keys, "slice")


def _is_in_own_slice() -> Column:
    return col("slice") == clock.floor_div("timestamp", SLICE_SECONDS)
