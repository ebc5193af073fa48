"""Alert on users whose click bursts would inflate click metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from adtally.functions import clock
from adtally.functions.measures import is_click
from adtally.schemas import MESSAGE_ID
from adtally.sinks.journal import Journal
from adtally.sinks.periods import collect_periods
from adtally.sinks.serving_table import ServingTable
from adtally.streaming.events import parse_timestamped_events
from adtally.streaming.job import StreamJob
from adtally.workspace import cached

_CLICK_COLUMNS = (
    "partition_id bigint, log_offset bigint, user_id string, banner_id string,"
    " first_start bigint, last_start bigint, hour bigint"
)


class ClickBursts(StreamJob):
    """Emit one alert per user and sliding window with at least ``min_clicks`` clicks.

    Windows are ``minutes`` long and slide by one minute. Click volume is low, so clicks are stored
    with their message IDs, partitioned by hour, and only windows with new clicks are recomputed.
    Late clicks are never dropped. Counts only increase, so alerts are updated but never retracted.
    """

    def __init__(
        self, spark: SparkSession, root: str, minutes: int = 5, min_clicks: int = 5
    ):
        super().__init__(spark, root)
        self._minutes = minutes
        self._min_clicks = min_clicks
        self._clicks = Journal(spark, f"{root}/clicks", _CLICK_COLUMNS, "hour")
        self._alerts = ServingTable(
            spark,
            f"{root}/alerts",
            keys="user_id string, start bigint, hour bigint",
            figures="click_events bigint, n_banners bigint",
            period="hour",
        )

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        last_start = (
            clock.floor_div("timestamp", clock.SECONDS_PER_MINUTE)
            * clock.SECONDS_PER_MINUTE
        )
        first_start = last_start - (self._minutes - 1) * clock.SECONDS_PER_MINUTE
        # Also store a click in the previous hour's partition if any of its windows start there.
        hours = sequence(clock.epoch_hour(first_start), clock.epoch_hour(last_start))
        clicks_df = (
            parse_timestamped_events(source_df)
            .filter(is_click() & col("user_id").isNotNull())
            .select(
                *MESSAGE_ID,
                "user_id",
                "banner_id",
                first_start.alias("first_start"),
                last_start.alias("last_start"),
                explode(hours).alias("hour"),
            )
        )
        return {"alerts": clicks_df.writeStream.foreachBatch(self._raise_alerts)}

    def read(self) -> DataFrame:
        return self._alerts.read().select(
            "user_id",
            clock.format_epoch_seconds("start").alias("window_start"),
            "click_events",
            "n_banners",
        )

    def _raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        new_clicks_df = batch_df.distinct()
        with cached(new_clicks_df):
            hours = collect_periods(new_clicks_df, "hour")
            self._clicks.append(new_clicks_df, batch_id)
            affected_windows_df = (
                _explode_sliding_windows(new_clicks_df)
                .select("user_id", "start")
                .distinct()
            )
            alerts_df = (
                _explode_sliding_windows(self._clicks.read(hours).drop("version"))
                .join(affected_windows_df, affected_windows_df.columns, "left_semi")
                .distinct()
                .groupBy(*self._alerts.keys)
                .agg(
                    count("*").alias("click_events"),
                    count_distinct("banner_id").alias("n_banners"),
                )
                .filter(col("click_events") >= self._min_clicks)
            )
            max_counts = [
                F.max(name).alias(name) for name in ("click_events", "n_banners")
            ]
            self._alerts.upsert(alerts_df, hours, max_counts, batch_id)


def _explode_sliding_windows(clicks_df: DataFrame) -> DataFrame:
    """Explode each click into one row per containing window whose ``start`` is in its ``hour``."""
    starts = explode(
        sequence("first_start", "last_start", lit(clock.SECONDS_PER_MINUTE))
    )
    return clicks_df.withColumn("start", starts).filter(
        clock.epoch_hour("start") == col("hour")
    )
