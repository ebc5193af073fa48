"""Statistics from the event topic that count every message exactly once, however late it arrives.

These jobs use no watermark: an event-time watermark would let a single far-future timestamp close
every open hour, and would make results depend on micro-batch boundaries. They also keep no executor
state, which would grow without bound. Each micro-batch is aggregated as a batch and merged into
the affected periods. See :mod:`adtally.streaming.live` for results within seconds.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg, lit
from pyspark.sql.streaming import DataStreamWriter

from adtally.functions import clock
from adtally.functions.measures import (
    DAILY_METRIC_NAMES,
    hourly_metric_aggs,
    to_indicator,
    sum_columns,
)
from adtally.functions.sketches import user_hll_sketch_agg
from adtally.jobs.incremental import Metric, IncrementalStats, group_key_schema
from adtally.operators.quality import is_complete, survival_rate
from adtally.schemas import (
    EVENT_SCHEMA,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    check_grouping_field,
    to_ddl,
)
from adtally.sinks.append_table import AppendTable
from adtally.sinks.periods import collect_periods
from adtally.sinks.serving_table import ServingTable
from adtally.streaming.events import (
    GRACE_PERIOD_SECONDS,
    is_late,
    parse_timestamped_events,
    parse_topic_events,
)
from adtally.streaming.job import StreamJob
from adtally.streaming.ledger import OffsetLedger
from adtally.workspace import cached


class TopicStats(StreamJob):
    """Base class for jobs that aggregate each parseable message by ``field`` exactly once."""

    def __init__(self, spark: SparkSession, root: str, field: str):
        super().__init__(spark, root)
        self.field = check_grouping_field(field)
        self._ledger = OffsetLedger(spark, f"{root}/offsets")

    @abstractmethod
    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Merge the new events of a micro-batch, which may be replayed after a failure."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"figures": source.writeStream.foreachBatch(self._consume)}

    def _consume(self, messages: DataFrame, batch_id: int) -> None:
        events = parse_topic_events(messages).select(
            *MESSAGE_ID, "received_at", "timestamp", "event_type", self.field, "user_id"
        )
        self.merge(self._ledger.admit(messages, events, batch_id), batch_id)


class HourlyStats(TopicStats):
    """Views, clicks and exact distinct users per ``field`` and hour."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        field: str,
        count_condition: Column | None = None,
        extras: Sequence[Metric] = (),
    ):
        super().__init__(spark, root, field)
        self.stats = IncrementalStats(
            spark, root, field, "hour", count_condition, extras
        )

    def merge(self, events: DataFrame, batch_id: int) -> None:
        self.stats.merge(events.dropna(subset="timestamp"), batch_id)

    def read(self) -> DataFrame:
        return clock.label_hours(self.stats.table.read().drop("day"))


class HourlyStatsWithCutoff(HourlyStats):
    """Hourly statistics that are final ``grace`` seconds after the hour ends, in broker time.

    Events received later are counted in ``late_events`` and stored in the side table ``late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        field: str,
        grace: int = GRACE_PERIOD_SECONDS,
    ):
        self._is_late = is_late(grace)
        late_events_metric = Metric("late_events", to_indicator(self._is_late))
        super().__init__(spark, root, field, ~self._is_late, [late_events_metric])
        self.late = AppendTable(
            spark,
            f"{root}/late",
            f"{to_ddl(MESSAGE_SCHEMA[:-1])}, {to_ddl(EVENT_SCHEMA)}, received_on date",
            keys=["received_at", *MESSAGE_ID],
            partition_by=["received_on"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        late_events = parse_timestamped_events(source).filter(self._is_late)
        return {
            **super().writers(source),
            "late": late_events.writeStream.foreachBatch(self._set_aside),
        }

    def _set_aside(self, late_events: DataFrame, _batch_id: int) -> None:
        dated_df = late_events.withColumn(
            "received_on", col("received_at").cast("date")
        )
        with cached(dated_df):
            self.late.add(dated_df.distinct())


class ApproxHourlyStats(TopicStats):
    """Exact views and clicks, with users estimated from one bounded HLL sketch per key and hour."""

    def __init__(self, spark: SparkSession, root: str, field: str):
        super().__init__(spark, root, field)
        metric_schema = "views bigint, clicks bigint, users binary"
        key_schema = group_key_schema(field, "hour")
        self.table = ServingTable(
            spark, f"{root}/figures", key_schema, metric_schema, "hour"
        )

    def merge(self, events: DataFrame, batch_id: int) -> None:
        views, clicks, _ = hourly_metric_aggs()
        updates = (
            events.dropna(subset="timestamp")
            .groupBy(self.field, clock.epoch_hour(), clock.epoch_day())
            .agg(views, clicks, user_hll_sketch_agg().alias("users"))
        )
        merge_aggs = [
            *sum_columns("views", "clicks"),
            hll_union_agg("users").alias("users"),
        ]
        with cached(updates):
            self.table.upsert(
                updates, collect_periods(updates, "hour"), merge_aggs, batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read().select(
            self.field,
            clock.format_epoch_hour().alias("start_time_utc"),
            "views",
            "clicks",
            hll_sketch_estimate("users").alias("approx_users"),
        )


class FilteredDailyStats(TopicStats):
    """Daily statistics for events that have a user and a key, with their share of all events."""

    def __init__(self, spark: SparkSession, root: str, field: str):
        super().__init__(spark, root, field)
        is_valid = is_complete(field)
        extra_metrics = [
            Metric("n_events", lit(1)),
            Metric("n_kept", to_indicator(is_valid)),
        ]
        self.stats = IncrementalStats(
            spark, root, field, "day", is_valid, extra_metrics
        )

    def merge(self, events: DataFrame, batch_id: int) -> None:
        self.stats.merge(events, batch_id)

    def read(self) -> DataFrame:
        metrics = self.stats.table.read().select(
            self.field,
            clock.format_epoch_day().alias("date"),
            "n_events",
            survival_rate(),
            "views",
            "clicks",
            "distinct_users",
        )
        return metrics.withColumnsRenamed(DAILY_METRIC_NAMES)
