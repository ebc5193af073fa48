"""Near-real-time statistics from the event topic, with bounded state.

Each job chains two queries. The first keeps no executor state. It deduplicates messages, routes
ineligible events to a side table, and pre-aggregates the rest to one row per hour, key and user,
so that crawlers and duplicate messages do not cause task skew. The second aggregates those rows
with a watermark and evicts each hour's state shortly after the hour ends.

An event is excluded as ``early`` or ``late`` if the broker received it too long before or after
its hour, which limits how far a skewed client clock can run ahead of the broker's. It is excluded
as ``closed`` if the watermark may have passed its hour by the time it is read. The watermark itself
therefore drops nothing: every timestamped event is counted, in an open hour, or in the side table.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    max_by,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from adtally.functions import clock
from adtally.functions.measures import hourly_metric_aggs, sum_columns
from adtally.schemas import (
    EVENT_SCHEMA,
    GROUPING_FIELDS,
    MESSAGE_SCHEMA,
    check_grouping_field,
    to_ddl,
)
from adtally.sources.tables import read_table_or_empty
from adtally.sources.topic import read_parquet_stream
from adtally.storage import Storage
from adtally.streaming.events import (
    GRACE_PERIOD_SECONDS,
    is_late,
    is_received_at_or_after,
    parse_timestamped_events,
)
from adtally.streaming.job import StreamJob
from adtally.streaming.ledger import OffsetLedger
from adtally.workspace import cached

# How long before the start of its hour an event may arrive, to allow for client clock skew.
MAX_EARLY_ARRIVAL_SECONDS = 600
# How far reads from one topic partition may lag behind another.
READ_LAG_SECONDS = 600

_METRICS = ("views", "clicks", "distinct_users")
_HOURLY_COLUMNS = ", ".join(f"{name} bigint" for name in ("hour", "day", *_METRICS))
_MIN_TIME_SENTINEL = -(2**32)


class LiveJob(StreamJob):
    """Base class for jobs that compute metrics by ``fields`` from pre-aggregated on-time events."""

    interval = "5 seconds"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fields: Sequence[str],
        grace: int = GRACE_PERIOD_SECONDS,
        head_start: int = MAX_EARLY_ARRIVAL_SECONDS,
        read_lag: int = READ_LAG_SECONDS,
    ):
        super().__init__(spark, root)
        self._fields = fields
        self._grace, self._head_start = grace, head_start
        self._delay = grace + head_start + read_lag
        self._path = f"{root}/figures"
        self._storage = Storage(spark, root)
        self._ledger = OffsetLedger(spark, f"{root}/offsets")

    @abstractmethod
    def figures(self, user_metrics: DataFrame) -> DataStreamWriter:
        """Build the query over rows of ``hour``, the fields, ``user_id``, ``views`` and ``clicks``.

        The ``second`` column is the broker timestamp, clamped to the client-reported event hour.
        """

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        key_schema = ", ".join(f"{name} string" for name in (*self._fields, "user_id"))
        schema = (
            f"hour bigint, {key_schema}, views bigint, clicks bigint, second bigint"
        )
        return {
            "reduced": source.writeStream.foreachBatch(self._reduce),
            "figures": self.figures(
                read_parquet_stream(self.spark, f"{self.root}/reduced", schema)
            ),
        }

    def excluded(self) -> DataFrame:
        """Return the deduplicated excluded events with their exclusion ``reason``."""
        schema = f"{to_ddl(MESSAGE_SCHEMA[:-1])}, {to_ddl(EVENT_SCHEMA)}, reason string"
        return read_table_or_empty(self.spark, f"{self.root}/excluded", schema)

    def _reduce(self, messages: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's excluded and pre-aggregated rows, each atomically and only once."""
        storage = self._storage
        hour_start = clock.epoch_hour() * clock.SECONDS_PER_HOUR
        prev_marker_path = f"{self.root}/reduced/batch={batch_id - 1}/_latest"
        max_event_time = (
            int(storage.read_text(prev_marker_path)) if batch_id else _MIN_TIME_SENTINEL
        )
        reason = (
            when(~is_received_at_or_after(-self._head_start), "early")
            .when(is_late(self._grace), "late")
            .when(
                hour_start + clock.SECONDS_PER_HOUR + self._delay <= max_event_time,
                "closed",
            )
        )
        received_at = clock.epoch_seconds("received_at")
        event_time = greatest(
            least(received_at, hour_start + (clock.SECONDS_PER_HOUR - 1)), hour_start
        )
        events = self._ledger.admit(
            messages, parse_timestamped_events(messages), batch_id
        )
        events = events.withColumn("reason", reason)
        on_time_events, (views, clicks, _) = (
            events.filter("reason IS NULL"),
            hourly_metric_aggs(),
        )
        user_metrics = on_time_events.groupBy(
            clock.epoch_hour(), *self._fields, "user_id"
        ).agg(views, clicks, F.max(event_time).alias("second"))
        with cached(events), storage.staging() as staging:
            events.dropna(subset="reason").hint("rebalance").write.parquet(
                f"{staging}/excluded"
            )
            user_metrics.write.parquet(f"{staging}/reduced")
            [max_event_time] = on_time_events.agg(
                greatest(F.max(event_time), lit(max_event_time))
            ).first()
            storage.write_text(f"{staging}/reduced/_latest", str(max_event_time))
            for table in ("excluded", "reduced"):
                if not storage.exists(
                    target := f"{self.root}/{table}/batch={batch_id}"
                ):
                    storage.move(f"{staging}/{table}", target)


class ProvisionalStats(LiveJob):
    """Metrics by placement and by page for the current hour, published on every micro-batch.

    Only updated rows are appended, and readers select the latest version per key. Past hours keep
    their last provisional metrics until the batch reports provide the final values.
    """

    def __init__(self, spark: SparkSession, root: str, **tolerances: int):
        super().__init__(spark, root, GROUPING_FIELDS, **tolerances)

    def figures(self, user_metrics: DataFrame) -> DataStreamWriter:
        """Aggregate by hour, deduplicating users per group as streaming has no distinct count."""
        field_values = create_map(
            *(item for name in GROUPING_FIELDS for item in (lit(name), name))
        )
        group_keys = ["grouping_field", "key_value", "hour", "hour_start"]
        exploded_df = (
            user_metrics.select(
                "*", explode(field_values).alias("grouping_field", "key_value")
            )
            .withColumn(
                "hour_start", timestamp_seconds(col("hour") * clock.SECONDS_PER_HOUR)
            )
            .withWatermark(
                "hour_start", f"{clock.SECONDS_PER_HOUR + self._delay} seconds"
            )
        )
        new_users = exploded_df.select(*group_keys, "user_id").dropDuplicates()
        stats = (
            exploded_df.select(*group_keys, "views", "clicks")
            .unionByName(new_users, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                *sum_columns("views", "clicks"),
                count("user_id").alias("distinct_users"),
            )
        )
        updates = stats.select("*", clock.hour_to_epoch_day()).drop("hour_start")
        return updates.writeStream.outputMode("update").foreachBatch(self._publish)

    def read(self, hour: int | None = None) -> DataFrame:
        """Return the latest metrics for all hours, or one epoch ``hour`` with partition pruning."""
        schema = f"grouping_field string, key_value string, {_HOURLY_COLUMNS}, version bigint"
        df = read_table_or_empty(self.spark, self._path, schema)
        if hour is not None:
            df = df.filter((df.day == hour // clock.HOURS_PER_DAY) & (df.hour == hour))
        latest_metrics = (max_by(name, "version").alias(name) for name in _METRICS)
        return clock.label_hours(
            df.groupBy("grouping_field", "key_value", "hour").agg(*latest_metrics)
        )

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        versioned_df = updates.withColumn("version", lit(batch_id).cast("bigint"))
        versioned_df.write.parquet(self._path, mode="append", partitionBy="day")


class ClosedHours(LiveJob):
    """Appends each hour's statistics by ``field`` once, when the watermark has passed the hour."""

    def __init__(self, spark: SparkSession, root: str, field: str, **tolerances: int):
        self._field = check_grouping_field(field)
        super().__init__(spark, root, [field], **tolerances)

    def figures(self, user_metrics: DataFrame) -> DataStreamWriter:
        """Aggregate per user in each open hourly window, then roll up to count distinct users."""
        window_start = unix_seconds("window.start")
        closed_hours = (
            user_metrics.withColumn("event_time", timestamp_seconds("second"))
            .withWatermark("event_time", f"{self._delay} seconds")
            .groupBy(window("event_time", "1 hour"), self._field, "user_id")
            .agg(*sum_columns("views", "clicks"))
            .groupBy("window", self._field)
            .agg(
                *sum_columns("views", "clicks"),
                count("user_id").alias("distinct_users"),
            )
            .select("*", clock.epoch_hour(window_start), clock.epoch_day(window_start))
            .drop("window")
        )
        return (
            closed_hours.writeStream.format("parquet")
            .partitionBy("day")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        metrics = read_table_or_empty(
            self.spark, self._path, f"{self._field} string, {_HOURLY_COLUMNS}"
        )
        return clock.label_hours(metrics.drop("day"))
