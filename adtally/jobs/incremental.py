"""Incrementally updated statistics with exact distinct user counts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from adtally.functions import clock
from adtally.functions.measures import (
    DAILY_METRIC_NAMES,
    is_view,
    to_indicator,
    sum_columns,
)
from adtally.schemas import check_grouping_field
from adtally.sinks.journal import Journal
from adtally.sinks.periods import Period, collect_periods
from adtally.sinks.serving_table import ServingTable
from adtally.workspace import cached


class Metric(NamedTuple):
    """An integer metric that aggregates ``amount`` per group with an associative ``combine``."""

    name: str
    amount: Column
    combine: Callable[[Column | str], Column] = F.sum


def group_key_schema(field: str, period: Period) -> str:
    """Return the key column DDL for a metrics table grouped by ``field`` and epoch hour or day."""
    hour_columns = ["hour bigint"] if period == "hour" else []
    return ", ".join(
        [f"{check_grouping_field(field)} string", *hour_columns, "day bigint"]
    )


class IncrementalStats:
    """Maintains ``views``, ``clicks`` and ``distinct_users`` per ``field`` and event-time period.

    The optional ``event_filter`` applies to these three metrics, but not to ``extras``.

    Distinct counts are not additive, so a journal stores each group's deduplicated users. A merge
    appends only users new to their group, and reads and rewrites only the affected hours or days.

    The metrics table is committed last, and journal entries newer than its version are ignored.
    This makes merges idempotent: they can be replayed or retried without double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        field: str,
        period: Period,
        event_filter: Column | None = None,
        extras: Sequence[Metric] = (),
    ):
        self._counted = lit(True) if event_filter is None else event_filter
        self._figures = [
            Metric("views", to_indicator(self._counted & is_view())),
            Metric("clicks", when(self._counted, col("event_type"))),
            *extras,
        ]
        metric_names = [
            "views",
            "clicks",
            "distinct_users",
            *(metric.name for metric in extras),
        ]
        metric_schema = ", ".join(f"{name} bigint" for name in metric_names)
        key_schema = group_key_schema(field, period)
        self.table = ServingTable(
            spark, f"{root}/figures", key_schema, metric_schema, period
        )
        self._users = Journal(
            spark, f"{root}/users", f"{key_schema}, user_id string", period
        )

    def merge(self, events: DataFrame, version: int) -> None:
        """Merge a batch of events; a no-op unless ``version`` is newer than the table's version."""
        if self.table.has_reached(version):
            return
        user_stats = self._per_user(events)
        merge_aggs = [
            metric.combine(metric.name).alias(metric.name) for metric in self._figures
        ]
        with cached(user_stats):
            periods = collect_periods(user_stats, self.table.period)
            existing_users = self._users.read(periods).filter(
                col("version") <= self.table.version
            )
            join_conditions = [
                existing_users[key].eqNullSafe(user_stats[key])
                for key in (*self.table.keys, "user_id")
            ]
            unmatched_users = user_stats.dropna(subset="user_id").join(
                existing_users, join_conditions, "left_anti"
            )
            new_users = self._users.append(unmatched_users, version).withColumn(
                "distinct_users", lit(1)
            )
            changes = user_stats.withColumn("distinct_users", lit(0))
            changes = changes.unionByName(new_users, allowMissingColumns=True)
            self.table.upsert(
                changes, periods, [*merge_aggs, *sum_columns("distinct_users")], version
            )

    def _per_user(self, events: DataFrame) -> DataFrame:
        user_id = when(self._counted, col("user_id")).alias("user_id")
        return (
            events.select("*", clock.epoch_hour(), clock.epoch_day())
            .groupBy(*self.table.keys, user_id)
            .agg(
                *(
                    metric.combine(metric.amount).alias(metric.name)
                    for metric in self._figures
                )
            )
        )


class DeliveredDailyStats:
    """A daily metrics table that incrementally ingests whole files in ``file_id`` order."""

    def __init__(self, spark: SparkSession, root: str, field: str):
        last_file_metric = Metric("last_file_id", col("file_id"), F.max)
        self._stats = IncrementalStats(
            spark, root, field, "day", extras=[last_file_metric]
        )

    def merge(self, events: DataFrame) -> None:
        """Merge the ``events`` whose ``file_id`` is greater than the last merged file ID."""
        high_water_mark = self._stats.table.version
        if high_water_mark is not None:
            events = events.filter(col("file_id") > high_water_mark)
        [last_file_id] = events.agg(F.max("file_id")).first()
        if last_file_id is not None:
            self._stats.merge(events, last_file_id)

    def read(self) -> DataFrame:
        """Return the daily report columns and the ID of the last file contributing to each row."""
        return clock.label_days(self._stats.table.read()).withColumnsRenamed(
            DAILY_METRIC_NAMES
        )
