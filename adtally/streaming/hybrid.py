"""One hourly table combining the low-latency topic with batch files, the source of truth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adtally.functions import clock
from adtally.functions.measures import hourly_metric_aggs
from adtally.jobs.incremental import group_key_schema
from adtally.operators.batches import get_current_batches
from adtally.sinks.serving_table import ServingTable
from adtally.streaming.stats import HourlyStats


class HybridStats(HourlyStats):
    """Serves each hour from the stream until a non-empty batch is loaded for it, then from batches.

    Batch data replaces the entire hour, so keys seen only in the stream are no longer served.
    """

    def __init__(self, spark: SparkSession, root: str, field: str):
        super().__init__(spark, root, field)
        self._batch_figures = ServingTable(
            spark,
            f"{root}/batch_figures",
            keys=group_key_schema(field, "hour"),
            figures="views bigint, clicks bigint, distinct_users bigint",
        )

    def load_batches(
        self,
        files: DataFrame,
        events: DataFrame,
        date_range: tuple[date, date] | None = None,
    ) -> None:
        """Rebuild the batch metrics from the latest delivery of each batch name.

        Each covered hour aggregates events from all batches, so late-arriving rows are included.
        If an inclusive ``date_range`` is given, only those days are rebuilt.
        """
        batches = get_current_batches(files).select("file_id", "hour")
        covered_hours = batches.join(
            events.select("file_id").distinct(), "file_id"
        ).select("hour")
        days = None
        if date_range:
            first_day, last_day = map(clock.day_number, date_range)
            days = [str(day) for day in range(first_day, last_day + 1)]
            covered_hours = covered_hours.filter(
                clock.hour_to_epoch_day().between(first_day, last_day)
            )
            events = events.filter(clock.within_days(first_day, last_day))
        metrics = (
            events.join(batches, "file_id", "left_semi")
            .groupBy(self.field, clock.epoch_hour())
            .agg(*hourly_metric_aggs())
        )
        # A covered hour with no events keeps one row of null metrics to mark it as covered.
        batch_df = covered_hours.join(metrics, "hour", "left")
        self._batch_figures.replace(
            batch_df.select("*", clock.hour_to_epoch_day()), days
        )

    def read(self) -> DataFrame:
        """Return the combined table, with each row's ``source``: ``batch`` or ``stream``."""
        batch_df = self._batch_figures.read()
        stream_df = self.stats.table.read().join(
            batch_df.select("hour").distinct(), "hour", "left_anti"
        )
        combined_df = (
            batch_df.dropna(subset="views")
            .withColumn("source", lit("batch"))
            .unionByName(stream_df.withColumn("source", lit("stream")))
        )
        return clock.label_hours(combined_df.drop("day"))
