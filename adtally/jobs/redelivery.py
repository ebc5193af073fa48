"""Hourly reports that remain correct when a batch is redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, max_by

from adtally.functions.measures import hourly_metric_aggs
from adtally.operators.batches import filter_valid_batch_names, filter_by_file_ids
from adtally.schemas import check_grouping_field
from adtally.sources.tables import local_table, read_table_or_empty
from adtally.storage import unique_name

_CATALOGUE = "file_id bigint, file_name string, edition string"


class BatchReports:
    """Stores one report per delivery and serves the latest one for each batch name.

    Reports are written first and then committed to a small catalogue. Readers go through the
    catalogue, so a batch switches atomically to its new report, even an empty one, and partial
    writes are never visible. Reports for other batch names are not rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, field: str):
        self._spark = spark
        self._field = check_grouping_field(field)
        self._reports = f"{root}/reports"
        self._catalogue = f"{root}/catalogue"

    def publish(self, files: DataFrame, events: DataFrame) -> None:
        """Publish reports for the ``files`` that have a valid batch name and are not yet stored."""
        version = unique_name()
        new_entries = (
            filter_valid_batch_names(files)
            .join(self._read_catalogue(), "file_id", "left_anti")
            .select("file_id", "file_name", lit(version))
            .collect()
        )
        if not new_entries:
            return
        (
            filter_by_file_ids(events, [entry.file_id for entry in new_entries])
            .groupBy("file_id", self._field)
            .agg(*hourly_metric_aggs())
            .sortWithinPartitions("file_id")
            .write.parquet(f"{self._reports}/edition={version}")
        )
        new_entries_df = local_table(self._spark, new_entries, _CATALOGUE)
        new_entries_df.coalesce(1).write.parquet(self._catalogue, mode="append")

    def read(self) -> DataFrame:
        """Return the latest report and the delivery count for each batch name."""
        latest_deliveries = (
            self._read_catalogue()
            .groupBy("file_name")
            .agg(
                F.max("file_id").alias("file_id"),
                max_by("edition", "file_id").alias("edition"),
                count_distinct("file_id").alias("deliveries"),
            )
        )
        schema = (
            f"file_id bigint, {self._field} string, views bigint, clicks bigint,"
            " distinct_users bigint, edition string"
        )
        latest_reports = read_table_or_empty(self._spark, self._reports, schema).join(
            latest_deliveries, ["edition", "file_id"]
        )
        return latest_reports.select(
            "file_name",
            self._field,
            "file_id",
            "deliveries",
            "views",
            "clicks",
            "distinct_users",
        )

    def _read_catalogue(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._catalogue, _CATALOGUE)
