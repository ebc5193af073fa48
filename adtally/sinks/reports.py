"""CSV report sink that writes to ``<root>/<hourly|daily>/<grouping field>/<period>_stats.csv``.

By default, a report of any size is a directory of part files, each with a header row. With
``single_file``, it is always one file written by a single task.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import attrgetter
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, url_encode

from adtally.functions.decoding import CSV_DIALECT
from adtally.schemas import GROUPING_FIELDS, report_schema
from adtally.session import tune_small_file_writes, tune_file_listing
from adtally.sources.tables import local_table
from adtally.storage import (
    Storage,
    parallel_map,
    literal_path,
    encode_path_segment,
    unique_name,
)

REPORT_SUFFIX = "_stats.csv"

_CSV_OPTIONS = {**CSV_DIALECT, "header": "true", "lineSep": "\n"}
_REPORT_TYPE_KEY = attrgetter("batch_type", "grouping_field")


@dataclass(frozen=True)
class Report:
    """A report identifier. ``period`` is ``yyyy-MM-ddTHH-00-00`` (hourly) or a date (daily)."""

    batch_type: str
    grouping_field: str
    period: str

    @property
    def name(self) -> str:
        return encode_path_segment(self.period) + REPORT_SUFFIX


class ReportFolder:
    """A report store that stages writes and renames them into place, so failures corrupt nothing.

    The previous version is backed up under ``<root>/replacing`` until the new one is in place,
    then archived to ``<root>/replaced``; published reports are never deleted. Only one writer at
    a time is supported per batch type and grouping field.
    """

    def __init__(self, spark: SparkSession, root: str, single_file: bool = False):
        self._spark = spark
        self._storage = Storage(spark, root)
        self._single_file = single_file

    def path(self, report: Report) -> str:
        """Return the path the report is published to."""
        return f"{self._storage.root}/{report.batch_type}/{report.grouping_field}/{report.name}"

    def recover(self, batch_type: str, field: str) -> None:
        """Restore backed-up reports that were never replaced and archive the other backups."""
        storage = self._storage
        subdir = f"{batch_type}/{field}"
        if not storage.exists(backup_root := f"{storage.root}/replacing/{subdir}"):
            return
        for backup_dir in storage.entries(backup_root):
            for backup in storage.entries(backup_dir.path):
                if not storage.exists(
                    target := f"{storage.root}/{subdir}/{backup.name}"
                ):
                    storage.move(backup.path, target)
            storage.move(
                backup_dir.path, f"{storage.root}/replaced/{subdir}/{backup_dir.name}"
            )

    def publish(self, reports: Collection[Report], df: DataFrame) -> list[Report]:
        """Overwrite only ``reports`` with their rows from ``df`` and return the empty reports.

        ``df`` must contain ``period``, ``grouping_field``, ``key_value`` and the metric columns.
        It is evaluated once per grouping field. Empty reports are written with only a header.
        """
        non_empty = set()
        for (batch_type, field), group in groupby(
            sorted(reports, key=_REPORT_TYPE_KEY), _REPORT_TYPE_KEY
        ):
            stats_df = df.filter(col("grouping_field") == field)
            stats_df = stats_df.withColumnRenamed("key_value", field)
            non_empty |= self._replace(
                batch_type, field, stats_df, col("period"), list(group)
            )
        return [report for report in reports if report not in non_empty]

    def publish_periods(
        self, batch_type: str, field: str, stats_df: DataFrame, period: Column
    ) -> None:
        """Publish one report per ``period``. ``stats_df`` must contain the report columns."""
        self._replace(batch_type, field, stats_df, period, [])

    def read(self, batch_type: str, field: str) -> DataFrame:
        """Read all published reports for a batch type and grouping field."""
        folder = f"{self._storage.root}/{batch_type}/{field}"
        if not self._storage.exists(folder):
            return local_table(self._spark, [], report_schema(batch_type, field))
        return self._read(folder, batch_type, field)

    def read_report(self, report: Report) -> DataFrame:
        """Read a single published report."""
        return self._read(self.path(report), report.batch_type, report.grouping_field)

    def read_all_fields(self, batch_type: str) -> DataFrame:
        """Read all reports of a batch type, keyed by ``grouping_field`` and ``key_value``."""
        dfs = (
            self.read(batch_type, field)
            .select(lit(field).alias("grouping_field"), "*")
            .withColumnRenamed(field, "key_value")
            for field in GROUPING_FIELDS
        )
        return reduce(DataFrame.unionByName, dfs)

    def _read(self, path: str, batch_type: str, field: str) -> DataFrame:
        # Unquoted empty fields are always read as null. Use a nullValue that cannot match any ID
        # so that Spark does not also read a quoted empty ID as null.
        options = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
        reader = self._spark.read.schema(report_schema(batch_type, field)).options(
            **options
        )
        with tune_file_listing(self._spark):
            return reader.csv(
                literal_path(path), multiLine=True, recursiveFileLookup=True
            )

    def _replace(
        self,
        batch_type: str,
        field: str,
        df: DataFrame,
        period: Column,
        reports: list[Report],
    ) -> set[Report]:
        """Publish ``reports`` (all in ``df`` if none are given) and return the non-empty ones."""
        storage = self._storage
        backup_dir = f"{storage.root}/replacing/{batch_type}/{field}/{unique_name()}"
        header = ",".join(report_schema(batch_type, field).names) + "\n"

        def publish_report(report: Report) -> None:
            if (staged_path := staged_paths.get(report)) is None:
                staged_path = f"{staging_dir}/{report.name}"
                storage.create(f"{staged_path}/part-00000.csv", header)
            if self._single_file:
                [staged_path] = (part.path for part in storage.entries(staged_path))
            if storage.exists(target := self.path(report)):
                storage.move(target, f"{backup_dir}/{report.name}")
            storage.move(staged_path, target)

        self.recover(batch_type, field)
        with storage.staging() as staging_dir:
            staged_paths = self._write_drafts(
                batch_type, field, df, period, staging_dir
            )
            try:
                parallel_map(publish_report, reports or staged_paths)
            finally:
                self.recover(batch_type, field)
        return set(staged_paths)

    def _write_drafts(
        self, batch_type: str, field: str, df: DataFrame, period: Column, folder: str
    ) -> dict[Report, str]:
        """Stage the reports in ``folder`` and return the path of each.

        The rebalance hint keeps a small report in one task and splits a large one across tasks.
        """
        report_name = concat(url_encode(period), lit(REPORT_SUFFIX)).alias("report")
        output_df = df.select(*report_schema(batch_type, field).names, report_name)
        if self._single_file:
            writer = output_df.repartition("report").write.option(
                "maxRecordsPerFile", 0
            )
        else:
            writer = output_df.hint("rebalance", "report").write
        with tune_small_file_writes(self._spark):
            writer.partitionBy("report").options(**_CSV_OPTIONS).csv(folder)
        return {
            Report(
                batch_type, field, unquote_plus(name.removesuffix(REPORT_SUFFIX))
            ): staged_path
            for name, staged_path in self._storage.partitions(folder).items()
        }
