"""Readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from adtally.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from adtally.session import tune_file_listing
from adtally.storage import Storage, literal_path

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, batch_type string, input_path string,"
    " grouping_field string, log_day string"
)


def ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed but uncleaned events, each with the ``file_id`` of its source delivery."""
    schema = StructType([StructField("file_id", LongType()), *EVENT_SCHEMA])
    return _read(spark, data_dir, "ad_events", schema)


def batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per file delivery to a day directory. ``file_id`` increases over time."""
    schema = (
        "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz,"
        " header_line string"
    )
    return _read(spark, data_dir, "batch_files", schema)


def batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of delivered files, excluding headers."""
    return _read(
        spark, data_dir, "batch_lines", "line_id bigint, file_id bigint, line string"
    )


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event topic archive, which may contain duplicate messages."""
    return _read(spark, data_dir, "event_messages", MESSAGE_SCHEMA)


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report job requests submitted by operators, with unvalidated arguments."""
    return _read(spark, data_dir, "run_requests", REQUEST_SCHEMA)


def run_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines of previous runs. ``line_id`` increases over time."""
    return _read(spark, data_dir, "run_log_lines", "line_id bigint, line string")


def local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that Spark knows its exact size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    empty_df = local_table(spark, [], schema)
    if not Storage(spark, path).exists(path):
        return empty_df
    with tune_file_listing(spark):
        return (
            spark.read.schema(schema)
            .parquet(literal_path(path))
            .select(*empty_df.columns)
        )


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
