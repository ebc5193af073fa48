"""Readers for a corpus's Parquet tables, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
)

from adtally.llm.joins import broadcast_if_small


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def with_row_index(df: DataFrame, column_name: str) -> DataFrame:
    """Set ``column_name`` to each row's zero-based index in write order.

    Spark reads a table's files in arbitrary order, so file-backed rows are ordered by the numbers
    in the file name, then by row index. Other rows are ordered by partition, and their order must
    be deterministic.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        part, index = metadata["file_path"], metadata["row_index"]
        # Part numbers are only padded to five digits, so "part-100000" sorts before "part-99999".
        part_number = regexp_extract("part", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
        window = Window.orderBy(part_number, length("part"), "part")
    except AnalysisException:
        part, index = spark_partition_id(), monotonically_increasing_id() % 2**33
        window = Window.orderBy("part")
    indexed_df = df.select(
        part.alias("part"), index.alias("index"), struct("*").alias("row")
    )
    offset = F.sum("count").over(window) - col("count")
    offsets_df = broadcast_if_small(
        indexed_df.groupBy("part").count().withColumn("before", offset), "part"
    )
    row = col("row").withField(column_name, col("before") + col("index"))
    return indexed_df.join(offsets_df, "part").select(row.alias("row")).select("row.*")
