"""Streaming sources for event topic messages (see :data:`adtally.schemas.MESSAGE_SCHEMA`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from adtally.functions import clock
from adtally.schemas import MESSAGE_SCHEMA
from adtally.storage import Storage, literal_path

# Default rate limits per micro-batch. Remaining input is deferred to the next one.
MAX_MESSAGES = 100_000_000
MAX_FILES = 10_000

# By default, Spark skips files that are more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_messages: int = MAX_MESSAGES,
    **options: str,
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Additional ``options`` are passed to Spark's Kafka source.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.options(subscribe=topic, startingOffsets="earliest")
    return from_kafka_records(
        reader.option("maxOffsetsPerTrigger", max_messages).load(**options)
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match the message schema."""
    return records_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("log_offset"),
        clock.to_utc_ntz("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def read_spool_stream(
    spark: SparkSession, folder: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Stream messages from Parquet files as they are added to a spool directory."""
    return read_parquet_stream(
        spark, folder, MESSAGE_SCHEMA, maxFilesPerTrigger=max_files
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options: int
) -> DataFrame:
    """Stream rows from all Parquet files arriving under ``folder``, regardless of file age."""
    Storage(spark, folder).make_folder(folder)
    reader = spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, **options
    )
    return reader.parquet(literal_path(folder), recursiveFileLookup=True)
