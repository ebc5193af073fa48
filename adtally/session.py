"""SparkSession helpers. Library functions accept any session and never stop it."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str) -> SparkSession:
    """Get or create the CLI session. The launcher configures the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tune_small_file_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE coalescing to keep writes parallel when file count, not size, drives the cost."""
    return fallback_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    )


def tune_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune partition discovery to list up to a few days of hourly paths on the driver.

    Larger listings use one task per core instead of one per path.
    """
    n_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores),
    }
    return fallback_settings(spark, settings)
