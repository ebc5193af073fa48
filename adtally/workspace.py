"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.session import is_local
from adtally.storage import Storage, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STEPS_PER_CHECKPOINT = 4


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. Cluster sessions must configure one,
    because executors cannot access the driver's local filesystem.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="adtally-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Intended for iterative algorithm state."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def checkpoint_periodically(state: DataFrame, remaining_steps: int) -> DataFrame:
    """Apply :func:`checkpoint` to ``state`` every few iterations and after the final one."""
    return state if remaining_steps % _STEPS_PER_CHECKPOINT else checkpoint(state)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back. Intended for reused results.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for choosing a join strategy. It is retained for the lifetime of the application.
    """
    spark = df.sparkSession
    return _materialise_to_parquet(
        df, Storage(spark, get_shared_root(spark)).temporary_folder()
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    with Storage(spark, get_shared_root(spark)).staging() as staging_dir:
        yield lambda df: _materialise_to_parquet(
            df, f"{staging_dir}/table-{uuid.uuid4().hex}"
        )


def _materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` until the context exits. Lost partitions are recomputed."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()
