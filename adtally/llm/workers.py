"""Run vectorised Python functions on Arrow batches of a bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.session import is_local

BATCH_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Apply Python worker defaults to the session without overriding existing settings.

    A function's working memory is tens of times its batch size, so batches are kept small. Arrow
    shares numpy's allocator instead of retaining freed memory in a second pool. In local mode the
    library is put on the workers' ``PYTHONPATH``; on a cluster it must be installed or shipped
    with ``--py-files``.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if is_local(spark):
        environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
    batches_per_group: int = 1,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column lists matching ``schema``.

    Batches are concatenated ``batches_per_group`` at a time, for functions that benefit from
    larger inputs.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks, so return memory freed by earlier tasks to the OS.
        pa.default_memory_pool().release_unused()
        groups = batched(
            (batch for batch in batches if batch.num_rows), batches_per_group
        )
        for columns in func(map(pa.concat_batches, groups)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    batches_per_group: int = 1,
) -> DataFrame:
    """Apply ``func`` to each batch. It must return a list of columns matching ``schema``."""
    return map_partitions(
        df, lambda batches: map(func, batches), schema, batches_per_group
    )
