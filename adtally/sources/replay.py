"""Replay archived deliveries and messages for backfills and test runs.

Rows are replayed exactly as archived. They are staged once and then moved into the watched
directory, so jobs never see a partially written file. Every delivery is written as a directory
of part files, each with its header; a delivery with no archived lines contains only the header.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from adtally.functions import clock
from adtally.functions.measures import to_indicator
from adtally.session import tune_small_file_writes
from adtally.sources.tables import local_table
from adtally.storage import Storage, parallel_map, encode_path_segment, unique_name

# About 128 MB of text per part file, written by a single task.
LINES_PER_PART = 2_500_000

MIN_MESSAGES_PER_FILE = 10_000
INCREMENTS = 3


def replay_events(
    events_df: DataFrame, increments: int = INCREMENTS
) -> Iterator[DataFrame]:
    """Yield loaded events in increments of complete deliveries, in ``file_id`` order."""
    file_ids = sorted(
        row.file_id for row in events_df.select("file_id").distinct().collect()
    )
    for chunk in filter(None, _split_evenly(file_ids, increments)):
        yield events_df.filter(col("file_id").between(chunk[0], chunk[-1]))


def replay_messages(
    messages: DataFrame, spool: str, increments: int = INCREMENTS
) -> Iterator[int]:
    """Write messages to a spool directory in arrival order, yielding after each increment."""
    received_seconds = clock.epoch_seconds("received_at")
    quantiles = [i / increments for i in range(increments)]
    bounds, n_messages = messages.agg(
        percentile_approx(received_seconds, quantiles), count("*")
    ).first()
    if not n_messages:
        return
    # Write multiple files per core for each increment, so that reading it uses all cores.
    n_files = 2 * increments * messages.sparkSession.sparkContext.defaultParallelism
    records_per_file = max(n_messages // n_files, MIN_MESSAGES_PER_FILE)
    increment = sum(
        to_indicator(col("received_at") >= clock.from_epoch_seconds(lit(bound)))
        for bound in bounds
    )
    storage = Storage(messages.sparkSession, spool)
    with storage.staging() as staging_dir:
        writer = messages.withColumn("increment", increment).write.partitionBy(
            "increment"
        )
        writer.option("maxRecordsPerFile", records_per_file).parquet(staging_dir)
        partitions = storage.partitions(staging_dir)
        for increment_id in sorted(map(int, partitions)):
            storage.move(
                partitions[str(increment_id)], f"{storage.root}/{unique_name()}"
            )
            yield increment_id


def land_deliveries(
    files: DataFrame, lines_df: DataFrame, root: str, flat: bool = False
) -> None:
    """Write deliveries to ``<root>/<folder>/<file name>``, which must be unique per delivery.

    If ``flat`` is set, the day directories are omitted.
    """
    segments = ("file_name",) if flat else ("folder", "file_name")
    for _ in _land_in_waves(files, lines_df, root, waves=1, segments=segments):
        pass


def replay_deliveries(
    files: DataFrame, lines_df: DataFrame, root: str, waves: int = INCREMENTS
) -> Iterator[int]:
    """Replay deliveries in order, split into ``waves`` increments, yielding after each one.

    Each delivery is written to ``<root>/<folder>/<file id>/<file name>``, so consumers watching
    the directory see a redelivery as a new file.
    """
    return _land_in_waves(
        files, lines_df, root, waves, segments=("folder", "file_id", "file_name")
    )


def _land_in_waves(
    files: DataFrame,
    lines_df: DataFrame,
    root: str,
    waves: int,
    segments: tuple[str, ...],
) -> Iterator[int]:
    storage = Storage(files.sparkSession, root)
    storage.make_folder(storage.root)
    n_parts = greatest(ceil(col("n_lines") / LINES_PER_PART), lit(1))
    line_counts_df = lines_df.groupBy("file_id").agg(count("*").alias("n_lines"))
    deliveries_df = files.join(line_counts_df, "file_id", "left").select(
        "file_id", "folder", "file_name", "header_line", n_parts.alias("n_parts")
    )
    deliveries = sorted(deliveries_df.collect())
    with storage.staging() as staging_dir:
        _write_parts(
            local_table(files.sparkSession, deliveries, deliveries_df.schema),
            lines_df,
            staging_dir,
        )
        partitions = storage.partitions(staging_dir)

        def publish_delivery(delivery: Row) -> None:
            values = (delivery[segment] for segment in segments)
            path_segments = (
                encode_path_segment(value) if isinstance(value, str) else str(value)
                for value in values
            )
            first_dir, *other_dirs = (
                partitions[f"{delivery.file_id}.{n}"] for n in range(delivery.n_parts)
            )
            for part_number, folder in enumerate(other_dirs, start=1):
                [part] = storage.entries(folder)
                storage.move(part.path, f"{first_dir}/part-{part_number:05d}.txt")
            storage.move(first_dir, "/".join([storage.root, *path_segments]))

        for increment_id, chunk in enumerate(_split_evenly(deliveries, waves)):
            parallel_map(publish_delivery, chunk)
            yield increment_id


def _split_evenly[Item](items: list[Item], n_chunks: int) -> list[list[Item]]:
    """Split ``items`` into ``n_chunks`` contiguous chunks of roughly equal size."""
    bounds = (len(items) * i // n_chunks for i in range(n_chunks + 1))
    return [items[start:end] for start, end in pairwise(bounds)]


def _write_parts(deliveries_df: DataFrame, lines_df: DataFrame, folder: str) -> None:
    """Write each part of each delivery as one text file that starts with the header."""
    headers_df = deliveries_df.select(
        "file_id",
        explode(sequence(lit(0), col("n_parts") - 1)).alias("part"),
        coalesce("header_line", lit("")).alias("line"),
    )
    body_df = lines_df.join(deliveries_df, "file_id").select(
        "file_id", pmod(xxhash64("line_id"), "n_parts").alias("part"), "line", "line_id"
    )
    parts_df = (
        body_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumn("part", concat_ws(".", "file_id", "part"))
        .repartition("part")
        .sortWithinPartitions("part", asc_nulls_first("line_id"))
        .select("part", "line")
    )
    writer = parts_df.write.option("maxRecordsPerFile", 0).partitionBy("part")
    with tune_small_file_writes(lines_df.sparkSession):
        writer.text(folder, compression="none")
