"""Audit archived topic messages for data loss, offset gaps and ingestion delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    percentile_approx,
    shiftright,
    struct,
    try_divide,
    unix_date,
    when,
)

from adtally.functions import clock
from adtally.functions.decoding import parse_event_payloads
from adtally.schemas import EVENT_FIELDS, MESSAGE_ID
from adtally.workspace import materialize

# Event timestamps are 32-bit epoch seconds, so they fall within this many days of the Unix epoch.
_MAX_EVENT_DAYS = 2**31 // clock.SECONDS_PER_DAY + 1


def reconcile_with_batches(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count events in both sources, in batch only and in the stream only, per hour and placement.

    Rows that match on all six fields are treated as one event. Only days on which the topic
    received messages are compared; filtering on those days avoids scanning the full history.
    """
    received_days = messages.select(
        unix_date(col("received_at").cast("date")).alias("day")
    )
    days = [
        row.day
        for row in received_days.filter(F.abs("day") <= _MAX_EVENT_DAYS)
        .distinct()
        .collect()
    ]
    in_range = clock.within_days(min(days, default=0), max(days, default=0))
    day_filter = in_range & clock.epoch_day().isin(days)

    batch_events = events.select(*EVENT_FIELDS, lit(True).alias("batch"))
    stream_events = parse_event_payloads(messages).select(
        *EVENT_FIELDS, lit(False).alias("batch")
    )
    in_batch = col("in_batch")
    in_stream = col("in_stream")
    return (
        batch_events.unionByName(stream_events)
        .filter(day_filter)
        .groupBy(*EVENT_FIELDS)
        .agg(
            bool_or("batch").alias("in_batch"),
            bool_or(~col("batch")).alias("in_stream"),
        )
        .groupBy(clock.epoch_hour(), "placement_id")
        .agg(
            count_if(in_batch & in_stream).alias("in_both"),
            count_if(~in_stream).alias("only_batch"),
            count_if(~in_batch).alias("only_stream"),
            try_divide(count_if(~in_stream), count_if(in_batch)).alias(
                "stream_loss_rate"
            ),
        )
        .transform(clock.label_hours)
        .drop("end_time_utc")
    )


def find_offset_gaps(messages: DataFrame, block_bits: int = 20) -> DataFrame:
    """Find ranges of missing offsets between consumed messages in each topic partition.

    To avoid sorting an entire partition, adjacent messages are compared within blocks of
    ``2**block_bits`` offsets, then across blocks using each block's first and last message.
    """
    offsets = (
        messages.groupBy(*MESSAGE_ID)
        .agg(F.min("received_at").alias("received_at"))
        .select(
            "partition_id",
            shiftright("log_offset", block_bits).alias("block"),
            struct("log_offset", "received_at").alias("message"),
        )
    )
    block_window = Window.partitionBy("partition_id", "block").orderBy(
        "message.log_offset"
    )
    adjacent_messages = offsets.select(
        "*",
        lag("message").over(block_window).alias("before"),
        lead("block").over(block_window).isNull().alias("ends_block"),
    )
    n_missing = col("message.log_offset") - col("before.log_offset") - 1
    starts_block = col("before").isNull()
    gaps_and_boundaries = materialize(
        adjacent_messages.filter(starts_block | col("ends_block") | (n_missing > 0))
    )

    partition_window = Window.partitionBy("partition_id").orderBy("message.log_offset")
    cross_block_pairs = gaps_and_boundaries.filter(
        starts_block | col("ends_block")
    ).withColumn("before", when(starts_block, lag("message").over(partition_window)))
    gap_seconds = clock.epoch_seconds("message.received_at") - clock.epoch_seconds(
        "before.received_at"
    )
    return (
        gaps_and_boundaries.unionByName(cross_block_pairs)
        .filter(n_missing > 0)
        .select(
            "partition_id",
            (col("before.log_offset") + 1).alias("first_missing"),
            (col("message.log_offset") - 1).alias("last_missing"),
            n_missing.alias("n_missing"),
            gap_seconds.alias("gap_seconds"),
        )
    )


def compute_delay_quantiles(
    messages: DataFrame, delay_threshold: int = 600, accuracy: int = 2000
) -> DataFrame:
    """Compute event-to-topic delay quantiles, in seconds, per partition and day received.

    Counts are exact. Each quantile is an observed delay with a relative rank error of at most
    ``1 / accuracy``.
    """
    received_ts = clock.epoch_seconds("received_at")
    delay = (received_ts - col("timestamp")).alias("delay")
    delays = (
        parse_event_payloads(messages)
        .dropna(subset="timestamp")
        .select(*MESSAGE_ID, clock.epoch_day(received_ts), delay)
        .distinct()
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], accuracy
    )
    summary = delays.groupBy("partition_id", "day").agg(
        count("*").alias("n_messages"),
        count_if(col("delay") > delay_threshold).alias(f"n_over_{delay_threshold}"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
    return clock.label_days(summary)
