"""Track consumed offsets in a bitmap, using one bit per message.

Streaming ``dropDuplicates`` needs a state row per message, and either retains it indefinitely or
drops data behind the watermark. Offsets are dense, so they are packed into 64-bit words instead.
Duplicates share the original's ``received_at``, so each micro-batch only looks up the hours in
which its messages were received.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr

from adtally.functions import clock
from adtally.sinks.journal import Journal

_BITMAP_WORD_INDEX = "shiftright(log_offset, 6)"
_BITMAP_BIT_MASK = "shiftleft(1L, int(log_offset & 63))"


class OffsetLedger:
    """Tracks the offsets consumed by one streaming query, versioned by micro-batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "hour bigint, partition_id bigint, word bigint, bits bigint"
        self._journal = Journal(spark, path, schema, "hour")

    def admit(self, messages: DataFrame, events: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch's offsets and return its distinct, previously unseen events.

        ``events`` must derive from ``messages`` and retain the message IDs. Replaying a
        micro-batch after a failure returns the same result.
        """
        hour = clock.epoch_hour(clock.epoch_seconds("received_at"))
        bitmaps = messages.groupBy(
            hour, "partition_id", expr(_BITMAP_WORD_INDEX).alias("word")
        ).agg(bit_or(expr(_BITMAP_BIT_MASK)).alias("bits"))
        consumed_offsets = self._journal.exchange(bitmaps, batch_id).filter(
            col("version") < batch_id
        )
        join_condition = [
            events.partition_id == consumed_offsets.partition_id,
            expr(_BITMAP_WORD_INDEX) == consumed_offsets.word,
            expr(_BITMAP_BIT_MASK).bitwiseAND(consumed_offsets.bits) != 0,
        ]
        return events.distinct().join(consumed_offsets, join_condition, "left_anti")
