"""Ingest the event topic into a typed table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from adtally.functions.decoding import parse_event_payloads
from adtally.schemas import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    to_ddl,
)
from adtally.sinks.append_table import AppendTable
from adtally.streaming.job import StreamJob


class TopicIngest(StreamJob):
    """Stores events under ``readable=true`` and raw malformed payloads under ``readable=false``.

    The job is stateless and deduplicates against the target table. Duplicates share the original's
    ``received_at``, so each micro-batch is compared only with the stored IDs in its own time range.
    The same check makes replaying a micro-batch after a failure idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = AppendTable(
            spark,
            f"{root}/messages",
            f"{to_ddl(MESSAGE_SCHEMA)}, {to_ddl(EVENT_SCHEMA)}, readable boolean, received_on date",
            keys=["received_at", *MESSAGE_ID],
            partition_by=["readable", "received_on"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"messages": source.writeStream.foreachBatch(self._store)}

    def read(self) -> DataFrame:
        """Return every consumed message with its ``readable`` flag and event fields."""
        return self._table.read().select(*MESSAGE_ID, "readable", *EVENT_FIELDS)

    def events(self) -> DataFrame:
        """Return the successfully parsed events."""
        return self._table.read().filter(col("readable")).drop("payload", "readable")

    def quarantine(self) -> DataFrame:
        """Return the malformed messages with their raw payloads."""
        return self._table.read().filter(~col("readable")).select(*MESSAGE_SCHEMA.names)

    def _store(self, messages: DataFrame, _batch_id: int) -> None:
        dated_df = messages.withColumn("received_on", col("received_at").cast("date"))
        parsed_df = parse_event_payloads(self._table.unknown(dated_df.distinct()))
        malformed_payload = when(~col("readable"), col("payload"))
        self._table.append(parsed_df.withColumn("payload", malformed_payload))
