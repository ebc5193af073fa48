"""Parse events from topic messages and detect late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from adtally.functions import clock
from adtally.functions.decoding import parse_event_payloads

# Allowed lateness after an hour ends, for jobs that finalize hourly windows.
GRACE_PERIOD_SECONDS = 600


def parse_topic_events(messages_df: DataFrame) -> DataFrame:
    """Parse the six event fields and drop malformed messages. Does not deduplicate."""
    return (
        parse_event_payloads(messages_df)
        .filter(col("readable"))
        .drop("payload", "readable")
    )


def parse_timestamped_events(messages_df: DataFrame) -> DataFrame:
    """Parse events with :func:`parse_topic_events` and drop those with a null timestamp."""
    return parse_topic_events(messages_df).dropna(subset="timestamp")


def is_received_at_or_after(seconds: int) -> Column:
    """Check if the broker received an event at least ``seconds`` after the start of its hour."""
    return col("received_at") >= clock.from_epoch_seconds(
        clock.epoch_hour() * clock.SECONDS_PER_HOUR + seconds
    )


def is_late(grace_seconds: int) -> Column:
    """Check if the broker received an event at least ``grace_seconds`` after its hour ended."""
    return is_received_at_or_after(clock.SECONDS_PER_HOUR + grace_seconds)
