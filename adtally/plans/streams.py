"""Plans that run the streaming jobs on archived data and audit the topic.

Each archive is replayed in increments. Jobs that merge into tables stop after each increment and
resume from their checkpoint; low-latency jobs keep running as the increments arrive.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import topic_audit
from adtally.sources import landing
from adtally.sources.replay import replay_deliveries, replay_messages
from adtally.sources.tables import ad_events, batch_files, batch_lines, event_messages
from adtally.sources.topic import read_spool_stream
from adtally.streaming.bursts import ClickBursts
from adtally.streaming.folder import FolderStats
from adtally.streaming.hybrid import HybridStats
from adtally.streaming.ingest import TopicIngest
from adtally.streaming.job import StreamJob
from adtally.streaming.live import ClosedHours, ProvisionalStats
from adtally.streaming.stats import (
    ApproxHourlyStats,
    FilteredDailyStats,
    HourlyStats,
    HourlyStatsWithCutoff,
)
from adtally.workspace import new_folder


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated topic messages into a typed table and return its rows."""
    return _consume(TopicIngest(spark, _create_stream_root(spark)), data_dir)


def hourly_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly placement metrics from the topic, including all late events."""
    return _consume(
        HourlyStats(spark, _create_stream_root(spark), "placement_id"), data_dir
    )


def hourly_stats_stream_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly placement metrics with a ten-minute grace period, plus late event counts."""
    return _consume(
        HourlyStatsWithCutoff(spark, _create_stream_root(spark), "placement_id"),
        data_dir,
    )


def closed_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly placement metrics as the watermark closes each window, with bounded state."""
    return _run_on_replayed_topic(
        ClosedHours(spark, _create_stream_root(spark), "placement_id"), data_dir
    )


def daily_stats_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily page metrics into a serving table, using topic events with a user and page."""
    return _consume(
        FilteredDailyStats(spark, _create_stream_root(spark), "page_id"), data_dir
    )


def hourly_users_stream_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly page metrics from the topic, estimating user counts to avoid storing IDs."""
    return _consume(
        ApproxHourlyStats(spark, _create_stream_root(spark), "page_id"), data_dir
    )


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users with at least five clicks in a five-minute window."""
    return _consume(ClickBursts(spark, _create_stream_root(spark)), data_dir)


def hybrid_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly placement metrics from batches, using the topic for hours with no batch."""
    job = HybridStats(spark, _create_stream_root(spark), "placement_id")
    job.load_batches(batch_files(spark, data_dir), ad_events(spark, data_dir))
    return _consume(job, data_dir)


def live_provisional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a live consumer's provisional placement and page metrics once the topic is drained."""
    return _run_on_replayed_topic(
        ProvisionalStats(spark, _create_stream_root(spark)), data_dir
    )


def batch_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly page metrics as CSV files arrive in a watched landing directory."""
    landing_dir = new_folder(spark, "landing")
    increments = replay_deliveries(
        batch_files(spark, data_dir), batch_lines(spark, data_dir), landing_dir
    )
    job = FolderStats(spark, _create_stream_root(spark), "page_id")
    return _process_increments(job, landing.watch(spark, landing_dir), increments)


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events missing from the topic and from the batch files, per hour and placement."""
    messages = event_messages(spark, data_dir)
    events = ad_events(spark, data_dir)
    return topic_audit.reconcile_with_batches(messages, events)


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were never consumed and should be replayed."""
    return topic_audit.find_offset_gaps(event_messages(spark, data_dir))


def stream_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quantiles, used to choose the allowed lateness of hourly windows."""
    return topic_audit.compute_delay_quantiles(event_messages(spark, data_dir))


def _create_stream_root(spark: SparkSession) -> str:
    return new_folder(spark, "stream")


def _replay_topic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Iterator[int]]:
    """Return a message stream and an iterator that appends one increment to it per step."""
    spool_dir = new_folder(spark, "spool")
    return read_spool_stream(spark, spool_dir), replay_messages(
        event_messages(spark, data_dir), spool_dir
    )


def _consume(job: StreamJob, data_dir: str) -> DataFrame:
    return _process_increments(job, *_replay_topic(job.spark, data_dir))


def _process_increments(
    job: StreamJob, source: DataFrame, increments: Iterator[int]
) -> DataFrame:
    for _ in increments:
        job.catch_up(source)
    return job.read()


def _run_on_replayed_topic(job: StreamJob, data_dir: str) -> DataFrame:
    messages, increments = _replay_topic(job.spark, data_dir)
    with job.running(messages, every="100 milliseconds") as queries:
        for _ in increments:
            for query in queries:
                query.processAllAvailable()
    return job.read()
