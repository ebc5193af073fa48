"""Tests for streaming jobs with out-of-order data, duplicates, restarts and failures."""

import os
import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adtally import cli
from adtally.plans import streams_sql
from adtally.schemas import EVENT_HEADER
from adtally.sinks.serving_table import ServingTable
from adtally.sources import landing
from adtally.sources.topic import from_kafka_records, read_spool_stream
from adtally.streaming.bursts import ClickBursts
from adtally.streaming.folder import FolderStats
from adtally.streaming.hybrid import HybridStats
from adtally.streaming.ingest import TopicIngest
from adtally.streaming.ledger import OffsetLedger
from adtally.streaming.live import ClosedHours, ProvisionalStats
from adtally.streaming.stats import (
    ApproxHourlyStats,
    HourlyStats,
    HourlyStatsWithCutoff,
)
from tests.conftest import FAST_CHECKPOINT_SETTINGS
from tests.support.awkward import make_edge_case_tables
from tests.support.failures import stopped_at
from tests.support.tables import (
    NOON,
    Event,
    make_arrow_table,
    to_multiset,
    format_batch_name,
    connect_duckdb,
    make_batch_file_row,
    make_events_df,
    make_df,
    message,
    collect_multiset,
)

METRIC_COLUMNS = ("views", "clicks", "distinct_users")


class SpoolTopic:
    """A test topic backed by a spool directory."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.stream = read_spool_stream(spark, str(folder))

    def send(self, *messages):
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table("event_messages", messages), staging_path)
        staging_path.rename(self.folder / f"{uuid.uuid4()}.parquet")

    def feed(self, job, *messages):
        """Send messages, then run the job until all available data is processed."""
        self.send(*messages)
        job.catch_up(self.stream)


@pytest.fixture
def topic(spark, tmp_path):
    return SpoolTopic(spark, tmp_path / "spool")


def delete_last_commit(root):
    """Delete each checkpoint's latest commit to simulate a crash right after writing output."""
    for commits_dir in Path(root, "checkpoints").glob("*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("kind", "arguments", "sql"),
    [
        (
            HourlyStatsWithCutoff,
            ["placement_id"],
            streams_sql.HOURLY_STATS_STREAM_CUTOFF,
        ),
        (ClickBursts, [], streams_sql.STREAM_CLICK_BURSTS),
        (TopicIngest, [], streams_sql.STREAM_EVENT_INGEST),
    ],
    ids=["cutoff", "bursts", "ingest"],
)
def test_out_of_order_and_replayed_messages_match_sql(
    spark, topic, root, awkward_dir, kind, arguments, sql
):
    shuffled_messages = make_edge_case_tables()["event_messages"]
    midpoint = len(shuffled_messages) // 2
    topic.feed(kind(spark, root, *arguments), *shuffled_messages[: midpoint + 100])
    delete_last_commit(root)
    job = kind(spark, root, *arguments)
    topic.feed(job, *shuffled_messages[midpoint:])
    connection = connect_duckdb(awkward_dir)
    assert collect_multiset(job.read()) == to_multiset(connection.sql(sql).fetchall())


@pytest.mark.parametrize(
    ("kind", "users"),
    [(HourlyStats, "distinct_users"), (ApproxHourlyStats, "approx_users")],
)
def test_recovers_from_micro_batch_failure_without_data_loss(
    spark, topic, root, kind, users
):
    job = kind(spark, root, "page_id")
    view = message(0, Event())
    click = message(1, Event(event_type=1))
    topic.feed(job, view)
    with stopped_at(ServingTable, "_commit"):
        topic.feed(job, view, click, message(2, Event(user_id="bob")))
    assert collect_multiset(job.read(), "views", "clicks", users) == to_multiset(
        [(1, 0, 1)]
    )
    job.catch_up(topic.stream)
    assert collect_multiset(job.read(), "views", "clicks", users) == to_multiset(
        [(2, 1, 2)]
    )


def test_ledger_distinguishes_adjacent_offsets_and_partitions(spark, root):
    ledger = OffsetLedger(spark, root)

    def admit_offsets(batch_id, partition_offsets):
        rows = [
            message(offset, Event(), partition=partition)
            for partition, offset in partition_offsets
        ]
        messages_df = make_df(spark, "event_messages", rows)
        return collect_multiset(
            ledger.admit(messages_df, messages_df, batch_id),
            "partition_id",
            "log_offset",
        )

    first_offsets = [(0, -(2**63)), (0, -1), (0, 0), (0, 63), (0, 2**63 - 1)]
    second_offsets = [(0, -64), (0, 1), (0, 31), (0, 64), (0, 127), (1, 0), (1, 63)]
    assert admit_offsets(0, first_offsets * 2) == to_multiset(first_offsets)
    assert admit_offsets(1, first_offsets + second_offsets) == to_multiset(
        second_offsets
    )
    assert admit_offsets(1, first_offsets + second_offsets) == to_multiset(
        second_offsets
    )
    assert admit_offsets(2, first_offsets + second_offsets) == to_multiset([])


def test_late_events_are_written_to_side_table_once(spark, topic, root):
    job = HourlyStatsWithCutoff(spark, root, "page_id")
    late_message = message(1, Event(user_id="bob"), delay=4200)
    topic.feed(job, message(0, Event(), delay=4199.9), late_message, late_message)
    topic.feed(job, late_message)
    assert collect_multiset(job.read(), *METRIC_COLUMNS, "late_events") == to_multiset(
        [(1, 0, 1, 1)]
    )
    assert collect_multiset(job.late.read(), "log_offset", "user_id") == to_multiset(
        [(1, "bob")]
    )


def test_batch_overwrites_all_stream_rows_for_same_hour(spark, topic, root):
    job = HybridStats(spark, root, "page_id")
    stream_events = [
        Event(NOON + hour * 3600, page_id=f"streamed{hour}") for hour in range(3)
    ]
    topic.feed(
        job, *(message(offset, event) for offset, event in enumerate(stream_events))
    )
    batch_files = [
        make_batch_file_row(1),
        make_batch_file_row(2, NOON + 3600),
        make_batch_file_row(3, NOON + 7200),
    ]
    batch_events = [
        Event(page_id="filed", file_id=1),
        Event(page_id="filed", file_id=2),
    ]
    job.load_batches(
        make_df(spark, "batch_files", batch_files), make_events_df(spark, batch_events)
    )
    assert collect_multiset(job.read(), "page_id", "views", "source") == to_multiset(
        [("filed", 2, "batch"), ("streamed2", 1, "stream")]
    )


def test_batch_stats_can_be_rebuilt_for_date_range(spark, root):
    job = HybridStats(spark, root, "page_id")
    timestamps = [NOON + day * 86400 for day in range(3)]
    batch_files_df = make_df(
        spark,
        "batch_files",
        [make_batch_file_row(*pair) for pair in enumerate(timestamps)],
    )
    batch_events = [
        Event(timestamp, file_id=file_id)
        for file_id, timestamp in enumerate(timestamps)
    ]
    job.load_batches(batch_files_df, make_events_df(spark, batch_events))
    backfill_df = make_events_df(spark, batch_events[:2] * 2)
    job.load_batches(batch_files_df, backfill_df, (date(2024, 3, 2), date(2024, 3, 3)))
    assert collect_multiset(job.read(), "start_time_utc", "views") == to_multiset(
        [("2024-03-01T12:00:00", 1), ("2024-03-02T12:00:00", 2)]
    )


def test_running_job_publishes_provisional_stats_and_evicts_state(spark, topic, root):
    job = ProvisionalStats(spark, root)
    with job.running(topic.stream, every="0 seconds") as [reduce_query, stats_query]:

        def send_and_collect_stats(*messages):
            topic.send(*messages)
            reduce_query.processAllAvailable()
            stats_query.processAllAvailable()
            return collect_multiset(
                job.read().filter("grouping_field = 'page_id'"), *METRIC_COLUMNS
            )

        view = message(0, Event())
        future_dated_view = message(1, Event(NOON + 10**8), delay=-(10**8))
        assert send_and_collect_stats(view, future_dated_view) == to_multiset(
            [(1, 0, 1)]
        )
        assert send_and_collect_stats(
            view, message(2, Event(event_type=1))
        ) == to_multiset([(1, 1, 1)])
        assert send_and_collect_stats(
            message(3, Event(NOON + 4 * 3600))
        ) == to_multiset([(1, 1, 1), (1, 0, 1)])
        state_operators = [
            operator
            for progress in stats_query.recentProgress
            for operator in progress.stateOperators
        ]
        assert sum(operator.numRowsRemoved for operator in state_operators) > 0
    noon_stats_df = job.read(hour=NOON // 3600)
    assert collect_multiset(noon_stats_df, "key_value", "clicks") == to_multiset(
        [("placement0", 1), ("page0", 1)]
    )


def test_closed_hour_is_written_once_and_never_changes(spark, topic, root):
    job = ClosedHours(spark, root, "page_id")
    topic.feed(job, message(0, Event()), message(1, Event(event_type=1)))
    assert job.read().isEmpty()
    topic.feed(job, message(0, Event()), message(2, Event(NOON + 7200)))
    topic.feed(
        job, message(3, Event(user_id="read too late")), message(4, Event(NOON + 7201))
    )
    closed_hours = collect_multiset(job.read(), "start_time_utc", *METRIC_COLUMNS)
    assert closed_hours == to_multiset([("2024-03-01T12:00:00", 1, 1, 1)])


def test_timestamped_events_are_counted_or_excluded_exactly_once(spark, tmp_path, root):
    session = spark.newSession()
    for config_key in FAST_CHECKPOINT_SETTINGS:
        session.conf.unset(config_key)
    topic = SpoolTopic(session, tmp_path / "spool")
    job = ClosedHours(session, root, "page_id")
    delay_by_offset = {0: -600, 1: -600.5, 2: 4199.5, 3: 4200}
    initial_messages = [
        message(offset, Event(), delay) for offset, delay in delay_by_offset.items()
    ]
    topic.feed(job, *initial_messages, message(4, Event(NOON + 5399), delay=0))
    topic.feed(job, message(5, Event()), message(6, Event(NOON + 5400), delay=0))
    delete_last_commit(root)
    topic.feed(job, *initial_messages, message(7, Event()))
    assert collect_multiset(job.read(), "start_time_utc", "views") == to_multiset(
        [("2024-03-01T12:00:00", 3)]
    )
    exclusion_reasons = collect_multiset(job.excluded(), "log_offset", "reason")
    assert exclusion_reasons == to_multiset([(1, "early"), (3, "late"), (7, "closed")])


def test_old_spool_files_are_read_across_micro_batches_with_max_files(
    spark, topic, root
):
    job = TopicIngest(spark, root)
    topic.feed(job, message(0, Event()))
    topic.send(message(1, Event()))
    topic.send(message(2, Event()))
    for file in topic.folder.glob("*.parquet"):
        os.utime(file, (0, file.stat().st_mtime - 8 * 86400))
    job.catch_up(read_spool_stream(spark, str(topic.folder), max_files=1))
    assert collect_multiset(job.read(), "log_offset") == to_multiset([(0,), (1,), (2,)])
    assert Path(root, "checkpoints/messages/commits/2").exists()


def test_file_stream_ingests_each_valid_batch_once(spark, tmp_path, root):
    landing_dir = tmp_path / "inbox [50%]"
    file_stream = landing.watch(spark, str(landing_dir))

    def write_landing_file(filename, user_id, header=EVENT_HEADER):
        (landing_dir / filename).write_text(f"{header}\n{NOON},0,b,s,page0,{user_id}\n")

    write_landing_file(format_batch_name(NOON), "ann")
    write_landing_file("notes.txt", "stray")
    FolderStats(spark, root, "page_id").catch_up(file_stream)
    delete_last_commit(root)
    write_landing_file(format_batch_name(NOON + 3600), "ann")
    write_landing_file(format_batch_name(NOON + 7200), "misread", header="a,b,c,d,e,f")
    job = FolderStats(spark, root, "page_id")
    job.catch_up(file_stream)
    assert collect_multiset(job.read(), *METRIC_COLUMNS) == to_multiset([(2, 0, 1)])
    (landing_dir / "2").mkdir()
    write_landing_file(f"2/{format_batch_name(NOON)}", "delivered again")
    job.catch_up(file_stream)
    assert collect_multiset(job.read(), *METRIC_COLUMNS) == to_multiset([(3, 0, 2)])


def test_converts_kafka_records_to_messages(spark):
    received_at = datetime(2024, 3, 10, 2, 30, 0, 250)
    records_df = spark.createDataFrame(
        [(3, 17, received_at.replace(tzinfo=UTC), "é".encode())],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_multiset(from_kafka_records(records_df)) == to_multiset(
        [(3, 17, received_at, "é")]
    )


def test_cli_runs_topic_job(topic, root, capsys):
    topic.send(message(0, Event()))
    assert (
        cli.main(["topic", "daily", "--spool", str(topic.folder), "-o", root, "--once"])
        == 0
    )
    assert "placement0|2024-03-01" in capsys.readouterr().out
