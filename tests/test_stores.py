"""Tests for persisted tables: idempotency, failure recovery and varying batch boundaries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from adtally.functions.measures import sum_columns
from adtally.jobs.incremental import DeliveredDailyStats, IncrementalStats
from adtally.jobs.ingest import EventStore, LogStore
from adtally.jobs.net_account import NetAccount
from adtally.jobs.reach import ReachStore
from adtally.operators.traffic import daily_stats
from adtally.sinks import serving_table
from adtally.sinks.journal import Journal
from adtally.sinks.serving_table import ServingTable
from adtally.storage import Storage, decode_path_segment, encode_path_segment
from tests.support.failures import stopped_at
from tests.support.tables import (
    NOON,
    Event,
    to_multiset,
    make_batch_file_row,
    make_events_df,
    make_df,
    collect_multiset,
)


def test_incremental_merges_match_full_recompute(spark, awkward_events, root):
    for last_file_id in (130, 130, 100, 190, 10**6):
        table = DeliveredDailyStats(spark, root, "page_id")
        table.merge(awkward_events.filter(col("file_id") <= last_file_id))
    expected = daily_stats(awkward_events, "page_id")
    assert collect_multiset(table.read().drop("last_file_id")) == collect_multiset(
        expected
    )


def test_failed_merge_can_be_retried_with_different_batch_boundaries(spark, root):
    users = ["ann", "bob", "cem", "bob"]
    events = [
        Event(user_id=user, file_id=file_id) for file_id, user in enumerate(users)
    ]
    table = DeliveredDailyStats(spark, root, "page_id")
    table.merge(make_events_df(spark, events[:1]))
    with stopped_at(ServingTable, "_commit"):
        table.merge(make_events_df(spark, events[1:3]))
    assert collect_multiset(table.read()) == to_multiset(
        [("page0", "2024-03-01", 1, 0, 1, 0)]
    )
    table.merge(make_events_df(spark, events[1:2]))
    table.merge(make_events_df(spark, events[2:]))
    assert collect_multiset(table.read()) == to_multiset(
        [("page0", "2024-03-01", 4, 0, 3, 3)]
    )


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, root):
    table = ServingTable(spark, root, keys="key string, day bigint", figures="n bigint")

    def upsert(rows, partitions, version):
        changes = spark.createDataFrame(rows, "key string, day bigint, n bigint")
        table.upsert(changes, partitions, sum_columns("n"), version)

    upsert([("a", 1, 1), ("a", None, 1), (None, None, 1)], ["1", "none"], version=0)
    original_files = table.read(["1"]).inputFiles()
    for _ in range(2):
        upsert([(None, None, 5), ("b", 2, 5)], ["2", "none"], version=7)
    assert table.read(["1"]).inputFiles() == original_files
    assert collect_multiset(table.read()) == to_multiset(
        [("a", 1, 1), ("a", None, 1), (None, None, 6), ("b", 2, 5)]
    )


def test_merge_stores_only_new_users_and_skips_unaffected_partitions(
    spark, root, monkeypatch
):
    monkeypatch.setattr(serving_table, "COMMITS_OF_GRACE", 1)
    stats = IncrementalStats(spark, root, "page_id", "hour")
    noon_hour = NOON // 3600
    stats.merge(make_events_df(spark, [Event(NOON + 3600)]), version=0)
    next_hour_files = [
        file
        for file in Path(root).rglob("*.parquet")
        if str(noon_hour + 1) in str(file)
    ]
    for file in next_hour_files:
        file.write_text("damaged on purpose, so that reading it would fail")
    for version in range(1, 6):
        stats.merge(
            make_events_df(spark, [Event(user_id=str(n)) for n in range(1000)]), version
        )
    assert collect_multiset(
        stats.table.read([str(noon_hour)]), "views", "distinct_users"
    ) == to_multiset([(5000, 1000)])
    journal_files = Path(root, "users", str(noon_hour)).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in journal_files) == 1000
    assert len(next_hour_files) == 2 and all(file.exists() for file in next_hour_files)
    assert len(list(Path(root, "figures").rglob(f"of_period={noon_hour}"))) == 2


def test_journal_returns_only_earlier_rows_of_affected_partitions(spark, root):
    schema = "hour bigint, n bigint"
    journal = Journal(spark, root, schema, "hour")
    first = journal.exchange(
        spark.createDataFrame([(1, 10), (2, 20), (None, 30)], schema), 0
    )
    second = journal.exchange(
        spark.createDataFrame([(2, 21), (3, 31), (None, 32)], schema), 1
    )
    assert (
        collect_multiset(first)
        == collect_multiset(journal.exchange(first, 2))
        == to_multiset([])
    )
    assert collect_multiset(second) == to_multiset([(2, 20, 0), (None, 30, 0)])


def test_rerun_overwrites_net_account_and_quarantine(spark, root):
    account = NetAccount(spark, root)
    files = make_df(spark, "batch_files", [make_batch_file_row(1)])
    account.publish(files, make_events_df(spark, [Event(NOON - 86400, file_id=7)]))
    account.publish(files, make_events_df(spark, [Event()] * 3 + [Event(page_id=None)]))
    assert collect_multiset(
        account.read(), "date", "n_rows", "net_views"
    ) == to_multiset([("2024-03-01", 4, 1)])
    quarantined = collect_multiset(account.quarantine(), "page_id", "class", "copies")
    assert quarantined == to_multiset([("page0", "repeated", 2), (None, "invalid", 1)])


def test_event_store_quarantines_with_reasons_and_is_idempotent(spark, root):
    non_batch_file = (3, "2024-03-01", "notes.txt", *make_batch_file_row(3)[3:])
    files = make_df(
        spark,
        "batch_files",
        [make_batch_file_row(1), make_batch_file_row(2, header="a,b"), non_batch_file],
    )
    # Synthetic lines, some intentionally malformed.
    rows = [
        (1, "5,0,b,s,p,u"),
        (1, "5,0,b,s,p,u"),
        (1, " "),
        (1, "5,0"),
        (2, "1,2"),
        (3, "note"),
    ]
    lines = make_df(
        spark, "batch_lines", [(line_id, *row) for line_id, row in enumerate(rows)]
    )
    store = EventStore(spark, root)
    store.load(files, lines.filter("line_id < 1"))
    store.load(files, lines)
    store.load(files, lines)
    assert collect_multiset(
        store.events.read(), "line_id", "timestamp", "malformed"
    ) == to_multiset([(0, 5, False), (1, 5, False), (3, 5, True)])
    assert collect_multiset(
        store.quarantine.read(), "file_id", "line_id", "reason"
    ) == to_multiset(
        [(1, 3, "short"), (2, None, "bad_header"), (2, 4, "bad_header")]
        + [(3, None, "bad_name"), (3, 5, "bad_name")]
    )
    assert Path(root, "events/batch_date=2024-03-01/hour_of_day=12").is_dir()


def test_log_store_quarantines_malformed_lines_and_is_idempotent(spark, root):
    # The last line is intentionally truncated.
    lines = ['{"status": "INFO"}', '{"status": "INFO"}', '{"status": "IN']
    store = LogStore(spark, root)
    for _ in range(2):
        store.load(make_df(spark, "run_log_lines", enumerate(lines)))
    assert collect_multiset(store.records.read(), "line_id", "status") == to_multiset(
        [(0, "INFO"), (1, "INFO")]
    )
    assert collect_multiset(store.quarantine.read()) == to_multiset([(2, lines[2])])


def test_reach_store_merges_overlapping_loads(spark, root):
    events = [
        Event(user_id=""),
        Event(user_id="bob"),
        Event(NOON + 86400, user_id="bob"),
    ]
    store = ReachStore(spark, root, "page_id")
    store.add(make_events_df(spark, events[:2]))
    store.add(make_events_df(spark, events[1:]))
    assert collect_multiset(store.read().drop("page_id")) == to_multiset(
        [("day", "2024-03-01", 1, 2), ("day", "2024-03-02", 1, 1)]
        + [("week", "2024-02-26", 2, 2), ("all", None, 2, 2)]
    )


@pytest.mark.parametrize(
    "text", ["", ".", "..", "_SUCCESS", "a/b", "../up", "50%", "é :*"]
)
def test_text_round_trips_through_single_non_hidden_path_segment(text):
    segment = encode_path_segment(text)
    assert "/" not in segment and segment[0] not in "._"
    assert decode_path_segment(segment) == text


def test_storage_rejects_overwrite_and_cleans_up_only_staging_dir(spark, root):
    storage = Storage(spark, root)
    storage.write_text(f"{root}/kept", "first")
    with pytest.raises(FileExistsError), storage.staging() as staging:
        storage.write_text(f"{staging}/draft", "second")
        storage.move(f"{staging}/draft", f"{root}/kept")
    assert [entry.name for entry in storage.entries(root)] == ["kept"]
    assert storage.read_text(f"{root}/kept") == "first"
