"""Tests for reports built from loaded events: requests, restarts, redeliveries and backfills."""

import json

import pytest

from adtally.jobs import redelivery
from adtally.jobs.calls import ReportService
from adtally.jobs.day_close import close_days
from adtally.jobs.history import publish_history
from adtally.jobs.output import ReportOutput
from adtally.jobs.restart import restart_daily, restart_hourly
from adtally.jobs.upkeep import write_removable_deliveries, log_filter_pass_rates
from adtally.operators.run_history import clean_records
from adtally.sinks.reports import ReportFolder
from adtally.sinks.run_log import LogRecord
from adtally.sources.tables import batch_files, run_log_lines
from tests.support.awkward import EDGE_CASE_IDS
from tests.support.failures import stopped_at
from tests.support.tables import (
    NOON,
    Event,
    to_multiset,
    format_batch_name,
    epoch_to_datetime,
    make_batch_file_row,
    make_events_df,
    make_df,
    collect_multiset,
)

PATH = f"2024-03-01/{format_batch_name(NOON)}"


@pytest.fixture
def output(spark, root):
    return ReportOutput(spark, root)


@pytest.fixture
def files(spark):
    """Return the noon and 13:00 batch files, plus a noon redelivery two hours later."""
    rows = [
        make_batch_file_row(1),
        make_batch_file_row(2, NOON + 3600),
        make_batch_file_row(3, delay=7200),
    ]
    return make_df(spark, "batch_files", rows)


@pytest.fixture
def events(spark):
    pages = [(1, "old"), (1, "kept"), (2, "next"), (3, "kept")]
    return make_events_df(
        spark, [Event(page_id=page, file_id=file_id) for file_id, page in pages]
    )


def read_log_statuses(output):
    return [
        row.status
        for row in clean_records(output.log.lines()).orderBy("line_id").collect()
    ]


def test_requests_use_point_in_time_data_and_latest_is_published(
    spark, files, events, output
):
    hours_after_noon = {1: 9, 2: 2, 3: 0}
    requests = [
        (
            request_id,
            epoch_to_datetime(NOON + hours * 3600),
            "hourly",
            PATH,
            "page_id",
            None,
        )
        for request_id, hours in hours_after_noon.items()
    ]
    service = ReportService(files, events, output)
    responses = service.serve_hourly(make_df(spark, "run_requests", requests))
    assert collect_multiset(
        responses, "request_id", "outcome", "report_rows"
    ) == to_multiset([(1, "done", 1), (2, "done", 2), (3, "not_found", None)])
    assert collect_multiset(
        output.reports.read("hourly", "page_id"), "page_id"
    ) == to_multiset([("kept",)])
    assert read_log_statuses(output) == ["ERROR", "SUCCESS", "SUCCESS"]


def test_single_hourly_and_daily_requests(files, events, output):
    service = ReportService(files, events, output)
    assert service.hourly(PATH, "banner_id").first().outcome == "bad_field"
    assert output.reports.read_all_fields("hourly").isEmpty()
    service.daily("2024-03-01", "page_id", "tomorrow")
    assert collect_multiset(output.reports.read("daily", "page_id")) == to_multiset(
        [("kept", "2024-03-01", 1, 0, 1), ("next", "2024-03-01", 1, 0, 1)]
    )
    assert read_log_statuses(output) == ["ERROR", "WARNING", "SUCCESS"]


def test_rejected_requests_are_logged_even_if_publishing_fails(
    spark, files, events, output
):
    requested_at = epoch_to_datetime(NOON + 86400)
    requests = [
        (n, requested_at, "hourly", PATH, field, None)
        for n, field in enumerate(["page_id", "x"])
    ]
    with stopped_at(ReportFolder, "publish"):
        ReportService(files, events, output).serve_hourly(
            make_df(spark, "run_requests", requests)
        )
    log_records = collect_multiset(
        clean_records(output.log.lines()), "status", "grouping_id"
    )
    assert log_records == to_multiset([("ERROR", "x"), ("ERROR", "page_id")])


def test_day_close_warns_on_each_run_and_rerun_overwrites_report(spark, events, output):
    files = make_df(
        spark,
        "batch_files",
        [make_batch_file_row(1), make_batch_file_row(3, delay=86400)],
    )
    close_days(files, events, output)
    assert collect_multiset(
        output.reports.read("daily", "page_id"), "page_id"
    ) == to_multiset([("kept",)])
    assert read_log_statuses(output) == ["WARNING", "SUCCESS", "SUCCESS"] * 2


def test_hourly_restart_rebuilds_failed_report_and_is_idempotent(
    spark, files, events, output
):
    def make_log_line(status, hour):
        common_fields = {"batch_type": "hourly", "grouping_id": "page_id"}
        return json.dumps(
            {
                "status": status,
                "batch_timestamp": f"2024-03-01T{hour}:00",
                **common_fields,
            }
        )

    log_lines = [
        make_log_line("SUCCESS", "12:00"),
        make_log_line("SUCCESS", "13:00"),
        make_log_line("ERROR", "12:00"),
    ]
    output.log.import_lines(make_df(spark, "run_log_lines", enumerate(log_lines)))
    rebuilt = restart_hourly(files, events, "page_id", output)
    assert collect_multiset(rebuilt) == to_multiset(
        [(format_batch_name(NOON), "kept", "failed", 1, 0, 1)]
    )
    assert collect_multiset(
        output.reports.read("hourly", "page_id"), "page_id"
    ) == to_multiset([("kept",)])
    assert restart_hourly(files, events, "page_id", output).isEmpty()
    assert read_log_statuses(output) == ["SUCCESS", "SUCCESS", "ERROR", "SUCCESS"]


def test_daily_restart_rebuilds_outdated_day_and_skips_unloaded_day(
    spark, events, output
):
    midnight = "2024-03-01T00:00:00"
    between_deliveries = "2024-03-01T14:30:00"
    output.log.append(
        [LogRecord("SUCCESS", "", "daily", "page_id", midnight, between_deliveries)]
    )
    deliveries = [
        make_batch_file_row(1),
        make_batch_file_row(3, delay=7200),
        make_batch_file_row(9, NOON + 86400),
    ]
    files = make_df(spark, "batch_files", deliveries)
    rebuilt = restart_daily(files, events, "page_id", output)
    assert collect_multiset(rebuilt) == to_multiset(
        [("2024-03-01", "kept", "outdated", 1, 0, 1)]
    )
    assert restart_daily(files, events, "page_id", output).isEmpty()
    assert read_log_statuses(output) == ["SUCCESS", "WARNING", "SUCCESS"]


def test_redelivery_replaces_report_atomically(spark, files, events, root):
    store = redelivery.BatchReports(spark, root, "page_id")
    store.publish(files.filter("file_id < 3"), events)
    with stopped_at(redelivery, "local_table"):
        store.publish(files, events)
    original_reports = to_multiset([("old", 1), ("kept", 1), ("next", 2)])
    assert collect_multiset(store.read(), "page_id", "file_id") == original_reports
    store.publish(files, events)
    assert collect_multiset(store.read(), "page_id", "file_id") == to_multiset(
        [("kept", 3), ("next", 2)]
    )
    store.publish(make_df(spark, "batch_files", [make_batch_file_row(4)]), events)
    assert collect_multiset(store.read(), "page_id") == to_multiset([("next",)])


def test_edge_case_ids_round_trip_through_csv_reports(spark, output):
    pages = {
        *EDGE_CASE_IDS,
        '"',
        '""',
        "two\nlines",
        "cr\r\nlf",
        "\t",
        "#1",
        "page_id",
        "x" * 5000,
    }
    events = make_events_df(spark, [Event(page_id=page) for page in pages])
    publish_history(events, "page_id", output.reports)
    for batch_type in ("hourly", "daily"):
        assert collect_multiset(
            output.reports.read(batch_type, "page_id"), "page_id"
        ) == to_multiset(zip(pages))


def test_filter_pass_rates_are_logged(spark, output):
    log_filter_pass_rates(
        make_events_df(spark, [Event(), Event(page_id=None)]), output.log
    )
    assert collect_multiset(
        clean_records(output.log.lines()), "grouping_id", "message"
    ) == to_multiset(
        [
            ("placement_id", "Event survival rate 1.0: 2 of 2 events kept"),
            ("page_id", "Event survival rate 0.5: 1 of 2 events kept"),
        ]
    )


def test_cleanup_manifest_lists_only_removable_files(
    spark, awkward_dir, awkward_events, tmp_path
):
    files = batch_files(spark, awkward_dir)
    log = run_log_lines(spark, awkward_dir)
    path = str(tmp_path / "removable")
    verdicts = write_removable_deliveries(files, log, awkward_events, path).collect()
    assert len({row.verdict for row in verdicts}) == 4
    manifest_file_ids = {
        int(row.file_id) for row in spark.read.csv(path, header=True).collect()
    }
    assert manifest_file_ids == {
        row.file_id for row in verdicts if row.verdict == "removable"
    }
