"""Tests for the hourly and daily jobs on real CSV files: publishing, logging and validation."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from adtally import cli
from adtally.jobs.output import ReportOutput
from adtally.jobs.reports import InvalidRequestError, ReportJobs
from adtally.schemas import EVENT_HEADER, LOG_FIELDS
from adtally.sources import replay
from adtally.sources.landing import list_folder, read_events
from adtally.storage import Storage
from tests.support.failures import stopped_at
from tests.support.tables import (
    NOON,
    to_multiset,
    format_batch_name,
    make_batch_file_row,
    make_df,
    collect_multiset,
)
from tests.test_functions import LINES

MIDNIGHT = NOON - 12 * 3600
VIEW = f"{NOON},0,b,p0,g0,u1"
SWAPPED_HEADER = "timestamp,event_type,banner_id,page_id,placement_id,user_id"

# Synthetic batch with intentionally malformed lines.
MALFORMED_LINES = [
    VIEW,
    f"{NOON + 1},1,b,p0,g0,u1",
    f"{NOON - 86400},1,b,p0,g1,u2",
    f"{NOON},,b,p1,g1,",
    ",0,b,,g1,u3",
    "",
    "bad,x,b,p2,g1,u4",
    f"{NOON},2,b,p0,g1,u9",
    "99999999999,0,b,p0,g1,u9",
    f"{NOON},0,b",
    f"{NOON},0,b,p4,g1,u9,extra",
]


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing [50%]"


@pytest.fixture
def land(landing):
    def write_batch(
        lines, hour=NOON, header=EVENT_HEADER, folder="2024-03-01", name=None
    ):
        path = landing / folder / (name or format_batch_name(hour))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in [header, *lines]))
        return str(path)

    return write_batch


@pytest.fixture
def output(spark, root):
    return ReportOutput(spark, root)


@pytest.fixture
def jobs(spark, output):
    return ReportJobs(spark, output)


def read_log_fields(output, *fields):
    """Return the given fields of each log record, in log order."""
    records = [
        json.loads(row.line) for row in output.log.lines().orderBy("line_id").collect()
    ]
    assert all(tuple(record) == LOG_FIELDS for record in records)
    return [tuple(record[field] for field in fields) for record in records]


def test_hourly_report_aggregates_all_events_into_single_csv(spark, output, land, root):
    jobs = ReportJobs(spark, ReportOutput(spark, root, single_file=True))
    jobs.hourly(land(MALFORMED_LINES), "placement_id")
    report = Path(root, "stats/hourly/placement_id/2024-03-01T12-00-00_stats.csv")
    header, *rows = report.read_text().splitlines()
    window = "2024-03-01T12:00:00,2024-03-01T12:59:59"
    assert (
        header == "placement_id,start_time_utc,end_time_utc,views,clicks,distinct_users"
    )
    assert sorted(rows) == [
        f",{window},2,0,1",
        f"p0,{window},2,4,3",
        f"p1,{window},0,,0",
        f"p2,{window},0,,1",
        f"p4,{window},1,0,1",
    ]
    [(status, message, log_time, *report_key)] = read_log_fields(output, *LOG_FIELDS)
    assert (status, message) == (
        "SUCCESS",
        "Hourly report for 2024-03-01T12-00-00: DONE",
    )
    assert report_key == ["hourly", "placement_id", "2024-03-01T12:00:00"]
    assert abs(datetime.now(UTC) - datetime.fromisoformat(f"{log_time}Z")) < timedelta(
        minutes=10
    )


def test_rerun_overwrites_only_its_own_report(jobs, output, land):
    jobs.hourly(land([VIEW]), "page_id")
    jobs.hourly(land([VIEW], NOON + 3600), "page_id")
    jobs.hourly(land([f"{NOON},1,b,p0,other,u1"]), "page_id")
    assert collect_multiset(
        output.reports.read("hourly", "page_id"), "page_id", "start_time_utc"
    ) == to_multiset([("other", "2024-03-01T12:00:00"), ("g0", "2024-03-01T13:00:00")])


def test_empty_batch_writes_header_only_and_logs_warning(jobs, output, land):
    jobs.hourly(land([VIEW]), "page_id")
    report = jobs.hourly(land([]), "page_id")
    [part] = Path(output.reports.path(report)).glob("part-*")
    assert part.read_text().count("\n") == 1
    assert read_log_fields(output, "status") == [
        ("SUCCESS",),
        ("WARNING",),
        ("SUCCESS",),
    ]


def test_invalid_requests_are_logged_and_publish_nothing(
    jobs, output, land, landing, root
):
    calls_by_error = {
        "Unknown grouping field": (jobs.hourly, land([VIEW]), "banner_id"),
        "not a batch name": (jobs.hourly, land([VIEW], name="events.csv"), "page_id"),
        "not the standard header": (
            jobs.hourly,
            land([], MIDNIGHT, SWAPPED_HEADER),
            "page_id",
        ),
        "Batch file .* not found": (
            jobs.hourly,
            f"{landing}/{format_batch_name(NOON)}",
            "page_id",
        ),
        "Batch folder .* not found": (jobs.daily, f"{landing}/2024-03-02", "page_id"),
        "Unknown log day": (jobs.daily, f"{landing}/2024-03-01", "page_id", "never"),
    }
    for error_pattern, (job, *args) in calls_by_error.items():
        with pytest.raises(InvalidRequestError, match=error_pattern):
            job(*args)
    assert read_log_fields(output, "status") == [("ERROR",)] * len(calls_by_error)
    assert not Path(root, "stats").exists()


def test_failed_write_logs_traceback_and_keeps_previous_report(jobs, output, land):
    report = jobs.hourly(land([VIEW]), "page_id")
    with stopped_at(
        Storage, "move", only_if=lambda _, source, target: "/_staging" in source
    ):
        jobs.hourly(land([VIEW, VIEW]), "page_id")
    _, (status, message) = read_log_fields(output, "status", "message")
    assert status == "ERROR"
    assert "failed with traceback:\nTraceback" in message
    assert collect_multiset(output.reports.read_report(report), "views") == to_multiset(
        [(1,)]
    )


def test_daily_report_deduplicates_users_and_ignores_non_batch_files(
    jobs, output, land, landing
):
    for hour in range(24):
        land([VIEW], MIDNIGHT + hour * 3600)
    land([VIEW], name=f"{format_batch_name(NOON)}.tmp")
    [report] = jobs.daily(f"{landing}/2024-03-01", "page_id")
    assert collect_multiset(output.reports.read_report(report)) == to_multiset(
        [("g0", "2024-03-01", 24, 0, 1)]
    )
    assert read_log_fields(output, "status", "message") == [
        ("SUCCESS", "Daily report for 2024-03-01: DONE")
    ]


def test_incomplete_day_is_reported_with_a_warning(jobs, output, land, landing):
    land([VIEW], folder="inbox")
    land([VIEW], MIDNIGHT, SWAPPED_HEADER, folder="inbox")
    yesterday = datetime.now(UTC) - timedelta(days=1)
    [report] = jobs.daily(f"{landing}/inbox/", "page_id", "yesterday")
    assert collect_multiset(output.reports.read_report(report)) == to_multiset(
        [("g0", "2024-03-01", 1, 0, 1)]
    )
    assert read_log_fields(output, "status", "message") == [
        (
            "ERROR",
            f"Batch file inbox/{format_batch_name(MIDNIGHT)} rejected: not the standard header",
        ),
        ("WARNING", "1/24 batch files found"),
        ("SUCCESS", "Daily report for 2024-03-01: DONE"),
    ]
    assert set(read_log_fields(output, "batch_timestamp")) == {
        (f"{yesterday:%F}T00:00:00",)
    }


def test_drop_incomplete_filters_events_and_logs_pass_rate(spark, output, land):
    jobs = ReportJobs(spark, output, drop_incomplete=True)
    report = jobs.hourly(land(MALFORMED_LINES), "placement_id")
    assert collect_multiset(
        output.reports.read_report(report), "placement_id", "views"
    ) == to_multiset([("p0", 2), ("p2", 0), ("p4", 1)])
    assert read_log_fields(output, "status", "message", "batch_timestamp")[0] == (
        "INFO",
        "Event survival rate 0.7: 7 of 10 events kept",
        "2024-03-01T12:00:00",
    )


def test_large_delivery_is_split_into_part_files_of_one_batch(
    spark, jobs, output, landing, monkeypatch
):
    monkeypatch.setattr(replay, "LINES_PER_PART", 10)
    files = make_df(
        spark, "batch_files", [make_batch_file_row(1), make_batch_file_row(2, MIDNIGHT)]
    )
    lines = make_df(
        spark,
        "batch_lines",
        [(line_id, 1 if line_id else 2, VIEW) for line_id in range(36)],
    )
    replay.land_deliveries(files, lines, str(landing))
    assert (
        len(list((landing / "2024-03-01" / format_batch_name(NOON)).glob("part-*")))
        == 4
    )
    jobs.every_batch(str(landing), ["page_id"])
    assert collect_multiset(
        output.reports.read("hourly", "page_id"), "views"
    ) == to_multiset([(35,), (1,)])


@pytest.mark.parametrize("single_file", [False, True])
def test_report_file_layout_is_independent_of_row_count(spark, land, root, single_file):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    output = ReportOutput(session, root, single_file)
    for n_pages in (0, 1, 7):
        lines = [f"{NOON},0,b,p0,g{page},u1" for page in range(n_pages)]
        report = ReportJobs(session, output).hourly(land(lines), "page_id")
        assert Path(output.reports.path(report)).is_file() == single_file
        assert output.reports.read_report(report).count() == n_pages


def test_next_run_restores_report_after_interrupted_swap(jobs, output, land):
    report = jobs.hourly(land([VIEW]), "page_id")
    report_path = output.reports.path(report)
    with stopped_at(
        Storage, "move", only_if=lambda _, source, target: target == report_path
    ):
        jobs.hourly(land([VIEW, VIEW]), "page_id")
    assert not Path(report_path).exists()
    jobs.hourly(land([VIEW], NOON + 3600), "page_id")
    assert collect_multiset(output.reports.read_report(report), "views") == to_multiset(
        [(1,)]
    )


@pytest.mark.parametrize("step", ["entries", "read_text"])
def test_all_entry_points_log_listing_and_header_read_failures(
    jobs, output, land, landing, step
):
    batch = Path(land([VIEW], name=f"{format_batch_name(NOON)}/part-0")).parent
    calls = [
        (jobs.hourly, batch, "page_id"),
        (jobs.daily, batch.parent, "page_id"),
        (jobs.named_days, batch.parent, ["page_id"]),
        (jobs.every_batch, landing, ["page_id"]),
        (jobs.every_day, landing, ["page_id"]),
    ]
    for job, path, fields in calls:
        with stopped_at(Storage, step):
            job(str(path), fields)
    records = read_log_fields(output, "status", "message")
    assert [(status, "Traceback" in message) for status, message in records] == [
        ("ERROR", True)
    ] * 5


def test_flat_folder_produces_one_report_per_filename_date(jobs, output, land, landing):
    for hour in (NOON, NOON + 3600, NOON + 86400):
        land([VIEW], hour, folder=".")
    jobs.daily(str(landing), "page_id")
    jobs.every_day(str(landing), ["placement_id"])
    daily_views = collect_multiset(
        output.reports.read_all_fields("daily"), "date", "n_views"
    )
    assert daily_views == to_multiset([("2024-03-01", 2), ("2024-03-02", 1)] * 2)
    warnings = [
        message
        for status, message in read_log_fields(output, "status", "message")
        if status == "WARNING"
    ]
    assert warnings == ["2/24 batch files found", "1/24 batch files found"] * 2
    assert len(jobs.every_batch(str(landing), ["page_id"])) == 3


def test_highest_numbered_delivery_supersedes_earlier_ones(jobs, output, land, landing):
    for n_views, folder in enumerate(
        ["2024-03-01", "2024-03-01/9", "2024-03-01/10"], start=1
    ):
        land([VIEW] * n_views, folder=folder)
    [report] = jobs.every_day(str(landing), ["page_id"])
    assert collect_multiset(
        output.reports.read_report(report), "n_views"
    ) == to_multiset([(3,)])


def test_file_reader_matches_line_parser(spark, land, landing):
    for hour in range(20):
        land(LINES, MIDNIGHT + hour * 3600)
    land(
        [f"{line}\r" for line in LINES],
        MIDNIGHT + 20 * 3600,
        header=f"{EVENT_HEADER}\r",
    )
    land([*LINES] * 300, MIDNIGHT + 21 * 3600)
    files = list_folder(Storage(spark, str(landing)), f"{landing}/2024-03-01")
    events = read_events(spark, [part for file in files for part in file.parts])
    assert collect_multiset(events) == to_multiset(
        [row[:6] for row in LINES.values() if row[6] != "blank"] * 321
    )


@pytest.mark.usefixtures("spark")
def test_command_line(land, landing, root, capsys):
    batch = land([VIEW])
    assert cli.main(["hourly", "-i", batch, "-g", "page_id", "-o", root]) == 0
    assert "2024-03-01T12:59:59" in capsys.readouterr().out
    assert (
        cli.main(["daily", "-i", f"{landing}/2024-03-01", "-g", "pages", "-o", root])
        == 2
    )
    assert cli.main(["failures", "-o", root]) == 0
    assert "pages" in capsys.readouterr().out
    assert cli.main(["backfill", "-i", str(landing), "-o", root]) == 0
    assert len(list(Path(root, "stats").glob("*/*/2024*_stats.csv"))) == 4
