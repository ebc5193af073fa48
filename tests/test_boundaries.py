"""Test query boundary conditions against hand-computed expected rows."""

import json
from itertools import combinations

import pytest

from adtally.operators.audience import compute_placement_overlap
from adtally.plans import audience, batches, quality, reports, stores, streams, traffic
from tests.support.tables import (
    NOON,
    Event,
    to_multiset,
    format_batch_name,
    epoch_to_datetime,
    make_batch_file_row,
    make_events_df,
    message,
    collect_multiset,
    write_tables,
)

HOUR, DAY = 3600, 86400
MIDNIGHT = NOON - 12 * HOUR


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_delivery_status_at_retry_boundaries(run):
    delays = [-1, 5, 5.9, 6, 20, 21, 155, 156]
    files = [
        make_batch_file_row(n, MIDNIGHT + n * HOUR, delay)
        for n, delay in enumerate(delays)
    ]
    result = run(batches.batch_delivery_delays, batch_files=files)
    assert collect_multiset(
        result, "delay_seconds", "retries", "status"
    ) == to_multiset(
        [(-1, 0, "on_time"), (5, 0, "on_time"), (5, 0, "on_time"), (6, 1, "retried")]
        + [
            (20, 1, "retried"),
            (21, 2, "retried"),
            (155, 10, "retried"),
            (156, None, "late"),
        ]
        + [(None, None, "missing")] * 16
    )


def test_redelivered_and_misfiled_batches_do_not_complete_a_day(run):
    files = [make_batch_file_row(n, MIDNIGHT + n * HOUR) for n in range(23)] + [
        make_batch_file_row(30, MIDNIGHT)
    ]
    files.append((31, "2024-03-01", *make_batch_file_row(31, MIDNIGHT - HOUR)[2:]))
    events = [Event(file_id=0), Event(file_id=1)]
    result = run(batches.batch_completeness, batch_files=files, ad_events=events)
    expected = ("2024-03-01", 24, 23, 22, [23], "WARNING", "23/24 batch files found")
    assert collect_multiset(result) == to_multiset([expected])


def test_batch_hour_includes_start_and_excludes_end(run):
    events = [
        Event(timestamp)
        for timestamp in (NOON - 1, NOON, NOON + 3599, NOON + 3600, None)
    ]
    result = run(
        batches.batch_time_audit, batch_files=[make_batch_file_row(1)], ad_events=events
    )
    assert collect_multiset(result) == to_multiset(
        [(1, "2024-03-01T12:00:00", 5, 2, 1, 1, 1, 3, 1)]
    )


def test_rows_arriving_after_final_daily_retry_are_late(run):
    files = [
        make_batch_file_row(1, delay=11 * HOUR + 155),
        make_batch_file_row(2, delay=11 * HOUR + 156),
    ]
    events = [Event(), Event(event_type=1, user_id="bob", file_id=2), Event(file_id=99)]
    result = run(batches.late_row_restatement, batch_files=files, ad_events=events)
    assert collect_multiset(result) == to_multiset(
        [("placement0", "2024-03-01", 1, 0, 1, 2, 1, 2, 2)]
    )


def test_event_with_null_placement_counts_as_site_activity(run):
    events = [Event(MIDNIGHT + hour * HOUR) for hour in range(2, 24)]
    events.append(Event(MIDNIGHT, placement_id=None))
    result = run(quality.missing_hours_placement, ad_events=events)
    assert collect_multiset(result, "hour_of_day", "site_silent") == to_multiset(
        [(0, False), (1, True)]
    )


def test_counts_duplicates_within_and_across_files(run):
    events = [Event(user_id=None, file_id=n) for n in (1, 1, 1, 2)] + [
        Event(event_type=1)
    ] * 2
    result = run(quality.repeated_event_audit, ad_events=events)
    assert collect_multiset(result) == to_multiset(
        [("placement0", "2024-03-01", 6, 2, 3, 1, 4, 2, 1, 1)]
    )


def test_previous_rank_can_exceed_ten_and_uses_only_previous_day(run):
    events = [Event(page_id=page) for page in "abcdefghijkl"]
    events += [Event(NOON + DAY, page_id="l"), Event(NOON + 2 * DAY, page_id="a")]
    result = run(audience.top_pages_daily, ad_events=events)
    assert collect_multiset(
        result, "date", "place", "page_id", "previous_place"
    ) == to_multiset(
        [
            ("2024-03-01", rank, page, None)
            for rank, page in enumerate("abcdefghij", start=1)
        ]
        + [("2024-03-02", 1, "l", 12), ("2024-03-03", 1, "a", None)]
    )


def test_rolling_reach_uses_seven_day_window(run):
    events = [Event(NOON + day * DAY, user_id=f"user{day}") for day in (0, 6, 7)]
    assert collect_multiset(
        run(audience.rolling_reach, ad_events=events).drop("page_id")
    ) == to_multiset(
        [
            ("2024-03-01", 1, 1, 1.0),
            ("2024-03-07", 1, 2, 0.5),
            ("2024-03-08", 1, 2, 0.5),
        ]
    )


def test_next_day_retention_counts_only_new_users(run):
    visits = [(0, "ann"), (0, "bob"), (1, "ann"), (1, "cem"), (2, "ann"), (2, "bob")]
    events = [Event(NOON + day * DAY, user_id=user) for day, user in visits]
    assert collect_multiset(
        run(audience.new_returning_users, ad_events=events).drop("placement_id")
    ) == to_multiset(
        [
            ("2024-03-01", 2, 0, 1, 2),
            ("2024-03-02", 1, 1, 0, 3),
            ("2024-03-03", 0, 2, 0, 3),
        ]
    )


def test_site_total_deduplicates_users_across_pages(run):
    result = run(
        traffic.daily_stats_both, ad_events=[Event(), Event(event_type=1, page_id=None)]
    )
    assert collect_multiset(result.drop("date")) == to_multiset(
        [("page_id", "page0", 1, 0, 1), ("page_id", None, 0, 1, 1)]
        + [("placement_id", "placement0", 1, 1, 1), ("all", None, 1, 1, 1)]
    )


def test_burst_requires_five_clicks_before_window_end(run):
    clicks = [
        Event(NOON + second, 1, user_id=user)
        for user, last_second in (("ann", 299), ("bob", 300))
        for second in (0, 0, 1, 2, last_second)
    ]
    messages = [message(offset, click) for offset, click in enumerate(clicks)] * 2
    result = run(streams.stream_click_bursts, event_messages=messages)
    assert collect_multiset(result) == to_multiset(
        [("ann", "2024-03-01T12:00:00", 5, 1)]
    )


def test_offset_gaps_are_detected_per_partition(run):
    messages = [message(offset, Event(), delay=offset) for offset in (3, 4, 4, 8)]
    messages.append(message(6, Event(), partition=1))
    result = run(streams.stream_offset_gaps, event_messages=messages)
    assert collect_multiset(result) == to_multiset([(0, 5, 7, 3, 4)])


def test_run_log_includes_days_without_events(run):
    result = run(
        reports.run_log,
        batch_files=[
            make_batch_file_row(1),
            make_batch_file_row(2, MIDNIGHT, header="a,b"),
        ],
    )
    rejection = f"Batch file 2024-03-01/{format_batch_name(MIDNIGHT)} rejected: not the standard header"
    assert collect_multiset(result, "status", "message") == to_multiset(
        [("ERROR", rejection), ("WARNING", "1/24 batch files found")]
        + [("WARNING", "Daily report for 2024-03-01: no events")] * 2
        + [("SUCCESS", "Daily report for 2024-03-01: DONE")] * 2
    )


def test_flat_folder_backfill_groups_by_file_name_date(run):
    files = [
        make_batch_file_row(1),
        make_batch_file_row(2),
        make_batch_file_row(3, NOON + DAY),
        make_batch_file_row(4, NOON - DAY, header="a"),
    ]
    lines = [(file_id, file_id, f"0,0,b,s,p{file_id},u") for file_id in (1, 2, 4)]
    assert collect_multiset(
        run(reports.flat_folder_backfill, batch_files=files, batch_lines=lines)
    ) == to_multiset(
        [
            ("2024-03-01", "placement_id", "s", 1, 1, 0, 1),
            ("2024-03-01", "page_id", "p2", 1, 1, 0, 1),
            ("2024-03-02", "placement_id", None, 1, 0, None, 0),
            ("2024-03-02", "page_id", None, 1, 0, None, 0),
        ]
    )


def test_day_closes_on_first_attempt_with_all_batches_present(run):
    last_delays = {0: 5, 1: 5.000001, 2: 155.5}
    files = [
        make_batch_file_row(
            hour,
            MIDNIGHT + hour * HOUR,
            last_delays[hour // 24] if hour % 24 == 23 else 0,
        )
        for hour in range(72)
    ]
    files.append(
        (
            99,
            *make_batch_file_row(0, MIDNIGHT)[1:3],
            epoch_to_datetime(MIDNIGHT + DAY + 6),
            None,
        )
    )
    events = [Event(file_id=file_id) for file_id in range(72)]
    result = run(reports.scheduled_day_close, batch_files=files, ad_events=events)
    pages = result.filter("grouping_field = 'page_id'")
    assert collect_multiset(
        pages, "date", "run_no", "retries", "warning", "n_views"
    ) == to_multiset(
        [
            ("2024-03-01", 1, 0, None, 24),
            ("2024-03-01", 2, None, None, 23),
            ("2024-03-02", 1, 1, None, 24),
            ("2024-03-03", 1, 10, "23/24 batch files found", 23),
            ("2024-03-03", 2, None, None, 24),
        ]
    )


def test_net_traffic_deducts_each_row_for_first_failed_rule_only(run):
    clicks = [
        Event(NOON + second, 1, file_id=2) for second in (-1, 0, 0, 5, 6800, 11_801)
    ]
    views = [Event(NOON + second, file_id=2) for second in (0, 5000, 10_000)]
    other_events = [
        Event(file_id=3),
        Event(user_id=None),
        Event(event_type=2, file_id=2),
    ]
    files = [
        make_batch_file_row(1),
        make_batch_file_row(2),
        make_batch_file_row(3, NOON + HOUR),
    ]
    result = run(
        stores.net_traffic_report,
        batch_files=files,
        ad_events=clicks + views + other_events,
    )
    assert collect_multiset(result) == to_multiset(
        [("banner0", "2024-03-01", 12, 1, 1, 2, 3, 3, 2, 1)]
    )


def test_weeks_start_on_monday_and_february_includes_leap_day(run):
    monday = MIDNIGHT + 3 * DAY
    events = [Event(timestamp) for timestamp in (MIDNIGHT - 1, MIDNIGHT, monday, None)]
    events.append(Event(monday - 1, 1, user_id="bob"))
    assert collect_multiset(
        run(traffic.weekly_monthly_stats, ad_events=events).drop("page_id")
    ) == to_multiset(
        [("week", "2024-02-26", 2, 1, 2, 3), ("week", "2024-03-04", 1, 0, 1, 1)]
        + [("month", "2024-02-01", 1, 0, 1, 1), ("month", "2024-03-01", 2, 1, 2, 3)]
    )


def test_grouping_level_distinguishes_null_banner_from_subtotal(run):
    result = run(
        traffic.traffic_cube, ad_events=[Event(), Event(event_type=1, banner_id=None)]
    )
    day, placement = "2024-03-01", "placement0"
    groups = {
        0: (day, placement),
        2: (day, None),
        4: (None, placement),
        6: (None, None),
    }.items()
    assert collect_multiset(result) == to_multiset(
        [(level, *group, "banner0", 1, 0, 1) for level, group in groups]
        + [(level, *group, None, 0, 1, 1) for level, group in groups]
        + [(level + 1, *group, None, 1, 1, 1) for level, group in groups]
    )


def test_click_rate_requires_views_and_lift_requires_placement_clicks(run):
    types_by_banner = {"a": [0, 1, 1], "b": [0] * 7, "c": [1, 1], "d": [2, None]}
    events = [
        Event(None, event_type, banner)
        for banner, types in types_by_banner.items()
        for event_type in types
    ]
    result = run(
        traffic.banner_click_rates, ad_events=[*events, Event(placement_id=None)]
    )
    assert collect_multiset(result) == to_multiset(
        [
            ("placement0", "a", 1, 2, 2.0, 0.5, 4.0),
            ("placement0", "b", 7, 0, 0.0, 0.5, 0.0),
        ]
        + [
            ("placement0", "c", 0, 2, None, 0.5, None),
            (None, "banner0", 1, 0, 0.0, 0.0, None),
        ]
    )


def test_selects_latest_nonempty_batch_by_hour_then_file_id(run):
    files = [
        make_batch_file_row(1),
        make_batch_file_row(2),
        make_batch_file_row(3, NOON + HOUR),
        make_batch_file_row(4, MIDNIGHT),
    ]
    events = [Event(timestamp, file_id=2) for timestamp in (NOON, NOON - 1, None)]
    events += [Event(event_type=1, file_id=file_id) for file_id in (1, 4)]
    result = run(batches.batch_stats_placement, batch_files=files, ad_events=events)
    assert collect_multiset(result.drop("placement_id", "end_time_utc")) == to_multiset(
        (format_batch_name(NOON), start, 1, 0, 1)
        for start in ("2024-03-01T12:00:00", "2024-03-01T11:00:00", None)
    )


def test_invalid_line_is_counted_under_first_validation_error(run):
    # Synthetic lines: blank, too few fields, too many fields, integer overflow, and two valid.
    raw_lines = [
        " ",
        "x,0",
        "x,0,b,s,p,u,",
        "2147483648,0,b,s,p,u",
        '-1,0,"b,c",s,p,u',
        ",,,,,",
    ]
    lines = [(line_id, 1, line) for line_id, line in enumerate(raw_lines)] + [
        (9, 9, "unlisted")
    ]
    files = [
        make_batch_file_row(1),
        (2, "2024-03-01", "notes.txt", epoch_to_datetime(NOON), None),
    ]
    assert collect_multiset(
        run(batches.batch_validation, batch_files=files, batch_lines=lines)
    ) == to_multiset(
        [(1, True, True, 6, 1, 1, 1, 1, 2), (2, False, False, 0, 0, 0, 0, 0, 0)]
    )


def test_qc_filter_treats_only_null_as_missing(run):
    events = [Event(user_id=""), Event(user_id=None), Event(user_id=None, page_id=None)]
    events.append(Event(event_type=None, page_id=None, user_id="null"))
    assert collect_multiset(
        run(quality.qc_survival, ad_events=events).drop("start_time_utc")
    ) == to_multiset([("placement_id", 4, 2, 0, 2, 0.5), ("page_id", 4, 2, 2, 1, 0.25)])
    assert collect_multiset(
        run(quality.qc_filtered_stats, ad_events=events).drop("date")
    ) == to_multiset(
        [
            ("placement_id", "placement0", 1, 0, 2, 0.5),
            ("page_id", "page0", 1, 0, 1, 0.5),
        ]
    )


def test_field_profile_requires_full_pattern_match(run):
    events = [
        Event(placement_id="placement4", user_id="a" * 10),
        Event(
            NOON,
            2,
            "banner",
            "placement5",
            "page\N{ARABIC-INDIC DIGIT ONE}",
            "a" * 10 + "\n",
        ),
        Event(NOON, None, None, None, "", None),
    ]
    assert collect_multiset(
        run(quality.event_field_profile, ad_events=events).drop("date")
    ) == to_multiset(
        [
            (field, 3, 1, 2, 1)
            for field in ("event_type", "banner_id", "placement_id", "user_id")
        ]
        + [("page_id", 3, 0, 3, 2)]
    )


def test_view_with_null_user_counts_as_view_but_not_viewer(run):
    events = [Event(user_id=user) for user in ("ann", "cem", None)]
    events += [Event(event_type=1, user_id=user) for user in ("ann", "bob")]
    events += [Event(placement_id=None), Event(event_type=1, page_id="unseen")]
    assert collect_multiset(
        run(audience.page_slot_audience, ad_events=events)
    ) == to_multiset(
        [
            ("page0", "placement0", 3, 2, 2, 1, 3, 0.75),
            ("page0", None, 1, 1, 0, 0, 1, 0.25),
        ]
        + [("unseen", "placement0", 0, 0, 1, 0, 1, None)]
    )


def test_banner_frequency_excludes_users_without_views(run):
    events = [Event(user_id=user) for user in ("ann", "ann", "ann", "bob", "cem", None)]
    events += [Event(event_type=1, user_id=user) for user in ("ann", "dan")]
    assert collect_multiset(
        run(audience.banner_frequency, ad_events=events)
    ) == to_multiset([("banner0", 3, 1, 1, 1), ("banner0", 1, 2, 0, 3)])


def test_placement_overlap_is_daily_with_pairs_in_code_point_order(run):
    visits = [
        (0, "a", "ann"),
        (0, "B", "ann"),
        (0, "a", "bob"),
        (0, "c", "cem"),
        (1, "c", "ann"),
    ]
    events = [
        Event(NOON + day * DAY, placement_id=placement, user_id=user)
        for day, placement, user in visits
    ]
    result = run(audience.placement_audience_overlap, ad_events=events * 2)
    assert collect_multiset(result) == to_multiset(
        [("2024-03-01", "B", "a", 1, 2, 1, 0.5)]
    )


@pytest.mark.parametrize("tile_side", [1, 3])
def test_tiled_placement_overlap_emits_each_pair_once(spark, tile_side):
    events = [
        Event(placement_id=placement, user_id=user)
        for placement in "abcdefg"
        for user in "xy"
    ]
    result = compute_placement_overlap(make_events_df(spark, events), tile_side).drop(
        "date"
    )
    assert collect_multiset(result) == to_multiset(
        (*pair, 2, 2, 2, 1.0) for pair in combinations("abcdefg", 2)
    )


def test_stream_batch_reconciliation_covers_only_days_with_messages(run):
    batch_events = [Event(user_id=None)] * 2 + [Event(user_id="bob"), Event(NOON + DAY)]
    stream_events = [Event(user_id=None), Event(user_id="cem"), Event(NOON + HOUR)]
    messages = [message(offset, event) for offset, event in enumerate(stream_events)]
    result = run(
        streams.stream_batch_reconciliation,
        ad_events=batch_events,
        event_messages=messages,
    )
    assert collect_multiset(result.drop("placement_id")) == to_multiset(
        [("2024-03-01T12:00:00", 1, 1, 1, 0.5), ("2024-03-01T13:00:00", 0, 0, 1, None)]
    )


def test_user_active_in_two_hours_counts_twice_in_hourly_sum_and_once_daily(run):
    events = [
        Event(),
        Event(NOON + HOUR),
        Event(NOON + HOUR, 1, user_id="bob"),
        Event(None),
    ]
    result = run(reports.hourly_daily_reconciliation, ad_events=events)
    assert collect_multiset(result) == to_multiset(
        [("page0", "2024-03-01", 2, 2, 1, 3, 2, 2, 1, 2)]
    )


def test_serving_table_retains_groups_with_all_rows_filtered_out(run):
    events = [
        Event(),
        Event(),
        Event(user_id=None),
        Event(user_id=None),
        Event(page_id=None),
    ]
    messages = [message(offset, event) for offset, event in enumerate(events)] * 2
    assert collect_multiset(
        run(streams.daily_stats_stream_upsert, event_messages=messages)
    ) == to_multiset(
        [
            ("page0", "2024-03-01", 4, 0.5, 2, 0, 1),
            (None, "2024-03-01", 1, 0.0, 0, None, 0),
        ]
    )


def test_log_deduplication_keeps_last_occurrence(run):
    records = [("a", "SUCCESS"), ("a", "ERROR"), ("a", "SUCCESS"), ("a", "WARNING")]
    records += [(None, "SUCCESS"), (7, "FAILED")]
    lines = [
        json.dumps({"grouping_id": field, "status": status})
        for field, status in records
    ]
    result = run(stores.run_log_status, run_log_lines=list(enumerate(lines)))
    assert collect_multiset(
        result.drop("batch_type", "batch_timestamp")
    ) == to_multiset(
        [("a", 1, 1, 2, "SUCCESS", True), (None, 1, 1, 5, "FAILED", False)]
    )
