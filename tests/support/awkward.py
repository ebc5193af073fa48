"""Small test tables covering the data quality issues that the jobs must handle.

All data, including the corrupted lines and payloads, is synthetic.
"""

import csv
import io
import json
from random import Random

from adtally.schemas import EVENT_FIELDS, EVENT_HEADER, GROUPING_FIELDS, LOG_FIELDS
from tests.support.tables import (
    Event,
    format_batch_name,
    epoch_to_datetime,
    make_batch_file_row,
    seconds,
)

START_TIME = seconds("2024-02-27T00:00:00")
NUM_DAYS = 15
RAW_DAY_START = seconds("2024-03-10T00:00:00")

EDGE_CASE_IDS = [
    None,
    None,
    "",
    " ",
    " page0 ",
    "PAGE0",
    "null",
    "a,b",
    'a "b"',
    "c:\\",
    "é",
    "ｚ",
    "😀",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    -1,
    0,
    -(2**31),
    2**31 - 1,
    RAW_DAY_START - 1,
    RAW_DAY_START,
    RAW_DAY_START + 2 * 3600,
]

EDGE_CASE_LINES = [
    "",
    "   ",
    EVENT_HEADER,
    ",,,,,",
    ",,,,,,",
    "1710028800",
    "1710028800,0,banner0,placement0,page0",
    "1710028800,0,banner0,placement0,page0,ann,extra,more",
    "1710028800123,1,banner0,placement0,page0,ann",
    "+1710028800,-1,banner0,placement0,page0,ann",
    " 1710028800,1.0,banner0,placement0,page0,ann",
    '"1710028800","1","","placement0","a,""b""",ann',
    "#1710028800,view,banner0,placement0,page0," + "x" * 6000,
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "17",
    '"text"',
    '[{"timestamp": 1710028800}]',
    '{"timestamp": 1710028800, "event_ty',
    '{"timestamp": 1710028800} trailing',
    "{'timestamp': 1710028800}",
    '{"timestamp": "1710028800", "event_type": 1, "page_id": "page1"}',
    '{"timestamp": 1710028800, "event_type": 1.0, "page_id": 7, "user_id": {"id": "ann"}}',
    '{"timestamp": 2147483648, "event_type": true, "placement_id": ["placement0"]}',
    ' {"user_id": "\\u00e9", "extra": {"timestamp": 5}, "Page_id": "x", "timestamp": 1710028801} ',
]


def make_edge_case_tables():
    rng = Random(7)
    files = _files(rng)
    events = _events(rng, [file[0] for file in files[::2]] + [9999])
    return {
        "batch_files": files,
        "ad_events": events,
        "batch_lines": _make_batch_lines(
            rng, events, [file[0] for file in files[-16:-1]] + [9999]
        ),
        "event_messages": _make_event_messages(rng, events),
        "run_requests": _make_requests(rng, files),
        "run_log_lines": _make_log_lines(rng, files),
    }


def _files(rng):
    """Generate one complete day, then one with gaps, redeliveries, bad headers and unexpected files."""
    hours = [START_TIME + 3600 * hour for hour in range(24)]
    hours += [RAW_DAY_START + 3600 * hour for hour in (0, 1, 2, 3, 23, 24, 1, 2)]
    delays = [-1.5, 5, 5.9, 6, 155, 156, 90_000]
    files = [make_batch_file_row(0, hour, rng.choice(delays))[1:] for hour in hours]
    files.append(("_old/é 50%+", *make_batch_file_row(0, RAW_DAY_START + 9 * 3600)[2:]))
    files += [
        ("2024-03-10", name, epoch_to_datetime(RAW_DAY_START + 80_000), header)
        for name, header in [
            (format_batch_name(RAW_DAY_START - 3600), EVENT_HEADER),
            (format_batch_name(RAW_DAY_START + 3 * 3600), EVENT_HEADER + ",extra"),
            (format_batch_name(RAW_DAY_START + 5 * 3600), None),
            (format_batch_name(RAW_DAY_START) + ".tmp", EVENT_HEADER),
            ("2024-02-30_00-00-00_sample_data.csv", EVENT_HEADER),
            ("2024-03-10_24-00-00_sample_data.csv", EVENT_HEADER),
            ("_SUCCESS", None),
            ("notes [1] 100%.txt", "to do"),
            (format_batch_name(RAW_DAY_START + 23 * 3600), EVENT_HEADER),
        ]
    ]
    return [(100 + 3 * index, *file) for index, file in enumerate(files)]


def _events(rng, file_ids):
    """Generate random events (a third from one crawler), a click ring, a burst and duplicates."""

    def random_id(prefix, cardinality):
        is_edge_case = rng.random() < 0.1
        return (
            rng.choice(EDGE_CASE_IDS)
            if is_edge_case
            else f"{prefix}{rng.randrange(cardinality)}"
        )

    def random_event():
        half_hours = rng.randrange(NUM_DAYS) * 48 + rng.choice(
            [0, 1, 2, 4, 5, 20, 30, 47]
        )
        timestamp = START_TIME + 1800 * half_hours + rng.choice([0, 0, 1, 59, 1799])
        return Event(
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else timestamp,
            rng.choice([0] * 9 + [1] * 5 + [None, -1, 2]),
            random_id("banner", 3),
            random_id("placement", 2),
            random_id("page", rng.choice([1, 3, 14])),
            "crawler000" if rng.random() < 1 / 3 else random_id("visitor00", 25),
            rng.choice(file_ids),
        )

    events = [random_event() for _ in range(2500)]
    for step in range(7):
        click = Event(
            RAW_DAY_START - 100 + 40 * step, 1, f"banner{step % 2}", file_id=file_ids[0]
        )
        events += [click._replace(user_id=user) for user in ("ring1", "ring2", "")]
    events += rng.choices(events, k=150)
    events += [
        event._replace(file_id=rng.choice(file_ids)) for event in events[:60] * 3
    ]
    return events


def _make_batch_lines(rng, events, file_ids):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(event[:6] for event in events[-600:])
    lines = buffer.getvalue().splitlines() + EDGE_CASE_LINES * 6
    rng.shuffle(lines)
    return [(line_id, rng.choice(file_ids), line) for line_id, line in enumerate(lines)]


def _make_event_messages(rng, events):
    records = [
        (event.timestamp, event.payload())
        for event in events
        if abs((event.timestamp or 0) - RAW_DAY_START) < 2 * 86400
    ]
    records += [
        (RAW_DAY_START, event.payload())
        for event in events
        if event.timestamp in EDGE_CASE_TIMESTAMPS
    ]
    records += [(RAW_DAY_START, payload) for payload in EDGE_CASE_PAYLOADS]
    records.append((RAW_DAY_START, json.dumps(dict.fromkeys(EVENT_FIELDS))))
    offsets = {0: -40, 1: 2**20 - 30, 2: 2**40}
    messages = []
    for timestamp, payload in records:
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 70])
        delay = rng.choice(
            [0.25, 1, 2, 3, 4, -30, 600, 601, 2399.5, 2400, 4199.9, 4200, 90_000]
        )
        messages.append(
            (
                partition,
                offsets[partition],
                epoch_to_datetime(timestamp + delay),
                payload,
            )
        )
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    return messages


def _make_requests(rng, files):
    requests = []
    for request_id in range(70):
        _, folder, name, arrived_at, _ = rng.choice(files)
        batch_type = rng.choice(["hourly", "daily"] * 5 + ["weekly"])
        path = f"{folder}/{name}" if batch_type == "hourly" else folder
        requests.append(
            (
                request_id,
                rng.choice(
                    [
                        arrived_at,
                        epoch_to_datetime(START_TIME),
                        epoch_to_datetime(START_TIME + 20 * 86400),
                    ]
                ),
                batch_type,
                rng.choice([path] * 12 + [None, "", name, f"{path}/"]),
                rng.choice([*GROUPING_FIELDS] * 6 + [None, "Page_id", "banner_id"]),
                rng.choice([None, "yesterday", "today", "tomorrow"] * 3 + ["never"]),
            )
        )
    return requests


def _make_log_lines(rng, files):
    def format_log_line(status, logged_at, batch_type, field, batch_start):
        values = [status, "a\nb", logged_at, batch_type, field, batch_start]
        return json.dumps(dict(zip(LOG_FIELDS, values)))

    lines = [
        "",
        "Traceback",
        '{"status": "SUCC',
        "[]",
        '{"status": "ERROR", "batch_type": 3}',
    ]
    for _ in range(160):
        name = rng.choice(files[:32])[2]
        batch_type = rng.choice(["hourly"] * 4 + ["daily"])
        lines.append(
            format_log_line(
                rng.choice(["SUCCESS"] * 4 + ["ERROR", "FAILED", "WARNING", "success"]),
                rng.choice(
                    ["2024-03-10T03:00:00", "2024-02-30T00:00:00", "soon", None]
                ),
                batch_type,
                rng.choice([*GROUPING_FIELDS] * 4 + [None, "null"]),
                f"{name[:10]}T{name[11:13] if batch_type == 'hourly' else '00'}:00:00",
            )
        )
    lines += rng.choices(lines, k=20)
    lines += [
        format_log_line(
            "SUCCESS", "2024-02-28T00:00:05", "daily", field, "2024-02-27T00:00:00"
        )
        for field in GROUPING_FIELDS
    ]
    return list(enumerate(lines))
