"""Test column expressions against Python's standard library or hard-coded expected values."""

import json
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from adtally.functions import clock
from adtally.functions.batch_names import parse_batch_hour, parse_batch_name
from adtally.functions.decoding import (
    parse_csv_lines,
    parse_event_payloads,
    passes_fast_validation,
)
from adtally.schemas import EVENT_FIELDS, EVENT_HEADER
from tests.support.awkward import EDGE_CASE_PAYLOADS
from tests.support.tables import Event, epoch_to_datetime, seconds

BATCH_NAMES = {
    "2024-02-29_23-00-00_sample_data.csv": datetime(2024, 2, 29, 23),
    "2024-03-10_02-00-00_sample_data.csv": datetime(2024, 3, 10, 2),
    "1969-12-31_23-00-00_sample_data.csv": datetime(1969, 12, 31, 23),
    "2023-02-29_00-00-00_sample_data.csv": None,
    "2024-03-01_24-00-00_sample_data.csv": None,
    "2024-03-01_10-30-00_sample_data.csv": None,
    "2024-3-1_10-00-00_sample_data.csv": None,
    "2024-03-01_10-00-00_sample_data.csv.tmp": None,
    "2024-03-01_10-00-00_sample_data.csv\n": None,
    "2024-03-01_10-00-00_sample_dataXcsv": None,
    "": None,
}

# Synthetic lines, most intentionally malformed, mapped to their six parsed fields and error type.
LINES = {
    "5,1,b,s,p,u": (5, 1, "b", "s", "p", "u", None),
    "+5,-1, b ,null,c:\\,é": (5, -1, " b ", "null", "c:\\", "é", None),
    '"5",1,"","a,b","say ""hi""",u': (5, 1, None, "a,b", 'say "hi"', "u", None),
    '5,1,a"b,s,p,u': (5, 1, 'a"b', "s", "p", "u", None),
    ",,,,,": (None, None, None, None, None, None, None),
    "-2147483648,2147483647,b,s,p,u": (-(2**31), 2**31 - 1, "b", "s", "p", "u", None),
    "2147483648,0,b,s,p,u": (None, 0, "b", "s", "p", "u", "bad_integer"),
    " 5,1.0,b,s,p,u": (None, None, "b", "s", "p", "u", "bad_integer"),
    EVENT_HEADER: (None, None, *EVENT_FIELDS[2:], "bad_integer"),
    "5,x,b": (5, None, "b", None, None, None, "short"),
    '5,1,"b,c,d,e"': (5, 1, "b,c,d,e", None, None, None, "short"),
    "5,1,b,s,p,u,": (5, 1, "b", "s", "p", "u", "long"),
    '5,1,"b",s,p,u,,,': (5, 1, "b", "s", "p", "u", "long"),
    '5,1,"b",s,p,u' + "," * 21_000: (5, 1, "b", "s", "p", "u", "long"),
    "\t": (None, None, None, None, None, None, "short"),
    "5,1,b,s\rt,p,u": (5, 1, "b", "s\rt", "p", "u", None),
    "5,\N{ARABIC-INDIC DIGIT ONE},b,s,p,u": (
        5,
        None,
        "b",
        "s",
        "p",
        "u",
        "bad_integer",
    ),
    "": (None, None, None, None, None, None, "blank"),
    "  ": (None, None, None, None, None, None, "blank"),
}


def make_single_column_df(spark, schema, values):
    return spark.createDataFrame([(value,) for value in values], schema)


def test_timestamps_are_formatted_in_utc(spark):
    new_york_dst_gap = seconds("2024-03-10T02:30:00")
    timestamps = [-(2**31), -3601, -1, 0, 3599, 3600, new_york_dst_gap, 2**31 - 1]
    day = clock.epoch_day()
    formatted = make_single_column_df(spark, "timestamp int", timestamps).select(
        "timestamp",
        clock.format_epoch_seconds("timestamp"),
        clock.format_epoch_hour(clock.epoch_hour()),
        clock.format_epoch_day(day),
        clock.format_epoch_day(clock.week_start(day)),
        clock.format_epoch_day(clock.month_start(day)),
    )
    for timestamp, *actual in formatted.collect():
        dt = epoch_to_datetime(timestamp)
        monday = dt - timedelta(days=dt.weekday())
        expected = [f"{dt:%FT%T}", f"{dt:%FT%H}:00:00", f"{dt:%F}", f"{monday:%F}"]
        assert actual == [*expected, f"{dt:%Y-%m}-01"]


def test_epoch_seconds_floors_fractional_seconds(spark):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:00:00.999999",
        "2024-03-10 02:30:00.5",
    ]
    result = make_single_column_df(spark, "text string", timestamps).select(
        clock.epoch_seconds(col("text").cast("timestamp_ntz"))
    )
    assert [second for (second,) in result.collect()] == [
        -1,
        0,
        seconds("2024-03-10T02:30:00"),
    ]


def test_parses_only_valid_timestamps_in_log_format(spark):
    valid = ["2024-02-29T23:59:59", "2024-03-10T02:30:00"]
    invalid = [
        "2023-02-29T00:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T10:00:60",
        "2024-03-01",
        "",
    ]
    invalid += [
        "2024-03-01 10:00:00",
        "2024-03-01T10:00:00Z",
        " 2024-03-01T10:00:00",
        None,
    ]
    parsed = make_single_column_df(spark, "text string", valid + invalid).select(
        "text", clock.parse_time("text")
    )
    assert dict(parsed.dropna().collect()) == {
        text: datetime.fromisoformat(text) for text in valid
    }


@pytest.mark.parametrize(("name", "hour"), BATCH_NAMES.items())
def test_parses_batch_name_in_python(name, hour):
    assert parse_batch_name(name) == hour


def test_parses_batch_names_in_spark(spark):
    names = make_single_column_df(spark, "file_name string", BATCH_NAMES)
    hours = names.select(
        "file_name",
        clock.from_epoch_seconds(parse_batch_hour() * clock.SECONDS_PER_HOUR),
    )
    assert dict(hours.collect()) == BATCH_NAMES


def test_parses_csv_fields_by_position_and_classifies_errors(spark):
    parsed = parse_csv_lines(make_single_column_df(spark, "line string", LINES))
    assert {row.line: row[1:] for row in parsed.collect()} == LINES


def test_fast_validation_rejects_malformed_lines(spark):
    accepted = make_single_column_df(spark, "line string", LINES).filter(
        passes_fast_validation(col("line"))
    )
    assert {LINES[row.line][-1] for row in accepted.collect()} == {None}


def parse_event_strictly(payload):
    try:
        record = json.loads(payload)
    except (TypeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return (False, *[None] * 6)
    values = [record.get(field) for field in EVENT_FIELDS]
    int_values = (
        n if type(n) is int and -(2**31) <= n < 2**31 else None for n in values[:2]
    )
    return (
        True,
        *int_values,
        *(text if type(text) is str else None for text in values[2:]),
    )


def test_payload_parsing_matches_strict_json_parser(spark):
    # Fuzz the parser by corrupting a valid payload at random positions.
    rng, valid = Random(3), Event().payload()
    payloads = [
        *EDGE_CASE_PAYLOADS,
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        f"[{valid}]",
    ]
    payloads += [
        '{"user_id":{"a":{"b":1,"b":2},"page_id":"inner"},"timestamp":1,"page_id":"p"}',
        '{"timestamp":{"page_id":"inner"},"event_type":"1","page_id":true,"user_id":"\\u0073"}',
        '{"end":true,"timestamp":1}',
        '{"timestamp":1},{"end":true}] forged',
    ]
    for text in ("", " ", "user_id", "user_id:", "a,b}", "null", None):
        payloads.append(
            Event(-(2**31), None, text, text, text, text).payload().replace(": ", ":")
        )
    for _ in range(3000):
        start = rng.randrange(len(valid))
        replacement = rng.choice(
            ["", *"{}[]\",:\\ -0.e\t'é", "null", '"x"', "\\n", "NaN"]
        )
        payloads.append(
            valid[:start] + replacement + valid[start + rng.choice([0, 1, 1, 5, 9]) :]
        )
    parsed = parse_event_payloads(
        make_single_column_df(spark, "payload string", payloads)
    )
    actual = {row.payload: row[1:] for row in parsed.collect()}
    assert actual == {payload: parse_event_strictly(payload) for payload in payloads}
