"""Helpers to build rows for the six input tables and load them into Spark and DuckDB."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from adtally.schemas import EVENT_FIELDS, EVENT_HEADER

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")

SCHEMAS = {
    "ad_events": dict(
        zip([*EVENT_FIELDS, "file_id"], [_INT] * 2 + [_TEXT] * 4 + [_LONG])
    ),
    "batch_files": dict(
        file_id=_LONG,
        folder=_TEXT,
        file_name=_TEXT,
        arrived_at=_TIME,
        header_line=_TEXT,
    ),
    "batch_lines": dict(line_id=_LONG, file_id=_LONG, line=_TEXT),
    "event_messages": dict(
        partition_id=_LONG, log_offset=_LONG, received_at=_TIME, payload=_TEXT
    ),
    "run_requests": dict(
        request_id=_LONG,
        requested_at=_TIME,
        batch_type=_TEXT,
        input_path=_TEXT,
        grouping_field=_TEXT,
        log_day=_TEXT,
    ),
    "run_log_lines": dict(line_id=_LONG, line=_TEXT),
}


def seconds(iso_timestamp):
    """Convert a UTC timestamp in ISO format to epoch seconds."""
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


def epoch_to_datetime(epoch_seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


NOON = seconds("2024-03-01T12:00:00")


class Event(NamedTuple):
    timestamp: int | None = NOON
    event_type: int | None = 0
    banner_id: str | None = "banner0"
    placement_id: str | None = "placement0"
    page_id: str | None = "page0"
    user_id: str | None = "ann"
    file_id: int = 1

    def payload(self):
        return json.dumps(dict(zip(EVENT_FIELDS, self)))


def format_batch_name(epoch_seconds):
    return f"{epoch_to_datetime(epoch_seconds):%Y-%m-%d_%H}-00-00_sample_data.csv"


def make_batch_file_row(file_id, hour_start=NOON, delay=3, header=EVENT_HEADER):
    """Build a ``batch_files`` row for a file arriving ``delay`` seconds after its hour ends."""
    file_name = format_batch_name(hour_start)
    return (
        file_id,
        file_name[:10],
        file_name,
        epoch_to_datetime(hour_start + 3600 + delay),
        header,
    )


def message(offset, event, delay=1, partition=0):
    """Build an ``event_messages`` row received ``delay`` seconds after the event time."""
    return (
        partition,
        offset,
        epoch_to_datetime(event.timestamp + delay),
        event.payload(),
    )


def make_arrow_table(table_name, rows):
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named table's schema."""
    spark_types = {
        _LONG: "bigint",
        _INT: "int",
        _TEXT: "string",
        _TIME: "timestamp_ntz",
    }
    schema = ", ".join(
        f"{column} {spark_types[dtype]}"
        for column, dtype in SCHEMAS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema)


def make_events_df(spark, events):
    return make_df(spark, "ad_events", events)


def write_tables(folder, rows_by_table):
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, rows_by_table.get(table_name, []))
        pq.write_table(table, Path(folder) / f"{table_name}.parquet")
    return str(folder)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def to_multiset(rows):
    """Count rows for order-independent comparison, rounding floats to 10 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) and convert the rows with :func:`to_multiset`."""
    return to_multiset(df.select(*columns or ["*"]).collect())
