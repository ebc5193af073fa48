"""Explicit schemas for events, reports and log records. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Values of event_type.
VIEW = 0
CLICK = 1

# The six event fields, in batch file column order. timestamp is in epoch seconds.
EVENT_SCHEMA = _schema(
    timestamp=IntegerType(),
    event_type=IntegerType(),
    banner_id=StringType(),
    placement_id=StringType(),
    page_id=StringType(),
    user_id=StringType(),
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
EVENT_HEADER = ",".join(EVENT_FIELDS)

# An event topic message, identified by partition and offset. payload is a JSON-encoded event.
MESSAGE_SCHEMA = _schema(
    partition_id=LongType(),
    log_offset=LongType(),
    received_at=TimestampNTZType(),
    payload=StringType(),
)
MESSAGE_ID = ("partition_id", "log_offset")

# The fields of a run-log record, in serialisation order.
LOG_SCHEMA = _schema(
    status=StringType(),
    message=StringType(),
    log_timestamp=StringType(),
    batch_type=StringType(),
    grouping_id=StringType(),
    batch_timestamp=StringType(),
)
LOG_FIELDS = tuple(LOG_SCHEMA.names)

# Statuses of run-log records. FAILED is never written, but older logs use it for ERROR.
SUCCESS = "SUCCESS"
INFO = "INFO"
WARNING = "WARNING"
ERROR = "ERROR"
FAILED = "FAILED"

# Report types and supported grouping fields.
HOURLY = "hourly"
DAILY = "daily"
GROUPING_FIELDS = ("placement_id", "page_id")

# The columns of a report that follow its key column.
REPORT_METRIC_SCHEMAS = {
    HOURLY: _schema(
        start_time_utc=StringType(),
        end_time_utc=StringType(),
        views=LongType(),
        clicks=LongType(),
        distinct_users=LongType(),
    ),
    DAILY: _schema(
        date=StringType(),
        n_views=LongType(),
        n_clicks=LongType(),
        distinct_users=LongType(),
    ),
}


def check_grouping_field(field: str) -> str:
    """Return ``field`` if reports can be grouped by it; raise ``ValueError`` otherwise."""
    if field not in GROUPING_FIELDS:
        raise ValueError(
            f"Grouping field {field!r} is not one of {', '.join(GROUPING_FIELDS)}"
        )
    return field


def report_schema(batch_type: str, field: str) -> StructType:
    """Return the schema of an hourly or daily report keyed by ``field``."""
    key_field = StructField(check_grouping_field(field), StringType())
    return StructType([key_field, *REPORT_METRIC_SCHEMAS[batch_type]])


def to_ddl(schema: StructType) -> str:
    """Format the schema as ``name type, ...`` for embedding in a larger DDL string."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
