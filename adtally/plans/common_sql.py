"""Shared expressions and CTEs for the DuckDB reference queries."""

EVENT_FIELDS = "timestamp, event_type, banner_id, placement_id, page_id, user_id"
HEADER = "'timestamp,event_type,banner_id,placement_id,page_id,user_id'"

TIME = "make_timestamp(timestamp::BIGINT * 1000000)"
DAY = f"{TIME}::DATE"
DATE = f"strftime({TIME}, '%Y-%m-%d')"
HOUR_START = f"strftime({TIME}, '%Y-%m-%dT%H:00:00')"
HOUR_END = f"strftime({TIME}, '%Y-%m-%dT%H:59:59')"
HOUR_COLUMNS = f"{HOUR_START} AS start_time_utc, {HOUR_END} AS end_time_utc"


def figures(
    views_alias: str,
    clicks_alias: str,
    users_alias: str = "distinct_users",
    where: str = "true",
) -> str:
    """Build the view, click and distinct user aggregates over rows matching ``where``."""
    return f"""
        count(*) FILTER (event_type = 0 AND {where}) AS "{views_alias}",
        (sum(event_type) FILTER ({where}))::BIGINT AS {clicks_alias},
        count(DISTINCT user_id) FILTER ({where}) AS {users_alias}"""


def parse_batch_time(column: str) -> str:
    """Build SQL that parses the hour from the batch file name in ``column``; null if invalid."""
    return rf"""CASE WHEN regexp_full_match(
            {column}, '\d{{4}}-\d\d-\d\d_([01]\d|2[0-3])-00-00_sample_data\.csv')
        THEN try_strptime({column}[:13], '%Y-%m-%d_%H') END"""


def parse_log_time(column: str) -> str:
    """Build SQL that parses the log timestamp in ``column``; null if invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%S') END"""


def unpivot_grouping_fields(table: str) -> str:
    """Build SQL that unpivots placement and page IDs into ``grouping_field`` and ``key_value``."""
    return f"""(
        SELECT *, 'placement_id' AS grouping_field, placement_id AS key_value FROM {table}
        UNION ALL SELECT *, 'page_id', page_id FROM {table})"""


def _json_object(column: str) -> str:
    return f"CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]') THEN {column} END"


def _json_text(field: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') = 'VARCHAR'
        THEN json_extract_string(body, '$.{field}') END AS {field}"""


def _json_integer(field: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(body, '$.{field}') AS INTEGER) END AS {field}"""


HOURLY_METRICS = figures("views", "clicks")
DAILY_METRICS = figures("n_views", "n_clicks")

BATCHES = f"""
batches AS (
    SELECT *, file_id = max(file_id) OVER (PARTITION BY file_name) AS is_current
    FROM (SELECT *, {parse_batch_time("file_name")} AS named_at FROM batch_files)
    WHERE named_at IS NOT NULL)"""

CSV_ROWS = r"""
csv_cells AS (
    SELECT *, [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM batch_lines WHERE NOT regexp_full_match(line, ' *')),
csv_rows AS (
    SELECT line_id, file_id, len(cells) AS width,
        CASE WHEN regexp_full_match(cells[1], '[+-]?\d+')
            THEN TRY_CAST(cells[1] AS INTEGER) END AS timestamp,
        CASE WHEN regexp_full_match(cells[2], '[+-]?\d+')
            THEN TRY_CAST(cells[2] AS INTEGER) END AS event_type,
        nullif(cells[3], '') AS banner_id, nullif(cells[4], '') AS placement_id,
        nullif(cells[5], '') AS page_id, nullif(cells[6], '') AS user_id,
        (cells[1] <> '' AND timestamp IS NULL OR cells[2] <> '' AND event_type IS NULL)
            IS TRUE AS bad_integer
    FROM csv_cells)"""

MESSAGES = f"""
messages AS (
    SELECT partition_id, log_offset, received_at, body IS NOT NULL AS readable,
        {_json_integer("timestamp")}, {_json_integer("event_type")},
        {_json_text("banner_id")}, {_json_text("placement_id")},
        {_json_text("page_id")}, {_json_text("user_id")}
    FROM (SELECT DISTINCT *, {_json_object("payload")} AS body FROM event_messages))"""

LOG_RECORDS = f"""
log_records AS (
    SELECT line_id, line, body IS NOT NULL AS readable,
        {_json_text("status")}, {_json_text("message")}, {_json_text("log_timestamp")},
        {_json_text("batch_type")}, {_json_text("grouping_id")}, {_json_text("batch_timestamp")}
    FROM (SELECT *, {_json_object("line")} AS body FROM run_log_lines))"""

LAST_OUTCOMES = f"""{LOG_RECORDS},
last_outcomes AS (
    SELECT * FROM log_records WHERE status IN ('SUCCESS', 'ERROR', 'FAILED')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY batch_type, grouping_id, batch_timestamp))"""
