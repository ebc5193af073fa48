"""DuckDB SQL equivalents of the plans in :mod:`adtally.plans.streams` that have exact results."""

from adtally.plans.common_sql import (
    BATCHES,
    CSV_ROWS,
    DATE,
    DAY,
    EVENT_FIELDS,
    HEADER,
    HOUR_COLUMNS,
    HOUR_START,
    HOURLY_METRICS,
    MESSAGES,
    TIME,
    unpivot_grouping_fields,
    figures,
)

_TIMED_MESSAGES = f"""{MESSAGES},
timed AS (
    SELECT *, date_trunc('hour', {TIME}) AS opens_at, opens_at + INTERVAL 4200 SECONDS AS closes_at
    FROM messages WHERE timestamp IS NOT NULL),
timely AS (
    FROM timed WHERE received_at >= opens_at - INTERVAL 600 SECONDS AND received_at < closes_at)"""

STREAM_EVENT_INGEST = f"""
WITH {MESSAGES} SELECT partition_id, log_offset, readable, {EVENT_FIELDS} FROM messages"""

HOURLY_STATS_STREAM = f"""
WITH {_TIMED_MESSAGES}
SELECT placement_id, {HOUR_COLUMNS}, {HOURLY_METRICS} FROM timed GROUP BY ALL"""

HOURLY_STATS_STREAM_CUTOFF = f"""
WITH {_TIMED_MESSAGES}
SELECT placement_id, {HOUR_COLUMNS}, {figures("views", "clicks", where="received_at < closes_at")},
    count(*) FILTER (received_at >= closes_at) AS late_events
FROM timed GROUP BY ALL"""

CLOSED_HOURS_STREAM = f"""
WITH {_TIMED_MESSAGES}
SELECT placement_id, {HOUR_COLUMNS}, {HOURLY_METRICS} FROM timely
WHERE closes_at + INTERVAL 1200 SECONDS <= (
    SELECT max(greatest(least(received_at, opens_at + INTERVAL 3599 SECONDS), opens_at))
    FROM timely)
GROUP BY ALL"""

LIVE_PROVISIONAL_STATS = f"""
WITH {_TIMED_MESSAGES}
SELECT grouping_field, key_value, {HOUR_COLUMNS}, {HOURLY_METRICS}
FROM {unpivot_grouping_fields("timely")} GROUP BY ALL"""

DAILY_STATS_STREAM_UPSERT = f"""
WITH {MESSAGES}
SELECT page_id, {DATE} AS date, count(*) AS n_events,
    count(user_id || page_id) / count(*) AS survival_rate,
    {figures("n_views", "n_clicks", where="user_id IS NOT NULL AND page_id IS NOT NULL")}
FROM messages WHERE readable GROUP BY ALL"""

STREAM_CLICK_BURSTS = f"""
WITH {MESSAGES}
SELECT user_id, strftime({TIME} - to_minutes(back), '%Y-%m-%dT%H:%M:00') AS window_start,
    count(*) AS click_events, count(DISTINCT banner_id) AS n_banners
FROM (SELECT *, unnest(range(5)) AS back FROM messages)
WHERE event_type = 1 AND timestamp IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5"""

HYBRID_HOURLY_STATS = f"""
WITH {BATCHES}, {_TIMED_MESSAGES},
loaded AS (SELECT * FROM ad_events JOIN batches USING (file_id) WHERE is_current),
served AS (
    SELECT {EVENT_FIELDS}, 'batch' AS source FROM loaded
    WHERE date_trunc('hour', {TIME}) IN (SELECT named_at FROM loaded)
    UNION ALL SELECT {EVENT_FIELDS}, 'stream' FROM timed
    WHERE opens_at NOT IN (SELECT named_at FROM loaded))
SELECT placement_id, {HOUR_COLUMNS}, {HOURLY_METRICS}, source FROM served GROUP BY ALL"""

BATCH_FOLDER_STREAM = f"""
WITH {BATCHES}, {CSV_ROWS}
SELECT page_id, {HOUR_COLUMNS}, {HOURLY_METRICS}
FROM csv_rows JOIN batches USING (file_id) WHERE header_line = {HEADER} GROUP BY ALL"""

STREAM_BATCH_RECONCILIATION = f"""
WITH {MESSAGES},
filed AS (SELECT {EVENT_FIELDS} FROM ad_events),
streamed AS (SELECT {EVENT_FIELDS} FROM messages),
compared AS (
    SELECT *, 'both' AS road FROM (FROM filed INTERSECT FROM streamed)
    UNION ALL SELECT *, 'batch' FROM (FROM filed EXCEPT FROM streamed)
    UNION ALL SELECT *, 'stream' FROM (FROM streamed EXCEPT FROM filed))
SELECT {HOUR_START} AS start_time_utc, placement_id, count(*) FILTER (road = 'both') AS in_both,
    count(*) FILTER (road = 'batch') AS only_batch,
    count(*) FILTER (road = 'stream') AS only_stream,
    only_batch / nullif(in_both + only_batch, 0) AS stream_loss_rate
FROM compared WHERE {DAY} IN (SELECT received_at::DATE FROM event_messages)
GROUP BY start_time_utc, placement_id"""

STREAM_OFFSET_GAPS = """
SELECT partition_id, lag(log_offset) OVER in_order + 1 AS first_missing,
    log_offset - 1 AS last_missing, last_missing - first_missing + 1 AS n_missing,
    received - lag(received) OVER in_order AS gap_seconds
FROM (
    SELECT DISTINCT partition_id, log_offset, floor(epoch(received_at))::BIGINT AS received
    FROM event_messages)
WINDOW in_order AS (PARTITION BY partition_id ORDER BY log_offset)
QUALIFY n_missing > 0"""
