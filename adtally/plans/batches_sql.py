"""DuckDB SQL reference queries for :mod:`adtally.plans.batches`."""

from adtally.plans.common_sql import (
    BATCHES,
    CSV_ROWS,
    DAILY_METRICS,
    DATE,
    DAY,
    HEADER,
    HOUR_COLUMNS,
    HOUR_START,
    HOURLY_METRICS,
    figures,
    parse_batch_time,
)

BATCH_STATS_PLACEMENT = f"""
WITH {BATCHES},
newest AS (
    SELECT * FROM batches WHERE file_id IN (SELECT file_id FROM ad_events)
    ORDER BY named_at DESC, file_id DESC LIMIT 1)
SELECT file_name, placement_id, {HOUR_COLUMNS}, {HOURLY_METRICS}
FROM ad_events JOIN newest USING (file_id) GROUP BY ALL"""

BATCH_COMPLETENESS = f"""
WITH entries AS (
    SELECT folder, file_name, max(file_id) AS file_id,
        CASE WHEN file_name[:10] = folder THEN hour({parse_batch_time("file_name")}) END AS hour
    FROM batch_files GROUP BY folder, file_name),
filled AS (
    SELECT file_id, true AS has_rows FROM ad_events UNION SELECT file_id, true FROM batch_lines),
folders AS (
    SELECT folder, count(*) AS n_entries, count(hour) AS n_batches,
        count(hour) FILTER (has_rows IS NULL) AS n_empty, list(coalesce(hour, -1)) AS hours
    FROM entries LEFT JOIN filled USING (file_id) GROUP BY folder)
SELECT * EXCLUDE (hours),
    [h::INTEGER FOR h IN range(24) IF NOT list_contains(hours, h)] AS missing_hours,
    CASE WHEN n_batches = 24 THEN 'SUCCESS' ELSE 'WARNING' END AS status,
    CASE WHEN n_batches <> 24 THEN n_batches || '/24 batch files found' END AS message
FROM folders"""

BATCH_DELIVERY_DELAYS = f"""
WITH {BATCHES},
expected AS (
    SELECT day + to_hours(unnest(range(24))) AS named_at
    FROM (SELECT DISTINCT named_at::DATE AS day FROM batches)),
delays AS (
    SELECT strftime(named_at, '%Y-%m-%dT%H:00:00') AS batch_hour, count(file_id) AS deliveries,
        (floor(epoch(min(arrived_at))) - epoch(named_at) - 3600)::BIGINT AS delay_seconds
    FROM expected LEFT JOIN batches USING (named_at) GROUP BY named_at),
tried AS (
    SELECT *, list_min([k FOR k IN range(11) IF delay_seconds <= 5 + 15 * k])::INTEGER AS retries
    FROM delays)
SELECT *, CASE WHEN deliveries = 0 THEN 'missing' WHEN retries = 0 THEN 'on_time'
    WHEN retries > 0 THEN 'retried' ELSE 'late' END AS status
FROM tried"""

BATCH_VALIDATION = f"""
WITH {CSV_ROWS}
SELECT file_id, {parse_batch_time("file_name")} IS NOT NULL AS name_ok,
    header_line IS NOT DISTINCT FROM {HEADER} AS header_ok,
    count(line) AS n_lines, count(line) - count(width) AS n_blank,
    count(*) FILTER (width < 6) AS n_short, count(*) FILTER (width > 6) AS n_long,
    count(*) FILTER (width = 6 AND bad_integer) AS n_bad_integer,
    count(*) FILTER (width = 6 AND NOT bad_integer) AS n_good
FROM batch_files LEFT JOIN batch_lines USING (file_id) LEFT JOIN csv_rows USING (file_id, line_id)
GROUP BY ALL"""

BATCH_TIME_AUDIT = f"""
WITH {BATCHES}
SELECT file_id, strftime(named_at, '%Y-%m-%dT%H:00:00') AS batch_hour, count(*) AS n_events,
    count(*) FILTER (elapsed BETWEEN 0 AND 3599) AS n_in_hour,
    count(*) FILTER (elapsed < 0) AS n_earlier, count(*) FILTER (elapsed > 3599) AS n_later,
    count(*) FILTER (timestamp IS NULL) AS n_untimed,
    count(DISTINCT {HOUR_START}) AS n_event_hours,
    max(-elapsed) FILTER (elapsed < 0) AS max_late_seconds
FROM (
    SELECT *, timestamp - epoch(named_at)::BIGINT AS elapsed
    FROM ad_events JOIN batches USING (file_id))
GROUP BY ALL"""

LATE_ROW_RESTATEMENT = f"""
SELECT placement_id, {DATE} AS date,
    {figures("first_views", "first_clicks", "first_users", where="on_time")}, {DAILY_METRICS},
    count(*) FILTER (on_time IS NOT TRUE) AS late_rows
FROM (
    SELECT *, arrived_at <= {DAY} + INTERVAL '1 day 155 seconds' AS on_time
    FROM ad_events LEFT JOIN batch_files USING (file_id) WHERE timestamp IS NOT NULL)
GROUP BY ALL"""
