"""DuckDB SQL equivalents of the plans in :mod:`adtally.plans.stores`."""

from adtally.plans.common_sql import (
    BATCHES,
    CSV_ROWS,
    DAILY_METRICS,
    DATE,
    EVENT_FIELDS,
    HEADER,
    LAST_OUTCOMES,
    LOG_RECORDS,
    parse_log_time,
    parse_batch_time,
)

BATCH_INGEST = f"""
WITH {BATCHES}, {CSV_ROWS}
SELECT line_id, file_id, strftime(named_at, '%Y-%m-%dT%H:00:00') AS batch_hour, {EVENT_FIELDS},
    width <> 6 OR bad_integer AS malformed
FROM csv_rows JOIN batches USING (file_id) WHERE header_line = {HEADER}"""

DAILY_STATS_UPSERT = f"""
SELECT placement_id, {DATE} AS date, {DAILY_METRICS}, max(file_id) AS last_file_id
FROM ad_events GROUP BY ALL"""

RUN_LOG_LOAD = f"""
WITH {LOG_RECORDS}
SELECT line_id, readable, status, message,
    CASE WHEN {parse_log_time("log_timestamp")} IS NOT NULL THEN log_timestamp END AS log_timestamp,
    batch_type, nullif(grouping_id, 'null') AS grouping_id,
    CASE WHEN {parse_log_time("batch_timestamp")} IS NOT NULL THEN batch_timestamp
        END AS batch_timestamp
FROM log_records"""

RUN_LOG_STATUS = f"""
WITH {LOG_RECORDS},
attempts AS (
    SELECT * FROM log_records WHERE status IN ('SUCCESS', 'ERROR', 'FAILED')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY line))
SELECT batch_type, grouping_id, batch_timestamp, count(*) FILTER (status = 'SUCCESS') AS n_success,
    count(*) FILTER (status <> 'SUCCESS') AS n_failures, max(line_id) AS last_line_id,
    arg_max(status, line_id) AS last_status, last_status = 'SUCCESS' AND n_failures > 0 AS recovered
FROM attempts GROUP BY batch_type, grouping_id, batch_timestamp"""

REMOVABLE_BATCHES = f"""
WITH {LAST_OUTCOMES},
successes AS (
    SELECT grouping_id, batch_timestamp, {parse_log_time("log_timestamp")} AS logged_at
    FROM last_outcomes WHERE batch_type = 'daily' AND status = 'SUCCESS')
SELECT file_id, folder,
    CASE WHEN {parse_batch_time("file_name")} IS NULL THEN 'not_a_batch'
        WHEN slots.logged_at IS NULL OR pages.logged_at IS NULL THEN 'unreported'
        WHEN arrived_at > slots.logged_at OR arrived_at > pages.logged_at THEN 'arrived_later'
        ELSE 'removable' END AS verdict,
    (SELECT count(*) FROM ad_events WHERE file_id = batch_files.file_id) AS n_events
FROM batch_files
LEFT JOIN successes slots
    ON slots.grouping_id = 'placement_id' AND slots.batch_timestamp = folder || 'T00:00:00'
LEFT JOIN successes pages
    ON pages.grouping_id = 'page_id' AND pages.batch_timestamp = folder || 'T00:00:00'"""

NET_TRAFFIC_REPORT = f"""
WITH {BATCHES},
checked AS (
    SELECT *, CASE
        WHEN file_id NOT IN (SELECT file_id FROM batches WHERE is_current) THEN 'superseded'
        WHEN timestamp || banner_id || placement_id || page_id || user_id IS NULL
            OR (event_type IN (0, 1)) IS NOT TRUE THEN 'invalid' END AS defect,
        [user_id, banner_id, placement_id, page_id] AS ids
    FROM ad_events),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY defect, ids, timestamp, event_type) AS copy
    FROM checked),
remaining AS (SELECT * FROM numbered WHERE defect IS NULL AND copy = 1),
earned AS (
    SELECT ids, min(click.timestamp) AS timestamp, true AS is_earned
    FROM (FROM remaining WHERE event_type = 1) click
    ASOF JOIN (FROM remaining WHERE event_type = 0) viewed USING (ids, timestamp)
    WHERE click.timestamp::BIGINT - viewed.timestamp <= 1800 GROUP BY ids, viewed.timestamp),
classified AS (
    SELECT *, coalesce(defect, CASE WHEN copy > 1 THEN 'repeated'
        WHEN event_type = 0 OR is_earned THEN 'net' ELSE 'unearned' END) AS class
    FROM numbered LEFT JOIN earned USING (ids, timestamp))
SELECT banner_id, {DATE} AS date, count(*) AS n_rows,
    count(*) FILTER (class = 'superseded') AS n_superseded,
    count(*) FILTER (class = 'invalid') AS n_invalid,
    count(*) FILTER (class = 'repeated') AS n_repeated,
    count(*) FILTER (class = 'unearned') AS n_unearned,
    count(*) FILTER (class = 'net' AND event_type = 0) AS net_views,
    count(*) FILTER (class = 'net' AND event_type = 1) AS net_clicks,
    count(DISTINCT user_id) FILTER (class = 'net') AS net_users
FROM classified GROUP BY ALL"""
