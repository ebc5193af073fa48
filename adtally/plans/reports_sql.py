"""DuckDB SQL equivalents of the plans in :mod:`adtally.plans.reports`."""

from adtally.plans.common_sql import (
    BATCHES,
    CSV_ROWS,
    DAILY_METRICS,
    DATE,
    HEADER,
    HOUR_START,
    HOURLY_METRICS,
    LAST_OUTCOMES,
    unpivot_grouping_fields,
    parse_log_time,
    parse_batch_time,
)

_ACCEPTED_ROWS = f"""{BATCHES}, {CSV_ROWS},
accepted AS (
    SELECT * FROM csv_rows JOIN batches USING (file_id)
    WHERE is_current AND header_line = {HEADER})"""

_FILE_KEYS = f"""
file_keys AS (
    SELECT DISTINCT file_id, grouping_field, key_value FROM {unpivot_grouping_fields("ad_events")})"""

HOURLY_REPORT_JOB = f"""
WITH {_ACCEPTED_ROWS}
SELECT file_name, grouping_field, key_value,
    strftime(named_at, '%Y-%m-%dT%H:00:00') AS start_time_utc,
    strftime(named_at, '%Y-%m-%dT%H:59:59') AS end_time_utc, {HOURLY_METRICS}
FROM {unpivot_grouping_fields("accepted")} GROUP BY ALL"""

DAILY_REPORT_JOB = f"""
WITH {_ACCEPTED_ROWS}
SELECT folder AS date, grouping_field, key_value, {DAILY_METRICS}
FROM {unpivot_grouping_fields("accepted")} GROUP BY ALL"""

FILTERED_DAILY_REPORT_JOB = f"""
WITH {_ACCEPTED_ROWS}
SELECT folder AS date, grouping_field, key_value, {DAILY_METRICS}
FROM {unpivot_grouping_fields("accepted")}
WHERE user_id IS NOT NULL AND key_value IS NOT NULL GROUP BY ALL"""

FLAT_FOLDER_BACKFILL = f"""
WITH {_ACCEPTED_ROWS},
days AS (
    SELECT file_name[:10] AS date, count(*) AS n_batches FROM batches
    WHERE is_current AND header_line = {HEADER} GROUP BY ALL),
dated AS (SELECT * FROM days LEFT JOIN accepted ON date = file_name[:10])
SELECT date, grouping_field, key_value, n_batches, {DAILY_METRICS}
FROM {unpivot_grouping_fields("dated")} GROUP BY ALL"""

SCHEDULED_DAY_CLOSE = f"""
WITH {BATCHES},
checks AS (
    SELECT *, arrived_at <= date::TIMESTAMP + to_seconds(86405 + 15 * k) AS is_seen
    FROM (SELECT *, file_name[:10] AS date, unnest(range(11)) AS k FROM batches)),
first_runs AS (
    SELECT date, min(k) AS k FROM (
        SELECT date, k FROM checks GROUP BY date, k
        HAVING k = 10 OR count(DISTINCT file_name) FILTER (is_seen) = 24)
    GROUP BY date),
at_first_run AS (SELECT * FROM checks JOIN first_runs USING (date, k)),
seen AS (
    SELECT date, 1 AS run_no, k::INTEGER AS retries, file_name, file_id
    FROM at_first_run WHERE is_seen
    UNION ALL SELECT date, 2, NULL, file_name, file_id FROM at_first_run
    WHERE date IN (SELECT date FROM at_first_run WHERE NOT is_seen)),
sources AS (
    SELECT date, run_no, retries, max(file_id) AS file_id,
        nullif(count(*) OVER (PARTITION BY date, run_no), 24) || '/24 batch files found' AS warning
    FROM seen GROUP BY date, run_no, retries, file_name),
reported AS (SELECT * FROM ad_events JOIN sources USING (file_id))
SELECT date, run_no, grouping_field, key_value, retries, warning, {DAILY_METRICS}
FROM {unpivot_grouping_fields("reported")} GROUP BY ALL"""

RUN_LOG = f"""
WITH {_ACCEPTED_ROWS},
landed AS (
    SELECT folder, file_id FROM batches WHERE is_current
    UNION ALL SELECT folder, max(file_id) FROM batch_files ANTI JOIN batches USING (file_id)
    GROUP BY folder, file_name),
days AS (SELECT DISTINCT folder FROM landed),
checked AS (
    SELECT folder, file_name, header_line IS NOT DISTINCT FROM {HEADER} AS sound
    FROM days LEFT JOIN (SELECT * FROM batches WHERE is_current) USING (folder)),
records (folder, status, message, grouping_id) AS (
    SELECT folder, 'SUCCESS', 'Daily report for ' || folder || ': DONE',
        unnest(['placement_id', 'page_id'])
    FROM days
    UNION ALL SELECT folder, 'WARNING', count(*) FILTER (sound) || '/24 batch files found', NULL
    FROM checked GROUP BY folder HAVING count(*) FILTER (sound) <> 24
    UNION ALL SELECT folder, 'WARNING', 'Daily report for ' || folder || ': no events',
        unnest(['placement_id', 'page_id'])
    FROM days ANTI JOIN accepted USING (folder)
    UNION ALL SELECT folder, 'ERROR',
        'Batch file ' || folder || '/' || file_name || ' rejected: not the standard header', NULL
    FROM checked WHERE NOT sound AND file_name IS NOT NULL)
SELECT status, message, 'daily' AS batch_type, grouping_id,
    strftime(try_strptime(folder, '%Y-%m-%d'), '%Y-%m-%dT00:00:00') AS batch_timestamp
FROM records"""

CSV_BATCH_STATS = f"""
WITH {_ACCEPTED_ROWS}
SELECT placement_id, {DATE} AS date, {DAILY_METRICS} FROM accepted GROUP BY ALL"""

HOURLY_ENTRY_POINT = f"""
WITH {_FILE_KEYS},
calls AS (
    SELECT *, {parse_batch_time("split_part(input_path, '/', -1)")} AS named_at, (
        SELECT max(file_id) FROM batch_files
        WHERE folder || '/' || file_name = input_path AND arrived_at <= requested_at) AS file_id
    FROM run_requests WHERE batch_type = 'hourly'),
judged AS (
    SELECT *, CASE
        WHEN (grouping_field IN ('placement_id', 'page_id')) IS NOT TRUE THEN 'bad_field'
        WHEN named_at IS NULL THEN 'bad_name'
        WHEN file_id IS NULL THEN 'not_found' ELSE 'done' END AS outcome
    FROM calls)
SELECT request_id, outcome, CASE outcome WHEN 'done' THEN 'SUCCESS' ELSE 'ERROR' END AS status,
    CASE outcome WHEN 'done' THEN strftime(named_at, 'Hourly report for %Y-%m-%dT%H-00-00: DONE')
        WHEN 'not_found' THEN 'Batch file ' || input_path || ' not found' END AS message,
    strftime(named_at, '%Y-%m-%dT%H:00:00') AS batch_timestamp,
    CASE outcome WHEN 'done' THEN (
        SELECT count(*) FROM file_keys
        WHERE file_id = judged.file_id AND grouping_field = judged.grouping_field)
    END AS report_rows
FROM judged"""

DAILY_ENTRY_POINT = f"""
WITH {_FILE_KEYS},
calls AS (
    SELECT *,
        list_position(['yesterday', 'today', 'tomorrow'], coalesce(log_day, 'today')) - 2 AS shift
    FROM run_requests WHERE batch_type = 'daily'),
seen AS (
    SELECT request_id, grouping_field, file_name, max(file_id) AS file_id
    FROM calls JOIN batch_files ON folder = input_path AND arrived_at <= requested_at GROUP BY ALL),
seen_batches AS (SELECT * FROM seen WHERE {parse_batch_time("file_name")} IS NOT NULL),
call_keys AS (
    SELECT DISTINCT request_id, key_value
    FROM seen_batches JOIN file_keys USING (file_id, grouping_field)),
accepted AS (
    SELECT *, strftime(requested_at::DATE + shift, '%Y-%m-%dT00:00:00') AS batch_timestamp,
        (SELECT count(*) FROM seen_batches WHERE request_id = calls.request_id) AS n
    FROM calls SEMI JOIN seen USING (request_id)
    WHERE grouping_field IN ('placement_id', 'page_id') AND shift IS NOT NULL)
SELECT request_id, 'SUCCESS' AS status, 'Daily report for ' || input_path || ': DONE' AS message,
    grouping_field AS grouping_id, batch_timestamp,
    (SELECT count(*) FROM call_keys WHERE request_id = accepted.request_id) AS report_rows
FROM accepted
UNION ALL SELECT request_id, 'WARNING', n || '/24 batch files found', NULL, batch_timestamp, NULL
FROM accepted WHERE n <> 24
UNION ALL SELECT request_id, 'ERROR', NULL, NULL, NULL, NULL
FROM calls ANTI JOIN accepted USING (request_id)"""

HOURLY_REPORT_RESTART = f"""
WITH {BATCHES}, {LAST_OUTCOMES}
SELECT file_name, placement_id,
    CASE WHEN status IS NULL THEN 'never_run' ELSE 'failed' END AS reason, {HOURLY_METRICS}
FROM ad_events JOIN batches USING (file_id)
LEFT JOIN last_outcomes ON batch_type = 'hourly' AND grouping_id = 'placement_id'
    AND batch_timestamp = strftime(named_at, '%Y-%m-%dT%H:00:00')
WHERE is_current AND status IS DISTINCT FROM 'SUCCESS' GROUP BY ALL"""

DAILY_REPORT_RESTART = f"""
WITH {BATCHES}, {LAST_OUTCOMES},
days AS (
    SELECT folder, CASE WHEN status IS NULL THEN 'never_run' WHEN status <> 'SUCCESS' THEN 'failed'
        WHEN ({parse_log_time("log_timestamp")} >= last_arrival) IS NOT TRUE THEN 'outdated'
        END AS reason
    FROM (SELECT folder, max(arrived_at) AS last_arrival FROM batches GROUP BY ALL)
    LEFT JOIN last_outcomes ON batch_type = 'daily' AND grouping_id = 'page_id'
        AND batch_timestamp = folder || 'T00:00:00'),
latest AS (SELECT folder, max(file_id) AS file_id FROM batches GROUP BY folder, file_name)
SELECT folder AS date, page_id, reason, {DAILY_METRICS}
FROM ad_events JOIN latest USING (file_id) JOIN days USING (folder)
WHERE reason IS NOT NULL GROUP BY ALL"""

REDELIVERED_BATCH_REPLACE = f"""
WITH {BATCHES},
latest AS (
    SELECT file_name, max(file_id) AS file_id, count(*) AS deliveries FROM batches GROUP BY ALL)
SELECT file_name, page_id, file_id, deliveries, {HOURLY_METRICS}
FROM ad_events JOIN latest USING (file_id) GROUP BY ALL"""

HOURLY_DAILY_RECONCILIATION = f"""
WITH timed AS (SELECT *, {DATE} AS date FROM ad_events WHERE timestamp IS NOT NULL),
hourly AS (SELECT page_id, date, {HOUR_START}, {HOURLY_METRICS} FROM timed GROUP BY ALL),
daily AS (SELECT page_id, date, {DAILY_METRICS} FROM timed GROUP BY ALL)
SELECT daily.page_id, daily.date, count(*) AS n_hours, sum(views)::BIGINT AS hourly_views,
    sum(clicks)::BIGINT AS hourly_clicks, sum(hourly.distinct_users)::BIGINT AS hourly_users_sum,
    max(hourly.distinct_users) AS hourly_users_max, n_views, n_clicks, daily.distinct_users
FROM daily JOIN hourly
    ON daily.page_id IS NOT DISTINCT FROM hourly.page_id AND daily.date = hourly.date
GROUP BY ALL"""
