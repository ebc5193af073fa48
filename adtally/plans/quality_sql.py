"""DuckDB SQL reference queries for :mod:`adtally.plans.quality`."""

from adtally.plans.common_sql import (
    DATE,
    EVENT_FIELDS,
    HOUR_START,
    TIME,
    unpivot_grouping_fields,
    figures,
)

QC_SURVIVAL = f"""
SELECT {HOUR_START} AS start_time_utc, grouping_field, count(*) AS n_events,
    count(*) - count(user_id) AS missing_user, count(*) - count(key_value) AS missing_key,
    count(user_id || key_value) AS n_kept, n_kept / n_events AS survival_rate
FROM {unpivot_grouping_fields("ad_events")} GROUP BY start_time_utc, grouping_field"""

QC_FILTERED_STATS = f"""
SELECT grouping_field, key_value, {DATE} AS date,
    {figures("n_views", "n_clicks", where="user_id IS NOT NULL")},
    count(user_id) / count(*) AS survival_rate
FROM {unpivot_grouping_fields("ad_events")} WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(user_id) > 0"""

EVENT_FIELD_PROFILE = f"""
WITH fields (timestamp, field_name, content, form) AS (
    SELECT timestamp, 'event_type', event_type::VARCHAR, '0|1' FROM ad_events
    UNION ALL SELECT timestamp, 'banner_id', banner_id, 'banner[0-9]+' FROM ad_events
    UNION ALL SELECT timestamp, 'placement_id', placement_id, 'placement[0-4]' FROM ad_events
    UNION ALL SELECT timestamp, 'page_id', page_id, 'page[0-9]+' FROM ad_events
    UNION ALL SELECT timestamp, 'user_id', user_id, '[a-zA-Z0-9]{{10}}' FROM ad_events)
SELECT {DATE} AS date, field_name, count(*) AS n_rows, count(*) - count(content) AS n_null,
    count(DISTINCT content) AS n_distinct,
    count(*) FILTER (NOT regexp_full_match(content, form)) AS n_unusual
FROM fields GROUP BY ALL"""

REPEATED_EVENT_AUDIT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {EVENT_FIELDS}) = 1 AS first_of_all,
        row_number() OVER (PARTITION BY file_id, {EVENT_FIELDS}) = 1 AS first_in_file
    FROM ad_events)
SELECT placement_id, {DATE} AS date, count(*) AS n_rows,
    count(*) FILTER (first_of_all) AS n_events,
    count(*) FILTER (NOT first_in_file) AS repeats_in_file,
    count(*) FILTER (first_in_file) - count(*) FILTER (first_of_all) AS repeats_across_files,
    count(*) FILTER (event_type = 0) AS n_views, sum(event_type)::BIGINT AS n_clicks,
    count(*) FILTER (first_of_all AND event_type = 0) AS views_once,
    (sum(event_type) FILTER (first_of_all))::BIGINT AS clicks_once
FROM numbered GROUP BY ALL"""

MISSING_HOURS_PLACEMENT = f"""
WITH active AS (
    SELECT DISTINCT placement_id, {DATE} AS date, hour({TIME})::INTEGER AS hour_of_day
    FROM ad_events WHERE timestamp IS NOT NULL),
missing AS (
    SELECT placement_id, date, unnest(range(24))::INTEGER AS hour_of_day
    FROM active WHERE placement_id IS NOT NULL
    EXCEPT SELECT * FROM active)
SELECT *, NOT EXISTS (
    SELECT 1 FROM active
    WHERE active.date = missing.date AND active.hour_of_day = missing.hour_of_day
) AS site_silent
FROM missing"""
