"""DuckDB SQL equivalents of the plans in :mod:`adtally.plans.traffic`."""

from adtally.plans.common_sql import (
    DAILY_METRICS,
    DATE,
    DAY,
    HOUR_COLUMNS,
    HOURLY_METRICS,
    TIME,
    unpivot_grouping_fields,
)

HOURLY_STATS_PLACEMENT = f"""
SELECT placement_id, {HOUR_COLUMNS}, {HOURLY_METRICS} FROM ad_events GROUP BY ALL"""

HOURLY_STATS_PAGE = f"""
SELECT page_id, {HOUR_COLUMNS}, {HOURLY_METRICS} FROM ad_events GROUP BY ALL"""

DAILY_STATS_PLACEMENT = f"""
SELECT placement_id, {DATE} AS date, {DAILY_METRICS} FROM ad_events GROUP BY ALL"""

DAILY_STATS_PAGE = f"""
SELECT page_id, {DATE} AS date, {DAILY_METRICS} FROM ad_events GROUP BY ALL"""

DAILY_STATS_BOTH = f"""
SELECT grouping_field, key_value, {DATE} AS date, {DAILY_METRICS}
FROM {unpivot_grouping_fields("ad_events")} GROUP BY ALL
UNION ALL
SELECT 'all', NULL, {DATE} AS date, {DAILY_METRICS} FROM ad_events GROUP BY date"""

WEEKLY_MONTHLY_STATS = f"""
SELECT period, strftime(date_trunc(period, {TIME}), '%Y-%m-%d') AS period_start, page_id,
    {DAILY_METRICS}, count(DISTINCT {DAY}) AS active_days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ad_events WHERE timestamp IS NOT NULL)
GROUP BY ALL"""

TRAFFIC_CUBE = f"""
SELECT grouping(date, placement_id, banner_id)::INTEGER AS level, date, placement_id, banner_id,
    {DAILY_METRICS}
FROM (SELECT *, {DATE} AS date FROM ad_events)
GROUP BY CUBE (date, placement_id, banner_id) HAVING count(*) > 0"""

BANNER_CLICK_RATES = """
WITH counts AS (
    SELECT placement_id, banner_id, count(*) FILTER (event_type = 0) AS views,
        count(*) FILTER (event_type = 1) AS click_events
    FROM ad_events WHERE event_type IN (0, 1) GROUP BY ALL),
rates AS (
    SELECT *, click_events / nullif(views, 0) AS click_rate,
        sum(click_events) OVER slot / nullif(sum(views) OVER slot, 0) AS placement_rate
    FROM counts WINDOW slot AS (PARTITION BY placement_id))
SELECT *, click_rate / nullif(placement_rate, 0) AS lift FROM rates"""

HOURLY_TRAFFIC_ANOMALIES = f"""
WITH counts AS (
    SELECT placement_id, {DAY} AS day, hour({TIME}) AS hour, count(*) AS n FROM ad_events
    WHERE event_type = 0 AND timestamp IS NOT NULL AND placement_id IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT *, unnest(range(24)) AS hour FROM (SELECT DISTINCT placement_id, day FROM counts)),
hours AS (
    SELECT grid.*, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (placement_id, day, hour)),
judged AS (
    SELECT now.placement_id,
        strftime(now.day + to_hours(now.hour), '%Y-%m-%dT%H:00:00') AS start_time_utc,
        now.n AS views, median(past.n)::BIGINT AS baseline
    FROM hours now JOIN hours past ON past.placement_id = now.placement_id
        AND past.hour = now.hour AND now.day - past.day BETWEEN 1 AND 7
    GROUP BY ALL HAVING count(*) = 7)
SELECT *, CASE WHEN views > 2 * baseline + 10 THEN 'spike'
    WHEN baseline > 2 * views + 10 THEN 'drop' ELSE 'normal' END AS verdict
FROM judged"""
