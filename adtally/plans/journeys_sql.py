"""DuckDB SQL reference queries for the exact results of :mod:`adtally.plans.journeys`."""

USER_SESSIONS = """
WITH pauses AS (
    SELECT *,
        timestamp::BIGINT - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
    FROM ad_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800)
        OVER (PARTITION BY user_id ORDER BY timestamp) AS session_no
    FROM pauses)
SELECT user_id, session_no, min(timestamp)::BIGINT AS start_ts, max(timestamp)::BIGINT AS end_ts,
    count(*) AS n_events, count(*) FILTER (event_type = 0) AS views,
    count(*) FILTER (event_type = 1) AS click_events, count(DISTINCT page_id) AS n_pages,
    first(page_id ORDER BY timestamp, page_id) FILTER (page_id IS NOT NULL) AS entry_page
FROM numbered GROUP BY ALL"""

CLICK_ATTRIBUTION = """
WITH whole AS (
    SELECT DISTINCT * EXCLUDE (file_id) REPLACE (timestamp::BIGINT AS timestamp)
    FROM ad_events WHERE COLUMNS(*) IS NOT NULL),
tied AS (
    SELECT c.user_id, c.banner_id, c.placement_id, c.page_id, c.timestamp AS click_ts,
        max(v.timestamp) AS view_ts
    FROM whole c LEFT JOIN whole v ON v.event_type = 0 AND v.user_id = c.user_id
        AND v.banner_id = c.banner_id AND v.placement_id = c.placement_id
        AND v.page_id = c.page_id AND c.timestamp - v.timestamp BETWEEN 0 AND 1800
    WHERE c.event_type = 1 GROUP BY ALL)
SELECT *, CASE WHEN view_ts IS NULL THEN 'no_view'
    WHEN click_ts = min(click_ts) OVER same_view THEN 'first' ELSE 'repeat' END AS verdict
FROM tied WINDOW same_view AS (PARTITION BY user_id, banner_id, placement_id, page_id, view_ts)"""

CLICK_RINGS = """
WITH RECURSIVE spots AS (
    SELECT DISTINCT user_id, banner_id, page_id, floor(timestamp / 60) AS minute
    FROM ad_events WHERE event_type = 1),
links AS (
    SELECT a.user_id, b.user_id AS partner
    FROM spots a JOIN spots b USING (banner_id, page_id, minute)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3),
reached (user_id, member) AS (
    SELECT user_id, partner FROM links
    UNION SELECT reached.user_id, partner FROM reached JOIN links ON links.user_id = member)
SELECT user_id, min(member) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE links.user_id = reached.user_id) AS n_links
FROM reached GROUP BY user_id"""
