"""DuckDB SQL reference queries for the exact results of :mod:`adtally.plans.audience`."""

from adtally.plans.common_sql import DAY

TOP_PAGES_DAILY = f"""
WITH ranked AS (
    SELECT {DAY} AS day, page_id, count(DISTINCT user_id) AS distinct_users,
        count(*) FILTER (event_type = 0) AS n_views,
        row_number() OVER (
            PARTITION BY day ORDER BY distinct_users DESC, n_views DESC, page_id)::INTEGER AS place
    FROM ad_events WHERE timestamp IS NOT NULL AND page_id IS NOT NULL GROUP BY day, page_id)
SELECT now.day::VARCHAR AS date, now.place, now.page_id, now.distinct_users, now.n_views,
    past.place AS previous_place
FROM ranked now LEFT JOIN ranked past ON past.page_id = now.page_id AND past.day = now.day - 1
WHERE now.place <= 10"""

PAGE_SLOT_AUDIENCE = """
WITH slots AS (
    SELECT page_id, placement_id, count(*) FILTER (event_type = 0) AS views,
        count(DISTINCT user_id) FILTER (event_type = 0) AS viewers,
        count(DISTINCT user_id) FILTER (event_type = 1) AS clickers,
        count(DISTINCT user_id) AS distinct_users
    FROM ad_events WHERE event_type IN (0, 1) GROUP BY ALL)
SELECT * EXCLUDE (distinct_users), viewers + clickers - distinct_users AS both_users,
    distinct_users, views / nullif(sum(views) OVER (PARTITION BY page_id), 0) AS view_share
FROM slots"""

ROLLING_REACH = f"""
WITH visits AS (
    SELECT DISTINCT page_id, user_id, {DAY} AS day FROM ad_events
    WHERE timestamp IS NOT NULL AND user_id IS NOT NULL),
days AS (SELECT page_id, day, count(*) AS users_1d FROM visits GROUP BY ALL)
SELECT days.page_id, days.day::VARCHAR AS date, users_1d, count(DISTINCT user_id) AS users_7d,
    users_1d / users_7d AS stickiness
FROM days JOIN visits
    ON visits.page_id IS NOT DISTINCT FROM days.page_id AND days.day - visits.day BETWEEN 0 AND 6
GROUP BY days.page_id, days.day, users_1d"""

BANNER_FREQUENCY = """
WITH users AS (
    SELECT banner_id, user_id, count(*) FILTER (event_type = 0) AS frequency,
        bool_or(event_type = 1) AS clicked
    FROM ad_events WHERE banner_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT banner_id, frequency, count(*) AS n_users, count(*) FILTER (clicked) AS clickers,
    sum(count(*)) OVER (PARTITION BY banner_id ORDER BY frequency DESC)::BIGINT AS users_at_least
FROM users WHERE frequency > 0 GROUP BY banner_id, frequency"""

PLACEMENT_AUDIENCE_OVERLAP = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY day, placement_id) AS users
    FROM (SELECT DISTINCT {DAY} AS day, placement_id, user_id FROM ad_events)
    WHERE day IS NOT NULL AND user_id IS NOT NULL),
pairs AS (
    SELECT day::VARCHAR AS date, a.placement_id AS placement_a, b.placement_id AS placement_b,
        a.users AS users_a, b.users AS users_b, count(*) AS shared_users
    FROM visits a JOIN visits b USING (day, user_id)
    WHERE a.placement_id < b.placement_id GROUP BY ALL)
SELECT *, shared_users / (users_a + users_b - shared_users) AS jaccard FROM pairs"""

NEW_RETURNING_USERS = f"""
WITH users AS (
    SELECT placement_id, user_id, min({DAY}) AS first_day, list(DISTINCT {DAY}) AS days
    FROM ad_events WHERE timestamp IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT placement_id, day::VARCHAR AS date, count(*) FILTER (day = first_day) AS new_users,
    count(*) FILTER (day > first_day) AS returning_users,
    count(*) FILTER (day = first_day AND list_contains(days, day + 1)) AS back_next_day,
    sum(new_users) OVER (PARTITION BY placement_id ORDER BY day)::BIGINT AS cumulative_users
FROM (SELECT *, unnest(days) AS day FROM users) GROUP BY placement_id, day"""

HEAVY_USERS_APPROX = """
SELECT user_id, count(*) AS approx_events, (SELECT count(user_id) FROM ad_events) AS total_events
FROM ad_events WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) * 1000 > (SELECT count(user_id) FROM ad_events)"""
