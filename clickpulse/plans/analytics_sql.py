"""Reference SQL (DuckDB dialect) for the exact reports in ``analytics``, used by the tests.

The approximate reports (heavy hitters, quantiles, distinct users per hour)
have no exact answer to state; their tests compare with brute force within
the allowed error instead.
"""

from clickpulse.plans.consumer_sql import CLICKS_CTE, SESSIONS_CTE

VISIT_SUMMARY_PER_USER_SQL = CLICKS_CTE + """
SELECT user_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS clicks
FROM clicks GROUP BY user_id"""

SLIDING_CLICK_COUNTS_SQL = CLICKS_CTE + """,
starts AS (
    SELECT user_id, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS s FROM clicks
    UNION ALL
    SELECT user_id, ts_ms - (((ts_ms % 30000) + 30000) % 30000) - 30000 FROM clicks
)
SELECT user_id, s AS window_start_ms, s + 60000 AS window_end_ms, count(*) AS clicks
FROM starts GROUP BY user_id, s"""

DAILY_USER_VISITS_SQL = CLICKS_CTE + """
SELECT user_id, CAST(event_time AS DATE) AS day, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(*) AS clicks
FROM clicks GROUP BY ALL"""

HEAVIEST_USERS_SQL = CLICKS_CTE + """,
counts AS (SELECT user_id, count(*) AS clicks FROM clicks GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_id DESC) AS INTEGER) AS rank,
       user_id, clicks, clicks / (SELECT count(*) FROM clicks) AS share
FROM counts ORDER BY clicks DESC, user_id DESC LIMIT 10"""

LATE_ARRIVALS_BY_HOUR_SQL = CLICKS_CTE + """
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS clicks,
       count(*) FILTER (WHERE epoch_us(broker_time) // 1000 - ts_ms > 60000) AS late_clicks,
       max(epoch_us(broker_time) // 1000 - ts_ms) AS max_lateness_ms
FROM clicks GROUP BY ALL"""

DAILY_ACTIVE_USERS_SQL = CLICKS_CTE + """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS clicks
FROM clicks GROUP BY ALL"""

CONCURRENT_VIEWERS_PER_MINUTE_SQL = CLICKS_CTE + """
SELECT ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS minute_start_ms,
       count(DISTINCT user_id) AS viewers, count(*) AS clicks
FROM clicks GROUP BY ALL"""

USER_VISIT_PROFILE_SQL = SESSIONS_CTE + """
SELECT user_id, min(first_ms) AS first_visit_ms, max(last_ms) AS last_visit_ms,
       count(*) AS sessions, sum(clicks) AS clicks, sum(duration_ms) AS engaged_ms,
       max(duration_ms) AS longest_session_ms
FROM sessions GROUP BY user_id"""

RETURNING_USERS_SQL = SESSIONS_CTE + """
SELECT user_id, count(DISTINCT CAST(epoch_ms(first_ms) AS DATE)) AS active_days,
       min(CAST(epoch_ms(first_ms) AS DATE)) AS first_day,
       max(CAST(epoch_ms(first_ms) AS DATE)) AS last_day
FROM sessions GROUP BY user_id
HAVING count(DISTINCT CAST(epoch_ms(first_ms) AS DATE)) >= 2"""

SESSION_LENGTH_HISTOGRAM_SQL = SESSIONS_CTE + """
SELECT CASE WHEN duration_ms >= 3600000 THEN 3600000 WHEN duration_ms >= 600000 THEN 600000
            WHEN duration_ms >= 60000 THEN 60000 WHEN duration_ms >= 10000 THEN 10000
            WHEN duration_ms >= 1000 THEN 1000 ELSE 0 END AS bucket_lo_ms,
       count(*) AS sessions, sum(clicks) AS clicks
FROM sessions GROUP BY ALL"""

RETENTION_BY_FIRST_DAY_SQL = CLICKS_CTE + """,
daily AS (SELECT DISTINCT user_id, CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS n FROM clicks),
seen AS (SELECT user_id, n, min(n) OVER (PARTITION BY user_id) AS first_n FROM daily),
cohorts AS (SELECT first_n, n, count(*) AS users FROM seen GROUP BY ALL)
SELECT DATE '1970-01-01' + first_n AS first_day, DATE '1970-01-01' + n AS day, users,
       users / max(CASE WHEN n = first_n THEN users END) OVER (PARTITION BY first_n) AS share
FROM cohorts"""
