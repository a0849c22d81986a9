"""Reference SQL (DuckDB dialect) for the consumer jobs, used by the tests.

Each constant states in plain SQL what the matching job in ``consumer``
returns, over views named like the stored tables (``click_lines``,
``spider_flags``, ...). Sessions are found with ``lag`` and a running sum of
gap breaks, independently of the two-level plan the job uses.
"""

# The clicks: topic 'site-clicks', valid lines only, each message once.
CLICKS_CTE = """
WITH lines AS (
    SELECT value, msg_partition, msg_offset, broker_time, split_part(value, ';', 2) AS tf
    FROM click_lines WHERE topic = 'site-clicks'
),
clicks AS (
    SELECT DISTINCT split_part(value, ';', 1) AS user_id, TRY_CAST(tf AS BIGINT) AS ts_ms,
           epoch_ms(TRY_CAST(tf AS BIGINT)) AS event_time,
           msg_partition, msg_offset, broker_time
    FROM lines
    WHERE value IS NOT NULL AND contains(value, ';')
      AND regexp_full_match(tf, '[+-]?[0-9]+')
      AND TRY_CAST(tf AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
)"""

WINDOWS_CTE = CLICKS_CTE + """,
windows AS (
    SELECT user_id, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS window_start_ms,
           min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS clicks
    FROM clicks GROUP BY ALL
),
flagged AS (
    SELECT user_id, window_start_ms, window_start_ms + 60000 AS window_end_ms,
           first_ms, last_ms, clicks, 'spider' AS label
    FROM windows WHERE clicks > 80
)"""

SESSIONS_CTE = WINDOWS_CTE + """,
breaks AS (
    SELECT user_id, ts_ms,
           CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) <= 60000
                THEN 0 ELSE 1 END AS brk
    FROM clicks
),
numbered AS (
    SELECT user_id, ts_ms,
           sum(brk) OVER (PARTITION BY user_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid
    FROM breaks
),
sessions AS (
    SELECT user_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS clicks,
           max(ts_ms) + 60000 AS closed_at_ms, max(ts_ms) - min(ts_ms) AS duration_ms
    FROM numbered GROUP BY user_id, sid
),
latest_engagement AS (
    SELECT user_id, arg_max(duration_ms, closed_at_ms) AS duration_ms,
           max(closed_at_ms) AS closed_at_ms
    FROM sessions GROUP BY user_id
),
latest_click_count AS (
    SELECT user_id, arg_max(clicks, window_start_ms) AS clicks,
           max(window_start_ms) + 60000 AS window_end_ms
    FROM windows GROUP BY user_id
),
last_seen AS (SELECT user_id, max(last_ms) AS last_ms FROM flagged GROUP BY user_id),
blocklist AS (SELECT user_id, min(window_end_ms) AS blocked_from_ms FROM flagged GROUP BY user_id)"""

TUMBLING_CLICK_COUNTS_SQL = WINDOWS_CTE + """
SELECT user_id, window_start_ms, window_start_ms + 60000 AS window_end_ms, first_ms, last_ms, clicks
FROM windows"""

USER_SESSIONS_SQL = SESSIONS_CTE + """
SELECT user_id, first_ms, last_ms, clicks, closed_at_ms FROM sessions"""

SESSION_DURATIONS_SQL = SESSIONS_CTE + """
SELECT user_id, first_ms, last_ms, clicks, closed_at_ms, duration_ms FROM sessions"""

CLASSIFY_WINDOWS_SQL = WINDOWS_CTE + """
SELECT user_id, window_start_ms, window_start_ms + 60000 AS window_end_ms, first_ms, last_ms, clicks,
       CASE WHEN clicks > 80 THEN 'spider' ELSE 'legit' END AS label
FROM windows"""

BOT_WINDOWS_SQL = WINDOWS_CTE + """
SELECT * FROM flagged"""

LATEST_CLICK_COUNT_SQL = SESSIONS_CTE + """
SELECT * FROM latest_click_count"""

LATEST_ENGAGEMENT_SQL = SESSIONS_CTE + """
SELECT * FROM latest_engagement"""

BOT_BLOCKLIST_SQL = SESSIONS_CTE + """
SELECT * FROM blocklist"""

BOT_LAST_SEEN_SQL = SESSIONS_CTE + """
SELECT * FROM last_seen"""

TOP_ENGAGED_USERS_SQL = SESSIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, user_id DESC) AS INTEGER) AS rank,
       user_id, (duration_ms - duration_ms % 1000) // 1000 AS session_s
FROM latest_engagement ORDER BY duration_ms DESC, user_id DESC LIMIT 10"""

RECENT_BOTS_SQL = SESSIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY last_ms DESC, user_id DESC) AS INTEGER) AS rank,
       user_id, (last_ms - last_ms % 1000) // 1000 AS blocked_at_s
FROM last_seen ORDER BY last_ms DESC, user_id DESC LIMIT 10"""

TOP_CLICKERS_SQL = SESSIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_id DESC) AS INTEGER) AS rank,
       user_id, clicks
FROM latest_click_count ORDER BY clicks DESC, user_id DESC LIMIT 10"""

FINAL_BOARD_STATE_SQL = SESSIONS_CTE + """
SELECT 'ViewerCount' AS board, user_id AS member, CAST(clicks AS DOUBLE) AS score,
       CAST(NULL AS VARCHAR) AS flag FROM latest_click_count
UNION ALL SELECT 'EngagementTime', user_id, CAST(duration_ms AS DOUBLE), NULL FROM latest_engagement
UNION ALL SELECT 'SORTEDSPIDERS', user_id, CAST(last_ms AS DOUBLE), NULL FROM last_seen
UNION ALL SELECT 'SPIDERS', user_id, NULL, 'True' FROM blocklist"""

# Board period start: as_of (the largest click time) floored to 120000 ms.
_AS_OF = """,
as_of AS (SELECT max(ts_ms) AS t, max(ts_ms) - (((max(ts_ms) % 120000) + 120000) % 120000) AS lo
          FROM clicks)"""

CLICK_BOARD_EXPIRY_SQL = SESSIONS_CTE + _AS_OF + """
SELECT user_id, arg_max(clicks, window_start_ms) AS clicks,
       max(window_start_ms) + 60000 AS window_end_ms
FROM windows, as_of
WHERE window_start_ms + 60000 BETWEEN as_of.lo AND as_of.t
GROUP BY user_id"""

ENGAGEMENT_BOARD_EXPIRY_SQL = SESSIONS_CTE + _AS_OF + """
SELECT user_id, arg_max(duration_ms, closed_at_ms) AS duration_ms, max(closed_at_ms) AS closed_at_ms
FROM sessions, as_of
WHERE closed_at_ms BETWEEN as_of.lo AND as_of.t
GROUP BY user_id"""

DASHBOARD_BOARDS_SQL = SESSIONS_CTE + _AS_OF + """,
engaged_now AS (
    SELECT user_id, arg_max(duration_ms, closed_at_ms) AS duration_ms
    FROM sessions, as_of WHERE closed_at_ms BETWEEN as_of.lo AND as_of.t GROUP BY user_id
),
e AS (
    SELECT 'EngagementTime' AS board,
           CAST(row_number() OVER (ORDER BY duration_ms DESC, user_id DESC) AS INTEGER) AS rank,
           user_id AS name, CAST((duration_ms - duration_ms % 1000) // 1000 AS VARCHAR) AS description
    FROM engaged_now
),
b AS (
    SELECT 'SORTEDSPIDERS' AS board,
           CAST(row_number() OVER (ORDER BY last_ms DESC, user_id DESC) AS INTEGER) AS rank,
           user_id AS name, CAST((last_ms - last_ms % 1000) // 1000 AS VARCHAR) AS description
    FROM last_seen
)
SELECT * FROM e WHERE rank <= 10 UNION ALL SELECT * FROM b WHERE rank <= 10"""

CLICK_BOARD_TOP10_AFTER_EXPIRY_SQL = WINDOWS_CTE + """,
boards AS (
    SELECT window_start_ms + 60000 - ((((window_start_ms + 60000) % 120000) + 120000) % 120000) AS period_start_ms,
           user_id, arg_max(clicks, window_start_ms) AS clicks
    FROM windows GROUP BY ALL
)
SELECT period_start_ms, rank, user_id AS name, CAST(clicks AS VARCHAR) AS description
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY period_start_ms ORDER BY clicks DESC, user_id DESC) AS INTEGER) AS rank
      FROM boards)
WHERE rank <= 10"""
