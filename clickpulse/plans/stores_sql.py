"""Reference SQL (DuckDB dialect) for the store jobs in ``stores``, used by the tests."""

from clickpulse.plans.consumer_sql import CLICKS_CTE, FINAL_BOARD_STATE_SQL, SESSIONS_CTE, USER_SESSIONS_SQL

STORED_BOARD_TOP10_SQL = """
SELECT board, rank, member AS name,
       CAST(CAST(CASE WHEN board = 'ViewerCount' THEN score ELSE trunc(score / 1000) END AS BIGINT)
            AS VARCHAR) AS description
FROM (
    SELECT board, member, score,
           CAST(row_number() OVER (PARTITION BY board ORDER BY score DESC, member DESC) AS INTEGER)
               AS rank
    FROM board_entries WHERE board IN ('ViewerCount', 'EngagementTime', 'SORTEDSPIDERS')
) WHERE rank <= 10"""

BOARD_UPSERT_MERGE_SQL = """
WITH new AS (""" + FINAL_BOARD_STATE_SQL + """),
stored AS (SELECT DISTINCT board, member, score FROM board_entries),
fresh AS (SELECT board, member, score FROM new
          WHERE board IN ('ViewerCount', 'EngagementTime', 'SORTEDSPIDERS'))
SELECT coalesce(f.board, s.board) AS board, coalesce(f.member, s.member) AS member,
       coalesce(f.score, s.score) AS score
FROM stored s FULL OUTER JOIN fresh f ON s.board = f.board AND s.member = f.member"""

SPIDER_FLAG_MERGE_SQL = SESSIONS_CTE + """
SELECT coalesce(s.field, b.user_id) AS field,
       CASE WHEN b.user_id IS NOT NULL THEN 'True' ELSE s.value END AS value
FROM spider_flags s FULL OUTER JOIN blocklist b ON s.field = b.user_id"""

SESSION_HISTORY_STORE_SQL = SESSIONS_CTE + """
SELECT user_id, first_ms, last_ms, duration_ms, clicks, CAST(epoch_ms(first_ms) AS DATE) AS session_date
FROM sessions"""

SESSION_HISTORY_LOOKUP_SQL = SESSIONS_CTE + """
SELECT r.request_id, r.user_id, s.first_ms, s.last_ms, s.duration_ms, s.clicks
FROM history_requests r JOIN sessions s ON s.user_id = r.user_id"""

INCREMENTAL_DAILY_SESSIONS_SQL = USER_SESSIONS_SQL

LIVE_STORE_DASHBOARD_SQL = """
WITH now AS (SELECT max(closed_ms) AS ms FROM board_updates),
latest AS (
    SELECT board, member, arg_max(score, closed_ms) AS score FROM board_updates, now
    WHERE board = 'SORTEDSPIDERS'
       OR (board IN ('ViewerCount', 'EngagementTime') AND closed_ms >= ms - (((ms % 120000) + 120000) % 120000))
    GROUP BY ALL
)
SELECT board, rank, member AS name,
       CAST(CASE WHEN board = 'ViewerCount' THEN score ELSE CAST(trunc(score / 1000) AS BIGINT) END AS VARCHAR) AS description
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY board ORDER BY score DESC, member DESC) AS INTEGER) AS rank FROM latest)
WHERE rank <= 10"""

BOARD_STORE_COMPACTION_SQL = """
SELECT board, member, arg_max(score, closed_ms) AS score, max(closed_ms) AS closed_ms
FROM board_updates WHERE board <> 'SPIDERS' GROUP BY ALL
UNION ALL
SELECT board, member, arg_min(score, closed_ms), min(closed_ms) FROM board_updates WHERE board = 'SPIDERS' GROUP BY ALL"""

LATE_CLICK_RESTATEMENT_SQL = CLICKS_CTE + """,
timed AS (
    SELECT user_id, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS window_start_ms,
           max(ts_ms) OVER (ORDER BY broker_time, msg_partition, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM clicks
),
counted AS (
    SELECT user_id, window_start_ms,
           count(*) FILTER (clock_ms IS NULL OR window_start_ms + 60000 > clock_ms - 1) AS live_clicks, count(*) AS clicks
    FROM timed GROUP BY ALL
)
SELECT *, clicks > 80 AND live_clicks <= 80 AS newly_flagged FROM counted WHERE live_clicks < clicks"""
