"""Reference SQL (DuckDB dialect) for the gate and producer jobs in ``producer``.

The publishing jobs choose output partitions by a hash whose values are
open, so only their encoding is stated here; their partition rules are
tested as properties.
"""

from clickpulse.plans.consumer_sql import CLICKS_CTE, SESSIONS_CTE, WINDOWS_CTE

_STORED_BOTS = "(SELECT field FROM spider_flags WHERE value = 'True')"

LIST_BOTS_SQL = """
SELECT field AS user_id, true AS is_bot FROM spider_flags WHERE value = 'True'"""

BOT_LOOKUP_SQL = CLICKS_CTE + f"""
SELECT user_id, user_id IN {_STORED_BOTS} AS is_bot FROM (SELECT DISTINCT user_id FROM clicks)"""

DROP_FLAGGED_CLICKS_SQL = CLICKS_CTE + f"""
SELECT user_id, ts_ms, event_time, msg_partition, msg_offset, broker_time
FROM clicks WHERE user_id NOT IN {_STORED_BOTS}"""

GATE_CLICKS_SQL = SESSIONS_CTE + """
SELECT c.user_id, c.ts_ms, c.event_time, c.msg_partition, c.msg_offset, c.broker_time
FROM clicks c LEFT JOIN blocklist b USING (user_id)
WHERE b.blocked_from_ms IS NULL OR c.ts_ms < b.blocked_from_ms"""

BOT_BURST_EPISODES_SQL = SESSIONS_CTE + """,
marked AS (
    SELECT *, CASE WHEN lag(window_end_ms) OVER (PARTITION BY user_id ORDER BY window_start_ms)
                        = window_start_ms THEN 0 ELSE 1 END AS brk
    FROM flagged
),
episodes AS (
    SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY window_start_ms
                             ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked
)
SELECT user_id, min(window_start_ms) AS first_start_ms, max(window_end_ms) AS last_end_ms,
       count(*) AS windows, sum(clicks) AS clicks
FROM episodes GROUP BY user_id, episode"""

BOT_CLICK_SHARE_HOURLY_SQL = SESSIONS_CTE + """
SELECT date_trunc('hour', c.event_time) AS hour_start, count(*) AS clicks,
       count(b.blocked_from_ms) AS bot_user_clicks,
       count(*) FILTER (WHERE c.ts_ms >= b.blocked_from_ms) AS gated_clicks,
       count(b.blocked_from_ms) / count(*) AS bot_share
FROM clicks c LEFT JOIN blocklist b USING (user_id) GROUP BY ALL"""

BLOCKLIST_AUDIT_SQL = SESSIONS_CTE + f""",
audit AS (
    SELECT coalesce(s.field, b.user_id) AS user_id, s.field IS NOT NULL AS stored_flag,
           b.user_id IS NOT NULL AS detected
    FROM {_STORED_BOTS} s FULL OUTER JOIN blocklist b ON s.field = b.user_id
)
SELECT a.user_id, a.stored_flag, a.detected,
       (SELECT count(*) FROM clicks c WHERE c.user_id = a.user_id) AS clicks
FROM audit a"""

ENCODE_CLICK_LINES_SQL = CLICKS_CTE + """
SELECT user_id AS key,
       user_id || ';' || CAST(ts_ms - (((ts_ms % 1000) + 1000) % 1000) AS VARCHAR) AS value
FROM clicks"""

BOT_THRESHOLD_SWEEP_SQL = WINDOWS_CTE + """,
thresholds AS (SELECT unnest(range(1, (SELECT max(clicks) FROM windows) + 1)) AS threshold),
blocks AS (
    SELECT threshold, user_id, min(window_start_ms) + 60000 AS blocked_from_ms, count(*) AS n
    FROM thresholds JOIN windows ON clicks > threshold GROUP BY ALL
),
drops AS (
    SELECT threshold, b.user_id, b.n,
           (SELECT coalesce(sum(w.clicks), 0) FROM windows w
            WHERE w.user_id = b.user_id AND w.window_start_ms >= b.blocked_from_ms) AS dropped
    FROM blocks b
)
SELECT t.threshold, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS flagged_windows, count(d.user_id) AS flagged_users,
       CAST(coalesce(sum(d.dropped), 0) AS BIGINT) AS dropped_clicks
FROM thresholds t LEFT JOIN drops d USING (threshold) GROUP BY t.threshold"""

BOT_FARMS_SQL = CLICKS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """,
seconds AS (
    SELECT DISTINCT user_id, (ts_ms - (((ts_ms % 1000) + 1000) % 1000)) // 1000 AS second
    FROM (SELECT user_id, ts_ms FROM clicks UNION ALL SELECT user_id, ts_ms FROM reviewed_clicks)
    WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
),
sizes AS (SELECT user_id, count(*) AS n FROM seconds GROUP BY user_id HAVING count(*) >= 20),
shared AS (
    SELECT a.user_id AS a, b.user_id AS b, count(*) AS common
    FROM seconds a JOIN seconds b ON a.second = b.second AND a.user_id <> b.user_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.user_id = a JOIN sizes y ON y.user_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
),
reached AS (
    SELECT a AS user_id, b AS other FROM links
    UNION
    SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT min(other) AS farm_id, user_id, any_value(n) AS active_seconds
FROM reached JOIN sizes USING (user_id) GROUP BY user_id"""
