"""Reference SQL (DuckDB dialect) for the feed jobs in ``feed``, used by the tests."""

from clickpulse.plans.consumer_sql import CLICKS_CTE, SESSIONS_CTE

# A line is a click when it has a ';' and its time field is a signed ASCII
# integer within the timestamp range.
_VALID = """value IS NOT NULL AND contains(value, ';')
      AND regexp_full_match(split_part(value, ';', 2), '[+-]?[0-9]+')
      AND TRY_CAST(split_part(value, ';', 2) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999"""

CLICK_TOPIC_VALUES_SQL = """
SELECT value, msg_partition, msg_offset, broker_time FROM click_lines WHERE topic = 'site-clicks'"""

PARSE_CLICK_LINES_SQL = f"""
SELECT topic, msg_partition, msg_offset, split_part(value, ';', 1) AS user_id,
       TRY_CAST(split_part(value, ';', 2) AS BIGINT) AS ts_ms,
       epoch_ms(TRY_CAST(split_part(value, ';', 2) AS BIGINT)) AS event_time
FROM click_lines WHERE {_VALID}"""

CLICK_LINE_REJECTS_SQL = """
SELECT topic, msg_partition, msg_offset, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT contains(value, ';') THEN 'no_separator'
            WHEN NOT regexp_full_match(split_part(value, ';', 2), '[+-]?[0-9]+') THEN 'bad_time'
            ELSE 'out_of_range' END AS reason
FROM click_lines
WHERE NOT coalesce(value IS NOT NULL AND contains(value, ';')
      AND regexp_full_match(split_part(value, ';', 2), '[+-]?[0-9]+')
      AND TRY_CAST(split_part(value, ';', 2) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999,
      false)"""

CLICK_TOPIC_INGEST_SQL = CLICKS_CTE + """
SELECT user_id, ts_ms, event_time, msg_partition, msg_offset, broker_time FROM clicks"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, msg_partition, msg_offset, count(*) AS copies
FROM click_lines GROUP BY ALL HAVING count(*) > 1"""

INGEST_QUALITY_REPORT_SQL = f"""
WITH m AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies,
           max(CASE WHEN coalesce({_VALID}, false) THEN 0 ELSE 1 END) AS rej,
           max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS nk,
           min(broker_time) AS f, max(broker_time) AS l
    FROM click_lines GROUP BY topic, msg_partition, msg_offset
)
SELECT topic, msg_partition, sum(copies) AS rows, count(*) AS messages,
       sum(copies) - count(*) AS redelivered, sum(rej) AS rejected, sum(nk) AS null_keys,
       min(f) AS first_broker_time, max(l) AS last_broker_time
FROM m GROUP BY topic, msg_partition"""

KEY_VALUE_MISMATCH_SQL = f"""
SELECT DISTINCT msg_partition, msg_offset, key AS msg_key, split_part(value, ';', 1) AS user_id
FROM click_lines
WHERE topic = 'site-clicks' AND {_VALID} AND key IS DISTINCT FROM split_part(value, ';', 1)"""

USER_PARTITION_SPREAD_SQL = CLICKS_CTE + """
SELECT user_id, count(DISTINCT msg_partition) AS partitions, count(*) AS clicks
FROM clicks GROUP BY user_id HAVING count(DISTINCT msg_partition) > 1"""

RETRY_DUPLICATE_CLICKS_SQL = CLICKS_CTE + """
SELECT user_id, ts_ms, count(*) AS copies FROM clicks GROUP BY ALL HAVING count(*) > 1"""

ASCENDING_TIME_VIOLATIONS_SQL = CLICKS_CTE + """,
prior AS (
    SELECT msg_partition, msg_offset, user_id, ts_ms,
           max(ts_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM clicks
)
SELECT msg_partition, msg_offset, user_id, ts_ms, prior_max - ts_ms AS behind_ms
FROM prior WHERE ts_ms < prior_max"""

_HOLDING = """
holding AS (
    SELECT group_id, msg_partition, committed_offset FROM (
        SELECT group_id, msg_partition, committed_offset,
               row_number() OVER (PARTITION BY group_id, msg_partition
                                  ORDER BY committed_at DESC, committed_offset ASC) AS rn
        FROM offset_commits WHERE topic = 'site-clicks')
    WHERE rn = 1
)"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = CLICKS_CTE + "," + _HOLDING + """
SELECT c.user_id, c.ts_ms, c.event_time, c.msg_partition, c.msg_offset, c.broker_time
FROM clicks c
LEFT JOIN (SELECT * FROM holding WHERE group_id = 'session-builder') h USING (msg_partition)
WHERE h.committed_offset IS NULL OR c.msg_offset >= h.committed_offset"""

SESSION_RECOVERY_SQL = SESSIONS_CTE + "," + _HOLDING + """,
pending AS (SELECT c.user_id, c.ts_ms FROM clicks c
            LEFT JOIN (SELECT * FROM holding WHERE group_id = 'session-builder') h USING (msg_partition)
            WHERE h.committed_offset IS NULL OR c.msg_offset >= h.committed_offset)
SELECT s.user_id, s.first_ms, s.last_ms, s.clicks, s.closed_at_ms, count(*) AS new_clicks
FROM sessions s JOIN pending p ON p.user_id = s.user_id AND p.ts_ms BETWEEN s.first_ms AND s.last_ms
GROUP BY ALL"""

CONSUMER_GROUP_LAG_SQL = "WITH" + _HOLDING + """,
offsets AS (SELECT DISTINCT msg_partition, msg_offset FROM click_lines WHERE topic = 'site-clicks'),
parts AS (SELECT msg_partition, max(msg_offset) + 1 AS end_offset FROM offsets GROUP BY ALL),
grid AS (SELECT g.group_id, p.msg_partition, p.end_offset
         FROM (SELECT DISTINCT group_id FROM offset_commits) g CROSS JOIN parts p)
SELECT grid.group_id, grid.msg_partition, h.committed_offset, grid.end_offset,
       (SELECT count(*) FROM offsets o WHERE o.msg_partition = grid.msg_partition
          AND (h.committed_offset IS NULL OR o.msg_offset >= h.committed_offset)) AS pending
FROM grid LEFT JOIN holding h
  ON h.group_id = grid.group_id AND h.msg_partition = grid.msg_partition"""

