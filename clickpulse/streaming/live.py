"""The whole live job: one click stream fans out to windows and sessions.

The ingest query de-duplicates and parses the topic into the click table
(exactly once, see ``ingest``). Two queries then read the click
table as streams, each with its own clock and checkpoint:

- the window query emits closed tumbling windows, appends them to the
  ``windows`` side table and upserts the click board (``ViewerCount``), the
  bot set (``SPIDERS``) and the recent-bot board (``SORTEDSPIDERS``);
- the session query emits closed sessions, appends them to the ``sessions``
  side table and upserts the engagement board (``EngagementTime``).

Every write is keyed by batch id and overwritten whole, so a replayed batch
changes nothing, and both queries resume from their checkpoints after a
stop. The boards are read by reducing the store folders (see ``stores``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import boards, bots, sessions
from clickpulse.streaming import stores
from clickpulse.streaming.gate import first_block
from clickpulse.streaming.ingest import click_table_stream, stream_click_ingest
from clickpulse.streaming.intervals import DELAY_MS, Sessions
from clickpulse.streaming.source import finish, start_available
from clickpulse.streaming.windows import stream_tumbling_counts

WINDOW_SCHEMA = ("user_id STRING, window_start_ms BIGINT, window_end_ms BIGINT, first_ms BIGINT, "
                 "last_ms BIGINT, clicks BIGINT")
SESSION_SCHEMA = "user_id STRING, first_ms BIGINT, last_ms BIGINT, clicks BIGINT, closed_at_ms BIGINT"
CLICK_STORE = "user_id STRING, clicks BIGINT, window_end_ms BIGINT"
ENGAGEMENT_STORE = "user_id STRING, duration_ms BIGINT, closed_at_ms BIGINT"
LAST_SEEN_STORE = "user_id STRING, last_ms BIGINT"
BLOCKLIST_STORE = "user_id STRING, blocked_from_ms BIGINT"


def _paths(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in
            ["clicks", "quarantine", "windows", "sessions", "ViewerCount", "EngagementTime",
             "SORTEDSPIDERS", "SPIDERS", "_checkpoints/ingest", "_checkpoints/windows",
             "_checkpoints/sessions"]}


def _latest_counts(df: DataFrame) -> DataFrame:
    return boards.latest_click_count(df.select("user_id", "clicks", "window_end_ms"))


def start_window_query(clicks: DataFrame, root: str, window_s: int = 60, threshold: int = 80, delay_ms: int = DELAY_MS):
    """Start to emit closed windows and to upsert the click board, the bot set and the recent-bot board."""
    p = _paths(root)

    def each(batch: DataFrame, batch_id: int) -> None:
        closed = stream_tumbling_counts(batch, f"{root}/_open_windows", batch_id, window_s, delay_ms)
        closed.write.mode("overwrite").parquet(f"{p['windows']}/batch_id={batch_id}")
        stores.write_batch(closed, p["ViewerCount"], batch_id, _latest_counts)
        flagged = bots.flagged_windows(closed, threshold)
        stores.write_batch(flagged, p["SPIDERS"], batch_id, bots.bot_blocklist)
        stores.write_batch(flagged, p["SORTEDSPIDERS"], batch_id, bots.bot_last_seen)

    return start_available(clicks.writeStream.foreachBatch(each), p["_checkpoints/windows"])


def run_window_query(clicks: DataFrame, root: str, window_s: int = 60, threshold: int = 80,
                     delay_ms: int = DELAY_MS) -> None:
    """Emit closed windows; upsert the click board, the bot set and the recent-bot board."""
    finish(start_window_query(clicks, root, window_s, threshold, delay_ms))


def _latest_sessions(df: DataFrame) -> DataFrame:
    return boards.latest_engagement(df.select("user_id", "duration_ms", "closed_at_ms"))


def start_session_query(clicks: DataFrame, root: str, gap_s: int = 60):
    """Start to emit closed sessions and to upsert the engagement board."""
    p = _paths(root)

    def each(batch: DataFrame, batch_id: int) -> None:
        closed = Sessions(gap_s).advance(batch, f"{root}/_open_sessions", batch_id)
        closed.write.mode("overwrite").parquet(f"{p['sessions']}/batch_id={batch_id}")
        stores.write_batch(sessions.session_durations(closed), p["EngagementTime"], batch_id, _latest_sessions)

    return start_available(clicks.writeStream.foreachBatch(each), p["_checkpoints/sessions"])


def run_session_query(clicks: DataFrame, root: str, gap_s: int = 60) -> None:
    """Emit closed sessions; upsert the engagement board."""
    finish(start_session_query(clicks, root, gap_s))


def run_windows_and_sessions(clicks: DataFrame, root: str, window_s: int = 60, gap_s: int = 60, threshold: int = 80,
                             delay_ms: int = DELAY_MS) -> None:
    """Both queries side by side, so that one uses the cores that the other leaves idle."""
    finish(start_window_query(clicks, root, window_s, threshold, delay_ms), start_session_query(clicks, root, gap_s))


def emitted_windows(spark: SparkSession, root: str) -> DataFrame:
    return _read_side(spark, _paths(root)["windows"], WINDOW_SCHEMA)


def emitted_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _read_side(spark, _paths(root)["sessions"], SESSION_SCHEMA)


def _read_side(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return stores.read_store(spark, path, lambda df: df, schema)


def blocklist_store(spark: SparkSession, root: str) -> DataFrame:
    return stores.read_store(spark, _paths(root)["SPIDERS"], first_block, BLOCKLIST_STORE)


def engagement_store(spark: SparkSession, root: str) -> DataFrame:
    return stores.read_store(spark, _paths(root)["EngagementTime"], _latest_sessions,
                             ENGAGEMENT_STORE)


def board_state(spark: SparkSession, root: str) -> DataFrame:
    """The four stores as ``(board, member, score, flag)`` rows."""
    p = _paths(root)
    return boards.final_board_state(
        stores.read_store(spark, p["ViewerCount"], _latest_counts, CLICK_STORE),
        engagement_store(spark, root),
        stores.read_store(spark, p["SORTEDSPIDERS"], bots.bot_last_seen, LAST_SEEN_STORE),
        blocklist_store(spark, root))


def run_live_leaderboards(messages: DataFrame, root: str, window_s: int = 60, gap_s: int = 60,
                          threshold: int = 80, delay_ms: int = DELAY_MS) -> DataFrame:
    """One run of the live job over all input available now; returns the board state.

    Scheduling this repeatedly keeps the boards current: every query resumes
    from its checkpoint and handles only what arrived since its last run.
    """
    spark = messages.sparkSession
    p = _paths(root)
    stream_click_ingest(messages, p["clicks"], p["quarantine"], p["_checkpoints/ingest"])
    run_windows_and_sessions(click_table_stream(spark, p["clicks"]), root, window_s, gap_s, threshold, delay_ms)
    return board_state(spark, root)


def late_data_report(clicks: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Clicks each windowed output discarded as late: input clicks minus clicks emitted."""
    total = clicks.agg(F.count(F.lit(1))).scalar()
    w = emitted_windows(spark, root).agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("kept"))
    s = emitted_sessions(spark, root).agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("kept"))
    return (w.select(F.lit("windows").alias("output"), (total - F.col("kept")).alias("dropped"))
            .unionByName(s.select(F.lit("sessions").alias("output"),
                                  (total - F.col("kept")).alias("dropped"))))
