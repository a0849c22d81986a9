"""The consumer job in batch: windows, sessions, bots and the four keyed stores.

Each function takes a session and a folder of stored tables and returns the
result as a DataFrame. ``window_s``, ``gap_s`` and ``threshold`` default to
the live job's 60 s window, 60 s gap and 80-click bot threshold.

When the window size equals the gap, the tumbling windows are the first
level of the session plan, so jobs that need both compute the per-minute
aggregation once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import boards, bots, sessions, visits
from clickpulse.sources.topic import latest_click_ms, read_click_lines, read_clicks

WINDOW_S = 60
GAP_S = 60
THRESHOLD = 80


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_clicks(spark, base_dir)


def windows_of(clicks_df: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    return visits.tumbling_click_counts(clicks_df, window_s)


def sessions_of(clicks_df: DataFrame, gap_s: int = GAP_S, window_s: int = WINDOW_S,
                windows_df: DataFrame | None = None) -> DataFrame:
    """Sessions with durations; reuses ``windows_df`` when its size equals the gap."""
    if windows_df is not None and window_s == gap_s:
        found = sessions.sessions_from_windows(windows_df, gap_s)
    else:
        found = sessions.user_sessions(clicks_df, gap_s)
    return sessions.session_durations(found)


def tumbling_click_counts(spark: SparkSession, base_dir: str, window_s: int = WINDOW_S) -> DataFrame:
    return windows_of(clicks(spark, base_dir), window_s)


def user_sessions(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    return sessions.user_sessions(clicks(spark, base_dir), gap_s)


def session_durations(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    return sessions.session_durations(user_sessions(spark, base_dir, gap_s))


def classify_windows(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    return bots.classify_windows(tumbling_click_counts(spark, base_dir), threshold)


def bot_windows(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    return bots.bot_windows(classify_windows(spark, base_dir, threshold))


def latest_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return boards.latest_click_count(tumbling_click_counts(spark, base_dir)).select(
        "user_id", "clicks", "window_end_ms")


def latest_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return boards.latest_engagement(session_durations(spark, base_dir)).select(
        "user_id", "duration_ms", "closed_at_ms")


def bot_blocklist(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    return bots.bot_blocklist(bot_windows(spark, base_dir, threshold))


def bot_last_seen(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    return bots.bot_last_seen(bot_windows(spark, base_dir, threshold))


def top_engaged_users(spark: SparkSession, base_dir: str, k: int = boards.TOP_K) -> DataFrame:
    return boards.top_engaged_users(latest_engagement(spark, base_dir), k)


def recent_bots(spark: SparkSession, base_dir: str, k: int = boards.TOP_K) -> DataFrame:
    return boards.recent_bots(bot_last_seen(spark, base_dir), k)


def top_clickers(spark: SparkSession, base_dir: str, k: int = boards.TOP_K) -> DataFrame:
    return boards.top_clickers(latest_click_count(spark, base_dir), k)


def final_board_state(spark: SparkSession, base_dir: str, window_s: int = WINDOW_S,
                      gap_s: int = GAP_S, threshold: int = THRESHOLD) -> DataFrame:
    """All four stores. With one-gap windows, one per-user pass computes every board."""
    c = clicks(spark, base_dir)
    w = windows_of(c, window_s)
    if window_s == gap_s:
        return boards.board_rows(boards.board_values(w, gap_s * 1000, threshold))
    flagged = bots.flagged_windows(w, threshold)
    return boards.final_board_state(
        boards.latest_click_count(w),
        boards.latest_engagement(sessions_of(c, gap_s, window_s, windows_df=w)),
        bots.bot_last_seen(flagged),
        bots.bot_blocklist(flagged))


def click_board_expiry(spark: SparkSession, base_dir: str, ttl_s: int = boards.TTL_S,
                       as_of_ms: int | None = None) -> DataFrame:
    as_of = _as_of(spark, base_dir, as_of_ms)
    return boards.click_board_expiry(windows_of(clicks(spark, base_dir)), as_of, ttl_s)


def click_board_top10_after_expiry(spark: SparkSession, base_dir: str, ttl_s: int = boards.TTL_S,
                                   as_of_ms: int | None = None) -> DataFrame:
    """The ten users that lead the click board just before each of its resets."""
    return boards.click_boards_by_period(windows_of(clicks(spark, base_dir)), ttl_s, as_of_ms=as_of_ms)


def engagement_board_expiry(spark: SparkSession, base_dir: str, ttl_s: int = boards.TTL_S,
                            as_of_ms: int | None = None) -> DataFrame:
    as_of = _as_of(spark, base_dir, as_of_ms)
    return boards.engagement_board_expiry(sessions_of(clicks(spark, base_dir)), as_of, ttl_s)


def dashboard_boards(spark: SparkSession, base_dir: str, ttl_s: int = boards.TTL_S,
                     as_of_ms: int | None = None, threshold: int = THRESHOLD,
                     window_s: int = WINDOW_S, gap_s: int = GAP_S) -> DataFrame:
    """The dashboard read; with one-gap windows, both boards come from one per-user pass."""
    as_of = _as_of(spark, base_dir, as_of_ms)
    c = clicks(spark, base_dir)
    w = windows_of(c, window_s)
    if window_s == gap_s:
        return boards.dashboard_in_one_pass(w, gap_s * 1000, threshold, as_of, ttl_s)
    engagement_now = boards.engagement_board_expiry(sessions_of(c, gap_s, window_s), as_of, ttl_s)
    last_seen = bots.bot_last_seen(bots.flagged_windows(w, threshold))
    return boards.dashboard_boards(engagement_now, last_seen)


def _as_of(spark: SparkSession, base_dir: str, as_of_ms: int | None):
    """``as_of_ms``, or by default the largest click time of the topic."""
    if as_of_ms is None:
        as_of_ms = latest_click_ms(read_click_lines(spark, base_dir))
    return _lit(as_of_ms)


def _lit(value: int | None):
    return F.lit(value).cast("bigint")
