"""Inactivity sessions.

A session is a maximal run of a user's clicks, ordered by time, in which
each click is at most ``gap`` after the previous one: clicks exactly one gap
apart stay together, one millisecond more splits them. There is no maximum
length, and arrival order does not matter.

Plan, in two levels so that no task ever holds all clicks of a hot user:

1. Clicks are reduced per ``(user, slot)``, where slots are epoch-aligned
   and one gap long. Two clicks in one slot are less than a gap apart, so a
   slot's clicks always share a session. This is an ordinary aggregate with
   map-side partial combining, and the hot user's slots spread over all
   tasks by the ``(user, slot)`` hash.
2. The slot summaries of each user are merged into sessions with a
   running-max window ordered by start time: a new session starts where the
   start is more than a gap after every earlier end. The input of this step
   is at most one row per user and active gap-long slot, so its size per
   user is bounded by the time span covered, not by the number of clicks.

``merge_intervals`` is also the merge step of incremental maintenance, where
stored sessions and new clicks are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timecols import floor_to, utc_date_of_ms
from clickpulse.operators.visits import visit_summary

GAP_S = 60

SESSION_COLUMNS = ["user_id", "first_ms", "last_ms", "clicks", "closed_at_ms"]


def merge_intervals(intervals: DataFrame, gap_ms: int, key: str = "user_id",
                    counts: list[str] = ["clicks"]) -> DataFrame:
    """Merge ``(key, first_ms, last_ms, *counts)`` intervals closer than ``gap_ms``.

    Intervals may overlap or nest (a stored session and a late click inside
    it); an interval joins the current session when its start is at most
    ``gap_ms`` after the largest end seen so far for the key.
    """
    ordered = Window.partitionBy(key).orderBy("first_ms", "last_ms")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("last_ms").over(before)
    starts = F.when(prev_end.isNull() | (F.col("first_ms") - prev_end > F.lit(gap_ms)), 1).otherwise(0)
    numbered = (intervals.withColumn("starts", starts)
                .withColumn("session_no", F.sum("starts").over(upto)))
    return (numbered.groupBy(key, "session_no")
            .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                 *(F.sum(c).alias(c) for c in counts))
            .select(key, "first_ms", "last_ms", counts[0],
                    (F.col("last_ms") + F.lit(gap_ms)).alias("closed_at_ms"), *counts[1:]))


def slot_summaries(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Level 1: the visit reducer per user and gap-long slot."""
    slot = floor_to(F.col("ts_ms"), gap_ms).alias("slot_ms")
    return visit_summary(clicks, ["user_id", slot]).select("user_id", "first_ms", "last_ms", "clicks")


def user_sessions(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """One row per session: ``user_id, first_ms, last_ms, clicks, closed_at_ms``."""
    gap_ms = gap_s * 1000
    return merge_intervals(slot_summaries(clicks, gap_ms), gap_ms)


def sessions_from_windows(windows: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Sessions from tumbling windows whose size equals the gap.

    When the window size equals the gap, the tumbling windows are exactly the
    level-1 slots, so a job that needs both reuses one aggregation.
    """
    gap_ms = gap_s * 1000
    return merge_intervals(windows.select("user_id", "first_ms", "last_ms", "clicks"), gap_ms)


def session_durations(sessions: DataFrame) -> DataFrame:
    """Adds ``duration_ms``: last click minus first click (the gap is not added)."""
    return sessions.withColumn("duration_ms", F.col("last_ms") - F.col("first_ms"))


def with_session_date(sessions: DataFrame) -> DataFrame:
    """Adds ``session_date``: the UTC calendar date of the session start."""
    return sessions.withColumn("session_date", utc_date_of_ms(F.col("first_ms")))
