"""Building sessions again from the clicks a consumer group has not committed.

A click that was not committed can extend a session stored long ago or join two
of them, so such a session is computed whole, from all of its clicks, and then
takes the place of every stored session it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timecols import floor_to
from clickpulse.operators.feed import holding_commits
from clickpulse.operators.sessions import GAP_S, SESSION_COLUMNS, merge_intervals
from clickpulse.sources.topic import DEFAULT_TOPIC


def sessions_to_recover(clicks: DataFrame, offset_commits: DataFrame, group_id: str = "session-builder",
                        topic: str = DEFAULT_TOPIC, gap_s: int = GAP_S) -> DataFrame:
    """Whole sessions that hold a click not yet committed, with ``new_clicks``, their number of those.

    With nothing committed these are all sessions.
    """
    commits = holding_commits(offset_commits, group_id, topic)
    is_new = F.col("committed_offset").isNull() | (F.col("msg_offset") >= F.col("committed_offset"))
    slots = (clicks.join(commits, "msg_partition", "left")
             .groupBy("user_id", floor_to(F.col("ts_ms"), gap_s * 1000).alias("slot_ms"))
             .agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
                  F.count("*").alias("clicks"), F.count_if(is_new).alias("new_clicks")))
    return merge_intervals(slots, gap_s * 1000, counts=["clicks", "new_clicks"]).where("new_clicks > 0")


def replace_covered(stored: DataFrame, recovered: DataFrame) -> DataFrame:
    """Stored sessions with the recovered ones in place of those they cover; again, it changes nothing."""
    both = (stored.select(*SESSION_COLUMNS, F.lit(True).alias("is_stored"))
            .union(recovered.select(*SESSION_COLUMNS, F.lit(False))))
    so_far = Window.partitionBy("user_id").orderBy("first_ms", "is_stored").rowsBetween(Window.unboundedPreceding, 0)
    covered_until = F.max(F.when(~F.col("is_stored"), F.col("last_ms"))).over(so_far)
    covered = F.col("is_stored") & F.coalesce(F.col("first_ms") <= F.col("covered_until"), F.lit(False))
    return both.withColumn("covered_until", covered_until).where(~covered).select(*SESSION_COLUMNS)
