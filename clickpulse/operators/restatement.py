"""What late clicks change in the window counts that a live run has published.

A click is late if its window had closed, on the clock of all clicks that arrived
before it, when it came. The clock is a running maximum over the whole arrival
order. Clicks are range-partitioned by that order, so each range needs only the
maximum of the ranges before it, one number each; no task orders the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timecols import floor_to
from clickpulse.session import reliable_checkpoint

ARRIVAL = ["broker_time", "msg_partition", "msg_offset"]
DELAY_MS = 1


def with_clock(clicks: DataFrame) -> DataFrame:
    """``user_id, ts_ms, clock_ms``: the largest click time that arrived before; null for the first click."""
    # Stored, since the bounds of the ranges may differ when they are computed again.
    ranged = reliable_checkpoint(clicks.select("user_id", "ts_ms", *ARRIVAL).repartitionByRange(*ARRIVAL)
                                 .withColumn("range", F.spark_partition_id()))
    # One row per range: small whatever the number of clicks.
    earlier = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("range").agg(F.max("ts_ms").alias("latest")).select("range", F.max("latest").over(earlier).alias("carried"))
    before = Window.partitionBy("range").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(carried), "range")
            .select("user_id", "ts_ms", F.greatest("carried", F.max("ts_ms").over(before)).alias("clock_ms")))


def live_and_full_counts(clicks: DataFrame, window_s: int = 60) -> DataFrame:
    """``user_id, window_start_ms, live_clicks, clicks`` of every window: without late clicks, and with them."""
    size_ms = window_s * 1000
    start = floor_to(F.col("ts_ms"), size_ms)
    on_time = F.col("clock_ms").isNull() | (start + size_ms > F.col("clock_ms") - DELAY_MS)
    return (with_clock(clicks).groupBy("user_id", start.alias("window_start_ms"))
            .agg(F.count_if(on_time).alias("live_clicks"), F.count("*").alias("clicks")))


def restatement(counts: DataFrame, threshold: int = 80) -> DataFrame:
    """The windows that late clicks changed, and whether they make a bot of the user."""
    return counts.where("live_clicks < clicks").withColumn(
        "newly_flagged", (F.col("clicks") > threshold) & (F.col("live_clicks") <= threshold))


def restated(published: DataFrame, changes: DataFrame) -> DataFrame:
    """Published counts ``user_id, window_start_ms, clicks`` with the right ones over them; again changes nothing."""
    window = ["user_id", "window_start_ms"]
    return changes.select(*window, "clicks").unionByName(published.select(*window, "clicks").join(changes, window, "left_anti"))
