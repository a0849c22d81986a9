"""Live windows and sessions that wait for every click that may still join them.

The clock is the largest click time of earlier micro-batches. A click is late
once its window, or the gap after it, ended before the clock. What a click that
isn't late could still join stays open in a small table that each micro-batch
reads and writes anew; the rest is emitted, once and for good.

A session therefore closes two gaps after its last click, not one: a click that
is kept may lie a whole gap behind the clock and reach back another gap.

Clicks are reduced per user and minute before they are merged, so a user with very
many clicks is a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.sessions import SESSION_COLUMNS, merge_intervals, slot_summaries
from clickpulse.operators.visits import tumbling_click_counts

WINDOW_COLUMNS = ["user_id", "window_start_ms", "window_end_ms", "first_ms", "last_ms", "clicks"]
DELAY_MS = 1


def _merge_windows(windows: DataFrame) -> DataFrame:
    return (windows.groupBy("user_id", "window_start_ms", "window_end_ms")
            .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("clicks").alias("clicks")))


class _Intervals:
    """One kind of interval, kept in ``root/open`` between micro-batches."""

    columns: list[str]

    def __init__(self, size_s: int, delay_ms: int = DELAY_MS):
        self.size_ms, self.delay_ms = size_s * 1000, delay_ms

    def of(self, clicks: DataFrame) -> DataFrame: ...
    def merged(self, intervals: DataFrame) -> DataFrame: ...
    def late_at(self) -> Column: ...
    def closed_at(self) -> Column: ...

    def advance(self, clicks: DataFrame, root: str, batch_id: int) -> DataFrame:
        """Take in one micro-batch of clicks; the intervals that it closed.

        Micro-batches are numbered from 0 without gaps. The same number again
        gives the same result.
        """
        spark = clicks.sparkSession
        held = clicks
        if batch_id:
            before = spark.read.parquet(f"{root}/{batch_id - 1}")
            clock = before.agg(F.max("last_ms")).collect()[0][0]
            if clock is not None:
                held = clicks.where(self.late_at() > clock - self.delay_ms)
                before = before.where(self.closed_at() > clock - self.delay_ms)
            found = self.merged(self.of(held).select(self.columns).unionByName(before.select(self.columns)))
        else:
            found = self.merged(self.of(held).select(self.columns))
        # The newest click's own interval never closes, so the table also keeps the clock.
        found.write.mode("overwrite").parquet(f"{root}/{batch_id}")
        written = spark.read.parquet(f"{root}/{batch_id}")
        clock = written.agg(F.max("last_ms")).collect()[0][0]
        return written.where(F.lit(False) if clock is None else self.closed_at() <= clock - self.delay_ms)


class Windows(_Intervals):
    """Tumbling windows per user."""

    columns = WINDOW_COLUMNS

    def of(self, clicks: DataFrame) -> DataFrame:
        return tumbling_click_counts(clicks, self.size_ms // 1000)

    def merged(self, intervals: DataFrame) -> DataFrame:
        return _merge_windows(intervals)

    def late_at(self) -> Column:
        return F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(self.size_ms)) + self.size_ms

    def closed_at(self) -> Column:
        return F.col("window_end_ms")


class Sessions(_Intervals):
    """Inactivity sessions per user."""

    columns = SESSION_COLUMNS

    def of(self, clicks: DataFrame) -> DataFrame:
        return slot_summaries(clicks, self.size_ms).withColumn("closed_at_ms", F.col("last_ms") + self.size_ms)

    def merged(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(intervals, self.size_ms)

    def late_at(self) -> Column:
        return F.col("ts_ms") + self.size_ms

    def closed_at(self) -> Column:
        return F.col("last_ms") + 2 * self.size_ms
