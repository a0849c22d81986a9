"""The visit reducer and the event-time windows built on it.

The reducer keeps, per key, the first click time, the last click time and
the number of clicks. Equal times and producer retries each count; the
result does not depend on row order. It is a plain ``groupBy().agg()`` of
``min``/``max``/``count``, so Spark combines partial results map-side and a
hot user's clicks are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timecols import floor_to, utc_date_of_ms

WINDOW_S = 60
SLIDE_S = 30


def visit_aggregates() -> list[Column]:
    return [F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
            F.count(F.lit(1)).alias("clicks")]


def visit_summary(clicks: DataFrame, keys: list[str | Column] | None = None) -> DataFrame:
    """First click, last click and number of clicks per key (default: per user)."""
    return clicks.groupBy(*(keys or ["user_id"])).agg(*visit_aggregates())


def tumbling_click_counts(clicks: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Per-user clicks in epoch-aligned tumbling windows ``[start, start + size)``."""
    size_ms = window_s * 1000
    start = floor_to(F.col("ts_ms"), size_ms).alias("window_start_ms")
    return (visit_summary(clicks, ["user_id", start])
            .select("user_id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "first_ms", "last_ms", "clicks"))


def sliding_click_counts(clicks: DataFrame, window_s: int = WINDOW_S,
                         slide_s: int = SLIDE_S) -> DataFrame:
    """Per-user clicks in windows of ``window_s`` starting every ``slide_s``.

    Each click lies in ``window_s / slide_s`` windows (the slide must divide
    the size). The click is replicated to those window starts with
    ``explode`` before a map-side combined count, the same shape Spark's
    own sliding ``window()`` plans to, but in exact integer ms.
    """
    if (window_s % slide_s) != 0:
        raise ValueError("slide_s must divide window_s")
    size_ms, slide_ms = window_s * 1000, slide_s * 1000
    copies = window_s // slide_s
    last_start = floor_to(F.col("ts_ms"), slide_ms)
    starts = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("k")
    return (clicks.select("user_id", last_start.alias("last_start"), starts)
            .groupBy("user_id", (F.col("last_start") - F.col("k") * F.lit(slide_ms))
                     .alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("user_id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "clicks"))


def daily_user_visits(clicks: DataFrame) -> DataFrame:
    """The visit reducer per user and UTC calendar day of the click."""
    return (visit_summary(clicks, ["user_id", utc_date_of_ms(F.col("ts_ms")).alias("day")])
            .select("user_id", "day", "first_ms", "last_ms", "clicks"))


def visit_summary_per_user(clicks: DataFrame) -> DataFrame:
    return visit_summary(clicks).select("user_id", "first_ms", "last_ms", "clicks")
