"""Traffic statistics: hot keys, active users, arrival delays.

Exact counts are map-side combined aggregates. The approximate reports use
mergeable sketches so that each task ships a bounded summary instead of its
rows: a frequent-items sketch for heavy hitters, HyperLogLog for distinct
users and Greenwald-Khanna (``percentile_approx``) for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.ranking import top_k
from clickpulse.functions.timecols import epoch_ms_of, floor_to, hour_start_of, utc_date_of_ms

# Users the frequent-items sketch tracks: its counts are off by at most
# 3.5 / SKETCH_ITEMS of all clicks, far below the 0.1 % the report allows.
SKETCH_ITEMS = 20_000
# Report users whose estimate reaches this share of all clicks: every user at
# 1 % is reported and none below 0.9 %, and there can't be more than MOST_REPORTED.
REPORT_SHARE = 0.0095
MOST_REPORTED = 200
# HLL sketch size (2**14 registers): about 0.8 % relative standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most N / 10000.
QUANTILE_ACCURACY = 10_000


def heaviest_users(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most clicks and their share of all clicks."""
    counts = clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    total = counts.agg(F.sum("clicks")).scalar()
    return (top_k(counts, "clicks", "user_id", k)
            .select("rank", "user_id", "clicks", (F.col("clicks") / total).alias("share")))


def approx_heavy_hitters(clicks: DataFrame) -> DataFrame:
    """Users with at least 1 % of all clicks, with an estimate of their count.

    One pass with Spark's frequent-items sketch: tasks ship sketches of bounded
    size, never their clicks.
    """
    sketch = F.expr(f"approx_top_k(user_id, {MOST_REPORTED}, {SKETCH_ITEMS})")
    found = clicks.agg(F.count("*").alias("n"), sketch.alias("top")).select("n", F.explode("top").alias("top"))
    return (found.where(F.col("top.count") >= F.lit(REPORT_SHARE) * F.col("n"))
            .select(F.col("top.item").alias("user_id"), F.col("top.count").alias("clicks_approx")))


def daily_active_users(clicks: DataFrame) -> DataFrame:
    """Distinct users and clicks per UTC day of the click."""
    return (clicks.groupBy(utc_date_of_ms(F.col("ts_ms")).alias("day"))
            .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")))


def approx_active_users_hourly(clicks: DataFrame) -> DataFrame:
    """Approximate distinct users per UTC hour of the click.

    Users are hashed to 64 bits before the sketch, so every text, the empty
    id included, is counted. Below the sketch's switch to HLL registers the
    count is kept as an exact list of hash coupons.
    """
    return (clicks.groupBy(hour_start_of(F.col("event_time")).alias("hour_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_K))
                 .alias("users_approx")))


def concurrent_viewers_per_minute(clicks: DataFrame) -> DataFrame:
    """Distinct users and clicks per epoch-aligned minute.

    Counted from the per-user minute windows, so the hot user's minute
    contributes one pre-aggregated row per task to the final count.
    """
    minute = floor_to(F.col("ts_ms"), 60_000).alias("minute_start_ms")
    per_user = clicks.groupBy(minute, "user_id").agg(F.count(F.lit(1)).alias("c"))
    return (per_user.groupBy("minute_start_ms")
            .agg(F.count(F.lit(1)).alias("viewers"), F.sum("c").alias("clicks")))


def with_lateness(clicks: DataFrame) -> DataFrame:
    """Adds ``lateness_ms``: broker time (ms, truncated) minus click time."""
    return (clicks.withColumn("lateness_ms", epoch_ms_of(F.col("broker_time")) - F.col("ts_ms"))
            .withColumn("hour_start", hour_start_of(F.col("broker_time"))))


def arrival_lateness_quantiles(clicks: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay per broker hour."""
    q = F.percentile_approx("lateness_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return (with_lateness(clicks).groupBy("hour_start").agg(q.alias("q"))
            .select("hour_start", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms")))


def late_arrivals_by_hour(clicks: DataFrame, window_s: int = 60) -> DataFrame:
    """Per broker hour: clicks, clicks later than one window, and the worst delay."""
    return (with_lateness(clicks).groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(F.col("lateness_ms") > F.lit(window_s * 1000), 1)).alias("late_clicks"),
                 F.max("lateness_ms").alias("max_lateness_ms")))
