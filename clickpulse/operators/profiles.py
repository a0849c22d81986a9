"""Per-user behaviour from sessions, and session-length distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timecols import utc_date_of_ms

# Lower bounds (ms) of the session-length buckets; the last one is open-ended.
LENGTH_BUCKETS_MS = [0, 1000, 10000, 60000, 600000, 3600000]
QUANTILE_ACCURACY = 10_000


def user_visit_profile(durations: DataFrame) -> DataFrame:
    """First and last visit, sessions, clicks, total and longest engaged time per user."""
    return (durations.groupBy("user_id")
            .agg(F.min("first_ms").alias("first_visit_ms"), F.max("last_ms").alias("last_visit_ms"),
                 F.count(F.lit(1)).alias("sessions"), F.sum("clicks").alias("clicks"),
                 F.sum("duration_ms").alias("engaged_ms"),
                 F.max("duration_ms").alias("longest_session_ms")))


def returning_users(sessions: DataFrame) -> DataFrame:
    """Users whose sessions start on two or more UTC days."""
    days = sessions.select("user_id", utc_date_of_ms(F.col("first_ms")).alias("day"))
    return (days.groupBy("user_id")
            .agg(F.countDistinct("day").alias("active_days"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"))
            .filter(F.col("active_days") >= 2))


def session_length_histogram(durations: DataFrame,
                             bounds: list[int] | None = None) -> DataFrame:
    """Sessions and clicks per session-length bucket (non-empty buckets only)."""
    bounds = sorted(bounds or LENGTH_BUCKETS_MS)
    bucket = F.lit(bounds[0])
    for lo in bounds[1:]:
        bucket = F.when(F.col("duration_ms") >= F.lit(lo), F.lit(lo)).otherwise(bucket)
    return (durations.groupBy(bucket.cast("bigint").alias("bucket_lo_ms"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("clicks").alias("clicks")))


def session_length_quantiles_approx(durations: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of session length (values that occur in the data)."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return durations.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))


def session_history_lookup(requests: DataFrame, history: DataFrame) -> DataFrame:
    """All stored sessions of each requested user (exact id match), one row per pair."""
    return (requests.filter(F.col("user_id").isNotNull())
            .select("request_id", "user_id")
            .join(history.select("user_id", "first_ms", "last_ms", "duration_ms", "clicks"),
                  "user_id")
            .select("request_id", "user_id", "first_ms", "last_ms", "duration_ms", "clicks"))


def retention_by_first_day(daily: DataFrame) -> DataFrame:
    """Of the users first seen on ``first_day``, how many clicked on ``day``; from one row per user and day."""
    first = Window.partitionBy("user_id")
    cohorts = (daily.select("user_id", "day", F.min("day").over(first).alias("first_day"))
               .groupBy("first_day", "day").agg(F.count("*").alias("users")))
    everyone = F.max(F.when(F.col("day") == F.col("first_day"), F.col("users"))).over(Window.partitionBy("first_day"))
    return cohorts.select("first_day", "day", "users", (F.col("users") / everyone).alias("share"))
