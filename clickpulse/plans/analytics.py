"""Traffic and behaviour reports over the stored click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import behaviour, profiles, sessions, traffic, visits
from clickpulse.session import reliable_checkpoint, scratch_path
from clickpulse.sources.tables import write_table
from clickpulse.sources.topic import read_clicks

GAP_S = 60


def _durations(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    return sessions.session_durations(sessions.user_sessions(read_clicks(spark, base_dir), gap_s))


def sliding_click_counts(spark: SparkSession, base_dir: str, window_s: int = 60,
                         slide_s: int = 30) -> DataFrame:
    return visits.sliding_click_counts(read_clicks(spark, base_dir), window_s, slide_s)


def daily_user_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.daily_user_visits(read_clicks(spark, base_dir))


def visit_summary_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.visit_summary_per_user(read_clicks(spark, base_dir))


def heaviest_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return traffic.heaviest_users(read_clicks(spark, base_dir), k)


def approx_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.approx_heavy_hitters(read_clicks(spark, base_dir))


def arrival_lateness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.arrival_lateness_quantiles(read_clicks(spark, base_dir))


def late_arrivals_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.late_arrivals_by_hour(read_clicks(spark, base_dir))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.daily_active_users(read_clicks(spark, base_dir))


def approx_active_users_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.approx_active_users_hourly(read_clicks(spark, base_dir))


def concurrent_viewers_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.concurrent_viewers_per_minute(read_clicks(spark, base_dir))


def user_visit_profile(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    return profiles.user_visit_profile(_durations(spark, base_dir, gap_s))


def returning_users(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    return profiles.returning_users(sessions.user_sessions(read_clicks(spark, base_dir), gap_s))


def session_length_histogram(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    return profiles.session_length_histogram(_durations(spark, base_dir, gap_s))


def session_length_quantiles_approx(spark: SparkSession, base_dir: str,
                                    gap_s: int = GAP_S) -> DataFrame:
    return profiles.session_length_quantiles_approx(_durations(spark, base_dir, gap_s))


def user_behaviour_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's behaviour group; the groups' sizes and centres are written as a table."""
    features = reliable_checkpoint(behaviour.behaviour_features(_durations(spark, base_dir, GAP_S)))
    grouped = behaviour.user_groups(features)
    write_table(behaviour.group_centres(grouped), scratch_path(spark, "behaviour-groups"))
    return grouped.select("user_id", "group_id")


def retention_by_first_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users first seen on each day come back on later days."""
    return profiles.retention_by_first_day(visits.daily_user_visits(read_clicks(spark, base_dir)))
