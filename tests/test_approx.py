"""Approximate reports against brute force, within the error each one allows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import profiles, sessions, traffic
from clickpulse.sources.topic import read_clicks
from tests.builders import clicks


def _rank_ok(values: list[int], q: float, answer: int) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == answer]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_heavy_hitters_within_allowed_error(spark, request, folder):
    c = read_clicks(spark, request.getfixturevalue(folder))
    exact = {r.user_id: r.n for r in c.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.user_id: r.clicks_approx for r in traffic.approx_heavy_hitters(c).collect()}
    for user, count in exact.items():
        if count >= 0.01 * n:
            assert user in got, user
    for user, estimate in got.items():
        assert exact[user] >= 0.009 * n, user
        assert abs(estimate - exact[user]) <= 0.001 * n, user


def test_heavy_hitters_over_many_tasks_and_a_long_tail(spark):
    # Made-up skewed traffic: one hot user, a few warm ones, and a long tail,
    # spread over many tasks so that summaries are pruned and merged.
    rows = ([("hot", i) for i in range(30000)] + [(f"warm{j}", i) for j in range(5) for i in range(1500)]
            + [(f"tail{i}", i) for i in range(40000)])
    c = clicks(spark, rows).repartition(16)
    n = len(rows)
    got = {r.user_id: r.clicks_approx for r in traffic.approx_heavy_hitters(c).collect()}
    assert set(got) == {"hot", "warm0", "warm1", "warm2", "warm3", "warm4"}
    assert abs(got["hot"] - 30000) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_users_per_hour_within_five_percent_and_exact_below_100(spark, request, folder):
    c = read_clicks(spark, request.getfixturevalue(folder))
    hour = F.date_trunc("hour", "event_time").alias("hour_start")
    exact = {r.hour_start: r.n for r in c.groupBy(hour).agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.hour_start: r.users_approx for r in traffic.approx_active_users_hourly(c).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        if n < 100:
            assert got[h] == n, h
        assert abs(got[h] - n) <= 0.05 * n, h


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_quantiles_are_values_of_close_rank(spark, request, folder):
    c = read_clicks(spark, request.getfixturevalue(folder))
    durations = sessions.session_durations(sessions.user_sessions(c))
    values = [r.duration_ms for r in durations.select("duration_ms").collect()]
    row = profiles.session_length_quantiles_approx(durations).collect()[0]
    for q, answer in [(0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)]:
        assert _rank_ok(values, q, answer), q

    lateness = traffic.with_lateness(c)
    per_hour: dict = {}
    for r in lateness.select("hour_start", "lateness_ms").collect():
        per_hour.setdefault(r.hour_start, []).append(r.lateness_ms)
    report = traffic.arrival_lateness_quantiles(c).collect()
    assert {r.hour_start for r in report} == set(per_hour)
    for r in report:
        assert _rank_ok(per_hour[r.hour_start], 0.5, r.p50_ms)
        assert _rank_ok(per_hour[r.hour_start], 0.99, r.p99_ms)
