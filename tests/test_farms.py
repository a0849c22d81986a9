"""Bot farms on made-up users."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickpulse.operators import farms
from clickpulse.operators.farms import bot_farms
from tests.builders import rows_of


def _farms(spark, active: dict[str, list[int]]):
    """Farms of users who click once in each of their seconds."""
    rows = [(user, 1000 * second) for user, seconds in active.items() for second in seconds]
    return rows_of(bot_farms(spark.createDataFrame(rows, "user_id string, ts_ms long")), "farm_id", "user_id", "active_seconds")


def test_links_at_exactly_the_share_and_through_others(spark):
    found = _farms(spark, {
        "b": list(range(-10, 80)), "a": list(range(0, 90)),      # 80 of 100 seconds: linked
        "c": list(range(10, 100)),                               # linked with a, not with b
        "a ": list(range(200, 290)), "A": list(range(211, 300)),  # 79 of 100: not linked
        "few": list(range(400, 419)), "few2": list(range(400, 419))})
    assert found == [("a", "a", 90), ("a", "b", 90), ("a", "c", 90)]


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(11)
    active = {}
    for farm in range(30):
        seconds = rng.sample(range(-500, 500), rng.randrange(20, 60))
        for member in range(rng.randrange(1, 6)):
            noise = rng.randrange(0, 8)
            active[f"u{rng.randrange(10**6)}-{farm}-{member}"] = sorted({*seconds[noise:], *rng.sample(range(-500, 500), rng.randrange(4))})
    active = {user: seconds for user, seconds in active.items() if len(seconds) >= 20}
    farm_of = {user: user for user in active}
    for a in active:
        for b in active:
            both, either = len({*active[a]} & {*active[b]}), len({*active[a]} | {*active[b]})
            if a < b and 5 * both >= 4 * either and farm_of[a] != farm_of[b]:
                low, high = sorted((farm_of[a], farm_of[b]))
                farm_of = {user: low if farm == high else farm for user, farm in farm_of.items()}
    sizes = {farm: list(farm_of.values()).count(farm) for farm in farm_of.values()}
    expected = sorted((farm, user, len(active[user])) for user, farm in farm_of.items() if sizes[farm] > 1)
    assert expected and _farms(spark, active) == expected


def test_copies_and_rows_without_a_user_or_time(spark):
    rows = [(f"copy{i:03d}", 1000 * s + i) for i in range(300) for s in range(20)] + [(None, 5), ("x", None)]
    times = spark.createDataFrame(rows, "user_id string, ts_ms long")
    found = bot_farms(times.union(times))
    assert found.count() == 300 and {r.farm_id for r in found.collect()} == {"copy000"}
    assert bot_farms(times.limit(0)).count() == 0


def test_strangers_on_a_busy_site_are_not_compared(spark):
    rng = random.Random(5)
    users = {f"u{i}": rng.sample(range(600), 30) for i in range(600)}  # 30 users in every second
    users["twin"] = sorted(users["u7"])[:-2] + [700]
    rows = [(user, 30 if user != "twin" else 29, s - s % 60, 1 << s % 60) for user, seconds in users.items() for s in seconds]
    minutes = spark.createDataFrame(rows, "user_id string, n long, minute long, active long").groupBy("user_id", "n", "minute").agg(
        F.bit_or("active").alias("active"))
    runs = farms._first_runs(minutes, farms._run_length(20, 80), 80)
    pairs = runs.join(runs.withColumnRenamed("user_id", "other"), "run").where("user_id < other").select("user_id", "other").distinct()
    assert pairs.count() < 600 and pairs.where("user_id = 'twin' AND other = 'u7' OR user_id = 'u7' OR other = 'u7'").count() > 0
    assert _farms(spark, users) == [("twin", "twin", 29), ("twin", "u7", 30)]


def test_runs_are_short_enough_for_every_share():
    assert [farms._run_length(20, percent) for percent in (100, 80, 60, 50, 30)] == [3, 3, 2, 1, 1]
    assert farms._run_length(1, 80) == 1
