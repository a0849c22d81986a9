"""Bot farms: groups of users who click in the same seconds.

Two users are linked if the seconds active for both are a large enough share
of those active for either. Users with the very same seconds are found by a
hash of all of them and stand for one another, so a farm of exact copies costs
one row a user.

The rest are compared only if they share a run: a few seconds that follow one
another when a user's seconds are put in an order that is the same for all, but
has nothing to do with time. A second that only one of two users has breaks few
runs, so users who are alike enough share one, even among the first of each. On a
busy site any second has very many users, but hardly any two strangers share a run.
What remains is compared minute by minute, with one bit a second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.graph import connected_components
from clickpulse.functions.timecols import floor_to, seconds_of_ms
from clickpulse.session import reliable_checkpoint, scratch_path
from clickpulse.sources.tables import write_table

MIN_SECONDS = 20
SHARED_PERCENT = 80


def bot_farms(times: DataFrame, min_seconds: int = MIN_SECONDS, percent: int = SHARED_PERCENT) -> DataFrame:
    """``farm_id, user_id, active_seconds`` of every user in a farm, from rows of ``user_id, ts_ms``.

    A farm is named by its smallest user. Users with fewer than ``min_seconds``
    active seconds take no part, nor do rows without a user or a time.
    """
    spark = times.sparkSession
    second = seconds_of_ms(floor_to(F.col("ts_ms"), 1000))
    minutes = write_table(
        times.where("user_id IS NOT NULL AND ts_ms IS NOT NULL").select("user_id", second.alias("second"))
        .groupBy("user_id", floor_to(F.col("second"), 60).alias("minute"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(second, 60) AS int))")).alias("active")),
        scratch_path(spark, "farm-minutes"))
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "minute", "active")).alias(f"digest_{seed}") for seed in (1, 2)]
    users = reliable_checkpoint(minutes.groupBy("user_id").agg(F.sum(F.bit_count("active")).alias("n"), *digests)
                                .where(F.col("n") >= min_seconds))
    same = ["n", "digest_1", "digest_2"]
    kinds = reliable_checkpoint(users.groupBy(*same).agg(F.min("user_id").alias("kind")))
    copies = users.join(kinds, same).where("user_id <> kind").select(F.col("user_id").alias("a"), F.col("kind").alias("b"))
    alike = _alike(minutes.join(kinds.select(F.col("kind").alias("user_id"), "n"), "user_id"), min_seconds, percent)
    farms = connected_components(alike.union(copies)).withColumnsRenamed({"node": "user_id", "component": "farm_id"})
    return farms.join(users, "user_id").select("farm_id", "user_id", F.col("n").alias("active_seconds"))


def _run_length(min_seconds: int, percent: int) -> int:
    """The longest runs, up to three seconds, of which two users that are alike always share one."""
    return max(k for k in (1, 2, 3) if k == 1 or (
        k * percent >= 100 * (k - 1) and k * (100 - percent) * min_seconds < 100 * (min_seconds - k + 1)))


def _first_runs(minutes: DataFrame, length: int, percent: int) -> DataFrame:
    """``user_id, n, odd, run``: so many runs of each user that two who are alike have one in common.

    With a share of ``percent``, at most ``length * (100 - percent) * n / 100`` runs of a
    user are broken. ``odd`` has one bit for each 64th of all seconds, set if the user's
    number there is odd: two users differ in at least as many seconds as in bits.
    """
    shuffled = Window.partitionBy("user_id").orderBy("place", "second")
    seconds = (minutes.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(59))))
               .where("shiftright(active, bit) & 1 = 1").withColumn("second", F.col("minute") + F.col("bit"))
               .select("user_id", "n", "second", F.xxhash64("second").alias("place")))
    following = [F.lead("second", k).over(shuffled) for k in range(1, length)]
    bit = F.expr("shiftleft(1L, cast(pmod(place, 64) AS int))")
    runs = (seconds.withColumns({"run": F.xxhash64("second", *following), "nth": F.row_number().over(shuffled),
                                 "odd": F.bit_xor(bit).over(Window.partitionBy("user_id"))})
            .where(F.col("nth") <= F.col("n") - length + 1))
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("run"))
    return (runs.withColumn("nth", first).where(F.col("nth") <= F.floor(length * (100 - percent) * F.col("n") / 100) + 1)
            .select("user_id", "n", "odd", "run"))


def _alike(minutes: DataFrame, min_seconds: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of users who share ``percent`` of their seconds, from ``user_id, n, minute, active``."""
    runs = _first_runs(minutes, _run_length(min_seconds, percent), percent)
    runs = write_table(runs, scratch_path(minutes.sparkSession, "farm-runs"))
    apart = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b")))
    pairs = reliable_checkpoint(
        runs.withColumnsRenamed({"user_id": "a", "n": "n_a", "odd": "odd_a"})
        .join(runs.withColumnsRenamed({"user_id": "b", "n": "n_b", "odd": "odd_b"}), "run")
        .where((F.col("a") < F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
               & ((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))
        .select("a", "b", "n_a", "n_b").distinct())
    active = minutes.select("user_id", "minute", "active")
    shared = (pairs.join(active.withColumnsRenamed({"user_id": "a", "active": "active_a"}), "a")
              .join(active.withColumnsRenamed({"user_id": "b", "active": "active_b"}), ["b", "minute"])
              .groupBy("a", "b", "n_a", "n_b")
              .agg(F.sum(F.bit_count(F.col("active_a").bitwiseAND(F.col("active_b")))).alias("both")))
    either = F.col("n_a") + F.col("n_b") - F.col("both")
    return shared.where(100 * F.col("both") >= percent * either).select("a", "b")
