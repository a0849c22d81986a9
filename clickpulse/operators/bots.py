"""Bot detection and the bot gate.

A user window with more clicks than the threshold is flagged (``spider``);
exactly the threshold is still ``legit``. A flagged user is blocked from the
end of their first flagged window on, and stays blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timecols import hour_start_of
from clickpulse.operators.joins import broadcast_if_small
from clickpulse.operators.visits import tumbling_click_counts
from clickpulse.sources.stores import flagged_users

THRESHOLD = 80
SPIDER = "spider"
LEGIT = "legit"


def classify_windows(windows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Adds ``label``: ``spider`` when ``clicks > threshold``, else ``legit``."""
    return windows.withColumn(
        "label", F.when(F.col("clicks") > F.lit(threshold), F.lit(SPIDER)).otherwise(F.lit(LEGIT)))


def bot_windows(labelled: DataFrame) -> DataFrame:
    """The windows labelled ``spider``."""
    return labelled.filter(F.col("label") == F.lit(SPIDER))


def flagged_windows(windows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    return bot_windows(classify_windows(windows, threshold))


def bot_blocklist(flagged: DataFrame) -> DataFrame:
    """Every flagged user with ``blocked_from_ms``: the end of their first flagged window."""
    return flagged.groupBy("user_id").agg(F.min("window_end_ms").alias("blocked_from_ms"))


def bot_last_seen(flagged: DataFrame) -> DataFrame:
    """Per flagged user, the last click of their latest flagged window.

    Flagged windows of a user do not overlap, so the latest window also has
    the largest last click.
    """
    return flagged.groupBy("user_id").agg(F.max("last_ms").alias("last_ms"))


def detected_blocklist(clicks: DataFrame, window_s: int = 60,
                       threshold: int = THRESHOLD) -> DataFrame:
    """The blocklist computed from all clicks, ungated."""
    return bot_blocklist(flagged_windows(tumbling_click_counts(clicks, window_s), threshold))


def bot_lookup(clicks: DataFrame, spider_flags: DataFrame) -> DataFrame:
    """Every user seen in the clicks, and whether the stored flags mark them a bot."""
    users = clicks.select("user_id").distinct()
    bots = flagged_users(spider_flags).withColumn("is_bot", F.lit(True))
    return (users.join(bots, "user_id", "left")
            .select("user_id", F.coalesce(F.col("is_bot"), F.lit(False)).alias("is_bot")))


def drop_flagged_clicks(clicks: DataFrame, spider_flags: DataFrame) -> DataFrame:
    """Clicks of users not flagged ``True`` in the stored flags."""
    return clicks.join(flagged_users(spider_flags), "user_id", "left_anti").select(*clicks.columns)


def apply_blocklist(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop each click at or after its user's ``blocked_from_ms``."""
    b = blocklist.select(F.col("user_id").alias("b_user"), "blocked_from_ms")
    cond = (F.col("user_id") == F.col("b_user")) & (F.col("ts_ms") >= F.col("blocked_from_ms"))
    return clicks.join(b, cond, "left_anti")


def gate_clicks(clicks: DataFrame, window_s: int = 60, threshold: int = THRESHOLD) -> DataFrame:
    """The bot feedback loop on a table.

    The blocklist does not depend on the gate (it is computed from all
    clicks), so one pass suffices: compute it, then drop each bot's clicks
    from the end of its first flagged window on. Gating the result again
    admits every row.
    """
    blocklist = broadcast_if_small(detected_blocklist(clicks, window_s, threshold))
    return apply_blocklist(clicks, blocklist).select(*clicks.columns)


def bot_burst_episodes(flagged: DataFrame) -> DataFrame:
    """Runs of back-to-back flagged windows of a user, merged into episodes.

    A flagged window continues an episode when it starts where the previous
    flagged window of the user ended. Flagged windows per user are bounded by
    the minutes of the time span, so the per-user window stays small.
    """
    w = Window.partitionBy("user_id").orderBy("window_start_ms")
    starts = F.when(F.lag("window_end_ms").over(w) == F.col("window_start_ms"), 0).otherwise(1)
    numbered = (flagged.withColumn("starts", starts)
                .withColumn("episode", F.sum("starts").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("user_id", "episode")
            .agg(F.min("window_start_ms").alias("first_start_ms"),
                 F.max("window_end_ms").alias("last_end_ms"),
                 F.count(F.lit(1)).alias("windows"), F.sum("clicks").alias("clicks"))
            .drop("episode"))


def blocklist_audit(windows: DataFrame, spider_flags: DataFrame,
                    threshold: int = THRESHOLD) -> DataFrame:
    """Stored bot flags against bots detected in the windows, with each user's clicks.

    One per-user aggregate over the windows gives both the click count and
    whether the user was flagged; it is joined once with the stored flags.
    """
    per_user = (windows.groupBy("user_id")
                .agg(F.sum("clicks").alias("clicks"),
                     F.max((F.col("clicks") > F.lit(threshold)).cast("int")).alias("flagged")))
    stored = flagged_users(spider_flags).withColumn("stored_flag", F.lit(True))
    audit = per_user.join(stored, "user_id", "full_outer")
    return (audit.filter(F.col("stored_flag").isNotNull() | (F.col("flagged") == 1))
            .select("user_id",
                    F.coalesce("stored_flag", F.lit(False)).alias("stored_flag"),
                    F.coalesce(F.col("flagged") == 1, F.lit(False)).alias("detected"),
                    F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks")))


def bot_click_share_hourly(clicks: DataFrame, window_s: int = 60,
                           threshold: int = THRESHOLD) -> DataFrame:
    """Per UTC hour of event time: all clicks, clicks of detected bots, clicks the gate drops."""
    blocklist = broadcast_if_small(detected_blocklist(clicks, window_s, threshold))
    tagged = clicks.join(blocklist, "user_id", "left")
    return (tagged.groupBy(hour_start_of(F.col("event_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count("blocked_from_ms").alias("bot_user_clicks"),
                 F.count(F.when(F.col("ts_ms") >= F.col("blocked_from_ms"), 1)).alias("gated_clicks"))
            .withColumn("bot_share", F.col("bot_user_clicks") / F.col("clicks")))


def threshold_sweep(windows: DataFrame) -> DataFrame:
    """What every threshold from 1 to the largest window would flag, and what the gate would drop.

    A window with n clicks is flagged at all thresholds below n. A user's first
    flagged window changes only where a window exceeds all before it, so those
    windows alone decide what is dropped: the clicks after them, at the
    thresholds from the largest count before to their own. Each contributes where
    it begins and where it ends, and sums over the thresholds do the rest.
    """
    ordered = Window.partitionBy("user_id").orderBy("window_start_ms")
    counted = windows.select(
        "user_id", "clicks", F.coalesce(F.max("clicks").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1)).alias("below"),
        F.coalesce(F.sum("clicks").over(ordered.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("later"))

    def step(at: Column, windows_: Column | int, users: Column | int, dropped: Column | int) -> Column:
        values = {"threshold": at, "flagged_windows": windows_, "flagged_users": users, "dropped_clicks": dropped}
        return F.struct(*((v if isinstance(v, Column) else F.lit(v)).cast("bigint").alias(k) for k, v in values.items()))

    below, clicks, later = F.col("below"), F.col("clicks"), F.col("later")
    record = clicks > below
    # A user's flagged thresholds are those of all records together, which join up.
    one = F.when(record, 1).otherwise(0)
    steps = F.array(step(F.lit(1), 1, 0, 0), step(clicks, -1, 0, 0),
                    step(F.when(record, below).otherwise(clicks), 0, one, F.when(record, later).otherwise(0)),
                    step(clicks, 0, -one, F.when(record, -later).otherwise(0)))
    names = ["flagged_windows", "flagged_users", "dropped_clicks"]
    changes = counted.select(F.explode(steps).alias("s")).select("s.*").groupBy("threshold").agg(*(F.sum(n).alias(n) for n in names))
    # From here on there is one row per threshold.
    every = changes.agg(F.max("threshold").alias("most")).where("most is not null").select(F.explode(F.sequence(F.lit(1), "most")).alias("threshold"))
    upto = Window.partitionBy(F.lit(0)).orderBy("threshold").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.join(changes, "threshold", "left").select(
        "threshold", *(F.sum(F.coalesce(n, F.lit(0))).over(upto).alias(n) for n in names))
