"""The live bot gate: stop admitting a user once one of their windows is flagged.

Each micro-batch adds its clicks per user and window to the counts that earlier
ones left in a table. A window that exceeds the threshold, be it through late
clicks, writes a flag with the time from which its user is blocked, and the
flags decide which clicks pass: those before the end of the first flagged
window. For input ordered per user this admits exactly what ``gate_clicks``
admits on the whole table, however the stream is cut.

Counts never expire, so a click may be as late as it likes. They are stored by
the day of the window, and a micro-batch reads only the days that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.timecols import DAY_MS, floor_to
from clickpulse.operators.bots import drop_flagged_clicks
from clickpulse.operators.visits import tumbling_click_counts
from clickpulse.sources.stores import BOT_FLAG
from clickpulse.sources.tables import versions
from clickpulse.sources.topic import CLICK_COLUMNS
from clickpulse.streaming.source import run_available
from clickpulse.streaming.stores import BatchStore

FLAG_STORE = "user_id STRING, blocked_from_ms BIGINT"
COUNT_STORE = "user_id STRING, window_start_ms BIGINT, clicks BIGINT, day_ms BIGINT"
FOLD_EVERY = 100
NEVER_US = 253402300799999000  # 9999-12-31, after every arrival


def first_block(flags: DataFrame) -> DataFrame:
    return flags.groupBy("user_id").agg(F.min("blocked_from_ms").alias("blocked_from_ms"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "window_start_ms", "day_ms").agg(F.sum("clicks").alias("clicks"))


def as_bot_flags(flags: DataFrame) -> DataFrame:
    """Live flags in the form of the stored bot flags, ``field, value``, which every flag filter reads."""
    return flags.select(F.col("user_id").alias("field"), F.lit(BOT_FLAG).alias("value"))


class BotGate:
    """The gate with its counts and flags under ``root``."""

    def __init__(self, spark: SparkSession, root: str, window_s: int = 60, threshold: int = 80):
        self.window_s, self.threshold = window_s, threshold
        self.counts = BatchStore(spark, f"{root}/window_counts", _summed, COUNT_STORE, partition_by="day_ms")
        self.flags = BatchStore(spark, f"{root}/SPIDERS", first_block, FLAG_STORE)

    def admit(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Count one micro-batch, write the flags it raises, and return the clicks that pass."""
        for store in (self.counts, self.flags):
            store.fold(batch_id, at_least=FOLD_EVERY)
        fresh = tumbling_click_counts(clicks, self.window_s).withColumn("day_ms", floor_to(F.col("window_start_ms"), DAY_MS))
        self.counts.write(fresh.select("user_id", "window_start_ms", "clicks", "day_ms"), batch_id)
        days = [r[0] for r in self.counts.read_batch(batch_id).select("day_ms").distinct().collect()]
        touched = self.counts.read_batch(batch_id).select("user_id", "window_start_ms")
        counted = self.counts.read(batch_id + 1, where=F.col("day_ms").isin(days)).join(touched, ["user_id", "window_start_ms"], "left_semi")
        self.flags.write(counted.where(F.col("clicks") > self.threshold)
                         .select("user_id", (F.col("window_start_ms") + self.window_s * 1000).alias("blocked_from_ms")), batch_id)
        blocked = self.flags.read(batch_id + 1)
        return (clicks.join(blocked, "user_id", "left")
                .where(F.col("blocked_from_ms").isNull() | (F.col("ts_ms") < F.col("blocked_from_ms"))).select(*CLICK_COLUMNS))


def run_bot_gate(clicks: DataFrame, root: str, window_s: int = 60, threshold: int = 80) -> None:
    """Write the clicks of a stream that the gate admits to ``root/admitted``, once each."""
    gate = BotGate(clicks.sparkSession, root, window_s, threshold)

    def each(batch: DataFrame, batch_id: int) -> None:
        gate.admit(batch, batch_id).write.mode("overwrite").parquet(f"{root}/admitted/batch_id={batch_id}")

    run_available(clicks.writeStream.foreachBatch(each), f"{root}/_checkpoints/gate")


def run_drop_flagged_clicks(clicks: DataFrame, flags_dir: str, out_dir: str,
                            checkpoint: str) -> None:
    """Drop clicks of users flagged ``True``, reading the flag table afresh for every batch.

    A stream-static join would keep the flag files it listed when the query
    started; reading the table inside each batch applies flags added while
    the stream runs to all later batches.
    """
    spark = clicks.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        flags = spark.read.parquet(flags_dir)
        (drop_flagged_clicks(batch, flags)
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    run_available(clicks.writeStream.foreachBatch(each), checkpoint)


def flagged_spans(changes: DataFrame) -> DataFrame:
    """``field, since, until`` of every time in which a user was flagged as a bot; ``until`` is null while it lasts."""
    log = Window.partitionBy("field").orderBy("changed_at")
    return (changes.select("field", "value", "changed_at").distinct()
            .select("field", "value", F.col("changed_at").alias("since"), F.lead("changed_at").over(log).alias("until"))
            .where(F.col("value") == BOT_FLAG).drop("value"))


def run_flag_log_gate(clicks: DataFrame, changes: DataFrame, root: str, complete: bool = False) -> DataFrame:
    """Admit each click unless its user was flagged as a bot when it arrived; all clicks admitted so far.

    ``changes`` is the change log of the flags, ``field, value, changed_at``, in
    the order of its times, and like ``clicks`` (in order of arrival) a stream.
    Either may run ahead: a click is decided once both have passed its arrival.
    One call takes in what both hold now and goes on where the last one stopped;
    with ``complete`` both have ended and no click waits any longer.
    """
    spark = clicks.sparkSession
    for name, stream in (("clicks", clicks), ("flag_log", changes)):
        run_available(stream.writeStream.format("parquet").option("path", f"{root}/{name}"), f"{root}/_checkpoints/{name}")
    arrived, known = (spark.read.schema(s.schema).parquet(f"{root}/{n}") for n, s in (("clicks", clicks), ("flag_log", changes)))
    micros = F.unix_micros("broker_time")

    # Each folder is named after the time up to which it decides, in microseconds.
    out = f"{root}/admitted"
    decided = max(versions(spark, out), default=-1)
    ends = [arrived.agg(F.max(micros)).collect()[0][0], known.agg(F.max(F.unix_micros("changed_at"))).collect()[0][0]]
    upto = NEVER_US if complete else -1 if None in ends else min(ends)
    if upto > decided:
        user, arrival = F.col("user_id") == F.col("field"), F.col("broker_time")
        flagged = user & (arrival >= F.col("since")) & (F.col("until").isNull() | (arrival < F.col("until")))
        # Compared as times, so that files of clicks decided before are skipped.
        since, end = (F.timestamp_micros(F.lit(us).cast("bigint")) for us in (decided, upto))
        (arrived.where((arrival >= since) & (arrival < end)).join(flagged_spans(known), flagged, "left_anti")
         .select(*CLICK_COLUMNS).write.mode("overwrite").parquet(f"{out}/v{upto:06d}"))
    found = [f"{out}/v{n:06d}" for n in versions(spark, out)]
    return spark.read.parquet(*found) if found else arrived.select(*CLICK_COLUMNS).limit(0)
