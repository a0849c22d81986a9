"""Jobs that read or maintain the stored tables: boards, flags and session history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.timecols import utc_date_of
from clickpulse.operators import boards, bots, profiles, restatement, sessions
from clickpulse.plans import consumer
from clickpulse.session import reliable_checkpoint, scratch_path
from clickpulse.sources.stores import read_board_entries, read_history_requests, read_spider_flags
from clickpulse.sources.tables import read_back, read_table, replace_keys, write_table
from clickpulse.sources.topic import read_clicks, table_path
from clickpulse.streaming.stores import BatchStore

GAP_S = 60


def stored_board_top10(spark: SparkSession, base_dir: str, k: int = boards.TOP_K) -> DataFrame:
    return boards.stored_board_top10(read_board_entries(spark, base_dir), k)


def board_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored boards with this input's final board results upserted."""
    return boards.board_upsert_merge(read_board_entries(spark, base_dir),
                                     consumer.final_board_state(spark, base_dir))


def spider_flag_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bot flags with every bot detected in this input set to ``True``."""
    clicks = read_clicks(spark, base_dir)
    return boards.spider_flag_merge(read_spider_flags(spark, base_dir),
                                    bots.detected_blocklist(clicks))


def session_history_store(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    """Every session of every user with start, end, length, clicks and start date."""
    found = sessions.session_durations(sessions.user_sessions(read_clicks(spark, base_dir), gap_s))
    return sessions.with_session_date(found).select(
        "user_id", "first_ms", "last_ms", "duration_ms", "clicks", "session_date")


def session_history_lookup(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    """Answers to the stored requests; sessions are built for the requested users only."""
    requests = read_history_requests(spark, base_dir)
    asked = read_clicks(spark, base_dir).join(requests.select("user_id").distinct(), "user_id", "left_semi")
    return profiles.session_history_lookup(requests, sessions.session_durations(sessions.user_sessions(asked, gap_s)))


def stored_session_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every session to the history table and read it back."""
    return write_session_history(session_history_store(spark, base_dir), scratch_path(spark, "history"))


def stored_final_boards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four keyed stores of the consumer job and read them back."""
    return write_final_boards(spark, base_dir, scratch_path(spark, "final-boards"))


def stored_board_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the upserted boards as the next version of the board table."""
    return write_table(board_upsert_merge(spark, base_dir), scratch_path(spark, "board-entries"))


def stored_flag_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the merged bot flags as the next version of the flag table."""
    return write_table(spider_flag_merge(spark, base_dir), scratch_path(spark, "bot-flags"))


def write_session_history(history: DataFrame, out_dir: str) -> DataFrame:
    """Store sessions by start date and read the table back.

    ``history`` holds all sessions of each user in it and replaces what is
    stored of them, whatever dates that was on; other users' sessions stay, and
    only the buckets of the users in ``history`` are written.
    """
    return replace_keys(history, out_dir, "user_id", ["session_date"])


def write_final_boards(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the four keyed stores, one folder per board, keyed by member.

    The whole output is replaced, so a rerun over the same input leaves the
    stores unchanged.
    """
    state = consumer.final_board_state(spark, base_dir)
    (state.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("board").parquet(out_dir))
    return read_back(state, out_dir)


# Incremental session maintenance -------------------------------------------------------------


def apply_daily_run(state: DataFrame | None, run_clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """The session state after merging one run's clicks into the stored sessions.

    Only users with clicks in the run are re-sessionised: their stored
    sessions and the run's per-slot summaries are merged as intervals, so a
    late click can extend a stored session, start a new one, or bridge two
    stored sessions. Other users' sessions pass through unchanged.
    """
    gap_ms = gap_s * 1000
    new = sessions.slot_summaries(run_clicks, gap_ms)
    if state is None:
        return sessions.merge_intervals(new, gap_ms)
    touched = new.select("user_id").distinct()
    stored = state.select(*sessions.SESSION_COLUMNS)
    old = stored.join(touched, "user_id", "left_semi").select("user_id", "first_ms", "last_ms", "clicks")
    merged = sessions.merge_intervals(old.unionByName(new), gap_ms)
    return stored.join(touched, "user_id", "left_anti").unionByName(merged)


def run_daily_sessions(clicks: DataFrame, state_root: str, gap_s: int = GAP_S) -> DataFrame:
    """Apply the clicks one UTC broker day at a time, in date order.

    The clicks are first written once, partitioned by broker date, so each
    run reads only its own date partition. The state after day ``D`` is
    written to ``state_root/through=D``; it is a function of the state
    through the previous day and day ``D``'s clicks only, so a rerun of a day
    rewrites the same state. Returns the final state.
    """
    spark = clicks.sparkSession
    arrivals_dir = f"{state_root}/arrivals"
    (clicks.withColumn("run_date", utc_date_of(F.col("broker_time")))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("run_date").parquet(arrivals_dir))
    arrivals = spark.read.parquet(arrivals_dir)
    days = [r["run_date"] for r in arrivals.select("run_date").distinct().orderBy("run_date").collect()]
    state_path = None
    for day in days:
        previous = spark.read.parquet(state_path) if state_path else None
        run = arrivals.filter(F.col("run_date") == F.lit(day)).drop("run_date")
        state_path = f"{state_root}/through={day.isoformat()}"
        apply_daily_run(previous, run, gap_s).write.mode("overwrite").parquet(state_path)
    if state_path is None:
        return sessions.merge_intervals(
            sessions.slot_summaries(clicks, gap_s * 1000), gap_s * 1000).limit(0)
    return spark.read.parquet(state_path)


def incremental_daily_sessions(spark: SparkSession, base_dir: str, gap_s: int = GAP_S) -> DataFrame:
    """Session table built by daily runs over the stored topic, in the shared checkpoint folder."""
    return run_daily_sessions(read_clicks(spark, base_dir),
                              scratch_path(spark, "daily-sessions"), gap_s)


UPDATES_SCHEMA = "board STRING, member STRING, score BIGINT, closed_ms BIGINT"
WRITES = 4


def live_store_dashboard(spark: SparkSession, base_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """The dashboard from the live stores' writes; nothing is computed from clicks."""
    return boards.live_store_dashboard(spark.read.parquet(table_path(base_dir, "board_updates")), as_of_ms)


def board_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live stores' writes folded into one table, with a part per board, and read back.

    The writes come in as a few groups of micro-batches, and the store is folded
    between them, as it is while a live job goes on writing.
    """
    updates = spark.read.parquet(table_path(base_dir, "board_updates"))
    store = BatchStore(spark, scratch_path(spark, "boards"), boards.compacted_updates, UPDATES_SCHEMA, partition_by="board")
    last = updates.agg(F.max("batch_id")).collect()[0][0]
    group = F.floor(F.col("batch_id") * WRITES / ((last or 0) + 1))
    for n in range(WRITES):
        store.write(updates.where(group == n), n)
        store.fold(at_least=2)
    store.fold()
    return store.read().select("board", "member", "score", "closed_ms")


def late_click_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window counts that late clicks changed, written over the published ones."""
    counts = reliable_checkpoint(restatement.live_and_full_counts(read_clicks(spark, base_dir)))
    changes = restatement.restatement(counts)
    published = scratch_path(spark, "published-windows")
    write_table(counts.where("live_clicks > 0").select("user_id", "window_start_ms", F.col("live_clicks").alias("clicks")), published)
    write_table(restatement.restated(read_table(spark, published), changes), published)
    return changes
