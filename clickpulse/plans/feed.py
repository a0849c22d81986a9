"""Jobs over the stored click topic: parsing, quarantine, ingest and feed checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import reject_reason
from clickpulse.functions.timecols import utc_date_of_ms
from clickpulse.operators import feed, recovery, sessions
from clickpulse.session import reliable_checkpoint, scratch_path
from clickpulse.sources import topic as topic_src
from clickpulse.sources.stores import read_offset_commits
from clickpulse.sources.tables import MESSAGE, append_new_messages, read_back, read_table, write_table

DEFAULT_TOPIC = topic_src.DEFAULT_TOPIC


def click_topic_values(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return topic_src.topic_values(topic_src.read_click_lines(spark, base_dir), topic)


def parse_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_src.parse_click_lines(topic_src.read_click_lines(spark, base_dir)).select(
        "topic", "msg_partition", "msg_offset", "user_id", "ts_ms", "event_time")


def click_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_src.click_line_rejects(topic_src.read_click_lines(spark, base_dir))


def click_topic_ingest(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return topic_src.read_clicks(spark, base_dir, topic)


def ingested_clicks(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Ingest the stored topic into a click table and a quarantine table; returns the click table."""
    out = scratch_path(spark, "ingest")
    write_ingest(topic_src.read_click_lines(spark, base_dir), f"{out}/clicks", f"{out}/quarantine", topic)
    return read_back(click_topic_ingest(spark, base_dir, topic), f"{out}/clicks")


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_src.redelivered_messages(topic_src.read_click_lines(spark, base_dir))


def ingest_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ingest_quality_report(topic_src.read_click_lines(spark, base_dir))


def key_value_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.key_value_mismatch(topic_src.read_click_lines(spark, base_dir))


def user_partition_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.user_partition_spread(topic_src.read_clicks(spark, base_dir))


def retry_duplicate_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.retry_duplicate_clicks(topic_src.read_clicks(spark, base_dir))


def ascending_time_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ascending_time_violations(topic_src.read_clicks(spark, base_dir))


def resume_from_committed_offsets(spark: SparkSession, base_dir: str,
                                  group_id: str = "session-builder") -> DataFrame:
    return feed.resume_from_committed_offsets(
        topic_src.read_clicks(spark, base_dir), read_offset_commits(spark, base_dir), group_id)


def resumed_clicks(spark: SparkSession, base_dir: str, group_id: str = "session-builder") -> DataFrame:
    """Write what the group has not committed, record its new commits and return the written clicks."""
    out, clicks = scratch_path(spark, "resume"), topic_src.read_clicks(spark, base_dir)
    resume_and_commit(clicks, read_offset_commits(spark, base_dir), f"{out}/clicks", f"{out}/commits", group_id)
    return read_back(clicks, f"{out}/clicks")


def session_recovery(spark: SparkSession, base_dir: str, group_id: str = "session-builder") -> DataFrame:
    """Bring a session table up to date after a restart, from the sessions of all committed clicks."""
    out, clicks, commits = scratch_path(spark, "recovery"), topic_src.read_clicks(spark, base_dir), read_offset_commits(spark, base_dir)
    pending = feed.resume_from_committed_offsets(clicks, commits, group_id)
    committed = clicks.join(pending.select(*MESSAGE), MESSAGE, "left_anti")
    write_table(sessions.user_sessions(committed), f"{out}/sessions")
    return recover_sessions(clicks, commits, f"{out}/sessions", f"{out}/commits", group_id)


def consumer_group_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.consumer_group_lag(topic_src.read_click_lines(spark, base_dir),
                                   read_offset_commits(spark, base_dir))


def write_ingest(click_lines: DataFrame, clicks_out: str, quarantine_out: str,
                 topic: str = DEFAULT_TOPIC) -> None:
    """Ingest one topic copy: accepted clicks by UTC event date, rejects with reasons.

    Both outputs grow by the messages they don't hold yet. A job stopped midway
    is simply run again, and a run may read only new messages.
    """
    clicks = topic_src.ingest_clicks(click_lines, topic)
    append_new_messages(clicks.withColumn("event_date", utc_date_of_ms(F.col("ts_ms"))), clicks_out, ["event_date"])
    rejects = (topic_src.topic_values(click_lines, topic)
               .withColumn("reason", reject_reason(F.col("value")))
               .filter(F.col("reason").isNotNull())
               .dropDuplicates(["msg_partition", "msg_offset"])
               .select(F.lit(topic).alias("topic"), "msg_partition", "msg_offset", "value", "reason"))
    append_new_messages(rejects, quarantine_out)


def resume_and_commit(clicks: DataFrame, offset_commits: DataFrame, out_dir: str,
                      commits_out: str, group_id: str = "session-builder",
                      topic: str = DEFAULT_TOPIC, run_time=None) -> DataFrame:
    """Read what the group has not committed, write it, then record new commits.

    The new commit of each partition read is one past its largest offset.
    Commits are appended only after the clicks are written. A failure before
    the commit repeats the read, and clicks that are stored already aren't
    written again. Returns the commit rows appended.
    """
    pending = feed.resume_from_committed_offsets(clicks, offset_commits, group_id, topic)
    append_new_messages(pending, out_dir)
    stamp = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    commits = next_commits(pending, group_id, topic, stamp)
    commits.write.mode("append").parquet(commits_out)
    return commits


def next_commits(pending: DataFrame, group_id: str, topic: str, stamp: Column) -> DataFrame:
    """A commit for each partition read, one past its largest offset."""
    return (pending.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("committed_offset"))
            .select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"),
                    "msg_partition", "committed_offset", stamp.alias("committed_at")))


def recover_sessions(clicks: DataFrame, offset_commits: DataFrame, sessions_out: str, commits_out: str,
                     group_id: str = "session-builder", topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Write the sessions with uncommitted clicks over the stored ones, then commit the offsets read.

    A run that stopped anywhere is simply repeated: recovered sessions take their
    own place again, and offsets are committed only once the table is whole.
    Returns the recovered sessions.
    """
    found = reliable_checkpoint(recovery.sessions_to_recover(clicks, offset_commits, group_id, topic))
    stored = read_table(clicks.sparkSession, sessions_out)
    write_table(found.select(*sessions.SESSION_COLUMNS) if stored is None else recovery.replace_covered(stored, found), sessions_out)
    pending = feed.resume_from_committed_offsets(clicks, offset_commits, group_id, topic)
    next_commits(pending, group_id, topic, F.current_timestamp()).write.mode("append").parquet(commits_out)
    return found
