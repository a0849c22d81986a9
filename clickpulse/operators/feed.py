"""Checks on the click feed itself: copies, rejects, keys, partitions and order.

All flags are computed row by row before any shuffle, so de-duplication and
the per-partition reports exchange only narrow columns, never the message
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.parsing import is_click_line, user_id_of
from clickpulse.functions.timecols import floor_to
from clickpulse.operators.joins import broadcast_if_small
from clickpulse.sources.topic import DEFAULT_TOPIC

# Offsets per block in the ascending-order check: the running maximum inside
# a block runs in one task, so this bounds the rows a task orders.
OFFSET_BLOCK = 1 << 20


def ingest_quality_report(click_lines: DataFrame) -> DataFrame:
    """Per topic and partition: rows, messages, redeliveries, rejects, missing keys, times."""
    flagged = click_lines.select(
        "topic", "msg_partition", "msg_offset", "broker_time",
        (~F.coalesce(is_click_line(F.col("value")), F.lit(False))).cast("int").alias("is_rejected"),
        F.col("key").isNull().cast("int").alias("key_missing"))
    messages = (flagged.groupBy("topic", "msg_partition", "msg_offset")
                .agg(F.count(F.lit(1)).alias("copies"), F.max("is_rejected").alias("is_rejected"),
                     F.max("key_missing").alias("key_missing"),
                     F.min("broker_time").alias("first_bt"), F.max("broker_time").alias("last_bt")))
    return (messages.groupBy("topic", "msg_partition")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("messages"),
                 F.sum("is_rejected").cast("bigint").alias("rejected"),
                 F.sum("key_missing").cast("bigint").alias("null_keys"),
                 F.min("first_bt").alias("first_broker_time"),
                 F.max("last_bt").alias("last_broker_time"))
            .select("topic", "msg_partition", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("redelivered"),
                    "rejected", "null_keys", "first_broker_time", "last_broker_time"))


def key_value_mismatch(click_lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Clicks whose message key is missing or names another user than the text."""
    clicks = (click_lines.filter((F.col("topic") == F.lit(topic)) & is_click_line(F.col("value")))
              .select("msg_partition", "msg_offset", F.col("key").alias("msg_key"),
                      user_id_of(F.col("value")).alias("user_id")))
    mismatched = clicks.filter(~F.col("msg_key").eqNullSafe(F.col("user_id")))
    return mismatched.select("msg_partition", "msg_offset", "msg_key", "user_id").distinct()


def user_partition_spread(clicks: DataFrame) -> DataFrame:
    """Users whose clicks lie in more than one topic partition."""
    return (clicks.groupBy("user_id")
            .agg(F.countDistinct("msg_partition").alias("partitions"),
                 F.count(F.lit(1)).alias("clicks"))
            .filter(F.col("partitions") > 1))


def retry_duplicate_clicks(clicks: DataFrame) -> DataFrame:
    """``(user_id, ts_ms)`` pairs shared by two or more clicks (producer retries)."""
    return (clicks.groupBy("user_id", "ts_ms").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def ascending_time_violations(clicks: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Clicks behind the largest earlier click time of their topic partition.

    The running maximum over a partition's offsets is split in two levels:
    the maximum of each block of offsets is computed with an aggregate, the
    maxima of all earlier blocks with a small window over the block table,
    and only the running maximum inside one block is an ordered window. No
    task ever orders a whole topic partition.
    """
    with_block = clicks.withColumn("block", floor_to(F.col("msg_offset"), block))
    block_max = with_block.groupBy("msg_partition", "block").agg(F.max("ts_ms").alias("block_max"))
    earlier_blocks = (Window.partitionBy("msg_partition").orderBy("block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    carried = broadcast_if_small(
        block_max.select("msg_partition", "block",
                         F.max("block_max").over(earlier_blocks).alias("carry_max")))
    in_block = (Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.greatest(F.max("ts_ms").over(in_block), F.col("carry_max"))
    return (with_block.join(carried, ["msg_partition", "block"], "left")
            .withColumn("prior_max", prior)
            .filter(F.col("ts_ms") < F.col("prior_max"))
            .select("msg_partition", "msg_offset", "user_id", "ts_ms",
                    (F.col("prior_max") - F.col("ts_ms")).alias("behind_ms")))


def holding_commits(offset_commits: DataFrame, group_id: str,
                    topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per partition, the group's commit with the latest time (smallest offset on ties)."""
    order = F.struct(F.col("committed_at"), -F.col("committed_offset"))
    return (offset_commits
            .filter((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic)))
            .groupBy("msg_partition")
            .agg(F.max_by("committed_offset", order).alias("committed_offset")))


def resume_from_committed_offsets(clicks: DataFrame, offset_commits: DataFrame,
                                  group_id: str = "session-builder",
                                  topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Clicks at or after the group's holding commit of their partition."""
    commits = holding_commits(offset_commits, group_id, topic)
    joined = clicks.join(commits, "msg_partition", "left")
    return (joined.filter(F.col("committed_offset").isNull()
                          | (F.col("msg_offset") >= F.col("committed_offset")))
            .select(*clicks.columns))


def consumer_group_lag(click_lines: DataFrame, offset_commits: DataFrame,
                       topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per consumer group and topic partition: holding commit, end offset, pending messages.

    Pending messages are counted with an equi-join of each partition's
    distinct offsets with the groups' holding commits of that partition
    (a handful of rows per partition).
    """
    offsets = (click_lines.filter(F.col("topic") == F.lit(topic))
               .select("msg_partition", "msg_offset").distinct())
    ends = offsets.groupBy("msg_partition").agg(
        (F.max("msg_offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("all_offsets"))
    order = F.struct(F.col("committed_at"), -F.col("committed_offset"))
    commits = (offset_commits.filter(F.col("topic") == F.lit(topic))
               .groupBy("group_id", "msg_partition")
               .agg(F.max_by("committed_offset", order).alias("committed_offset")))
    pending = (offsets.join(commits, "msg_partition")
               .filter(F.col("msg_offset") >= F.col("committed_offset"))
               .groupBy("group_id", "msg_partition").agg(F.count(F.lit(1)).alias("pending_n")))
    # Every group of the commit log against every partition of the topic:
    # the group names are a scalar list (a few consumer groups).
    groups = offset_commits.agg(F.array_sort(F.collect_set("group_id"))).scalar()
    grid = ends.withColumn("group_id", F.explode(groups))
    return (grid.join(commits, ["group_id", "msg_partition"], "left")
            .join(pending, ["group_id", "msg_partition"], "left")
            .select("group_id", "msg_partition", "committed_offset", "end_offset",
                    F.when(F.col("committed_offset").isNull(), F.col("all_offsets"))
                    .otherwise(F.coalesce(F.col("pending_n"), F.lit(0))).alias("pending")))
