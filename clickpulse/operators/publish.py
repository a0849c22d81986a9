"""Encoding clicks as keyed wire messages and publishing them.

A message is keyed by the user id and its text is ``user_id;ms`` with the
time floored to a whole second. Messages of one user always go to the same
output partition, chosen by a hash of the key, so per-user order survives
the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timecols import floor_to

OUT_PARTITIONS = 24


def encode_click_lines(clicks: DataFrame) -> DataFrame:
    """``key`` = user id, ``value`` = ``user_id;second-floored ms``."""
    second = floor_to(F.col("ts_ms"), 1000)
    return clicks.select(F.col("user_id").alias("key"),
                         F.concat(F.col("user_id"), F.lit(";"), second.cast("string")).alias("value"))


def key_partition(key: Column, partitions: int) -> Column:
    """Output partition of a key: a stable 32-bit hash of its text, modulo ``partitions``."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def click_stream_publish(clicks: DataFrame, partitions: int = OUT_PARTITIONS) -> DataFrame:
    """Encoded messages with ``out_partition``, equal for all messages of one key."""
    encoded = encode_click_lines(clicks.select("user_id", "ts_ms"))
    return encoded.withColumn("out_partition", key_partition(F.col("key"), partitions))


def publish_in_ranges(clicks: DataFrame, partitions: int = OUT_PARTITIONS) -> DataFrame:
    """Messages laid out for files: each task holds a range of output partition, user and time.

    A user with very many clicks is written by several tasks. In the order of
    their names, the files of an output partition hold every user's messages in
    time order.
    """
    order = ["out_partition", "user_id", "ts_ms"]
    keyed = clicks.select("user_id", "ts_ms", key_partition(F.col("user_id"), partitions).alias("out_partition"))
    return _messages(keyed.repartitionByRange(*order).sortWithinPartitions(*order))


def publish_ordered(clicks: DataFrame, partitions: int = OUT_PARTITIONS) -> DataFrame:
    """Messages laid out for a topic: one Spark partition per output partition.

    Rows are hash-partitioned on ``out_partition`` and sorted by key and time
    inside each partition, so one user's messages ascend by time in the
    written output; no global sort is needed. A topic partition is written by
    one task, as a keyed topic requires for per-key order.
    """
    base = (clicks.select("user_id", "ts_ms")
            .withColumn("out_partition", key_partition(F.col("user_id"), partitions)))
    # The partition column leads the sort order: a partitioned file writer
    # requires that ordering and would otherwise re-sort, losing time order.
    laid_out = (base.repartition(partitions, "out_partition")
                .sortWithinPartitions("out_partition", "user_id", "ts_ms"))
    return _messages(laid_out)


def _messages(laid_out: DataFrame) -> DataFrame:
    """Encoded messages with their output partition, in the order given."""
    second = floor_to(F.col("ts_ms"), 1000)
    return laid_out.select(
        F.col("user_id").alias("key"),
        F.concat(F.col("user_id"), F.lit(";"), second.cast("string")).alias("value"),
        "out_partition")
