"""The producer side and the bot gate as batch jobs.

The gate admits a bot's clicks until its first flagged window closes; the
stored flags block every click of a flagged user. Publishing encodes the
admitted clicks as keyed messages, one output partition per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import bots, classifier, farms, publish
from clickpulse.session import scratch_path
from clickpulse.sources.stores import list_bots as stored_bots
from clickpulse.sources.stores import read_spider_flags
from clickpulse.sources.tables import read_back
from clickpulse.sources.topic import read_clicks, table_path
from clickpulse.operators.visits import tumbling_click_counts

WINDOW_S = 60
THRESHOLD = 80


def list_bots(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_bots(read_spider_flags(spark, base_dir))


def bot_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return bots.bot_lookup(read_clicks(spark, base_dir), read_spider_flags(spark, base_dir))


def drop_flagged_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return bots.drop_flagged_clicks(read_clicks(spark, base_dir), read_spider_flags(spark, base_dir))


def gate_clicks(spark: SparkSession, base_dir: str, window_s: int = WINDOW_S,
                threshold: int = THRESHOLD) -> DataFrame:
    return bots.gate_clicks(read_clicks(spark, base_dir), window_s, threshold)


def bot_burst_episodes(spark: SparkSession, base_dir: str, window_s: int = WINDOW_S,
                       threshold: int = THRESHOLD) -> DataFrame:
    flagged = bots.flagged_windows(tumbling_click_counts(read_clicks(spark, base_dir), window_s),
                                   threshold)
    return bots.bot_burst_episodes(flagged).select(
        "user_id", "first_start_ms", "last_end_ms", "windows", "clicks")


def bot_click_share_hourly(spark: SparkSession, base_dir: str, window_s: int = WINDOW_S,
                           threshold: int = THRESHOLD) -> DataFrame:
    return bots.bot_click_share_hourly(read_clicks(spark, base_dir), window_s, threshold)


def blocklist_audit(spark: SparkSession, base_dir: str, window_s: int = WINDOW_S,
                    threshold: int = THRESHOLD) -> DataFrame:
    windows = tumbling_click_counts(read_clicks(spark, base_dir), window_s)
    return bots.blocklist_audit(windows, read_spider_flags(spark, base_dir), threshold)


def learned_bot_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user bot scores learned from click-rate features and the stored flags."""
    return classifier.learned_bot_scores(read_clicks(spark, base_dir),
                                         read_spider_flags(spark, base_dir))


def encode_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.encode_click_lines(read_clicks(spark, base_dir))


def click_stream_publish(spark: SparkSession, base_dir: str,
                         partitions: int = publish.OUT_PARTITIONS) -> DataFrame:
    return publish.click_stream_publish(read_clicks(spark, base_dir), partitions)


def gated_republish(spark: SparkSession, base_dir: str,
                    partitions: int = publish.OUT_PARTITIONS) -> DataFrame:
    kept = bots.drop_flagged_clicks(read_clicks(spark, base_dir), read_spider_flags(spark, base_dir))
    return publish.click_stream_publish(kept, partitions)


def published_clicks(spark: SparkSession, base_dir: str, partitions: int = publish.OUT_PARTITIONS) -> DataFrame:
    """Publish all clicks to a folder of keyed messages and read it back."""
    return write_messages(read_clicks(spark, base_dir), scratch_path(spark, "messages"), partitions)


def republished_clicks(spark: SparkSession, base_dir: str, partitions: int = publish.OUT_PARTITIONS) -> DataFrame:
    """Publish the clicks of users without a bot flag and read the messages back."""
    return gated_republish_job(spark, base_dir, scratch_path(spark, "messages"), partitions)


def write_messages(clicks: DataFrame, out_dir: str,
                   partitions: int = publish.OUT_PARTITIONS) -> DataFrame:
    """Write keyed messages as one folder per output partition, per-user time order kept."""
    laid_out = publish.publish_in_ranges(clicks, partitions)
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("out_partition").parquet(out_dir))
    return read_back(laid_out, out_dir)


def write_kafka(clicks: DataFrame, bootstrap_servers: str, topic: str,
                partitions: int = publish.OUT_PARTITIONS) -> None:
    """Publish keyed messages to a Kafka topic (needs the Spark Kafka connector)."""
    laid_out = publish.publish_ordered(clicks, partitions)
    (laid_out.select("key", "value", F.col("out_partition").alias("partition"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def gated_republish_job(spark: SparkSession, base_dir: str, out_dir: str,
                        partitions: int = publish.OUT_PARTITIONS) -> DataFrame:
    """Drop clicks of users flagged as of this run, then publish the rest by key."""
    kept = bots.drop_flagged_clicks(read_clicks(spark, base_dir), read_spider_flags(spark, base_dir))
    return write_messages(kept, out_dir, partitions)


def bot_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged windows, flagged users and dropped clicks at every possible threshold."""
    return bots.threshold_sweep(tumbling_click_counts(read_clicks(spark, base_dir)))


def bot_farms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users who click in the same seconds, over the topic and the clicks kept for review."""
    reviewed = spark.read.parquet(table_path(base_dir, "reviewed_clicks")).select("user_id", "ts_ms")
    return farms.bot_farms(read_clicks(spark, base_dir).select("user_id", "ts_ms").union(reviewed))
