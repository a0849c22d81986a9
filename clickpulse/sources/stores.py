"""The keyed stores exported from the serving store: bot flags and boards.

``spider_flags`` is the bot hash ``(field, value)``: only the exact text
``True`` marks a bot. ``board_entries`` holds the sorted sets
``(board, member, score)``; board names are case-sensitive and only the
three dashboard boards are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.topic import table_path

BOT_FLAG = "True"
CLICK_BOARD = "ViewerCount"
ENGAGEMENT_BOARD = "EngagementTime"
RECENT_BOTS_BOARD = "SORTEDSPIDERS"
BOT_SET = "SPIDERS"
SCORED_BOARDS = [CLICK_BOARD, ENGAGEMENT_BOARD, RECENT_BOTS_BOARD]


def read_spider_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "spider_flags"))


def read_board_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "board_entries"))


def read_history_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "history_requests"))


def read_offset_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "offset_commits"))


def flagged_users(spider_flags: DataFrame) -> DataFrame:
    """Fields whose stored flag is exactly ``True``, as ``user_id``."""
    return (spider_flags.filter(F.col("value") == F.lit(BOT_FLAG))
            .select(F.col("field").alias("user_id")))


def list_bots(spider_flags: DataFrame) -> DataFrame:
    """Every user the stored flags mark as a bot, in no order."""
    return flagged_users(spider_flags).select("user_id", F.lit(True).alias("is_bot"))
