"""Small input tables built inside the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.topic import CLICK_COLUMNS, CLICK_LINES_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def click_lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Topic rows from ``(value, msg_partition, msg_offset, broker_ms[, key[, topic]])``."""
    full = []
    for r in rows:
        value, part, offset, broker_ms = r[:4]
        key = r[4] if len(r) > 4 else (value.split(";")[0] if value and ";" in value else None)
        topic = r[5] if len(r) > 5 else "site-clicks"
        full.append((key, value, topic, part, offset, EPOCH + dt.timedelta(milliseconds=broker_ms)))
    return spark.createDataFrame(full, CLICK_LINES_SCHEMA)


def clicks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Clicks from ``(user_id, ts_ms)``; offsets are numbered in row order, broker time = ts."""
    data = [(u, ts, i % 4, i, ts) for i, (u, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id string, ts_ms long, msg_partition int, "
                                     "msg_offset long, broker_ms long")
    return (df.withColumn("event_time", F.timestamp_millis("ts_ms"))
            .withColumn("broker_time", F.timestamp_millis("broker_ms"))
            .select(*CLICK_COLUMNS))


def every(user: str, n: int, start: int, step: int) -> list[tuple]:
    return [(user, start + i * step) for i in range(n)]


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    """Rows as tuples, sorted with nulls first."""
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))
