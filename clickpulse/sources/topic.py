"""The click topic: raw message lines, parsed clicks and quarantined lines.

A stored copy of the topic has the columns ``key, value, topic,
msg_partition, msg_offset, broker_time``. A message is identified by
``(topic, msg_partition, msg_offset)``; a redelivery repeats the whole row.
A producer retry repeats key and value at a new offset and is a separate
message.

Every function here is a narrow transformation except ``ingest_clicks``,
which removes redelivered copies with one shuffle keyed on
``(msg_partition, msg_offset)``. That key is unique per message, so the
shuffle cannot be skewed by hot users. Parsing runs before the shuffle and
drops the message text, so the shuffle carries only the few narrow click
columns and never a long trailing payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import is_click_line, reject_reason, time_ms_of, user_id_of

DEFAULT_TOPIC = "site-clicks"

CLICK_COLUMNS = ["user_id", "ts_ms", "event_time", "msg_partition", "msg_offset", "broker_time"]

CLICK_LINES_SCHEMA = ("key STRING, value STRING, topic STRING, msg_partition INT, "
                      "msg_offset BIGINT, broker_time TIMESTAMP")


def table_path(base_dir: str, name: str) -> str:
    """Path of a stored table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "click_lines"))


def topic_values(click_lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The raw message texts of one topic, exactly as delivered, copies included."""
    return (click_lines.filter(F.col("topic") == F.lit(topic))
            .select("value", "msg_partition", "msg_offset", "broker_time"))


def parse_click_lines(click_lines: DataFrame) -> DataFrame:
    """Every valid line as a typed click, row for row, copies kept."""
    value = F.col("value")
    return (click_lines.filter(is_click_line(value))
            .select("topic", "msg_partition", "msg_offset",
                    user_id_of(value).alias("user_id"), time_ms_of(value).alias("ts_ms"))
            .withColumn("event_time", F.timestamp_millis("ts_ms")))


def click_line_rejects(click_lines: DataFrame) -> DataFrame:
    """Every line that is not a click, with the first rule it breaks."""
    return (click_lines
            .select("topic", "msg_partition", "msg_offset", "value",
                    reject_reason(F.col("value")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _narrow_clicks(messages: DataFrame) -> DataFrame:
    value = F.col("value")
    return (messages.filter(is_click_line(value))
            .select(user_id_of(value).alias("user_id"), time_ms_of(value).alias("ts_ms"),
                    "msg_partition", "msg_offset", "broker_time"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Valid lines of one topic as clicks with broker time, copies kept."""
    return (_narrow_clicks(messages)
            .withColumn("event_time", F.timestamp_millis("ts_ms"))
            .select(*CLICK_COLUMNS))


def ingest_clicks(click_lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The clicks of one topic: each delivered message once, valid lines only.

    This is the input of every click job. The topic filter reaches the
    Parquet scan as a pushed filter, and lines are parsed before the
    de-duplication shuffle so that only the narrow click columns move.
    Redelivered copies repeat the whole row, so the shuffle is one hash
    exchange on the message key followed by a row-level ``distinct`` in each
    task; with copies rare, a map-side pre-aggregation would cost more than
    it saves. ``event_time`` is derived after the shuffle.
    """
    narrow = _narrow_clicks(topic_values(click_lines, topic))
    unique = narrow.repartition("msg_partition", "msg_offset").distinct()
    return unique.withColumn("event_time", F.timestamp_millis("ts_ms")).select(*CLICK_COLUMNS)


def read_clicks(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Clicks of a stored topic copy in ``base_dir`` (see ``ingest_clicks``)."""
    return ingest_clicks(read_click_lines(spark, base_dir), topic)


def latest_click_ms(click_lines: DataFrame, topic: str = DEFAULT_TOPIC) -> int | None:
    """The largest click time of a topic (one scalar, computed now).

    A maximum is not changed by redelivered copies, so this reads the parsed
    lines without the de-duplication shuffle. It is evaluated once and used
    as a literal, instead of a subquery that the optimizer would copy into
    every expression that refers to it.
    """
    return _narrow_clicks(topic_values(click_lines, topic)).agg(F.max("ts_ms")).collect()[0][0]


def redelivered_messages(click_lines: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their number of copies."""
    return (click_lines.groupBy("topic", "msg_partition", "msg_offset")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))
