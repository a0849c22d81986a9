"""Jobs that write tables: reruns and retries leave the same state."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickpulse.operators import restatement, sessions
from clickpulse.plans import feed, producer, stores
from clickpulse.sources.tables import read_table, write_table
from clickpulse.sources.topic import read_click_lines, read_clicks
from tests.builders import clicks, rows_of


def test_ingest_rerun_leaves_the_same_tables(spark, sf_small, scratch_dir):
    lines = read_click_lines(spark, sf_small)
    out, quarantine = f"{scratch_dir}/clicks", f"{scratch_dir}/quarantine"
    feed.write_ingest(lines, out, quarantine)
    first = rows_of(spark.read.parquet(out), "msg_partition", "msg_offset", "user_id", "ts_ms")
    feed.write_ingest(lines, out, quarantine)
    again = spark.read.parquet(out)
    assert rows_of(again, "msg_partition", "msg_offset", "user_id", "ts_ms") == first
    assert again.count() == read_clicks(spark, sf_small).count()
    assert "event_date" in again.columns
    rejected = spark.read.parquet(quarantine)
    assert rejected.select("msg_partition", "msg_offset").distinct().count() == rejected.count()


def test_session_history_rerun_adds_no_duplicates(spark, sf_small, scratch_dir):
    history = stores.session_history_store(spark, sf_small)
    out = f"{scratch_dir}/history"
    stores.write_session_history(history, out)
    stored = stores.write_session_history(history, out)
    assert stored.count() == history.count()
    assert stored.select("user_id", "first_ms").distinct().count() == stored.count()


def test_a_session_that_moves_to_the_day_before_leaves_its_old_date(spark, scratch_dir):
    day, out = 86_400_000, f"{scratch_dir}/history"
    history = lambda rows: sessions.with_session_date(sessions.session_durations(sessions.user_sessions(clicks(spark, rows)))).select(
        "user_id", "first_ms", "last_ms", "duration_ms", "clicks", "session_date")
    stores.write_session_history(history([("a", day + 10), ("b", day + 10)]), out)
    stored = stores.write_session_history(history([("a", day + 10), ("a", day - 10)]), out)
    assert rows_of(stored, "user_id", "first_ms", "clicks") == rows_of(
        spark.createDataFrame([("a", day - 10, 2), ("b", day + 10, 1)], "user_id string, first_ms long, clicks long"),
        "user_id", "first_ms", "clicks")


def test_a_stored_table_can_be_computed_from_its_own_last_version(spark, scratch_dir):
    out = f"{scratch_dir}/board"
    assert read_table(spark, out) is None
    write_table(spark.range(5), out)
    write_table(read_table(spark, out).union(spark.range(5, 7)), out)
    assert read_table(spark, out).count() == 7


def test_runs_over_new_or_overlapping_messages_keep_every_click_once(spark, scratch_dir):
    schema = "key string, value string, topic string, msg_partition int, msg_offset long, broker_time timestamp"
    lines = spark.createDataFrame([(f"u{i}", f"u{i};{1000 + i}" if i % 5 else "bad", "site-clicks", i % 2, i, None)
                                   for i in range(30)], schema)
    out, quarantine = f"{scratch_dir}/clicks", f"{scratch_dir}/quarantine"
    for low, high in ((0, 10), (10, 20), (5, 30), (5, 30)):
        feed.write_ingest(lines.where(f"msg_offset >= {low} and msg_offset < {high}"), out, quarantine)
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == [i for i in range(30) if i % 5]
    assert sorted(r.msg_offset for r in spark.read.parquet(quarantine).collect()) == [i for i in range(30) if i % 5 == 0]


def test_daily_runs_equal_sessions_over_everything_seen_so_far(spark, scratch_dir):
    # Made-up arrivals over three broker days, with late clicks that extend,
    # start and bridge sessions stored by earlier runs.
    day = 86_400_000
    rows = [("a", 0, 1000), ("a", 50_000, 2000), ("b", 10, 3000),
            ("a", 200_000, day + 10), ("a", 120_000, day + 20),      # bridges a's two sessions
            ("b", 70_000, day + 30), ("c", 5, day + 40),
            ("b", 40_000, 2 * day + 5), ("c", 5, 2 * day + 6)]        # inside b's session; a retry
    data = spark.createDataFrame([(u, t, 0, i, b) for i, (u, t, b) in enumerate(rows)],
                                 "user_id string, ts_ms long, msg_partition int, msg_offset long, b long")
    df = (data.withColumn("event_time", F.timestamp_millis("ts_ms"))
          .withColumn("broker_time", F.timestamp_millis("b")).drop("b"))
    root = f"{scratch_dir}/state"
    final = stores.run_daily_sessions(df, root)
    cols = ["user_id", "first_ms", "last_ms", "clicks", "closed_at_ms"]
    final_rows = rows_of(final, *cols)
    assert final_rows == rows_of(sessions.user_sessions(df), *cols)
    for d in range(3):
        seen = df.filter(F.col("broker_time") < F.timestamp_millis(F.lit((d + 1) * day)))
        state = spark.read.parquet(f"{root}/through=1970-01-0{d + 1}")
        assert rows_of(state, *cols) == rows_of(sessions.user_sessions(seen), *cols), d
    again = stores.run_daily_sessions(df, root)
    assert rows_of(again, *cols) == final_rows


def test_published_messages_keep_each_user_in_one_partition_in_time_order(spark, scratch_dir):
    rows = [(f"u{i % 7}", 1_000_000 - i * 997) for i in range(300)] + [("u1", -1500)]
    out = f"{scratch_dir}/messages"
    producer.write_messages(clicks(spark, rows), out, partitions=5)
    written = spark.read.parquet(out)
    assert written.count() == len(rows)
    per_key = written.groupBy("key").agg(F.countDistinct("out_partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    assert written.filter("value = 'u1;-2000'").count() == 1
    for part in sorted(r.out_partition for r in written.select("out_partition").distinct().collect()):
        files = spark.read.parquet(f"{out}/out_partition={part}").collect()
        last: dict[str, int] = {}
        for r in files:
            t = int(r.value.split(";")[1])
            assert t >= last.get(r.key, t), r
            last[r.key] = t


def test_a_user_with_many_messages_is_written_by_several_tasks_in_time_order(spark, scratch_dir):
    rows = clicks(spark, [("hot", 1_000 * ((i * 7919) % 4000)) for i in range(4000)] + [("u", 5), ("v", 6)]).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = producer.write_messages(rows, scratch_dir, partitions=3)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert written.columns == ["key", "value", "out_partition"] and written.count() == 4002
    hot = written.where("key = 'hot'").select(F.input_file_name().alias("file"), "value").collect()
    by_file: dict[str, list[int]] = {}
    for r in hot:
        by_file.setdefault(r.file.rsplit("/", 1)[1], []).append(int(r.value.split(";")[1]))
    assert len(by_file) > 3
    assert [t for name in sorted(by_file) for t in by_file[name]] == sorted(1_000 * i for i in range(4000))


def test_a_history_write_touches_only_the_buckets_of_its_users(spark, scratch_dir):
    day = 86_400_000
    history = lambda rows: sessions.with_session_date(sessions.session_durations(sessions.user_sessions(clicks(spark, rows))))
    users = [f"u{i}" for i in range(60)]
    stores.write_session_history(history([(u, day) for u in users]), scratch_dir)
    stored = stores.write_session_history(history([("u3", day), ("u3", 3 * day)]), scratch_dir)
    assert rows_of(stored, "user_id", "first_ms") == sorted([(u, day) for u in users] + [("u3", 3 * day)])
    assert len([n for n in os.listdir(f"{scratch_dir}/v000001") if n.startswith("bucket=")]) > 8
    assert len([n for n in os.listdir(f"{scratch_dir}/v000002") if n.startswith("bucket=")]) == 1


def test_restated_windows_replace_the_published_ones_once(spark):
    feed = [("a", 0), ("b", 200_000), ("a", 1_000), ("c", 2_000), ("b", 201_000)]
    rows = clicks(spark, feed).withColumn("broker_time", F.timestamp_millis(F.col("msg_offset") * 1000))
    counts = restatement.live_and_full_counts(rows)
    changes = restatement.restatement(counts)
    assert rows_of(changes, "user_id", "window_start_ms", "live_clicks", "clicks") == [("a", 0, 1, 2), ("c", 0, 0, 1)]
    published = counts.where("live_clicks > 0").select("user_id", "window_start_ms", F.col("live_clicks").alias("clicks"))
    once = restatement.restated(published, changes)
    assert rows_of(once, *once.columns) == rows_of(restatement.restated(once, changes), *once.columns) == [
        ("a", 0, 2), ("b", 180_000, 2), ("c", 0, 1)]
