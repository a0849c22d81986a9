"""Sessions built again from uncommitted clicks."""

from __future__ import annotations

from clickpulse.operators import sessions
from clickpulse.plans import feed
from clickpulse.sources.tables import read_table, write_table
from tests.builders import clicks, rows_of

COMMITS = "group_id string, topic string, msg_partition int, committed_offset long, committed_at timestamp"


def test_recovered_sessions_join_stored_ones_and_a_repeated_run_changes_nothing(spark, scratch_dir):
    # Offsets follow row order over four partitions; the last four clicks aren't committed.
    feed_rows = [("a", 0), ("a", 100_000), ("b", 5), ("c", 7), ("a", 400_000), ("b", 300_000), ("c", 9), ("d", 1),
                 ("a", 50_000), ("b", 299_000), ("e", 3), ("a", 900_000)]
    everything = clicks(spark, feed_rows)
    commits = spark.createDataFrame([("session-builder", "site-clicks", p, 8, None) for p in range(4)], COMMITS)
    commits = commits.selectExpr("group_id", "topic", "msg_partition", "committed_offset", "timestamp_seconds(9) as committed_at")
    table, log = f"{scratch_dir}/sessions", f"{scratch_dir}/commits"
    write_table(sessions.user_sessions(everything.where("msg_offset < 8")), table)
    found = feed.recover_sessions(everything, commits, table, log)
    assert rows_of(found, "user_id", "first_ms", "last_ms", "clicks", "new_clicks") == [
        ("a", 0, 100_000, 3, 1), ("a", 900_000, 900_000, 1, 1), ("b", 299_000, 300_000, 2, 1), ("e", 3, 3, 1, 1)]
    whole = rows_of(sessions.user_sessions(everything), *sessions.SESSION_COLUMNS)
    assert rows_of(read_table(spark, table), *sessions.SESSION_COLUMNS) == whole
    feed.recover_sessions(everything, commits, table, log)
    assert rows_of(read_table(spark, table), *sessions.SESSION_COLUMNS) == whole

    committed = commits.unionByName(spark.read.parquet(log))
    assert feed.recover_sessions(everything, committed, table, log).count() == 0
    assert rows_of(read_table(spark, table), *sessions.SESSION_COLUMNS) == whole
