"""Feed checks and consumer offsets, on made-up topic rows and commit logs."""

from __future__ import annotations

import datetime as dt

from clickpulse.operators import feed
from clickpulse.plans.feed import resume_and_commit
from clickpulse.sources.topic import ingest_clicks
from tests.builders import click_lines, rows_of

COMMITS_SCHEMA = ("group_id string, topic string, msg_partition int, committed_offset long, "
                  "committed_at timestamp")


def _t(minutes: int) -> dt.datetime:
    return dt.datetime(2026, 5, 4) + dt.timedelta(minutes=minutes)


def test_ascending_violations_carry_the_maximum_across_offset_blocks(spark):
    times = [5, 9, 3, 12, 12, 7, 20, 1, 25, 2]
    lines = click_lines(spark, [(f"u;{t}", 0, i, i) for i, t in enumerate(times)]
                        + [(f"v;{t}", 1, i, i) for i, t in enumerate(reversed(times))])
    clicks = ingest_clicks(lines)
    expected = []
    for part, seq in [(0, times), (1, list(reversed(times)))]:
        high = None
        for i, t in enumerate(seq):
            if high is not None and t < high:
                expected.append((part, i, high - t))
            high = t if high is None else max(high, t)
    for block in [1, 3, 1 << 20]:
        got = rows_of(feed.ascending_time_violations(clicks, block=block),
                      "msg_partition", "msg_offset", "behind_ms")
        assert got == sorted(expected), block


def test_holding_commit_is_the_latest_even_when_it_moves_back(spark):
    commits = spark.createDataFrame([
        ("g", "site-clicks", 0, 10, _t(1)), ("g", "site-clicks", 0, 4, _t(2)),   # a reset
        ("g", "site-clicks", 1, 7, _t(5)), ("g", "site-clicks", 1, 6, _t(5)),   # a tie: smallest
        ("g", "site-clicks", 1, 7, _t(5)),                                      # logged twice
        ("h", "site-clicks", 0, 2, _t(9)), ("g", "other", 2, 1, _t(9)),
    ], COMMITS_SCHEMA)
    assert rows_of(feed.holding_commits(commits, "g"), "msg_partition", "committed_offset") == [
        (0, 4), (1, 6)]
    lines = click_lines(spark, [(f"u;{i}", p, i, i) for p in (0, 1, 2) for i in range(12)]
                        + [("u;3", 0, 3, 3)])                                  # a redelivery
    lag = feed.consumer_group_lag(lines, commits)
    assert rows_of(lag, "group_id", "msg_partition", "committed_offset", "end_offset", "pending") == [
        ("g", 0, 4, 12, 8), ("g", 1, 6, 12, 6), ("g", 2, None, 12, 12),
        ("h", 0, 2, 12, 10), ("h", 1, None, 12, 12), ("h", 2, None, 12, 12)]


def test_resume_reads_from_the_holding_commit_and_records_the_next_one(spark, scratch_dir):
    lines = click_lines(spark, [(f"u;{i}", p, i, i) for p in (0, 1) for i in range(10)])
    commits = spark.createDataFrame([("session-builder", "site-clicks", 0, 6, _t(1))],
                                    COMMITS_SCHEMA)
    clicks = ingest_clicks(lines)
    new = resume_and_commit(clicks, commits, f"{scratch_dir}/out", f"{scratch_dir}/commits",
                            run_time=_t(10))
    read = spark.read.parquet(f"{scratch_dir}/out")
    assert rows_of(read, "msg_partition", "msg_offset") == (
        [(0, i) for i in range(6, 10)] + [(1, i) for i in range(10)])
    assert rows_of(new, "msg_partition", "committed_offset") == [(0, 10), (1, 10)]

    more = resume_and_commit(ingest_clicks(click_lines(spark, [(f"u;{i}", p, i, i) for p in (0, 1) for i in range(14)])),
                             commits.unionByName(new), f"{scratch_dir}/out", f"{scratch_dir}/commits", run_time=_t(20))
    read = spark.read.parquet(f"{scratch_dir}/out")
    assert rows_of(read, "msg_partition", "msg_offset") == (
        [(0, i) for i in range(6, 14)] + [(1, i) for i in range(14)])
    assert rows_of(more, "msg_partition", "committed_offset") == [(0, 14), (1, 14)]
