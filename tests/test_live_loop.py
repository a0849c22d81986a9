"""Live sessions, the gate, the closed loop and the flag log, cut into micro-batches anywhere."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clickpulse.operators import boards, bots, sessions, visits
from clickpulse.streaming import gate, live
from clickpulse.streaming.closed_loop import ClosedLoop
from clickpulse.streaming.gate import as_bot_flags
from clickpulse.streaming.stores import BatchStore
from tests.builders import EPOCH, clicks, every, rows_of

BOARD = ["board", "member", "score", "flag"]


def click_stream(spark, folder: str, batch: list[tuple]):
    """Adds a file with made-up clicks to the folder and returns the stream over it."""
    rows = clicks(spark, batch)
    rows.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(rows.schema).parquet(folder)


def sessions_of(spark, root: str, batches: list[list[tuple]]) -> list[tuple]:
    for batch in batches:
        live.run_session_query(click_stream(spark, f"{root}/in", batch), root)
    return rows_of(live.emitted_sessions(spark, root).where("user_id <> 'end'"), "user_id", "first_ms", "last_ms", "clicks")


def test_a_click_that_is_not_late_joins_its_session(spark, scratch_dir):
    batches = [[("a", 0), ("b", 61_000)], [("a", 50_000)], [("end", 10_000_000)]]
    assert sessions_of(spark, scratch_dir, batches) == [("a", 0, 50_000, 2), ("b", 61_000, 61_000, 1)]


def test_only_late_clicks_are_missing_from_sessions(spark, scratch_dir):
    dice = random.Random(3)
    feed = sorted(((f"u{dice.randint(0, 6)}", dice.randint(-500_000, 900_000)) for _ in range(260)), key=lambda c: c[1] + dice.randint(0, 70_000))
    latest, late = -10**9, set()
    for user, ts in feed:
        if ts + 60_000 <= latest - 1:
            late.add(user)
        latest = max(latest, ts)
    cuts = [0, 70, 110, 190, 260]
    found = sessions_of(spark, scratch_dir, [feed[a:b] for a, b in zip(cuts, cuts[1:])] + [[("end", 10**10)]])
    on_time = clicks(spark, [c for c in feed if c[0] not in late])
    assert 0 < len(late) < 7
    assert [r for r in found if r[0] not in late] == rows_of(sessions.user_sessions(on_time), "user_id", "first_ms", "last_ms", "clicks")
    assert len(set(found)) == len(found)


def test_late_clicks_can_flag_a_window(spark, scratch_dir):
    early, late = every("bot", 79, 0, 500), every("bot", 5, 50_000, 100)
    for batch in (early, [("bot", 60_000)], late, [("bot", 61_000), ("human", 61_000)]):
        gate.run_bot_gate(click_stream(spark, f"{scratch_dir}/in", batch), scratch_dir)
    admitted = spark.read.parquet(f"{scratch_dir}/admitted")
    assert rows_of(admitted.groupBy("user_id").count(), "user_id", "count") == [("bot", 85), ("human", 1)]
    flags = gate.BotGate(spark, scratch_dir).flags.read()
    assert rows_of(flags, "user_id", "blocked_from_ms") == [("bot", 60_000)]
    # The live flags are what the filters for stored flags read.
    later = clicks(spark, [("bot", 1), ("human", 1)])
    assert rows_of(bots.drop_flagged_clicks(later, as_bot_flags(flags)), "user_id") == [("human",)]


def test_the_closed_loop_equals_the_gated_batch_jobs(spark, scratch_dir):
    feed = sorted([*every("bot", 200, 3_000, 400), *every("late bot", 90, 130_000, 300), *every("slow", 12, 0, 30_000), ("late bot", 1_000)],
                  key=lambda c: c[1])
    for n, (a, b) in enumerate([(0, 60), (60, 150), (150, len(feed))]):
        ClosedLoop(spark, scratch_dir).run(click_stream(spark, f"{scratch_dir}/in", feed[a:b]))
    loop = ClosedLoop(spark, scratch_dir)
    query = loop.start(click_stream(spark, f"{scratch_dir}/in", [("end", 10**10)]), every="0 seconds")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    admitted = bots.gate_clicks(clicks(spark, feed))
    windows = visits.tumbling_click_counts(admitted)
    flagged = bots.flagged_windows(windows)
    expected = boards.final_board_state(
        boards.latest_click_count(windows), boards.latest_engagement(sessions.session_durations(sessions.user_sessions(admitted))),
        bots.bot_last_seen(flagged), bots.bot_blocklist(flagged))
    assert rows_of(loop.state().where("member <> 'end'"), *BOARD) == rows_of(expected, *BOARD)
    assert spark.read.parquet(f"{scratch_dir}/messages/*").count() == admitted.count() + 1


def test_the_flag_at_arrival_decides_whichever_stream_runs_ahead(spark, scratch_dir):
    dice = random.Random(8)
    feed = [(dice.choice("abc"), t) for t in range(0, 6_000, 20)]
    log = sorted({(t, dice.choice("abcd")): dice.choice(["True", "true", "False"]) for t in (dice.randrange(0, 5_000, 20) for _ in range(40))}.items())
    changes = [(field, value, EPOCH + dt.timedelta(milliseconds=t)) for (t, field), value in log]
    expected = []
    for user, at in feed:
        known = [value for (t, field), value in log if field == user and t <= at]
        if not known or known[-1] != "True":
            expected.append((user, at))
    schema = "field string, value string, changed_at timestamp"
    for n, plan in enumerate([[(40, 0), (200, 7), (300, 41)], [(1, 41), (120, 41), (300, 41)], [(300, 20), (300, 41)]]):
        root, clicks_done, changes_done = f"{scratch_dir}/{n}", 0, 0
        for upto, changed in plan:
            stream = click_stream(spark, f"{root}/in", feed[clicks_done:upto])
            spark.createDataFrame(changes[changes_done:changed] + changes[:min(1, changed)], schema).coalesce(1).write.mode("append").parquet(f"{root}/log")
            flags = spark.readStream.schema(schema).parquet(f"{root}/log")
            got = gate.run_flag_log_gate(stream, flags, f"{root}/gate")
            clicks_done, changes_done = max(clicks_done, upto), max(changes_done, changed)
        assert got.count() < len(expected)
        for _ in range(2):  # again changes nothing
            got = gate.run_flag_log_gate(stream, flags, f"{root}/gate", complete=True)
        assert rows_of(got, "user_id", "ts_ms") == sorted(expected)


def test_folding_a_store_changes_nothing_that_is_read(spark, scratch_dir):
    least = lambda df: df.groupBy("user_id").agg(F.min("n").alias("n"))
    schema = "user_id string, n long"
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    store = BatchStore(spark, scratch_dir, least, schema)
    assert store.read().count() == 0
    store.write(frame(("a", 5), ("b", 2)), 0)
    store.write(frame(("a", 3)), 1)
    reader = store.read()
    store.fold()
    store.write(frame(("a", 1), ("c", 9)), 2)
    store.write(frame(("a", 2), ("c", 9)), 2)  # a repeated micro-batch
    assert rows_of(reader, "user_id", "n") == [("a", 3), ("b", 2)]
    assert rows_of(store.read(), "user_id", "n") == [("a", 2), ("b", 2), ("c", 9)]
    assert rows_of(store.read(before=2), "user_id", "n") == [("a", 3), ("b", 2)]
    store.fold()
    batches = lambda: spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/batches").count()
    assert batches() == 2  # the first two are gone, the third may still be read
    other = BatchStore(spark, scratch_dir, least, schema)
    other.write(frame(("d", 1)), 3)
    other.fold()
    other.fold()
    assert rows_of(other.read(), "user_id", "n") == [("a", 2), ("b", 2), ("c", 9), ("d", 1)] and batches() == 3
