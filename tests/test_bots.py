"""Bot detection, the gate and the stored flags, on made-up clicks and flags."""

from __future__ import annotations

from clickpulse.operators import boards, bots, sessions, visits
from tests.builders import clicks, every, rows_of

FLAGS_SCHEMA = "field string, value string"


def _returning_bot(spark):
    # A bot with two bursts around a single click, and a human: made up for the test.
    rows = (every("bot", 81, 0, 500) + [("bot", 60000)] + every("bot", 81, 120000, 500)
            + [("human", 1000), ("human", 70000)])
    return clicks(spark, rows)


def test_returning_bot_is_blocked_from_its_first_flagged_window(spark):
    df = _returning_bot(spark)
    blocklist = bots.detected_blocklist(df)
    assert rows_of(blocklist, "user_id", "blocked_from_ms") == [("bot", 60000)]
    flagged = bots.flagged_windows(visits.tumbling_click_counts(df))
    assert rows_of(bots.bot_last_seen(flagged), "user_id", "last_ms") == [("bot", 160000)]
    gated = bots.gate_clicks(df)
    assert gated.count() == 83
    gated_sessions = sessions.user_sessions(gated)
    assert rows_of(gated_sessions.filter("user_id = 'bot'"), "first_ms", "last_ms", "clicks") == [
        (0, 40000, 81)]
    ungated = sessions.user_sessions(df).filter("user_id = 'bot'")
    assert rows_of(ungated, "first_ms", "last_ms", "clicks") == [(0, 160000, 163)]


def test_gating_twice_admits_everything_the_first_gate_admitted(spark):
    df = _returning_bot(spark)
    once = bots.gate_clicks(df)
    assert rows_of(bots.gate_clicks(once), "msg_offset") == rows_of(once, "msg_offset")


def test_stored_flags_match_the_exact_text_true(spark):
    df = _returning_bot(spark)
    flags = spark.createDataFrame([("bot", "True"), ("human", "true"), ("ghost", "True"),
                                   ("x", "True "), ("y", "")], FLAGS_SCHEMA)
    assert bots.drop_flagged_clicks(df, flags).count() == 2
    assert rows_of(bots.bot_lookup(df, flags), "user_id", "is_bot") == [
        ("bot", True), ("human", False)]


def test_merging_flags_and_boards_twice_equals_merging_once(spark):
    df = _returning_bot(spark)
    flags = spark.createDataFrame([("bot", "False"), ("human", "true")], FLAGS_SCHEMA)
    blocklist = bots.detected_blocklist(df)
    once = boards.spider_flag_merge(flags, blocklist)
    assert rows_of(once, "field", "value") == [("bot", "True"), ("human", "true")]
    assert rows_of(boards.spider_flag_merge(once, blocklist), "field", "value") == rows_of(
        once, "field", "value")

    stored = spark.createDataFrame([("ViewerCount", "human", 9.0), ("EngagementTime:tmp", "bot", 1.0),
                                    ("ViewerCount", "old", 3.0)], "board string, member string, score double")
    new = spark.createDataFrame([("ViewerCount", "human", 2.0), ("ViewerCount", "bot", 81.0),
                                 ("SPIDERS", "bot", None)],
                                "board string, member string, score double")
    merged = boards.board_upsert_merge(stored, new)
    assert rows_of(merged, "board", "member", "score") == [
        ("EngagementTime:tmp", "bot", 1.0), ("ViewerCount", "bot", 81.0),
        ("ViewerCount", "human", 2.0), ("ViewerCount", "old", 3.0)]
    again = boards.board_upsert_merge(merged, new)
    assert rows_of(again, "board", "member", "score") == rows_of(merged, "board", "member", "score")


def test_burst_episodes_merge_back_to_back_flagged_windows(spark):
    rows = (every("b", 81, 0, 500) + every("b", 90, 60000, 500) + every("b", 85, 180000, 500))
    flagged = bots.flagged_windows(visits.tumbling_click_counts(clicks(spark, rows)))
    got = rows_of(bots.bot_burst_episodes(flagged), "user_id", "first_start_ms", "last_end_ms",
                  "windows", "clicks")
    assert got == [("b", 0, 120000, 2, 171), ("b", 180000, 240000, 1, 85)]


def test_gate_without_broadcast_equals_the_broadcast_gate(spark):
    from clickpulse.operators.joins import broadcast_if_small
    df = _returning_bot(spark)
    blocklist = bots.detected_blocklist(df)
    broadcast = bots.apply_blocklist(df, broadcast_if_small(blocklist))
    shuffled = bots.apply_blocklist(df, broadcast_if_small(blocklist, max_rows=0))
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert rows_of(shuffled, "msg_offset") == rows_of(broadcast, "msg_offset")
