"""Windows, sessions and the boards built on them, on made-up clicks."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpulse.operators import boards, bots, sessions, visits
from tests.builders import clicks, every, rows_of


def test_window_edges_round_down_for_negative_times(spark):
    df = clicks(spark, [("u", -1), ("u", 0), ("u", 59999), ("u", 60000)])
    got = rows_of(visits.tumbling_click_counts(df), "window_start_ms", "window_end_ms",
                  "first_ms", "last_ms", "clicks")
    assert got == [(-60000, 0, -1, -1, 1), (0, 60000, 0, 59999, 2), (60000, 120000, 60000, 60000, 1)]


def test_sliding_windows_hold_each_click_twice(spark):
    df = clicks(spark, [("u", -1), ("u", 0), ("u", 29999), ("u", 30000), ("v", 45000)])
    got = rows_of(visits.sliding_click_counts(df), "user_id", "window_start_ms", "clicks")
    assert got == [("u", -60000, 1), ("u", -30000, 3), ("u", 0, 3), ("u", 30000, 1),
                   ("v", 0, 1), ("v", 30000, 1)]


def test_session_rules(spark):
    df = clicks(spark, [("eq", 0), ("eq", 60000), ("over", 0), ("over", 60001), ("one", 5000),
                        ("dup", 1000), ("dup", 1000),
                        ("br", 0), ("br", 10000), ("br", 100000), ("br", 110000), ("br", 55000)])
    got = rows_of(sessions.session_durations(sessions.user_sessions(df)),
                  "user_id", "first_ms", "last_ms", "clicks", "closed_at_ms", "duration_ms")
    assert got == [("br", 0, 110000, 5, 170000, 110000), ("dup", 1000, 1000, 2, 61000, 0),
                   ("eq", 0, 60000, 2, 120000, 60000), ("one", 5000, 5000, 1, 65000, 0),
                   ("over", 0, 0, 1, 60000, 0), ("over", 60001, 60001, 1, 120001, 0)]


def test_threshold_is_strictly_above(spark):
    df = clicks(spark, every("u80", 80, 0, 500) + every("u81", 81, 0, 500)
                + every("st", 80, 59000, 0) + every("st", 80, 60000, 0))
    labelled = bots.classify_windows(visits.tumbling_click_counts(df))
    got = rows_of(labelled, "user_id", "window_start_ms", "clicks", "label")
    assert got == [("st", 0, 80, "legit"), ("st", 60000, 80, "legit"),
                   ("u80", 0, 80, "legit"), ("u81", 0, 81, "spider")]
    flagged = rows_of(bots.bot_windows(labelled), "user_id", "first_ms", "last_ms", "clicks")
    assert flagged == [("u81", 0, 40000, 81)]


def test_boards_keep_the_latest_not_the_largest(spark):
    df = clicks(spark, [("u", 0), ("u", 20000), ("u", 50000), ("u", 200000), ("u", 210000)])
    latest = boards.latest_engagement(sessions.session_durations(sessions.user_sessions(df)))
    assert rows_of(latest, "user_id", "duration_ms") == [("u", 10000)]
    counts = boards.latest_click_count(visits.tumbling_click_counts(df))
    assert rows_of(counts, "user_id", "clicks", "window_end_ms") == [("u", 2, 240000)]


def test_top_k_breaks_ties_on_user_id_bytes_descending(spark):
    df = spark.createDataFrame([(str(i), 5) for i in range(1, 13)] + [("b", 1), ("B", 1)],
                               "user_id string, clicks long")
    top = boards.top_clickers(df)
    assert [r.user_id for r in top.orderBy("rank").collect()] == [
        "9", "8", "7", "6", "5", "4", "3", "2", "12", "11"]
    assert [r.user_id for r in boards.top_clickers(df, k=14).orderBy("rank").collect()][-2:] == [
        "b", "B"]


def test_board_expiry_resets_every_period(spark):
    windows = visits.tumbling_click_counts(clicks(spark, [("a", 10000), ("b", 70000), ("c", 130000)]))
    from pyspark.sql import functions as F
    for as_of, expected in [(119999, ["a"]), (120000, ["b"]), (180000, ["b", "c"]), (240000, [])]:
        board = boards.click_board_expiry(windows, F.lit(as_of), ttl_s=120)
        assert sorted(r.user_id for r in board.collect()) == expected, as_of


def _brute_sessions(events: list[tuple[str, int]], gap: int) -> list[tuple]:
    out = []
    by_user: dict[str, list[int]] = {}
    for u, t in events:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        first = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((u, first, last, n))
                first, n = t, 0
            last = t
            n += 1
        out.append((u, first, last, n))
    return sorted(out)


EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b", "", " a", "A"]),
                            st.integers(min_value=-300000, max_value=300000)),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=EVENTS, gap_s=st.sampled_from([1, 60, 90]))
def test_sessions_match_a_brute_force_scan_in_any_row_order(spark, events, gap_s):
    shuffled = list(events)
    random.Random(len(events)).shuffle(shuffled)
    got = rows_of(sessions.user_sessions(clicks(spark, shuffled), gap_s),
                  "user_id", "first_ms", "last_ms", "clicks")
    assert got == _brute_sessions(events, gap_s * 1000)
    assert sum(r[3] for r in got) == len(events)


def test_one_pass_boards_equal_the_composed_operators(spark):
    from pyspark.sql import functions as F
    # Made-up traffic: sessions that close before, inside and after the board
    # period, and two bots, one of which returns.
    rows = (every("a", 5, 0, 20000) + every("a", 3, 300000, 1000) + [("b", 190000), ("b", 250000)]
            + every("bot1", 90, 120000, 500) + every("bot2", 81, 0, 100) + every("bot2", 81, 360000, 100)
            + [("c", 359000), ("", 200000), (" a", 230000)])
    df = clicks(spark, rows)
    windows = visits.tumbling_click_counts(df)
    durations = sessions.session_durations(sessions.sessions_from_windows(windows))
    flagged = bots.flagged_windows(windows)
    cols = ["board", "member", "score", "flag"]
    composed = boards.final_board_state(boards.latest_click_count(windows),
                                        boards.latest_engagement(durations),
                                        bots.bot_last_seen(flagged), bots.bot_blocklist(flagged))
    one_pass = boards.board_rows(boards.board_values(windows, 60000, 80))
    assert rows_of(one_pass, *cols) == rows_of(composed, *cols)
    for as_of in [250000, 300000, 370000, 480000]:
        expected = boards.dashboard_boards(
            boards.engagement_board_expiry(durations, F.lit(as_of), 120), bots.bot_last_seen(flagged))
        got = boards.dashboard_in_one_pass(windows, 60000, 80, F.lit(as_of), 120)
        cols2 = ["board", "rank", "name", "description"]
        assert rows_of(got, *cols2) == rows_of(expected, *cols2), as_of
        if as_of in (300000, 370000):
            assert got.filter("board = 'EngagementTime'").count() > 0


def test_utc_days_and_hours_do_not_follow_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from clickpulse.functions.timecols import hour_start_of, utc_date_of_ms
    import datetime as dt
    df = spark.createDataFrame([(-1,), (0,), (86_399_999,), (5_400_000,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        got = [(r.d, r.h) for r in df.orderBy("ms").select(
            utc_date_of_ms(F.col("ms")).alias("d"),
            F.unix_millis(hour_start_of(F.timestamp_millis("ms"))).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(dt.date(1969, 12, 31), -3_600_000), (dt.date(1970, 1, 1), 0),
                   (dt.date(1970, 1, 1), 3_600_000), (dt.date(1970, 1, 1), 82_800_000)]
