"""The keyed boards and the dashboard reads.

A board keeps one score per user, and a later result replaces an earlier
one: the click board holds the count of the user's latest window, the
engagement board the length of the latest session, the recent-bot board the
last click of the latest flagged window. Nothing is summed or maximised.

"Latest" is ``max_by`` over the close time, which is unique per user; it is
a declarative aggregate, so hot users are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.ranking import decimal_text, top_k
from clickpulse.functions.timecols import seconds_of_ms
from clickpulse.sources.stores import (BOT_FLAG, BOT_SET, CLICK_BOARD, ENGAGEMENT_BOARD,
                                       RECENT_BOTS_BOARD, SCORED_BOARDS)

TOP_K = 10
TTL_S = 120


def latest_click_count(windows: DataFrame) -> DataFrame:
    """Per user, the click count of their latest window."""
    return (windows.groupBy("user_id")
            .agg(F.max_by("clicks", "window_end_ms").alias("clicks"),
                 F.max("window_end_ms").alias("window_end_ms")))


def latest_engagement(durations: DataFrame) -> DataFrame:
    """Per user, the length of their latest session (not their longest)."""
    return (durations.groupBy("user_id")
            .agg(F.max_by("duration_ms", "closed_at_ms").alias("duration_ms"),
                 F.max("closed_at_ms").alias("closed_at_ms")))


def top_engaged_users(latest: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top users by latest session length; ranked on ms, shown in whole seconds."""
    return (top_k(latest, "duration_ms", "user_id", k)
            .select("rank", "user_id", seconds_of_ms(F.col("duration_ms")).alias("session_s")))


def recent_bots(last_seen: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most recently active bots, with their last flagged click in whole seconds."""
    return (top_k(last_seen, "last_ms", "user_id", k)
            .select("rank", "user_id", seconds_of_ms(F.col("last_ms")).alias("blocked_at_s")))


def top_clickers(latest_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top users by the click count of their latest window; bots included."""
    return top_k(latest_counts, "clicks", "user_id", k).select("rank", "user_id", "clicks")


def final_board_state(latest_counts: DataFrame, latest_sessions: DataFrame,
                      last_seen: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The four keyed stores as rows ``(board, member, score, flag)``."""
    def board(df: DataFrame, name: str, score: Column | None, flag: str | None) -> DataFrame:
        return df.select(F.lit(name).alias("board"), F.col("user_id").alias("member"),
                         (score.cast("double") if score is not None
                          else F.lit(None).cast("double")).alias("score"),
                         F.lit(flag).cast("string").alias("flag"))
    return (board(latest_counts, CLICK_BOARD, F.col("clicks"), None)
            .unionByName(board(latest_sessions, ENGAGEMENT_BOARD, F.col("duration_ms"), None))
            .unionByName(board(last_seen, RECENT_BOTS_BOARD, F.col("last_ms"), None))
            .unionByName(board(blocklist, BOT_SET, None, BOT_FLAG)))


def _reset_floor(as_of_ms: Column, ttl_s: int) -> Column:
    """Start of the current board period: ``as_of`` floored to a multiple of the ttl."""
    return as_of_ms - F.pmod(as_of_ms, F.lit(ttl_s * 1000))


def click_board_expiry(windows: DataFrame, as_of_ms: Column, ttl_s: int = TTL_S) -> DataFrame:
    """The click board at ``as_of_ms``: only windows closed since the last reset."""
    live = windows.filter(F.col("window_end_ms").between(_reset_floor(as_of_ms, ttl_s), as_of_ms))
    return latest_click_count(live)


def engagement_board_expiry(durations: DataFrame, as_of_ms: Column, ttl_s: int = TTL_S) -> DataFrame:
    """The engagement board at ``as_of_ms``: only sessions closed since the last reset."""
    live = durations.filter(F.col("closed_at_ms").between(_reset_floor(as_of_ms, ttl_s), as_of_ms))
    return latest_engagement(live)


def dashboard_boards(engagement_now: DataFrame, last_seen: DataFrame, k: int = TOP_K) -> DataFrame:
    """The dashboard: top engaged users after expiry and the most recent bots, as text."""
    engaged = (top_k(engagement_now, "duration_ms", "user_id", k)
               .select(F.lit(ENGAGEMENT_BOARD).alias("board"), "rank",
                       F.col("user_id").alias("name"),
                       decimal_text(seconds_of_ms(F.col("duration_ms"))).alias("description")))
    bots = (recent_bots(last_seen, k)
            .select(F.lit(RECENT_BOTS_BOARD).alias("board"), "rank",
                    F.col("user_id").alias("name"),
                    decimal_text(F.col("blocked_at_s")).alias("description")))
    return engaged.unionByName(bots)


def click_boards_by_period(windows: DataFrame, ttl_s: int = TTL_S, k: int = TOP_K, as_of_ms: int | None = None) -> DataFrame:
    """The top ``k`` of the click board just before every reset, or only as it stands at ``as_of_ms``."""
    closed = windows.withColumn("period_start_ms", _reset_floor(F.col("window_end_ms"), ttl_s))
    if as_of_ms is not None:
        closed = closed.where((F.col("window_end_ms") <= as_of_ms) & (F.col("period_start_ms") == _reset_floor(F.lit(as_of_ms), ttl_s)))
    board = closed.groupBy("period_start_ms", "user_id").agg(F.max_by("clicks", "window_end_ms").alias("clicks"))
    return (top_k(board, "clicks", "user_id", k, partition_by=["period_start_ms"])
            .select("period_start_ms", "rank", F.col("user_id").alias("name"), decimal_text(F.col("clicks")).alias("description")))


def compacted_updates(updates: DataFrame) -> DataFrame:
    """One row per board and member of what live runs wrote, whatever the order of the writes.

    The latest result holds; in the bot set the first one, since a block begins
    at the first flagged window. Compacting parts first gives the same rows.
    """
    first = F.col("board") == BOT_SET
    return updates.groupBy("board", "member").agg(
        F.when(first, F.min_by("score", "closed_ms")).otherwise(F.max_by("score", "closed_ms")).alias("score"),
        F.when(first, F.min("closed_ms")).otherwise(F.max("closed_ms")).alias("closed_ms"))


def live_store_dashboard(updates: DataFrame, as_of_ms: int | None = None, ttl_s: int = TTL_S, k: int = TOP_K) -> DataFrame:
    """The top ``k`` of each dashboard board at ``as_of_ms``, from the writes to the live stores.

    ``as_of_ms`` is the time of the newest result by default. The click and the
    engagement board are emptied at every multiple of ``ttl_s``.
    """
    if as_of_ms is None:
        as_of_ms = updates.agg(F.max("closed_ms")).collect()[0][0]
    as_of = F.lit(as_of_ms).cast("bigint")
    alive = (F.col("board") == RECENT_BOTS_BOARD) | (F.col("closed_ms") >= _reset_floor(as_of, ttl_s))
    latest = compacted_updates(updates.where(F.col("board").isin(*SCORED_BOARDS) & (F.col("closed_ms") <= as_of) & alive))
    shown = F.when(F.col("board") == CLICK_BOARD, F.col("score")).otherwise(seconds_of_ms(F.col("score")))
    return (top_k(latest, "score", "member", k, partition_by=["board"])
            .select("board", "rank", F.col("member").alias("name"), decimal_text(shown).alias("description")))


def stored_board_top10(board_entries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` of each stored dashboard board, as the dashboard shows them.

    The per-board rank filter plans with a partial group limit before the
    shuffle, so only ``k`` rows per board and task are exchanged.
    """
    scored = board_entries.filter(F.col("board").isin(*SCORED_BOARDS))
    ranked = top_k(scored, "score", "member", k, partition_by=["board"])
    shown = (F.when(F.col("board") == F.lit(CLICK_BOARD), F.col("score"))
             .otherwise(F.col("score") / F.lit(1000)))
    return ranked.select("board", "rank", F.col("member").alias("name"),
                         decimal_text(F.when(shown >= 0, F.floor(shown))
                                      .otherwise(F.ceil(shown))).alias("description"))


def board_upsert_merge(board_entries: DataFrame, new_results: DataFrame) -> DataFrame:
    """Stored boards with new scores upserted per ``(board, member)``.

    Only the three scored boards of ``new_results`` are merged; stored rows of
    any other board name pass through. Merging twice equals merging once.
    """
    stored = board_entries.select("board", "member", "score").dropDuplicates(["board", "member"])
    new = (new_results.filter(F.col("board").isin(*SCORED_BOARDS))
           .select("board", "member", F.col("score").alias("new_score")))
    return (stored.join(new, ["board", "member"], "full_outer")
            .select("board", "member",
                    F.coalesce(F.col("new_score"), F.col("score")).alias("score")))


def spider_flag_merge(spider_flags: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Stored bot flags with every detected bot set to ``True``; others unchanged."""
    detected = blocklist.select(F.col("user_id").alias("field"), F.lit(BOT_FLAG).alias("new_value"))
    return (spider_flags.select("field", "value").join(detected, "field", "full_outer")
            .select("field", F.coalesce(F.col("new_value"), F.col("value")).alias("value")))


def session_rollup(windows: DataFrame, gap_ms: int, threshold: int) -> DataFrame:
    """Per user and session: start, end, latest window and flagged windows.

    Valid when the windows are one gap long, so that they are also the
    session slots (see ``sessions``). The windows are exchanged once by user;
    a running-max window numbers the sessions and an aggregate reduces each,
    keeping the user partitioning for any per-user aggregate that follows.
    """
    ordered = Window.partitionBy("user_id").orderBy("first_ms", "last_ms")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("last_ms").over(before)
    starts = F.when(prev_end.isNull() | (F.col("first_ms") - prev_end > F.lit(gap_ms)), 1).otherwise(0)
    flagged = F.col("clicks") > F.lit(threshold)
    numbered = (windows.select("user_id", "window_end_ms", "first_ms", "last_ms", "clicks")
                .withColumn("starts", starts)
                .withColumn("session_no", F.sum("starts").over(upto)))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("first_ms").alias("s_first"), F.max("last_ms").alias("s_last"),
        F.max_by("clicks", "window_end_ms").alias("w_clicks"), F.max("window_end_ms").alias("w_end"),
        F.min(F.when(flagged, F.col("window_end_ms"))).alias("flag_end"),
        F.max(F.when(flagged, F.col("last_ms"))).alias("flag_last"))


def board_values(windows: DataFrame, gap_ms: int, threshold: int) -> DataFrame:
    """All four boards' values per user from one pass over the windows.

    The whole consumer job then costs three exchanges (ingest, windows, user),
    whatever the number of boards. Returns ``user_id, clicks, window_end_ms,
    duration_ms, closed_at_ms, blocked_from_ms, last_ms``; the last two are
    null for users never flagged.
    """
    closed_at = F.col("s_last") + F.lit(gap_ms)
    return session_rollup(windows, gap_ms, threshold).groupBy("user_id").agg(
        F.max_by("w_clicks", "w_end").alias("clicks"), F.max("w_end").alias("window_end_ms"),
        F.max_by(F.col("s_last") - F.col("s_first"), closed_at).alias("duration_ms"),
        F.max(closed_at).alias("closed_at_ms"),
        F.min("flag_end").alias("blocked_from_ms"), F.max("flag_last").alias("last_ms"))


def dashboard_in_one_pass(windows: DataFrame, gap_ms: int, threshold: int, as_of_ms: Column,
                          ttl_s: int = TTL_S, k: int = TOP_K) -> DataFrame:
    """The dashboard boards from one pass over the windows.

    Per user: the latest session closed since the last board reset, and the
    last click of the latest flagged window. Both boards are then ranked
    together by one windowed top-k per board.
    """
    closed_at = F.col("s_last") + F.lit(gap_ms)
    live = closed_at.between(_reset_floor(as_of_ms, ttl_s), as_of_ms)
    values = session_rollup(windows, gap_ms, threshold).groupBy("user_id").agg(
        F.max_by(F.when(live, F.col("s_last") - F.col("s_first")), F.when(live, closed_at))
        .alias("duration_ms"),
        F.max(F.when(live, closed_at)).alias("closed_at_ms"),
        F.max("flag_last").alias("last_ms"))
    entries = F.array(
        F.struct(F.lit(ENGAGEMENT_BOARD).alias("board"), F.col("duration_ms").alias("score"),
                 F.col("closed_at_ms").isNotNull().alias("present")),
        F.struct(F.lit(RECENT_BOTS_BOARD).alias("board"), F.col("last_ms").alias("score"),
                 F.col("last_ms").isNotNull().alias("present")))
    rows = (values.select("user_id", F.explode(entries).alias("e"))
            .filter("e.present").select("e.board", "user_id", "e.score"))
    ranked = top_k(rows, "score", "user_id", k, partition_by=["board"])
    return ranked.select("board", "rank", F.col("user_id").alias("name"),
                         decimal_text(seconds_of_ms(F.col("score"))).alias("description"))


def board_rows(values: DataFrame) -> DataFrame:
    """``board_values`` as ``(board, member, score, flag)`` rows, one per board and member."""
    def entry(board: str, score: Column, flag: Column) -> Column:
        return F.struct(F.lit(board).alias("board"), score.cast("double").alias("score"),
                        flag.cast("string").alias("flag"))
    none = F.lit(None)
    entries = F.array(
        entry(CLICK_BOARD, F.col("clicks"), none),
        entry(ENGAGEMENT_BOARD, F.col("duration_ms"), none),
        entry(RECENT_BOTS_BOARD, F.col("last_ms"), none),
        entry(BOT_SET, none, F.when(F.col("blocked_from_ms").isNotNull(), F.lit(BOT_FLAG))))
    rows = values.select(F.col("user_id").alias("member"), F.explode(entries).alias("e"))
    keep = (F.col("e.board").isin(CLICK_BOARD, ENGAGEMENT_BOARD)
            | F.col("e.score").isNotNull() | F.col("e.flag").isNotNull())
    return rows.filter(keep).select(F.col("e.board").alias("board"), "member",
                                    F.col("e.score").alias("score"), F.col("e.flag").alias("flag"))
