"""The whole live system in one loop: the bots it finds are the ones it stops.

Each micro-batch of clicks passes the gate, which flags users and blocks them at
once. Admitted clicks are published as keyed wire messages and feed the windows
and sessions, whose results keep the four stores current. All state lies in
tables under one folder that each micro-batch reads as the one before left them,
and writes under its own number: a micro-batch that is repeated after a stop
replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import boards, bots, publish, sessions
from clickpulse.streaming.gate import FOLD_EVERY, BotGate
from clickpulse.streaming.intervals import Sessions, Windows
from clickpulse.streaming.source import keep_running, run_available
from clickpulse.streaming.stores import BatchStore

CLICK_STORE = "user_id STRING, clicks BIGINT, window_end_ms BIGINT"
ENGAGEMENT_STORE = "user_id STRING, duration_ms BIGINT, closed_at_ms BIGINT"
LAST_SEEN_STORE = "user_id STRING, last_ms BIGINT"


class ClosedLoop:
    """The loop with its tables under ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str, window_s: int = 60, gap_s: int = 60, threshold: int = 80):
        self.root, self.threshold = root, threshold
        self.windows, self.sessions = Windows(window_s), Sessions(gap_s)
        self.gate = BotGate(spark, root, window_s, threshold)
        self.clicks = BatchStore(spark, f"{root}/ViewerCount", boards.latest_click_count, CLICK_STORE)
        self.engagement = BatchStore(spark, f"{root}/EngagementTime", boards.latest_engagement, ENGAGEMENT_STORE)
        self.last_seen = BatchStore(spark, f"{root}/SORTEDSPIDERS", bots.bot_last_seen, LAST_SEEN_STORE)

    def handle(self, clicks: DataFrame, batch_id: int) -> None:
        """One micro-batch, from the gate to the stores."""
        spark, admitted = clicks.sparkSession, f"{self.root}/admitted/{batch_id}"
        self.gate.admit(clicks, batch_id).write.mode("overwrite").parquet(admitted)
        passed = spark.read.parquet(admitted)
        publish.encode_click_lines(passed).write.mode("overwrite").parquet(f"{self.root}/messages/{batch_id}")
        closed = self.windows.advance(passed, f"{self.root}/_open_windows", batch_id)
        for store in (self.clicks, self.engagement, self.last_seen):
            store.fold(batch_id, at_least=FOLD_EVERY)
        self.clicks.write(closed, batch_id)
        self.last_seen.write(bots.flagged_windows(closed, self.threshold), batch_id)
        ended = self.sessions.advance(passed, f"{self.root}/_open_sessions", batch_id)
        self.engagement.write(sessions.session_durations(ended), batch_id)

    def state(self) -> DataFrame:
        """The four stores as ``(board, member, score, flag)`` rows."""
        return boards.final_board_state(self.clicks.read(), self.engagement.read(), self.last_seen.read(), self.gate.flags.read())

    def run(self, clicks: DataFrame) -> None:
        """Handle all clicks that the stream holds now, and stop."""
        run_available(clicks.writeStream.foreachBatch(self.handle), f"{self.root}/_checkpoints/loop")

    def start(self, clicks: DataFrame, every: str = "10 seconds"):
        """Handle clicks as they come, until ``stop()`` of the query that this returns."""
        return keep_running(clicks.writeStream.foreachBatch(self.handle), f"{self.root}/_checkpoints/loop", every)
