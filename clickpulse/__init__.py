"""clickpulse: clickstream analytics on Spark DataFrames and Structured Streaming.

From a topic of ``user_id;epoch_ms`` click messages the library builds
per-user event-time windows and inactivity sessions, detects bots by click
rate and gates their later traffic, and maintains the keyed leaderboards a
dashboard reads (latest click count, latest session length, recent bots and
the bot set). Every job is a DataFrame -> DataFrame function, so the same
logic runs in batch over stored tables and incrementally over streams.

Packages:

- ``sources``: reading the click topic and the keyed stores, parsing and
  validating message text, consumer offsets.
- ``functions``: column expressions shared by the jobs (parsing rules, time
  arithmetic, ranking, display text).
- ``operators``: the batch jobs (windows, sessions, bots, boards, traffic
  statistics, feed validation, publishing).
- ``plans``: end-to-end batch jobs that write tables (ingest, stores, merges,
  incremental session maintenance).
- ``streaming``: the live pipeline on Structured Streaming.
"""

from clickpulse.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
