"""Tumbling windows on the live click stream.

The watermark trails the largest click time of earlier micro-batches by
``delay_ms`` (1 ms by default). Each window is emitted once, when the watermark
passes its end; a click for a window that has been emitted is dropped as late.

Open windows lie in a table that each micro-batch writes anew, see ``intervals``.
Few windows are open at a time, so that costs much less than a state store in each
of the shuffle's partitions, which every micro-batch has to load and commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpulse.streaming.intervals import DELAY_MS, Windows

WATERMARK_DELAY = "1 millisecond"


def watermarked_clicks(clicks: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare the click time, ``event_time``, as event time, trailing by ``delay``."""
    return clicks.withWatermark("event_time", delay)


def stream_tumbling_counts(clicks: DataFrame, open_dir: str, batch_id: int, window_s: int = 60,
                           delay_ms: int = DELAY_MS) -> DataFrame:
    """Per-user tumbling windows that a micro-batch of clicks closes; the open ones are kept in ``open_dir``."""
    return Windows(window_s, delay_ms).advance(clicks, open_dir, batch_id)
