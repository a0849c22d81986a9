"""Joining a large click table with a small table derived from the same data.

A table such as the bot blocklist is computed from all clicks and then
joined back to them. Its size grows with the data, so it is broadcast only
after its size is known: it is first materialised in the shared checkpoint
folder (which also cuts the lineage, so the join does not recompute it) and
counted. Above the bound the join stays a shuffle join, where adaptive
execution splits the partitions of hot users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import reliable_checkpoint

# Rows of a narrow derived table (a user id and one or two numbers) that are
# safe to ship to every executor: a few tens of MB at most.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` materialised, marked for broadcast only when ``max_rows`` or fewer."""
    materialised = reliable_checkpoint(df)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised
