"""Top-k reads as a leaderboard shows them.

Members are ordered by score descending, ties broken by member text
descending in UTF-8 byte order (Spark compares strings by their UTF-8
bytes, so ``'9'`` precedes ``'12'`` and ``'b'`` precedes ``'B'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, score: str, member: str, k: int,
          partition_by: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``score`` desc, ``member`` desc, with ``rank``.

    Without ``partition_by`` this plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those reach the final merge, so no
    global sort or shuffle of the input happens. The rank is numbered on the
    k surviving rows only. With ``partition_by`` (a few boards) a window rank
    runs per board.
    """
    order = [F.col(score).desc(), F.col(member).desc()]
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return (df.withColumn("rank", F.row_number().over(w))
                .filter(F.col("rank") <= k)
                .withColumn("rank", F.col("rank").cast("int")))
    best = df.orderBy(*order).limit(k)
    # The limited input is at most k rows in one partition.
    return best.withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def decimal_text(value: Column) -> Column:
    """Whole number as decimal text: no sign for zero, no leading zeros."""
    return value.cast("bigint").cast("string")
