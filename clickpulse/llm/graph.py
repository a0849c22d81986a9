"""Comparing the members of large groups block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: str, member: str, blocks: str) -> DataFrame:
    """Deal each group's members into tasks of bounded size that together see all its pairs.

    A group is cut into ``blocks`` parts (a column); there is a task for each
    two parts, and one for each part alone. Adds ``part, low, high``; compare
    rows of equal ``(group, low, high)``, and where ``low <> high`` only those
    whose ``part`` differs.
    """
    part = F.pmod(F.xxhash64(F.lit(11), member), F.col(blocks)).cast("int")
    return (members.withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .drop("other", blocks)
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", member))


def spanning_links(stops: np.ndarray, apart: np.ndarray, part: np.ndarray,
                   alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever ``alike`` connects within groups of neighbouring rows, each to its first row.

    ``stops[i]`` is the end of row i's group; where ``apart`` is set only rows
    of different ``part`` are compared. Rows already connected aren't compared
    again, so a group of mutual copies takes about one comparison a row.
    """
    rows = np.arange(len(stops))
    label, shift = rows.copy(), 1
    begins = np.append(True, stops[1:] != stops[:-1]) if len(stops) else np.zeros(0, bool)
    first = np.flatnonzero(begins)[np.cumsum(begins) - 1] if len(stops) else rows
    while len(rows := rows[rows + shift < stops[rows]]):
        left, right = rows, rows + shift
        wanted = (label[left] != label[right]) & (~apart[left] | (part[left] != part[right]))
        left, right = left[wanted], right[wanted]
        for start in range(0, len(left), 1 << 16):
            a, b = left[start:start + (1 << 16)], right[start:start + (1 << 16)]
            found = alike(a, b)
            for i, j in zip(a[found].tolist(), b[found].tolist()):
                low, high = sorted((label[i], label[j]))
                if low != high:
                    group = label[first[i]:stops[i]]
                    group[group == high] = low
        shift += 1
    linked = np.flatnonzero(label != np.arange(len(stops)))
    return linked, label[linked]
