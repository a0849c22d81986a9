"""Numpy access to embedding columns and the choice of pivots, shared by the vector operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOT_SAMPLE = 2_000  # vectors the pivots are chosen from


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and only finite components."""
    vector = F.col(vector_col).cast("array<double>")
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where("id is not null and size(vector) > 0")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))


def by_length(vectors: DataFrame, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``search`` applied to the vectors of each length, as only those can be compared.

    A table holds the output of one model or a few, so there are few lengths.
    """
    lengths = [r.n for r in vectors.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    return reduce(DataFrame.union, [search(vectors.where(F.size("vector") == n)) for n in lengths or [0]])


def matrix(column) -> np.ndarray:
    """A list column without nulls as a matrix, one row per list."""
    column = column.combine_chunks() if hasattr(column, "combine_chunks") else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def pivots(vectors: DataFrame, count: int, prepare: Callable[[np.ndarray], np.ndarray] = np.asarray) -> np.ndarray:
    """At most ``count`` vectors far from each other, out of ``PIVOT_SAMPLE`` drawn by a hash of the id.

    ``prepare`` is applied to the sample first.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOT_SAMPLE).select("vector").collect()
    sample = np.unique(prepare(np.array([r.vector for r in rows], np.float64)), axis=0) if rows else np.zeros((0, 1))
    if not len(sample):
        return sample
    chosen, nearest = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every point."""
    square = (vectors ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(square, 0))
