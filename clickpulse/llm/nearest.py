"""Exact top-k search by inner product over a pivot-distance index.

Candidates are keyed by their nearest pivot and the distance to it. For a
query q and a ring of vectors x around pivot p the triangle inequality gives
|q - x| >= | |q - p| - |x - p| |, and so an upper bound of their inner product,
(|q|^2 + |x|^2 - |q - x|^2) / 2. A first look at one part of the query's own
cell gives k scores to beat. Then only cells whose bound reaches the worst of
them are searched, ring by ring from the highest bound down, until no ring's
bound reaches the k-th best score. Nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.arrays import group_starts, whole_groups
from clickpulse.llm.vectors import by_length, distances, matrix, pivots, usable_vectors
from clickpulse.session import reliable_checkpoint

BLOCK_VECTORS = 4_000  # candidates, and queries, in one task
RING = 500             # candidates in a ring
EXACT = 2 ** 53        # integers up to here are exact as doubles


def top_inner_products(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64, cells: int = 16,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best rows by inner product.

    Components become ``floor(scale * x)``, so scores are exact integers (64 bits).
    ``is_query`` selects the queries; all rows but the query's own are
    candidates, ties go to the smaller id. Vectors that are null or hold null
    or non-finite components take no part, and a query is compared with the
    vectors of its length. Repeated rows of one id and vector count once. With fewer than ``k``
    candidates all are returned; an empty table gives no rows.
    """
    queries = F.coalesce(is_query, F.lit(False))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    ids = usable_vectors(table, id_col, vector_col).select("id", whole.alias("vector")).distinct()
    asked = table.where(queries).select(F.col(id_col).cast("long").alias("id")).distinct()
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (by_length(ids, lambda alike: _candidates(alike, asked, k, cells))
            .withColumn("rank", best).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score"))


def _candidates(ids: DataFrame, asked: DataFrame, k: int, cells: int) -> DataFrame:
    """Rows that hold the ``k`` best of each query in ``asked``, among vectors of one length."""
    points = pivots(ids, cells)
    homes = reliable_checkpoint(_keyed(ids, points))
    asked = reliable_checkpoint(homes.join(asked, "id"))

    cell = homes.groupBy("cell").agg(F.count("*").alias("size"), F.min("distance").alias("low"),
                                     F.max("distance").alias("high"), F.max("length").alias("longest")).collect()
    parts = {r.cell: -(-r.size // BLOCK_VECTORS) for r in cell}  # one entry per pivot
    part = F.pmod(F.xxhash64("id"), _per_cell(parts)).cast("int")
    stored = homes.withColumn("part", part).select("cell", "part", "id", "vector", "distance", "length")
    groups = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(max(1, -(-asked.count() // BLOCK_VECTORS)))).cast("int")
    asked = asked.select("id", "vector", "length", "cell", groups.alias("batch"))

    first = _search(asked.withColumns({"part": F.lit(0), "least": F.lit(float("-inf"))}), stored.where("part = 0"), points, k)
    least = first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("score")).where(f"found >= {k}")
    bounded = asked.join(least.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")), "id", "left")
    wanted = _cells_in_reach(bounded.fillna(float("-inf"), ["least"]), points, cell)
    wanted = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), _per_cell(parts) - 1)))
    return _search(wanted, stored, points, k)


def _per_cell(parts: dict[int, int]) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for item in parts.items() for x in item)), F.col("cell")) if parts else F.lit(1)


def _keyed(vectors: DataFrame, points: np.ndarray) -> DataFrame:
    """Each vector with its nearest pivot, the distance to it and its own length."""
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vector = matrix(batch.column("vector"))
                to_pivot = distances(vector, points)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(to_pivot.argmin(1).astype(np.int32)), pa.array(to_pivot.min(1)),
                     pa.array(np.linalg.norm(vector, axis=1))], ["id", "vector", "cell", "distance", "length"])

    return vectors.mapInArrow(key, "id long, vector array<double>, cell int, distance double, length double")


def _bound(length: np.ndarray, to_pivot: np.ndarray, low: float, high: float, longest: float) -> np.ndarray:
    """No inner product with a vector ``low`` to ``high`` from the pivot and at most ``longest`` is larger."""
    gap = np.maximum(0, np.maximum(low - to_pivot, to_pivot - high))
    bound = np.minimum(length * longest, (length ** 2 + longest ** 2 - gap ** 2) / 2)
    return bound + 1e-9 * (length + longest) ** 2 + 1e-6


def _cells_in_reach(queries: DataFrame, points: np.ndarray, cells: list) -> DataFrame:
    """A row for each query and cell that could hold a score of ``least`` or more."""
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            to_pivot, length = distances(matrix(batch.column("vector")), points), batch.column("length").to_numpy()
            least = batch.column("least").to_numpy()
            for cell in cells:
                rows = np.flatnonzero(_bound(length, to_pivot[:, cell.cell], cell.low, cell.high, cell.longest) >= least)
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(np.full(len(rows), cell.cell, np.int32))], [*batch.schema.names, "cell"])

    return queries.select("id", "vector", "length", "batch", "least").mapInArrow(
        reach, "id long, vector array<double>, length double, batch int, least double, cell int")


def _search(queries: DataFrame, stored: DataFrame, points: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best candidates of each query in each part of a cell it is sent to."""
    batches_ = queries.select("cell", "part", "batch").distinct()
    columns = ["cell", "part", "batch", "asks", "id", "vector", "distance", "least"]
    rows = (queries.select("cell", "part", "batch", F.lit(True).alias("asks"), "id", "vector", F.lit(0.0).alias("distance"), "least")
            .union(stored.join(batches_, ["cell", "part"]).select(
                "cell", "part", "batch", F.lit(False), "id", "vector", "distance", F.lit(0.0))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["cell", "part", "batch"]
        for table in whole_groups(batches, keys, rows=1):
            bounds = np.append(group_starts(table, keys), len(table))
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = table.slice(start, stop - start)
                asks = group.column("asks").to_numpy()
                ids, vector = group.column("id").to_numpy(), matrix(group.column("vector"))
                if asks.any() and not asks.all():
                    yield _search_cell(ids[asks], vector[asks], group.column("least").to_numpy()[asks], ids[~asks],
                                       vector[~asks], group.column("distance").to_numpy()[~asks],
                                       points[group.column("cell")[0].as_py()], k)

    return (rows.repartition("cell", "part", "batch").sortWithinPartitions("cell", "part", "batch")
            .select(*columns).mapInArrow(search, "query_id long, vec_id long, score long"))


def _search_cell(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 distance: np.ndarray, pivot: np.ndarray, k: int) -> pa.RecordBatch:
    """Expand the rings of one part of a cell for all its queries together."""
    length, to_pivot = np.linalg.norm(queries, axis=1), distances(queries, pivot[None])[:, 0]
    longest, order = float(np.linalg.norm(vectors, axis=1).max()), np.argsort(distance, kind="stable")
    exact = float(length.max()) * longest < EXACT
    rings = [order[i:i + RING] for i in range(0, len(order), RING)]
    bounds = np.stack([_bound(length, to_pivot, distance[r[0]], distance[r[-1]], longest) for r in rings])
    least, found = least.copy(), [[np.zeros(0, np.int64)] * 2 for _ in query_ids]
    for i in np.argsort(-bounds.max(1), kind="stable"):
        active, ring = np.flatnonzero(bounds[i] >= least), rings[i]
        if exact:
            scores = (queries[active] @ vectors[ring].T).astype(np.int64)
        else:
            scores = queries[active].astype(np.int64) @ vectors[ring].astype(np.int64).T
        hit = (scores >= least[active, None]) & (ids[ring] != query_ids[active, None])
        for row in np.flatnonzero(hit.any(1)):
            q, columns = active[row], np.flatnonzero(hit[row])
            score = np.append(found[q][0], scores[row, columns])
            vec = np.append(found[q][1], ids[ring[columns]])
            best = np.lexsort((vec, -score))[:k]
            found[q] = [score[best], vec[best]]
            if len(best) == k:
                least[q] = max(least[q], float(score[best[-1]]))
    counts = [len(f[0]) for f in found]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([f[1] for f in found])),
         pa.array(np.concatenate([f[0] for f in found]))], ["query_id", "vec_id", "score"])
