"""Near-duplicate embeddings by an exact metric range join.

On unit vectors a cosine threshold is a Euclidean radius. Each vector lives in
the cell of its nearest pivot. By the triangle inequality a vector within the
radius of a neighbouring cell's members can't be farther from that cell's
pivot than the cell's own radius plus the search radius, nor farther than the
search radius from the plane between both pivots; only such vectors are copied
to the other cell, and to one cell of the two. Cells are then joined on their
own. Vectors of many dimensions without structure lie near every border, and
the join then compares all cells; it stays exact, in bounded tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.graph import connected_components
from clickpulse.llm.arrays import group_starts, whole_groups
from clickpulse.llm.graph import in_blocks
from clickpulse.llm.vectors import by_length, distances, matrix, pivots, usable_vectors
from clickpulse.session import reliable_checkpoint

BLOCK_VECTORS = 16_000  # a task holds at most about two blocks
STRIP = 500             # rows compared with a whole task at a time
SLACK = 1e-9  # for rounding in distances to pivots


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9, cells: int = 16,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row with an id.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``. ``component_id`` is the smallest id that links lead to. Null
    and zero vectors and vectors with null or non-finite components link with
    nothing, and vectors link only with those of their length. Rows that share
    an id and a vector count once; an empty table gives no rows.
    """
    usable = usable_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    # Equal vectors are one node, so a vector that fills a third of the table is compared once.
    members = reliable_checkpoint(usable.distinct().withColumn("name", F.xxhash64("vector"))
                                  .withColumn("name2", F.xxhash64(F.lit(1), "vector")))
    found = by_length(members, lambda alike: _links(_nodes(alike), cosine, cells))
    nodes = _nodes(members)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    named = (nodes.select("name", "name2", "node", "copies").join(links, "node", "left").join(components, "node", "left")
             .select("name", "name2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    known = members.join(named, ["name", "name2"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    ids = table.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id")).distinct()
    component = F.coalesce("component_id", "id")
    return ids.join(known, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _nodes(members: DataFrame) -> DataFrame:
    """One row for each different vector, named by its smallest id."""
    return members.groupBy("name", "name2").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))


def _links(nodes: DataFrame, cosine: float, cells: int) -> DataFrame:
    """The links between vectors of one length, see ``_cell_links``."""
    points = pivots(nodes.select(F.col("node").alias("id"), "vector"), cells, _unit)
    homes = reliable_checkpoint(_homes(nodes, points))
    return reliable_checkpoint(_cell_links(_members_of_cells(homes, points, cosine), cosine))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1, first scaled by their largest component so that squares stay finite."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _homes(nodes: DataFrame, points: np.ndarray) -> DataFrame:
    """Each node with its unit vector, nearest pivot and the distance to it."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = _unit(matrix(batch.column("vector")))
                to_pivot = distances(unit, points)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1, dtype=np.int32) * unit.shape[1]), pa.array(unit.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), lists,
                     pa.array(to_pivot.argmin(1).astype(np.int32)), pa.array(to_pivot.min(1))],
                    ["node", "copies", "vector", "home", "distance"])

    return nodes.select("node", "copies", "vector").mapInArrow(
        assign, "node long, copies long, vector array<double>, home int, distance double")


def _members_of_cells(homes: DataFrame, points: np.ndarray, cosine: float) -> DataFrame:
    """Every cell's own vectors and the visitors that could be near one of them."""
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK
    reach = np.zeros(len(points))
    for row in homes.groupBy("home").agg(F.max("distance").alias("reach")).collect():  # one row per pivot
        reach[row.home] = row.reach
    between = distances(points, points)
    first, second = np.indices(between.shape)
    receives = ((first + second) % 2 == 0) == (first < second)  # of two cells, the one that gets the other's vectors

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            home, to_pivot = batch.column("home").to_numpy(), distances(matrix(batch.column("vector")), points)
            own = to_pivot[np.arange(len(home)), home][:, None]
            to_plane = (to_pivot ** 2 - own ** 2) / (2 * np.maximum(between[home], 1e-12))
            goes = receives[:, home].T & (to_pivot <= reach + radius) & (to_plane <= radius)
            goes[np.arange(len(home)), home] = True
            row, cell = np.nonzero(goes)
            chosen = batch.select(["node", "copies", "vector"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                ["node", "copies", "vector", "cell", "at_home"])

    members = homes.mapInArrow(visit, "node long, copies long, vector array<double>, cell int, at_home boolean")
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    return in_blocks(members.join(F.broadcast(sizes), "cell"), "cell", "node", "blocks")


def _cell_links(members: DataFrame, cosine: float) -> DataFrame:
    """``a, b, links``: a node, one it is connected with, and how many vectors it links with in this task."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["cell", "low", "high"]
        for table in whole_groups(batches, keys, rows=1):
            bounds = np.append(group_starts(table, keys), len(table))
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = table.slice(start, stop - start)
                split = group.column("low")[0] != group.column("high")[0]
                rows, label, count = _group_links(
                    matrix(group.column("vector")), group.column("copies").to_numpy(), group.column("at_home").to_numpy(),
                    group.column("part").to_numpy() if split else None, cosine)
                node = group.column("node").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[rows]), pa.array(node[label]), pa.array(count)], ["a", "b", "links"])

    return (members.select("cell", "low", "high", "part", "node", "copies", "vector", "at_home")
            .mapInArrow(join, "a long, b long, links long"))


def _group_links(vector: np.ndarray, copies: np.ndarray, home: np.ndarray, part: np.ndarray | None,
                 cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with links, the first row each is connected with, and its number of links.

    Visitors are compared with the cell's own rows only, and with ``part``
    given only rows of different parts are compared.
    """
    single, label, count = vector.astype(np.float32), np.arange(len(vector)), np.zeros(len(vector), np.int64)
    own = np.flatnonzero(home)
    for start in range(0, len(own), STRIP):
        strip = own[start:start + STRIP]
        near = _near(vector, single, strip, cosine)
        near[np.arange(len(strip)), strip] = False
        if part is not None:
            near &= part[strip, None] != part
        a, b = np.nonzero(near)
        count += np.bincount(strip[a], copies[b], len(vector)).astype(np.int64)
        visits = ~home[b]
        count += np.bincount(b[visits], copies[strip[a[visits]]], len(vector)).astype(np.int64)
        bounds = np.searchsorted(a, np.arange(len(strip) + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            met = np.unique(np.append(label[b[bounds[i]:bounds[i + 1]]], label[strip[i]]))
            if len(met) > 1:
                label[np.isin(label, met[1:])] = met[0]
    rows = np.flatnonzero(count)
    return rows, label[rows], count[rows]


def _near(vector: np.ndarray, single: np.ndarray, strip: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows have at least this cosine with the strip's; single precision decides all but close calls."""
    product = single[strip] @ single.T
    near = product >= cosine
    a, b = np.nonzero(np.abs(product - np.float32(cosine)) <= 4e-7 * (vector.shape[1] + 8))
    near[a, b] = np.einsum("ij,ij->i", vector[strip[a]], vector[b]) >= cosine
    return near
