from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import near_vectors, nearest
from clickpulse.llm.near_vectors import near_duplicate_vectors
from clickpulse.llm.nearest import top_inner_products

SCHEMA = "vec_id long, embedding array<double>, home int, node long, part string"
ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def frame(spark, vectors, first_id: int = 0):
    return spark.createDataFrame([(first_id + i, None if v is None else [x if x is None else float(x) for x in v], 1, 1, "x")
                                  for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def sample(seed: int, dims: int = 8) -> list:
    """Odd vectors, scattered ones, tight clusters and many copies of one vector."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    near = [c + rng.normal(scale=s, size=dims) for c in centres for s in (0.01, 0.1, 0.2, 0.3) for _ in range(6)]
    return ODD + list(rng.normal(size=(150, dims))) + near + [centres[0] * 3.0] * 120


def usable(v) -> bool:
    return bool(v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v))


@pytest.mark.parametrize("block", [2_000, 40])
def test_links_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    vectors = sample(1)
    unit = np.array([np.array(v, float) / np.linalg.norm(v) if usable(v) and np.any(v) else np.zeros(8) for v in vectors])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(near))
    for _ in label:
        label = np.minimum(label, np.where(near, label, len(near)).min(1))
    rows = {r.vec_id: r for r in near_duplicate_vectors(frame(spark, vectors), cells=5).collect()}
    assert [rows[i].n_links for i in range(len(near))] == near.sum(1).tolist()
    assert [rows[i].component_id for i in range(len(near))] == label.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows.values())


@pytest.mark.parametrize("block, ring", [(4_000, 500), (60, 20)])
def test_search_equals_scoring_every_row(spark, monkeypatch, block, ring):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", block)
    monkeypatch.setattr(nearest, "RING", ring)
    vectors = sample(2)
    whole = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v in enumerate(vectors) if usable(v)}
    rows = top_inner_products(frame(spark, vectors), F.col("vec_id") % 5 == 0, k=7, cells=6).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wanted = {q: [(i, -s) for s, i in sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7]]
              for q in whole if q % 5 == 0}
    assert found == wanted


def test_vectors_of_every_length_meet_their_own_kind(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=n) for n in (8,) * 40 + (5,) * 20 + (3,) * 10]
    vectors += [vectors[45] * 2, vectors[65], [1.0, 2.0], [1.0, 2.0, 0.0]]
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    vectors = [np.array(v) for v in vectors]
    links = [sum(i != j and len(a) == len(b) and cosine(a, b) >= 0.9 for j, b in enumerate(vectors)) for i, a in enumerate(vectors)]
    found = {r.vec_id: r for r in near_duplicate_vectors(frame(spark, vectors)).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == links
    assert found[70].component_id <= 45 and links[72] == 0

    whole = [np.floor(64 * v).astype(int) for v in vectors]
    wanted = sorted((i, rank, j, -score) for i, a in enumerate(whole) if i % 4 == 0
                    for rank, (score, j) in enumerate(sorted((-int(a @ b), j) for j, b in enumerate(whole)
                                                             if i != j and len(a) == len(b))[:6], 1))
    assert sorted(map(tuple, top_inner_products(frame(spark, vectors), F.col("vec_id") % 4 == 0, k=6).collect())) == wanted


def test_few_rows_repeated_rows_and_empty_tables(spark):
    table = frame(spark, [[1.0] * 8, [2.0] * 8])
    table = table.union(table)
    assert top_inner_products(table, F.col("vec_id") == 0).count() == 1
    assert {(r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == {(0, 1, 0), (1, 1, 0)}
    for empty in (table.where("false"), frame(spark, ODD[:2])):
        assert top_inner_products(empty, F.lit(True)).count() == 0
        assert near_duplicate_vectors(empty).where("n_links > 0").count() == 0
