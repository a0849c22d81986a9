from __future__ import annotations

import random
import re

import pytest

from clickpulse.llm import near_text
from clickpulse.functions.graph import connected_components
from tests.llm.rows import frame, odd_texts, words


def shingle_set(text: str | None, n: int) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))) if found else frozenset()


def by_hand(texts: dict[int, str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t, n) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(texts)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("blocks", [2_000, 10])
def test_equals_comparing_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_text, "BLOCK_TEXTS", blocks)
    monkeypatch.setattr(near_text, "BLOCK_SHINGLES", 1000 * blocks)
    rng = random.Random(8)
    texts = odd_texts()
    for _ in range(12):
        base = words(rng, rng.choice([2, 3, 9, 60, 200])).split()
        for _ in range(rng.choice([1, 2, 15])):
            copy = [words(rng, 1) if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy) if rng.random() < 0.7 else "\t".join(copy).upper())
            base = copy if rng.random() < 0.3 else base
    like = near_text.Similarity(words=3, percent=85)
    rows = near_text.near_duplicate_texts(frame(spark, texts), like).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(dict(enumerate(texts)), 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_stored_documents_equal_comparing_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for like in (near_text.Similarity(), near_text.Similarity(words=3, percent=85)):
        rows = near_text.near_duplicate_texts(docs, like).collect()
        wanted = by_hand({r.doc_id: r.text for r in docs.collect()}, like.words, like.percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == wanted


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    docs = frame(spark, [(i, "one two three four five six", "en", "web", 1, "x", 1) for i in (4, 4, 9, None)])
    assert sorted((r.doc_id, r.component_id) for r in near_text.near_duplicate_texts(docs).collect()) == [(4, 4), (4, 4), (9, 4)]
    assert near_text.near_duplicate_texts(docs.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 3), (300, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}, 3: 3, 300: 3}
