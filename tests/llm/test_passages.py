from __future__ import annotations

import random

from clickpulse.llm.passages import drop_repeated_passages, repeated_passages, text_chunks
from tests.llm.rows import frame, odd_texts, words


def test_chunks_cover_each_text_and_depend_on_it_alone(spark):
    texts = odd_texts() + [words(random.Random(11), 400), "é" * 900]
    chunks = {}
    for partitions in (1, 9):
        rows = text_chunks(frame(spark, texts, partitions=partitions)).collect()
        own = {}
        for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
            own.setdefault(r.doc_id, []).append((r.start, r.size, r.digest))
        chunks[partitions] = own
    assert chunks[1] == chunks[9]
    for i, text in enumerate(texts):
        data, reached = (text or "").encode(), 0
        for start, size, _ in chunks[1].get(i, []):
            assert start < reached + 64 and start + size > reached and size >= 64 and data[start:start + size].decode()
            reached = start + size
        assert reached <= len(data) < reached + 128


def test_passages_of_fifty_words_are_found_at_any_offset(spark):
    rng = random.Random(12)
    passages = [words(rng, 60) for _ in range(20)]
    texts = [f"{words(rng, rng.randint(0, 40))} {p} {words(rng, rng.randint(0, 40))}" for p in passages for _ in range(4)]
    clean = [words(rng, 150) for _ in range(60)]
    docs = frame(spark, texts + clean + [" ".join(["again"] * 200)] + odd_texts())
    rows = repeated_passages(docs).collect()
    found = {r.doc_id for r in rows}
    assert found == {i for i in range(len(texts)) if i % 4}
    for r in rows:
        piece = texts[r.doc_id].encode()[r.start:r.end].decode()
        assert piece in texts[r.first_doc_id] and r.first_doc_id < r.doc_id
    left = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert len(left) == docs.count() and all(left[len(texts) + i] == t for i, t in enumerate(clean))
    assert all(len(left[i]) < len(texts[i]) - 128 for i in found)


def test_all_passages_of_fifty_one_words_are_found_whole(spark):
    rng = random.Random(14)
    passages = [words(rng, 51) for _ in range(1500)]
    around = lambda p: (words(rng, rng.randint(0, 30)) + "|", p, "|" + words(rng, rng.randint(0, 30)))
    texts = [around(p) for p in passages] + [around(p) for p in passages]
    rows = repeated_passages(frame(spark, ["".join(t) for t in texts])).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(passages) and set(found) == set(range(1500, 3000))
    for i, r in found.items():
        before, passage, _ = texts[i]
        assert r.first_doc_id == i - 1500
        assert r.start <= len(before) and r.end >= len(before) + len(passage)


def test_the_first_document_holds_the_whole_passage(spark):
    """Older documents hold single sentences of a passage, or half of it; they aren't named for all of it."""
    rng = random.Random(15)
    sentences = [[words(rng, 14) for _ in range(8)] for _ in range(50)]
    short = [f"{words(rng, 30)} {s[3]} {words(rng, 30)}" for s in sentences]
    whole = [f"{words(rng, 30)} {' '.join(s)} {words(rng, 30)}" for s in sentences for _ in range(2)]
    halves = [" ".join([*a[:4], words(rng, 20), *b[4:]]) for a, b in zip(sentences, sentences[1:])]
    texts = short + whole + halves
    rows = repeated_passages(frame(spark, texts)).collect()
    for r in rows:
        piece = texts[r.doc_id].encode()[r.start:r.end].decode()
        assert r.first_doc_id == next(i for i, t in enumerate(texts) if piece in t) < r.doc_id
    named = {(r.doc_id, r.first_doc_id): r.end - r.start for r in rows}
    for i, s in enumerate(sentences):
        assert named[50 + 2 * i + 1, 50 + 2 * i] >= len(" ".join(s))
    for i in range(len(halves)):
        assert {first for doc, first in named if doc == 150 + i} == {50 + 2 * i, 52 + 2 * i}


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    text = words(random.Random(13), 80)
    rows = [(i, text, "en", "web", 1, "x", 1) for i in (3, 3, None)]
    assert repeated_passages(frame(spark, rows)).count() == 0
    assert repeated_passages(frame(spark, rows).where("false")).count() == 0
