from __future__ import annotations

import random
from collections import defaultdict

import pytest

from clickpulse.llm.line_dedup import count_lines, drop_shared_lines
from tests.llm.rows import frame, odd_texts

SPACE = " \t\n\x0b\x0c\r"


def by_hand(texts: list[str | None], min_chars: int, min_docs: int) -> dict[int, tuple[int, str]]:
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    result = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        result[i] = len(lines) - len(kept), "\n".join(kept)
    return result


@pytest.mark.parametrize("partitions", ["2", "40"])
def test_equals_a_plain_version_with_one_line_in_most_documents(spark, partitions):
    rng = random.Random(2)
    pool = [f"{'Shared Line ' * 2}{i}" for i in range(12)] + ["short", "", "everywhere " * 3]
    texts = odd_texts() + ["\n".join([rng.choice(["", " "]) + rng.choice(pool) for _ in range(rng.randint(0, 12))]
                                     + ["EVERYWHERE " * 3] * rng.randint(0, 2)) for _ in range(120)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = drop_shared_lines(frame(spark, texts), min_chars=20, min_docs=4)
        assert "keep" in found.columns
        rows = {r.doc_id: (r.n_dropped, r.text or "") for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows == by_hand(texts, 20, 4)


def test_rows_without_id_and_empty_tables(spark):
    line = "the same forty characters in every document"
    docs = frame(spark, [(None if i < 5 else i, line, "en", "web", 1, "x", 1) for i in range(9)])
    assert drop_shared_lines(docs).agg({"n_dropped": "sum"}).collect()[0][0] == 0  # only four ids
    assert drop_shared_lines(docs.where("false")).count() == 0


def test_lines_are_counted_as_split_counts_them(spark):
    docs = frame(spark, [None, "", "a", "a\n", "\n\n"])
    assert [r[0] for r in docs.orderBy("doc_id").select(count_lines(docs.text)).collect()] == [1, 1, 1, 2, 3]
