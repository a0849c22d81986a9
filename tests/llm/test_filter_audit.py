"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from clickpulse.llm import filter_audit, queries

SCHEMA = "doc_id long, text string, source string, digest int"


def failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(letter for letter, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text)}.items() if fails)


def plain(docs: list[tuple], labels: dict) -> dict:
    """Counts per part, order and step, from ``(doc_id, text, part)`` rows."""
    first = {}
    for doc_id, text, _ in docs:
        first[text] = min(doc_id, first.get(text, doc_id))
    rows = [(part, failures(text) + ("E" if first[text] < doc_id else ""), *labels.get(doc_id, (0, 0))) for doc_id, text, part in docs]
    result, removed_by = {}, Counter()
    for part in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[0]]
                left = [r for r in left if letter not in r[0]]
                failing = [r for r in own if letter in r[0]]
                result[part, order, step] = [len(left), len(removed), len(failing) - len(removed), sum(r[0] == letter for r in own),
                                             sum(r[1] for r in removed), sum(r[2] for r in removed)]
                removed_by[part, letter] += len(removed)
    return {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def counts_of(rows) -> dict:
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows.collect()}


def test_stored_documents_equal_applying_the_filters(spark, sf_small, odd_dir):
    for base_dir in (sf_small, odd_dir):
        docs = [(r.doc_id, r.text or "", r.source or "") for r in queries.table(spark, base_dir, "documents").collect()]
        labels = {r.doc_id: (int(r.quality == 1), int(r.toxic == 1)) for r in queries.table(spark, base_dir, "labels").collect()}
        assert counts_of(queries.filter_interactions(spark, base_dir)) == plain(docs, labels)


def test_smaller_ids_in_later_batches_take_counts_back(spark, scratch_dir):
    batches = [[(9, "same", "a"), (7, "same", "b"), (8, "other", "a")], [(5, "same", None), (6, "same", "a"), (3, None, "a")],
               [(4, "same", "b"), (10, "other", "b"), (2, "", "b")]]
    labels = spark.createDataFrame([(7, 1, 0), (7, 1, 0), (9, None, 1), (4, 1, 1)], "doc_id long, quality int, toxic int")
    for batch in batches:
        spark.createDataFrame([(*row, 0) for row in batch], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/docs")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/docs")
        for _ in range(2):  # the second run finds nothing new
            counters = filter_audit.count_failures(stream, labels, queries.text_filters(), "E", f"{scratch_dir}/audit")
    docs = [(i, text or "", part or "") for batch in batches for i, text, part in batch]
    assert counts_of(filter_audit.every_order(counters, "ABCDE")) == plain(docs, {7: (1, 0), 9: (0, 1), 4: (1, 1)})


def test_rows_without_id_and_no_rows(spark, scratch_dir):
    rows = [(None, "x", "a", 0), (1, "x", "a", 0), (1, "x", "a", 0), (None, "y", "a", 0)]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for name, kept in (("rows", rows), ("none", [])):
        spark.createDataFrame(kept, SCHEMA).write.parquet(f"{scratch_dir}/{name}")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/{name}")
        counters = filter_audit.count_failures(stream, labels, {"D": F.col("text").contains("#")}, "E", f"{scratch_dir}/audit-{name}")
        assert {r.fails: r.docs for r in counters.where("docs > 0").collect()} == ({"E": 2, "": 2} if kept else {})
