"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from clickpulse.llm import queries, spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words: list[str], min_letters: int, min_count: int, times: int) -> list[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_letters and c >= min_count}
    around = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(around[w]), n.get(form.get(w))) for w in n)


def test_random_words_equal_comparing_all(spark):
    dice = random.Random(5)
    words = []
    for _ in range(400):
        word = "".join(dice.choice("abé") for _ in range(dice.randint(2, 6)))
        words += [word] * dice.choice([1, 2, 3, 30, 400])
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), 3, 2, 3)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain(words, 3, 2, 3)


def test_stored_words_equal_comparing_all(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents").where("doc_id < 60")
    words = docs.select(F.explode(spelling.text_words(F.col("text"))).alias("word"))
    expected = plain([r.word for r in words.collect()], 7, 2, 10)
    assert expected and sorted(map(tuple, spelling.spelling_variants(words).collect()), key=lambda r: r[0]) == expected


def test_long_words_and_no_words(spark):
    long = "ab" * 100_000
    words = [(w,) for w in [long, long, long[:-1], long[:-1], None, "", "banana", "banana"]]
    got = spelling.spelling_variants(spark.createDataFrame(words, "word string"), 3, 2, 1)
    assert sorted((len(r.word), r.n_near, len(r.root)) for r in got.collect()) == [(6, 0, 6), (199_999, 1, 199_999), (200_000, 1, 199_999)]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    texts = spark.createDataFrame([(None,), ("",), ("Été ÉTÉ × 3a'B",)], "text string")
    assert [r[0] for r in texts.select(spelling.text_words(F.col("text"))).collect()] == [[], [], ["Été", "ÉtÉ", "×", "a", "b"]]
