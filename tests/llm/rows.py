"""Small made-up corpora, with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, keep int, row string, node long"


def frame(spark, texts, schema: str = SCHEMA, partitions: int = 3):
    """Documents 0, 1, ... with extra columns whose names the operators use themselves."""
    rows = [t if isinstance(t, tuple) else (i, t, "en", "web", 7, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema).repartition(partitions)


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made up for the tests: null, empty and blank texts, rare characters, one very long word."""
    return [None, "", " ", "\n\n", "a", "Ünïcödé ▁ marker \U0001F642 日本語", "x" * 30_000, "tab\tand\x0bvertical\r\nend "]
