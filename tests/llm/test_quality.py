from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import quality
from clickpulse.llm.queries import held_out
from tests.llm.rows import frame, odd_texts, words


@pytest.fixture(scope="module")
def network():
    """Learns to tell made-up prose from made-up shouting and repetition, alone or after prose."""
    rng = random.Random(4)
    good = [words(rng, rng.randint(5, 300)) for _ in range(90)]
    bad = [words(rng, 60).upper().replace(" ", "!! ") for _ in range(30)]
    bad += [words(rng, rng.randint(0, 150)) + " " + " ".join([words(rng, 1)] * 90) for _ in range(60)]
    return quality.fit(good + bad, [1] * 90 + [0] * 90)


def test_scores_do_not_depend_on_neighbouring_rows(spark, network):
    texts = odd_texts() + [words(random.Random(5), n) for n in (1, 20, 21, 22, 3000)]
    together = {r.doc_id: r.score for r in quality.score(frame(spark, texts, partitions=1), network, [F.col("doc_id")]).collect()}
    apart = {r.doc_id: r.score for r in quality.score(frame(spark, texts, partitions=13), network, [F.col("doc_id")]).collect()}
    assert together.keys() == apart.keys() == set(range(len(texts)))
    assert all(abs(together[i] - apart[i]) < 1e-4 and 0 <= apart[i] <= 1 for i in apart)
    assert together[0] == pytest.approx(together[1])


def test_junk_at_the_end_of_a_long_text_counts(spark, network):
    prose = words(random.Random(6), 2000)
    junk = " ".join(["again"] * 200)
    scores = [r.score for r in quality.score(frame(spark, [prose, prose + " " + junk]), network,
                                             [F.col("doc_id")]).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1]


def test_held_out_accuracy_on_the_stored_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    network = quality.train(docs, labels.where(~held_out()))
    scored = quality.score(docs, network, [F.col("doc_id")]).join(labels.where(held_out()), "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in scored) >= 0.97 * len(scored) > 0


def test_no_labels_and_no_rows(spark, network):
    docs = frame(spark, ["a"])
    with pytest.raises(ValueError):
        quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score(docs.where("false"), network, [F.col("doc_id")]).count() == 0
