from __future__ import annotations

import random
import zlib

from clickpulse.llm.sharding import balanced_shards, write_shards
from tests.llm.rows import frame, odd_texts, words


def test_shards_are_contiguous_gapless_and_near_equal(spark):
    rng = random.Random(1)
    texts = odd_texts()[:6] + [words(rng, rng.randint(1, 60)) for _ in range(500)]
    rows = balanced_shards(frame(spark, texts), 7).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.size for r in rows] == [len((t or "").encode()) + 8 for t in texts]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    totals = []
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        totals.append(sum(r.size for r in own))
    assert max(totals) - min(totals) <= 2 * max(r.size for r in rows)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(None, "a", "en", "web", 1, "x", 1), *[(5, "same", "en", "web", 1, "x", 1)] * 9]
    found = balanced_shards(frame(spark, rows), 2).collect()
    assert len(found) == 10 and {r.shard for r in found} == {0, 1}
    assert balanced_shards(frame(spark, rows).where("false"), 2).count() == 0


def test_written_shards_hold_every_document(spark, scratch_dir):
    docs = frame(spark, ["a", "b" * 50, None, "d"])
    write_shards(docs, 2, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(r.doc_id for r in back.collect()) == [0, 1, 2, 3]
    assert set(docs.columns) < set(back.columns)
