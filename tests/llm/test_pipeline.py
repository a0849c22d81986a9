from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    base_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base_dir).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0.5 * counts[0]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, base_dir)
    assert encoded.where("intact").count() == counts[4] > 0


def test_run_takes_odd_rows(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").where("n_pieces > 0").count() > 300
