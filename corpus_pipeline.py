"""From raw documents to encoded training text, in five stages.

1. Drop documents that the quality network rejects.
2. Drop lines that many documents share.
3. Keep one document of each group of near duplicates.
4. Mix the sources to their target weights.
5. Encode the texts into pieces.

Every stage takes ``(spark, docs, base_dir)``; its result is written as Parquet
and read again as the next one's ``docs``. All but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import line_dedup, near_text, pieces, quality, queries
from clickpulse.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    network = queries.quality_network(spark, docs, base_dir)
    scored = quality.score(docs, network, [F.struct("*").alias("row")])
    return scored.where(F.col("score") >= queries.KEEP_SCORE).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which nothing is left but white space go."""
    cut = line_dedup.drop_shared_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim(F.col("text"), F.lit(line_dedup.LINE_SPACE)) == "")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    groups = near_text.near_duplicate_texts(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A document comes once for each epoch that reads it."""
    return queries.mixed(docs).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pieces.encode(docs, pieces.load_pieces(queries.model_path()))


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mixture", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the encoded texts."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
