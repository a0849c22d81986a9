"""The corpus operators bound to a folder of stored tables.

Each function takes ``(spark, base_dir)``, reads ``<name>.parquet`` tables
there and runs its operator with production parameters over whole tables.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (filter_audit, licences, line_dedup, mixture, near_text, near_vectors, nearest, passages, pieces, quality,
                            sharding)
from clickpulse.llm import personal_data as pii
from clickpulse.session import scratch_path

SHARDS = 24
KEEP_SCORE = 0.3
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}
# Phrases that count wherever they stand.
LICENCE_PHRASES = [licences.Notice("cc-by", "cc by"), licences.Notice("gpl", "general public license"),
                   licences.Notice("reserved", "all rights reserved")]
AUDIT_BATCHES = 4   # micro-batches in which the stored files are audited
FORM_WEIGHTS = {"note": 1.0, "article": 3.0, "book": 2.0}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out() -> Column:
    """One document in five, by a checksum of its id, never trains a model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_network(spark: SparkSession, docs: DataFrame, base_dir: str) -> quality.ByteNetwork:
    return quality.train(docs, table(spark, base_dir, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = table(spark, base_dir, "documents")
    scored = quality.score(docs, quality_network(spark, docs, base_dir),
                           [F.col("doc_id"), F.coalesce(held_out(), F.lit(False)).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents, and how often, a training run over weighted sources reads."""
    return mixed(table(spark, base_dir, "documents")).select(
        "doc_id", "epoch", "lang", "source", mixture.estimated_tokens(F.col("text")).alias("tokens"))


def text_form() -> Column:
    """The kind of text by its length: note, article or book."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return F.when(size < 1_000, "note").when(size < 20_000, "article").otherwise("book")


def mixed(docs: DataFrame) -> DataFrame:
    return mixture.mix_sources(docs, [text_form(), F.col("lang"), F.col("source")],
                               [FORM_WEIGHTS, LANGUAGE_WEIGHTS, {}])


def shared_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", line_dedup.count_lines(F.col("text")).alias("n_lines"))
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return pieces.encode(table(spark, base_dir, "documents"), pieces.load_pieces(model_path()))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard of equal bytes for every document."""
    return sharding.balanced_shards(table(spark, base_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate documents each document belongs to."""
    return near_text.near_duplicate_texts(table(spark, base_dir, "documents"),
                                          near_text.Similarity(words=3, percent=85))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-equal embeddings each embedding belongs to."""
    return near_vectors.near_duplicate_vectors(table(spark, base_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 rows most similar to every twentieth embedding."""
    return nearest.top_inner_products(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of documents that an earlier document also holds."""
    return passages.repeated_passages(table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by form, a digest, and all spans."""
    found = pii.find_personal_data(table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s.kind != pii.OTHER)
    return found.select("doc_id", *map(count, pii.FORMS),
                        F.sha2(pii.spans_text(fixed).cast("binary"), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document: places of fixed phrases, labels, and how sure the best one is."""
    found = licences.find_licences(table(spark, base_dir, "documents"), [*LICENCE_PHRASES, *licences.NOTICES])
    fixed = F.filter("places", lambda p: p.phrase)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"), F.get(fixed, F.lit(0)).start.alias("first_word"),
        F.try_element_at(fixed, F.lit(-1)).start.alias("last_word"), labels(fixed).alias("base_labels"),
        labels(F.col("places")).alias("labels"), F.coalesce(F.array_max(F.transform("places", lambda p: p.share)), F.lit(0.0)).alias("score"))


def text_filters() -> dict[str, Column]:
    """When a document fails: few words, repeated words, capitals, symbols."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text), "D": text.rlike("[#$%&*|]")}


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters (the last drops copies) removes from every source, in every order."""
    # A pattern: streams take a plain path for a folder, and the table may be one file.
    path = f"{base_dir}/{{documents}}.parquet"
    stored = spark.read.parquet(path)
    files = math.ceil(len(stored.inputFiles()) / AUDIT_BATCHES)
    docs = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(1, files)).parquet(path)
    counters = filter_audit.count_failures(docs, table(spark, base_dir, "labels"), text_filters(), "E", scratch_path(spark, "filter-audit"))
    return filter_audit.every_order(counters, "ABCDE")
