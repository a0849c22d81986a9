"""How text filters interact: what each removes in every order of all of them.

Documents are read as a stream of micro-batches. Each gets the letters of the
filters that it fails, and counters per part hold how many documents fail which
letters. Whether a text is a copy depends on documents of other batches: a table
keeps the smallest id of every text. When a smaller id arrives, the document that
had been the first one becomes a copy, so its earlier count is taken back and
entered anew.

Every batch writes its features, texts and counters to folders of its own,
whole, so a batch that is repeated after a failure changes nothing. Counts are
reduced before they are shuffled; a text that very many documents share is one
row per task.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST = ["doc_id", "part", "fails", "good", "toxic"]
COUNTS = ["docs", "good", "toxic"]


def _in_order(first: str) -> Column:
    """Sorts documents by id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), *FIRST).alias(first)


def _entries(of: Column, letters: Column, sign: int) -> Column:
    """A document entered into, or taken out of, the count of those that fail ``letters``."""
    return F.struct(of["part"].alias("part"), letters.alias("fails"), F.lit(sign).cast("long").alias("docs"),
                    (sign * of["good"]).alias("good"), (sign * of["toxic"]).alias("toxic"))


def _count(batch: DataFrame, batch_id: int, labels: DataFrame, root: str, copy: str) -> None:
    """Add one micro-batch to the texts and counters under ``root``."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{root}/features/{batch_id}")
    docs = (spark.read.parquet(f"{root}/features/{batch_id}").join(labels, "doc_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")}))
    texts = docs.groupBy("digest").agg(F.min(_in_order("first")).alias("first"))
    if batch_id:
        before = (spark.read.parquet(*[f"{root}/texts/{n}" for n in range(batch_id)])
                  .groupBy("digest").agg(F.min("first").alias("before")))
        texts = texts.join(before, "digest", "left").where("before is null or first < before")
    else:
        texts = texts.withColumn("before", F.lit(None).cast(texts.schema["first"].dataType))
    texts.write.mode("overwrite").parquet(f"{root}/texts/{batch_id}")

    # All documents enter as copies; then the first one of a text is put right, and the one before it.
    copies = docs.groupBy("part", F.concat("fails", F.lit(copy)).alias("fails")).agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    as_copy = lambda of: F.concat(of["fails"], F.lit(copy))
    first, before = F.col("first"), F.col("before")
    entries = F.array(_entries(first, as_copy(first), -1), _entries(first, first["fails"], 1))
    retracted = F.array(_entries(before, before["fails"], -1), _entries(before, as_copy(before), 1))
    moved = (spark.read.parquet(f"{root}/texts/{batch_id}")
             .select(F.explode(F.when(before.isNull(), entries).otherwise(F.concat(entries, retracted))).alias("e")).select("e.*"))
    (copies.unionByName(moved).groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in COUNTS))
     .write.mode("overwrite").parquet(f"{root}/counters/{batch_id}"))


def count_failures(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copy: str, root: str,
                   id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Read a stream of documents to its present end; ``part, fails, docs, good, toxic``.

    ``filters`` gives each filter's letter and when a document fails it; ``copy``
    is the letter of the filter that removes texts which a smaller id also has.
    ``labels`` holds ``doc_id, quality, toxic``; of repeated labels the largest
    count. ``root`` is a shared folder of this audit's own: another call with the
    same folder goes on where the last one stopped. A null text is empty, a null
    part the empty text. Documents without an id come after all others; of rows
    that share the smallest id, one is the first and the rest are copies.
    """
    labels = labels.groupBy("doc_id").agg(*(
        F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias(text_col))
    features = read.select(
        "doc_id", "part", F.unhex(F.sha2(F.col(text_col).cast("binary"), 256)).alias("digest"),
        F.concat(*(F.when(fails, F.lit(letter)).otherwise("") for letter, fails in filters.items())).alias("fails"))
    spark = docs.sparkSession
    # So that there is something to read if no file has come yet.
    (spark.createDataFrame([], "part string, fails string, docs long, good long, toxic long")
     .write.mode("overwrite").parquet(f"{root}/counters/none"))
    query = (features.writeStream.foreachBatch(lambda batch, n: _count(batch, n, labels, root, copy))
             .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/counters/*").groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in COUNTS))


def every_order(counters: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of every order, from counters of failures.

    Per ``part, filter_order, step``, zeros included: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail the filter, but an earlier one removed
    them), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``: all that the filter
    removes over all orders.
    """
    orders = F.explode(F.array(*(F.lit("".join(o)) for o in permutations(letters)))).alias("filter_order")
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    each = counters.select("*", orders).select("*", steps).withColumns({
        "filter": F.substring("filter_order", F.col("step"), F.lit(1)),
        "before": F.substring("filter_order", F.lit(1), F.col("step") - 1)})
    fails = F.contains("fails", "filter")
    passed = F.call_function("translate", "fails", "before", F.lit("")) == F.col("fails")
    total = lambda column, when: F.sum(F.when(when, F.col(column)).otherwise(0))
    result = each.groupBy("part", "filter_order", "step", "filter").agg(
        total("docs", passed & ~fails).alias("kept"), total("docs", passed & fails).alias("removed"),
        total("docs", ~passed & fails).alias("redundant"), total("docs", F.col("fails") == F.col("filter")).alias("unique_fails"),
        total("good", passed & fails).alias("good_lost"), total("toxic", passed & fails).alias("toxic_lost"))
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
