"""Cutting a corpus into contiguous shards of equal bytes.

Documents are range-partitioned by id. The totals of the partitions give
each partition its place in the corpus, so a running sum inside a partition
is a global prefix sum, and the corpus is cut where that sum passes equal
targets. Only ids, sizes and checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import reliable_checkpoint

ROW_OVERHEAD = 8  # bytes a stored row takes besides its text


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The shard and the slot in it of every document, in order of id.

    Returns ``doc_id, size, text_crc32, shard, slot``. A document belongs to
    the shard that holds its middle byte, so shards differ by at most about
    one document's size. A null text has no bytes, null ids come first,
    repeated rows are placed one by one, an empty table gives no rows.
    """
    narrow = docs.select(
        F.col(id_col).alias("doc_id"), text_bytes(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("arrival"))
    placed = reliable_checkpoint(
        narrow.repartitionByRange("doc_id", "arrival").withColumn("part", F.spark_partition_id()))

    # One row per partition: what lies before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
             .select("part",
                     F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("part_bytes").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy("doc_id", "arrival").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.expr(f"((2 * (bytes_before + running) - size) * {int(shards)}) div (2 * total)")
    located = (placed
               .withColumns({"running": F.sum("size").over(inside), "nth": F.count("*").over(inside)})
               .join(F.broadcast(parts), "part")
               .select("doc_id", "size", "text_crc32", middle.cast("int").alias("shard"),
                       (F.col("rows_before") + F.col("nth") - 1).alias("row")))
    firsts = located.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (located.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str, id_col: str = "doc_id") -> None:
    """Write the documents as one folder per shard, in order of slot within each file."""
    places = balanced_shards(docs, shards, id_col).select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    (docs.join(places, docs[id_col].eqNullSafe(places.placed_id)).drop("placed_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
