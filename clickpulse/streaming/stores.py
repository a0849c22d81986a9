"""Keyed stores fed by micro-batches: one value per user, later results replace earlier ones.

Each micro-batch reduces its own rows per user and writes them to the
store's folder ``batch_id=N``, overwriting it whole, so a replayed batch
leaves the store unchanged and no batch rewrites the whole table. Reading a
store reduces over all batch folders with the same operator that reduced
each batch (latest by close time, first block time, last bot click), which
is associative, so the result does not depend on how batches were cut.
``compact`` folds the batch folders into one table for cheaper reads.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce as reduce_frames

from pyspark.sql import Column, DataFrame, SparkSession

from clickpulse.sources.tables import folder, versions

Reducer = Callable[[DataFrame], DataFrame]


def write_batch(rows: DataFrame, store_dir: str, batch_id: int, reduce: Reducer) -> None:
    """Upsert one micro-batch: its rows reduced per user, in their own batch folder."""
    reduce(rows).write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}")


def read_store(spark: SparkSession, store_dir: str, reduce: Reducer, schema: str) -> DataFrame:
    """The store as it stands: every batch folder reduced per user."""
    try:
        rows = spark.read.schema(schema).parquet(store_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return reduce(rows.select(*[f.name for f in spark.createDataFrame([], schema).schema]))


def compact(spark: SparkSession, store_dir: str, reduce: Reducer, schema: str, out_dir: str) -> DataFrame:
    """Write the reduced store as one table at ``out_dir`` and return it."""
    read_store(spark, store_dir, reduce, schema).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


class BatchStore:
    """A table written by micro-batches and folded while readers and writers go on.

    Every batch has a folder of its own, so a repeated batch replaces what it
    wrote. ``fold`` writes all batches so far as one reduced folder; once that is
    whole, readers take it in their place. What was folded is removed at the
    next fold, so a reader that began before can finish, and only if this object
    wrote it. ``reduce`` must give the same result whether it is applied to all
    rows at once or to parts first.
    """

    def __init__(self, spark: SparkSession, root: str, reduce: Reducer, schema: str, partition_by: str | None = None):
        self.spark, self.root, self.reduce, self.schema = spark, root, reduce, schema
        self.partition_by = [partition_by] if partition_by else []
        self.own: set[str] = set()
        self.folded: set[str] = set()

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*self.partition_by).parquet(path)
        self.own.add(path)

    def _parts(self, before: int | None) -> list[str]:
        """Folders that make up the table: the newest fold and the batches after it."""
        earlier = lambda kind: [n for n in versions(self.spark, f"{self.root}/{kind}") if before is None or n < before]
        fold = max(earlier("folded"), default=-1)
        return ([f"{self.root}/folded/v{fold:06d}"] if fold >= 0 else []) + [
            f"{self.root}/batches/v{n:06d}" for n in earlier("batches") if n > fold]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch, reduced; again with the same id replaces them."""
        self._write(self.reduce(rows), f"{self.root}/batches/v{batch_id:06d}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """What one micro-batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batches/v{batch_id:06d}")

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """The table as it stands, or as it stood before a micro-batch; ``where`` limits the rows that are read."""
        parts = self._parts(before)
        rows = (self.spark.createDataFrame([], self.schema) if not parts else reduce_frames(
            DataFrame.unionByName, [self.spark.read.schema(self.schema).parquet(p) for p in parts]))
        return self.reduce(rows if where is None else rows.where(where))

    def fold(self, before: int | None = None, at_least: int = 1) -> None:
        """Fold the batches (before one of them) if there are ``at_least`` so many."""
        parts = self._parts(before)
        batches = [p for p in parts if "/batches/" in p]
        if len(batches) < at_least:
            return
        self._write(self.read(before), f"{self.root}/folded/{batches[-1].rsplit('/', 1)[1]}")
        for path in self.folded & self.own:
            files, place = folder(self.spark, path)
            files.delete(place, True)
            self.own.discard(path)
        self.folded = set(parts)
