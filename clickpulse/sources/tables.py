"""Stored tables that survive failed and repeated writes. Each has one writer at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import reliable_checkpoint

MESSAGE = ["msg_partition", "msg_offset"]


def folder(spark: SparkSession, path: str):
    """The file system and path object of a folder, in whatever store it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions whose write was finished."""
    files, place = folder(spark, root)
    if not files.exists(place):
        return []
    names = [s.getPath().getName() for s in files.listStatus(place) if s.isDirectory()]
    numbers = [int(n.removeprefix("v")) for n in names if n[:1] == "v" and n[1:].isdigit()]
    return sorted(n for n in numbers if files.exists(folder(spark, f"{root}/v{n:06d}/_SUCCESS")[1]))


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest finished version of a stored table, or None before the first."""
    finished = versions(spark, root)
    return spark.read.parquet(f"{root}/v{finished[-1]:06d}") if finished else None


def write_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of a stored table and read it back.

    ``df`` may be computed from the version before, which stays as it is until
    someone removes it. Readers see the new version once it is whole; a write
    that failed is replaced by the next one.
    """
    spark = df.sparkSession
    path = f"{root}/v{(versions(spark, root) or [0])[-1] + 1:06d}"
    if partition_by:
        df = balanced(df, partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by or []).parquet(path)
    return read_back(df, path)


def balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of one folder together, so that it gets few files; a very large folder is split again."""
    return df.hint("rebalance", *(F.col(c) for c in partition_by))


def read_back(written: DataFrame, path: str) -> DataFrame:
    """What was written to ``path``, with the same columns and types, also without any rows."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(written.columns)


def append_new_messages(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the rows whose ``(msg_partition, msg_offset)`` the table doesn't hold yet.

    A repeated run, a run after a failed one, and one whose input overlaps an
    earlier one thus all leave each message once. Only stored rows from the
    smallest new offset on are read.
    """
    files, place = folder(df.sparkSession, path)
    if files.exists(place) and any(s.getPath().getName()[0] not in "._" for s in files.listStatus(place)):
        smallest = df.agg(F.min("msg_offset")).collect()[0][0]
        if smallest is None:
            return
        stored = df.sparkSession.read.parquet(path).where(F.col("msg_offset") >= smallest).select(*MESSAGE)
        df = df.join(stored, MESSAGE, "left_anti").select(df.columns)
    if partition_by:
        df = balanced(df, partition_by)
    df.write.mode("append").partitionBy(*partition_by or []).parquet(path)


def replace_keys(rows: DataFrame, root: str, key: str, partition_by: list[str], buckets: int = 16) -> DataFrame:
    """Put ``rows`` in place of all that a stored table holds of their keys, and read the table back.

    Keys are spread over buckets. A version holds only the buckets that its
    write touched; each bucket is read from the newest version that has it.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    stored = _newest_buckets(spark, root)
    if stored:
        rows = reliable_checkpoint(rows)
        touched = [stored[r.bucket] for r in rows.select("bucket").distinct().collect() if r.bucket in stored]
        others = _read_buckets(rows, touched).join(rows.select(key).distinct(), key, "left_anti")
        rows = rows.unionByName(others)
    write_table(rows, root, ["bucket", *partition_by])
    return _read_buckets(rows, list(_newest_buckets(spark, root).values())).drop("bucket")


def _newest_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """Each bucket's folder in the newest finished version that has one."""
    found = {}
    for version in versions(spark, root):
        files, place = folder(spark, f"{root}/v{version:06d}")
        for status in files.listStatus(place):
            name = status.getPath().getName()
            if name.startswith("bucket="):
                found[int(name.removeprefix("bucket="))] = f"{root}/v{version:06d}/{name}"
    return found


def _read_buckets(like: DataFrame, paths: list[str]) -> DataFrame:
    """The rows of these bucket folders, with the columns of ``like``."""
    spark, by_version = like.sparkSession, {}
    for path in paths:
        by_version.setdefault(path.rsplit("/", 1)[0], []).append(path)
    parts = [spark.read.schema(like.schema).option("basePath", version).parquet(*folders).select(like.columns)
             for version, folders in by_version.items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], like.schema)
