"""Spark session settings and the shared checkpoint folder.

Jobs cut long lineages with reliable ``checkpoint()`` calls or written
tables. Both live under the folder the cluster names in
``spark.checkpoint.dir``; the library reads it from the session. Only a
single-machine (``local``) session without one gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date and hour arithmetic, and
# adaptive execution so shuffle partitions coalesce and skewed join
# partitions split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings for live jobs. Their tables have a small file for each task and date. Spark counts
# 4 MB for opening a file, so it would put most of the rows into a few tasks.
LIVE_CONF = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "8m",
}


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]):
    """Apply settings to a session for a while and put back what was there before."""
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def build_session(master: str | None = None, app_name: str = "clickpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).
    When none is set, a single-machine session (``local`` master) gets a new
    folder of its own; on a cluster this raises instead, since a job that must
    survive lost executors cannot keep intermediate results on one machine.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        own = tempfile.mkdtemp(prefix="clickpulse-checkpoints-")
        spark.sparkContext.setCheckpointDir(own)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's own output."""
    return f"{checkpoint_root(spark)}/clickpulse/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
