"""The live jobs on made-up topic files, fed one file per run and resumed from checkpoints."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickpulse.operators import visits
from clickpulse.session import LIVE_CONF, settings
from clickpulse.sources.topic import ingest_clicks, read_click_lines
from clickpulse.streaming import gate, live


# Broker clock of the made-up feed: 2026-05-04T00:00:00Z plus the offset in seconds.
BROKER_BASE_MS = 1_777_852_800_000


def test_many_small_files_do_not_put_the_large_ones_into_one_task(spark, scratch_dir):
    for rows, files in ((400_000, 4), (60, 60)):
        spark.range(rows).select(F.rand(seed=1).alias("x")).repartition(files).write.mode("append").parquet(scratch_dir)
    with settings(spark, LIVE_CONF):
        tasks = spark.read.parquet(scratch_dir).groupBy(F.spark_partition_id()).count()
        assert tasks.agg(F.sum("count"), F.max("count") < 110_000).collect()[0][:] == (400_060, True)
