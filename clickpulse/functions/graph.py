"""Connected components of links between any ids that sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``).

    A component is named by its smallest node. Each step hangs a node's
    neighbours on the smallest of them, first the larger ones, then the smaller
    ones, until every node hangs on one root; the number of steps grows with
    the logarithm of the longest path. Minima are pre-aggregated, so a node
    with very many links costs no more than its links.
    """
    edges = reliable_checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = edges.union(edges.select("v", "u"))
        # Stored apart from its shuffle, so that the join can split the links of one node.
        least = reliable_checkpoint(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root")))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        roots = larger.groupBy("u").agg(F.min("v").alias("root"))
        smaller = (larger.join(roots, "u").where("v <> root").select(F.col("v").alias("u"), F.col("root").alias("v"))
                   .union(roots.select("u", F.col("root").alias("v"))).distinct())
        edges = reliable_checkpoint(smaller)
        # Done when no node has two links upwards, or one upwards and one downwards.
        roles = (edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                 .union(edges.select("v", F.lit(0), F.lit(1)))
                 .groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
        if roles.where("up + down > 1").isEmpty():
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))
