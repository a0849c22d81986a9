"""Mixing the sources of a corpus to target weights under a token budget.

Columns such as domain, language and source form a tree. The budget runs
down it by weight. A node can take at most its documents' tokens times
``max_epochs``; what it can't take goes to its siblings first, and since a
parent never gets more than its children can take together, only a shortage
of all siblings reaches the level above. Each leaf then reads its documents
in seeded epochs, a new order each time, and keeps the prefix its budget pays.

Texts are not shuffled: each leaf's cut is found on narrow rows (a hash and a
token count) by descending through the hash bits, 256 sums at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import reliable_checkpoint, scratch_path

NO_VALUE = "(none)"  # the branch of null values
PLACE_BITS = 63      # a document's place in an epoch's order
CUT_LEVELS = 3       # of 8 hash bits each: 16.7 million steps for a leaf, whose last step is sorted


def estimated_tokens(text: Column) -> Column:
    """Four UTF-8 bytes to a token, rounded up."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _shared_out(nodes: DataFrame, parent: list[str], node: str) -> DataFrame:
    """Split ``parent_budget`` over siblings by ``weight``, none above its ``cap``.

    Siblings fill up in order of cap per weight; those that fill before the
    budget is spent get their cap, the others share the rest by weight.
    """
    family = Window.partitionBy(*parent)
    filling = family.orderBy("fills_at", node).rowsBetween(Window.unboundedPreceding, 0)
    full = F.col("filled") + F.col("fills_at") * F.greatest(F.col("open_weight"), F.lit(0.0)) <= F.col("parent_budget")
    return (nodes
            .withColumn("fills_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")))
            .where("fills_at is not null")
            .withColumns({"filled": F.sum("cap").over(filling),
                          "open_weight": F.sum("weight").over(family) - F.sum("weight").over(filling)})
            .withColumn("full", full)
            .withColumns({"left": F.col("parent_budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(family),
                          "sharing": F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(family)})
            .withColumn("budget", F.when(F.col("full"), F.col("cap"))
                        .otherwise(F.col("left") * F.col("weight") / F.greatest("sharing", F.lit(1e-300)))))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 total: float | None, max_epochs: int) -> DataFrame:
    """Tokens for each leaf: ``levels``, ``supply`` and ``budget``.

    ``weights[level][value]`` is a node's weight among its siblings, 1 where
    none is given, and 0 leaves the node out. ``total`` None spends as many
    tokens as the corpus has.
    """
    caps = leaves.withColumn("cap", F.col("supply").cast("double") * max_epochs)
    grand = leaves.agg(F.coalesce(F.sum("supply"), F.lit(0)).cast("double").alias("parent_budget"))
    budgets = grand if total is None else grand.select(F.lit(float(total)).alias("parent_budget"))
    for depth, level in enumerate(levels):
        parent, given = levels[:depth], weights.get(level, {})
        weight = F.lit(1.0)
        for value, w in given.items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = caps.groupBy(*levels[:depth + 1]).agg(F.sum("cap").alias("cap")).withColumn("weight", weight)
        nodes = nodes.join(budgets, parent) if parent else nodes.crossJoin(budgets)  # one row: the total
        budgets = _shared_out(nodes, parent, level).select(*levels[:depth + 1], F.col("budget").alias("parent_budget"))
    return leaves.join(budgets, levels).select(*levels, "supply", F.floor("parent_budget").alias("budget"))


def mix_sources(docs: DataFrame, levels: list[Column], weights: list[dict[str, float]] | None = None,
                total: float | None = None, max_epochs: int = 4, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents of the mixture, one row for each epoch that reads them.

    ``levels`` are the tree's columns from the root down and ``weights`` the
    target weights of each level. Adds ``epoch`` (from 1; a column of that
    name is replaced). A leaf's last epoch stops before the document that
    would pass its budget. Null levels form a branch of their own, empty texts
    cost nothing and come with the epochs their leaf reads whole, rows with
    the same id are kept or left together.
    """
    spark, names = docs.sparkSession, [f"level{i}" for i in range(len(levels))]
    keys = [F.coalesce(level.cast("string"), F.lit(NO_VALUE)) for level in levels]
    rows = docs.select(*(k.alias(n) for k, n in zip(keys, names)), F.col(id_col).cast("string").alias("id"),
                       estimated_tokens(F.col(text_col)).alias("tokens"))
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("supply"))
    budgets = leaf_budgets(leaves, names, dict(zip(names, weights or [])), total, max_epochs)
    whole = F.when(F.col("supply") > 0, F.expr("budget div supply")).otherwise(F.lit(1))
    budgets = _stored(budgets.withColumn("whole", whole)
                      .withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply")), "mixture-budgets")

    order = lambda epoch, id_: F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.coalesce(id_, F.lit(""))), 1)
    partial = reliable_checkpoint(rows.join(budgets, names).where("rest > 0 and tokens > 0")
                                  .select(*names, order(F.col("whole"), F.col("id")).alias("place"), "tokens"))
    cuts = _stored(_prefix_cuts(partial, budgets.where("rest > 0").select(*names, "rest"), names), "mixture-cuts")

    plan = _stored(budgets.select(*names, "whole").join(cuts, names, "left"), "mixture-plan")
    row = F.col("row")
    in_prefix = F.coalesce(order(F.col("whole"), row[id_col].cast("string")) <= F.col("cut"), F.lit(False))
    costs = estimated_tokens(row[text_col]) > 0
    epochs = F.col("whole") + F.when(in_prefix & costs, 1).otherwise(0)
    return (docs.select(F.struct("*").alias("row"), *(k.alias(n) for k, n in zip(keys, names)))
            .join(plan, names)
            .withColumn("epochs", epochs).where("epochs > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("epochs").cast("int"))))
            .select(row.withField("epoch", F.col("epoch")).alias("row")).select("row.*"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """A table of leaves, written so that the planner knows its size before it joins."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _prefix_cuts(rows: DataFrame, leaves: DataFrame, names: list[str]) -> DataFrame:
    """``cut``: the largest ``place`` in the longest prefix of each leaf that costs at most ``rest``.

    A level sums the tokens by the next 8 bits of ``place`` and steps into the
    first part that doesn't fit; only the last part's rows are sorted.
    """
    open_ = leaves.withColumn("low", F.lit(0).cast("long"))
    for level in range(CUT_LEVELS):
        width = 2 ** (PLACE_BITS - 8 * (level + 1))
        offset = F.expr(f"(place - low) div {width}")
        parts = (rows.join(open_, names)
                 .where("place >= low" + (f" and place <= low + {width * 256 - 1}" if level else ""))
                 .groupBy(*names, "low", "rest", offset.alias("step")).agg(F.sum("tokens").alias("tokens")))
        running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("step"))
        # One row per leaf: stored, its size is known and the rows of a hot leaf needn't meet to join it.
        open_ = _stored(parts.withColumn("before", running - F.col("tokens"))
                        .where("before <= rest and before + tokens > rest")
                        .select(*names, (F.col("rest") - F.col("before")).alias("rest"),
                                (F.col("low") + F.col("step") * F.lit(width)).alias("low")), "mixture-steps")
    width = 2 ** (PLACE_BITS - 8 * CUT_LEVELS)
    spent = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    last = (rows.join(open_, names).where(f"place >= low and place <= low + {width - 1}")
            .withColumn("spent", spent).where("spent <= rest")
            .groupBy(*names).agg(F.max("place").alias("inside")))
    return (open_.join(last, names, "left")
            .select(*names, F.coalesce("inside", F.col("low") - 1).alias("cut")))
