from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.llm.mixture import leaf_budgets, mix_sources
from tests.llm.rows import frame, words


def budgets(spark, leaves, weights, total, epochs=1):
    df = spark.createDataFrame(leaves, "domain string, lang string, supply long")
    rows = leaf_budgets(df, ["domain", "lang"], weights, total, epochs).collect()
    return {(r.domain, r.lang): r.budget for r in rows}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = [("a", "en", 10), ("a", "de", 1000), ("b", "en", 1000)]
    # a/en can't take its 50; a/de takes the difference and b is untouched.
    assert budgets(spark, leaves, {}, 200) == {("a", "en"): 10, ("a", "de"): 90, ("b", "en"): 100}
    # All of a is short; only then b takes more.
    assert budgets(spark, [("a", "en", 10), ("a", "de", 20), ("b", "en", 1000)], {}, 200) == {
        ("a", "en"): 10, ("a", "de"): 20, ("b", "en"): 170}


def test_weights_split_the_budget_and_zero_leaves_a_node_out(spark):
    leaves = [("a", "en", 1000), ("a", "de", 1000), ("b", "en", 1000)]
    found = budgets(spark, leaves, {"domain": {"a": 3.0}, "lang": {"de": 0.0}}, 400)
    assert found == {("a", "en"): 300, ("b", "en"): 100}


@pytest.mark.parametrize("total", [3_000.0, None, 40_000.0])
def test_leaves_spend_their_budget_in_whole_and_seeded_epochs(spark, total):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(1, 30)), rng.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 5}", 1, "x", 1)
            for i in range(600)] + [(1000, None, "en", "hot", 1, "x", 1), (1001, "", "xx", "only", 1, "x", 1)]
    docs = frame(spark, rows)
    mixed = mix_sources(docs, [F.col("lang"), F.col("source")], [{"en": 2.0}, {}], total, max_epochs=3)
    assert mixed.columns == [*docs.columns, "epoch"]
    cost = {r[0]: -(-len((r[1] or "").encode()) // 4) for r in rows}
    leaf = {r[0]: (r[2] or "(none)", r[3]) for r in rows}
    supply, longest = {}, {}
    for i, key in leaf.items():
        supply[key] = supply.get(key, 0) + cost[i]
        longest[key] = max(longest.get(key, 0), cost[i])
    table = spark.createDataFrame([(*k, v) for k, v in supply.items()], "lang string, source string, supply long")
    wanted = {(r.lang, r.source): r.budget for r in leaf_budgets(
        table, ["lang", "source"], {"lang": {"en": 2.0}}, total, 3).collect()}
    spent, picks = {k: 0 for k in supply}, {}
    for r in mixed.collect():
        spent[leaf[r.doc_id]] += cost[r.doc_id]
        picks.setdefault(r.doc_id, []).append(r.epoch)
    for key, budget in wanted.items():
        assert budget - longest[key] < spent[key] <= budget or spent[key] == budget, key
    assert all(sorted(epochs) == list(range(1, len(epochs) + 1)) for epochs in picks.values())


def test_same_seed_same_mixture_and_empty_table(spark):
    docs = frame(spark, ["some text here"] * 50)
    pick = lambda seed: {r.doc_id for r in mix_sources(docs, [F.col("lang")], total=60.0, seed=seed).collect()}
    assert pick(1) == pick(1) != pick(2)
    assert mix_sources(docs.where("false"), [F.col("lang")]).count() == 0
