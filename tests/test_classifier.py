"""The learned bot score, judged on held-out made-up users."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickpulse.operators import classifier
from tests.builders import clicks


def _traffic(seed: int = 7):
    # Made-up traffic: scripted users click 40-75 times a minute at arbitrary
    # milliseconds (below the fixed threshold of 80); people click on whole
    # seconds a few times a minute.
    rng = random.Random(seed)
    rows, flags = [], []
    base = 1_777_852_800_000
    for u in range(60):
        user = f"bot{u}"
        start = base + rng.randrange(0, 86_400_000)
        for minute in range(rng.randrange(20, 60)):
            for _ in range(rng.randrange(40, 76)):
                rows.append((user, start + minute * 60_000 + rng.randrange(0, 60_000)))
        flags.append((user, "True"))
    for u in range(240):
        user = f"person{u}"
        t = base + rng.randrange(0, 86_400_000) // 1000 * 1000
        for _ in range(rng.randrange(3, 80)):
            t += rng.choice([2, 5, 9, 20, 45, 61, 300, 3600]) * 1000
            rows.append((user, t))
        if u % 40 == 0:
            flags.append((user, "False"))
    return rows, flags


def test_held_out_users_are_scored_correctly(spark):
    rows, flags = _traffic()
    features = classifier.user_features(clicks(spark, rows))
    data = classifier.labelled(features, spark.createDataFrame(flags, "field string, value string"))
    held_out = F.abs(F.xxhash64("user_id")) % 4 == 0
    model = classifier.fit(data.filter(~held_out))
    scored = classifier.score(model, data.filter(held_out)).collect()
    assert len(scored) > 40
    correct = sum((r.predicted_bot and r.label == 1.0) or (not r.predicted_bot and r.label == 0.0)
                  for r in scored)
    assert correct / len(scored) >= 0.9
    bots = [r.bot_score for r in scored if r.label == 1.0]
    people = [r.bot_score for r in scored if r.label == 0.0]
    assert min(bots) > max(people) - 0.5
