"""Behaviour groups against the best of many plain k-means runs."""

from __future__ import annotations

import numpy as np

from clickpulse.operators import behaviour, sessions
from clickpulse.plans import analytics
from clickpulse.sources.topic import read_clicks


def least_cost(points: np.ndarray, groups: int, starts: int = 60) -> float:
    rng, best = np.random.default_rng(5), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), groups, replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[own == g].mean(0) if (own == g).any() else centres[g] for g in range(groups)])
        best = min(best, ((points - centres[own]) ** 2).sum())
    return best


def test_groups_are_close_to_the_best_division(spark, sf_mid):
    features = behaviour.behaviour_features(sessions.session_durations(sessions.user_sessions(read_clicks(spark, sf_mid))))
    rows = behaviour.user_groups(features).collect()
    points = np.array([[r[c] for c in behaviour.FEATURES] for r in rows])
    group = np.array([r.group_id for r in rows])
    assert set(group) == {0, 1, 2, 3}
    centres = np.array([points[group == g].mean(0) for g in range(4)])
    distance = np.linalg.norm(points[:, None] - centres, axis=2)
    own = distance[np.arange(len(points)), group]
    assert (own <= distance.min(1) + 1e-6).mean() >= 0.99
    assert (own ** 2).sum() <= 1.1 * least_cost(points, 4)
    kinds = {tuple(p) for p in points}
    assert len({(*p, g) for p, g in zip(map(tuple, points), group)}) == len(kinds)


def test_few_users_and_none(spark, odd_dir):
    clicks = read_clicks(spark, odd_dir)
    features = behaviour.behaviour_features(sessions.session_durations(sessions.user_sessions(clicks.limit(1))))
    assert [r.group_id for r in behaviour.user_groups(features).collect()] == [0]
    assert behaviour.user_groups(features.where("false")).count() == 0
    found = analytics.user_behaviour_groups(spark, odd_dir)
    assert found.count() == clicks.select("user_id").distinct().count()
