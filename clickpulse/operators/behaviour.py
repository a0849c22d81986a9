"""Groups of users who behave alike, found by k-means over three features.

Users with equal features are one weighted point, so the model is trained on
the different kinds of behaviour, not on every user. K-means can end in a poor
division; it is started several times and the best result is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import reliable_checkpoint

FEATURES = ["log_sessions", "log_clicks_per_session", "log_mean_session_s"]
GROUPS = 4
STARTS = 10


def behaviour_features(durations: DataFrame) -> DataFrame:
    """Per user: how often they come, how much they click and how long they stay, each as log(1 + x)."""
    sessions = F.count("*")
    return durations.groupBy("user_id").agg(
        F.log1p(sessions).alias("log_sessions"),
        F.log1p(F.sum("clicks") / sessions).alias("log_clicks_per_session"),
        F.log1p(F.sum("duration_ms") / sessions / 1000).alias("log_mean_session_s"))


def user_groups(features: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """``features`` with each user's ``group_id``, from 0.

    With fewer kinds of behaviour than ``groups``, each kind is a group; an
    empty table gives no rows.
    """
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    kinds = reliable_checkpoint(features.groupBy(*FEATURES).agg(F.count("*").cast("double").alias("users")))
    groups = min(groups, kinds.count())
    if groups < 2:
        return features.withColumn("group_id", F.lit(0))
    points = assemble(kinds).select("features", "users").persist()
    # Random starts draw from different points, so there are always as many centres as groups.
    fits = [KMeans(k=groups, seed=seed, weightCol="users", initMode="random", maxIter=100, tol=1e-6).fit(points)
            for seed in range(starts)]
    points.unpersist()
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.setPredictionCol("group_id").transform(assemble(features)).drop("features")


def group_centres(grouped: DataFrame) -> DataFrame:
    """Each group's number of users and the mean of their features."""
    return grouped.groupBy("group_id").agg(F.count("*").alias("users"), *(F.avg(c).alias(c) for c in FEATURES))
