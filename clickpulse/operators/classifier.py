"""A learned bot score from click-rate features, trained on the stored bot flags.

The fixed rule flags a user only when one window exceeds the threshold, so
a bot that stays just below it is never caught. This job describes every
user by rate features, all computed with map-side combined aggregates over
the per-minute windows and sessions:

- ``clicks``, ``active_minutes`` and ``sessions``;
- ``mean_per_minute`` and ``max_per_minute`` (clicks per active minute);
- ``busy_minute_share``: share of active minutes with more than 20 clicks;
- ``sub_second_share``: share of clicks not on a whole second (people's
  clicks mostly are, scripted ones mostly are not);
- ``mean_session_s`` and ``clicks_per_session``.

A logistic regression (Spark MLlib, trained with distributed aggregation)
learns from the users whose stored flag is exactly ``True`` against all
others, with classes weighted to their inverse frequency because bots are
rare. Every user gets ``bot_score``, the model's probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.sessions import session_durations, sessions_from_windows
from clickpulse.session import reliable_checkpoint
from clickpulse.operators.visits import tumbling_click_counts
from clickpulse.sources.stores import flagged_users

FEATURES = ["log_clicks", "log_active_minutes", "log_sessions", "mean_per_minute",
            "log_max_per_minute", "busy_minute_share", "sub_second_share", "log_mean_session_s",
            "clicks_per_session"]
BUSY_MINUTE = 20
SCORE_CUTOFF = 0.5


def user_features(clicks: DataFrame) -> DataFrame:
    """One row of rate features per user."""
    windows = tumbling_click_counts(clicks, 60)
    per_minute = (windows.groupBy("user_id")
                  .agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("active_minutes"),
                       F.max("clicks").alias("max_per_minute"),
                       F.avg((F.col("clicks") > BUSY_MINUTE).cast("double")).alias("busy_minute_share")))
    per_session = (session_durations(sessions_from_windows(windows, 60)).groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("sessions"),
                        F.avg("duration_ms").alias("mean_session_ms")))
    fractional = (clicks.groupBy("user_id")
                  .agg(F.avg((F.pmod(F.col("ts_ms"), F.lit(1000)) != 0).cast("double"))
                       .alias("sub_second_share")))
    joined = per_minute.join(per_session, "user_id").join(fractional, "user_id")
    return joined.select(
        "user_id", "clicks", "active_minutes", "sessions", "max_per_minute",
        F.log1p("clicks").alias("log_clicks"),
        F.log1p("active_minutes").alias("log_active_minutes"),
        F.log1p("sessions").alias("log_sessions"),
        (F.col("clicks") / F.col("active_minutes")).alias("mean_per_minute"),
        F.log1p("max_per_minute").alias("log_max_per_minute"),
        "busy_minute_share", "sub_second_share",
        F.log1p(F.col("mean_session_ms") / 1000).alias("log_mean_session_s"),
        (F.col("clicks") / F.col("sessions")).alias("clicks_per_session"))


def labelled(features: DataFrame, spider_flags: DataFrame) -> DataFrame:
    """Adds ``label`` (1.0 for users flagged ``True``) and a balancing ``weight``."""
    bots = flagged_users(spider_flags).withColumn("flagged", F.lit(1.0))
    with_label = (features.join(bots, "user_id", "left")
                  .withColumn("label", F.coalesce("flagged", F.lit(0.0))).drop("flagged"))
    share = with_label.agg(F.avg("label")).scalar()
    weight = F.when(F.col("label") == 1.0, F.lit(0.5) / share).otherwise(F.lit(0.5) / (1 - share))
    return with_label.withColumn("weight", F.coalesce(weight, F.lit(1.0)))


def fit(training: DataFrame) -> PipelineModel:
    """Scale the features and fit a class-weighted logistic regression."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                 regParam=0.01, maxIter=100)]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every user with ``bot_score`` and ``predicted_bot``."""
    scored = model.transform(features)
    return (scored.withColumn("bot_score", vector_to_array("probability")[1])
            .withColumn("predicted_bot", F.col("bot_score") >= F.lit(SCORE_CUTOFF))
            .drop("raw", "features", "rawPrediction", "probability", "prediction"))


def learned_bot_scores(clicks: DataFrame, spider_flags: DataFrame) -> DataFrame:
    """Train on the stored flags and score every user seen in the clicks.

    The per-user features are materialised once in the shared checkpoint
    folder: the class share, the scaler, the regression and the scoring all
    read that one row per user instead of recomputing it from the clicks.
    """
    data = labelled(reliable_checkpoint(user_features(clicks)), spider_flags)
    model = fit(data)
    out = score(model, data).select(
        "user_id", "clicks", "active_minutes", "sessions", "max_per_minute",
        "sub_second_share", (F.col("label") == 1.0).alias("stored_flag"),
        "bot_score", "predicted_bot")
    return out
