"""Upgrade propensity: a logistic model of which Free users go Premium.

Features are per-user behaviour aggregates. For users who upgraded, only
events before their first upgrade count, so the model learns what precedes an
upgrade rather than what follows it. Training and scoring are Spark MLlib
pipelines, distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import hash_bucket
from viewpulse.operators.plays import plays
from viewpulse.operators.relational import shuffled_on

UPGRADE = "subscription_upgrade"

COUNT_FEATURES = ["sessions", "events", "plays", "completed_plays", "watch_hours", "ad_starts",
                  "watchlist_adds", "searches", "titles", "active_days"]
SHARE_FEATURES = ["mobile_share", "web_share", "tv_share", "completion_share", "ads_per_play"]
FEATURES = [f"log_{c}" for c in COUNT_FEATURES] + SHARE_FEATURES


def first_upgrades(events: DataFrame) -> DataFrame:
    return (events.where(F.col("event_type") == UPGRADE).groupBy("user_id")
            .agg(F.min("event_time").alias("upgraded_at")))


def user_features(users: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per user who began Free (Free now, or upgraded): behaviour
    features and ``label`` (1.0 when the user upgraded)."""
    ups = first_upgrades(events)
    base = (users.select("user_id", "current_plan").join(ups, "user_id", "left")
            .where((F.col("current_plan") == "Free") | F.col("upgraded_at").isNotNull())
            .select("user_id", "upgraded_at"))
    # Only behaviour before the first upgrade describes a user still on Free.
    ev = (events.join(shuffled_on(ups, "user_id"), "user_id", "left")
          .where(F.col("upgraded_at").isNull() | (F.col("event_time") < F.col("upgraded_at")))
          .drop("upgraded_at"))
    et = F.col("event_type")
    per_event = (ev.groupBy("user_id", "event_id")
                 .agg(F.first("event_type").alias("event_type"),
                      F.first("content_id").alias("content_id"),
                      F.first(F.to_date("event_time")).alias("day"))
                 .groupBy("user_id").agg(
                     F.count(F.lit(1)).alias("events"),
                     F.count_if(et == "ad_start").alias("ad_starts"),
                     F.count_if(et == "add_watchlist").alias("watchlist_adds"),
                     F.count_if(et == "search").alias("searches"),
                     F.count_distinct("content_id").alias("titles"),
                     F.count_distinct("day").alias("active_days")))
    pl = plays(ev, keys=("user_id", "session_id", "content_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if("completed").alias("completed_plays"),
        (F.coalesce(F.sum("watch_seconds"), F.lit(0)) / 3600.0).alias("watch_hours"))
    ses = (sessions.join(ups, "user_id", "left")
           .where(F.col("upgraded_at").isNull() | (F.col("session_start") < F.col("upgraded_at")))
           .groupBy("user_id").agg(
               F.count(F.lit(1)).alias("sessions"),
               F.count_if(F.col("device_type") == "Mobile").alias("_mobile"),
               F.count_if(F.col("device_type") == "Web").alias("_web"),
               F.count_if(F.col("device_type") == "TV").alias("_tv")))
    j = (base.join(per_event, "user_id", "left").join(pl, "user_id", "left")
         .join(ses, "user_id", "left").fillna(0))
    out = j.select(
        "user_id",
        F.col("upgraded_at").isNotNull().cast("double").alias("label"),
        *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in COUNT_FEATURES],
        (F.col("_mobile") / F.greatest(F.col("sessions"), F.lit(1))).alias("mobile_share"),
        (F.col("_web") / F.greatest(F.col("sessions"), F.lit(1))).alias("web_share"),
        (F.col("_tv") / F.greatest(F.col("sessions"), F.lit(1))).alias("tv_share"),
        (F.col("completed_plays") / F.greatest(F.col("plays"), F.lit(1))).alias("completion_share"),
        (F.col("ad_starts") / F.greatest(F.col("plays"), F.lit(1))).alias("ads_per_play"))
    return out


def holdout_split(features: DataFrame, percent: int = 20, salt: str = "propensity"):
    """A repeatable (train, test) split of users by hashed user id."""
    b = hash_bucket(salt, "user_id")
    return features.where(b > percent), features.where(b <= percent)


def fit(train: DataFrame) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=50),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``user_id`` and ``upgrade_score``, the modelled probability of upgrading."""
    return model.transform(features).select(
        "user_id", vector_to_array("probability")[1].alias("upgrade_score"))


def area_under_roc(model: PipelineModel, test: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return float(ev.evaluate(model.transform(test)))


def with_deciles(scored: DataFrame, col: str = "upgrade_score") -> DataFrame:
    """Add ``score_decile`` (10 = highest scores) from approximate deciles, so no
    global sort or single-partition window is needed."""
    cuts = scored.agg(F.percentile_approx(col, [i / 10 for i in range(1, 10)], 10_000)).first()[0]
    decile = F.lit(1)
    for i, c in enumerate(cuts or []):
        decile = F.when(F.col(col) > c, F.lit(i + 2)).otherwise(decile)
    return scored.withColumn("score_decile", decile.cast("int"))
