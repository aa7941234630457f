"""Models for targeting and discovery: upgrade propensity and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import propensity
from viewpulse.operators.recommend import recommend
from viewpulse.sources.tables import load_table


def propensity_features(spark: SparkSession, root: str) -> DataFrame:
    return propensity.user_features(load_table(spark, root, "users"),
                                    load_table(spark, root, "sessions"),
                                    load_table(spark, root, "user_events"))


def upgrade_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score each Free user who has not upgraded by the modelled probability of
    upgrading, learned from the behaviour that preceded past upgrades.

    Columns: user_id, upgrade_score (0..1) and score_decile (10 = most likely).
    """
    features = propensity_features(spark, root).cache()
    users = load_table(spark, root, "users").select("user_id", "current_plan")
    model = propensity.fit(features)
    targets = (features.where(F.col("label") == 0)
               .join(users.where(F.col("current_plan") == "Free"), "user_id", "left_semi"))
    scored = propensity.score(model, targets)
    return propensity.with_deciles(scored)


def title_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ``n`` titles per user that the user has never started: those that
    everyone plays most, with the user's favourite genres moved up."""
    return recommend(load_table(spark, root, "user_events"), load_table(spark, root, "titles"),
                     load_table(spark, root, "users"), n)
