"""Subscription plan at a moment, rebuilt from the change log.

Within a user, changes are ordered by ``CHANGE_ORDER``, as ids can repeat. The plan
at time t is the ``to_plan`` of the last change at or before t; before the first
change it is that change's ``from_plan``; a user with no changes has
``users.current_plan``.

All three cases are folded into one table of half-open validity intervals per
user, so tagging a fact table with the plan is a single equi-join on ``user_id``
with a range condition. Each instant falls in exactly one interval of a user,
so every input row matches at most once. A user holding a large share of the
facts is salted: their facts are spread over many tasks and their few
intervals repeated to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.operators.relational import HOT_SHARE, hot_keys, salted, shuffled_on


CHANGE_ORDER = ["change_time", "plan_change_id", "to_plan", "from_plan"]


def plan_intervals(history: DataFrame) -> DataFrame:
    """One row per change: ``plan = to_plan`` valid from its time to the next change's."""
    w = Window.partitionBy("user_id").orderBy(*CHANGE_ORDER)
    return history.select(
        "user_id", "plan_change_id",
        F.col("to_plan").alias("plan"),
        F.col("change_time").alias("valid_from"),
        F.lead("change_time").over(w).alias("valid_to"),
    )


def full_plan_intervals(history: DataFrame, users: DataFrame) -> DataFrame:
    """Intervals covering all time for every user in either table.

    Columns ``user_id, plan, valid_from, valid_to``; a null bound is open.
    """
    changes = plan_intervals(history).select("user_id", "plan", "valid_from", "valid_to")
    before_first = history.groupBy("user_id").agg(
        F.min_by("from_plan", F.struct(*CHANGE_ORDER)).alias("plan"),
        F.min("change_time").alias("valid_to"),
    ).select("user_id", "plan", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    no_history = users.join(history.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.col("current_plan").alias("plan"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return changes.unionByName(before_first).unionByName(no_history)


def with_plan_at(df: DataFrame, time_col: str, history: DataFrame, users: DataFrame,
                 out_col: str = "plan", hot_from: DataFrame | None = None) -> DataFrame:
    """Add the user's plan at ``time_col`` to every row of ``df`` (null if unknown).

    Users holding a large share of ``df`` are salted (see ``salted``), so their
    rows are joined in many tasks rather than one. ``hot_from`` names the raw
    rows ``df`` was derived from (with a ``user_id`` column); hot users are
    then found with one scan of those rows at a lower support, instead of
    computing ``df`` an extra time.
    """
    iv = full_plan_intervals(history, users).withColumnRenamed("user_id", "_iv_user")
    hot = hot_keys(hot_from, "user_id", HOT_SHARE / 4) if hot_from is not None else None
    facts, iv = salted(df, iv, "user_id", "_iv_user", hot)
    iv = shuffled_on(iv.withColumnRenamed("_salt", "_iv_salt"), "_iv_user", "_iv_salt")
    t = F.col(time_col)
    cond = ((F.col("user_id") == F.col("_iv_user")) & (F.col("_salt") == F.col("_iv_salt"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
            & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return (facts.join(iv, cond, "left")
            .drop("_iv_user", "_iv_salt", "_salt", "valid_from", "valid_to")
            .withColumnRenamed("plan", out_col))
