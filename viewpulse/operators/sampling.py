"""Repeatable samples, stratified samples, weighted splits and step latencies.

Randomness comes from a salted MD5 of the row's keys (``hash_bucket``), so a
split or holdout is the same on every run and any partitioning, and a smaller
percent is always a subset of a larger one with the same salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import classify, hash_bucket, truncate_seconds
from viewpulse.operators.relational import (HOT_SHARE, broadcast_if_small, hot_keys,
                                            running_total, salted_join)


def sample_by_key(df: DataFrame, keys: Sequence[str], percent: int, salt: str) -> DataFrame:
    """Rows whose bucket 1..100 of ``salt|keys`` is at most ``percent``; adds ``bucket``."""
    return df.withColumn("bucket", hash_bucket(salt, *keys)).where(F.col("bucket") <= percent)


def sample_by_rule(df: DataFrame, keys: Sequence[str], rules: Sequence[tuple[Column, int]],
                   salt: str) -> DataFrame:
    """Stratified sample: the first matching rule gives the segment's percent;
    rows matching no rule are dropped. Adds ``rate`` and ``bucket``."""
    return (df.withColumn("rate", classify(rules).cast("int"))
            .where(F.col("rate").isNotNull())
            .withColumn("bucket", hash_bucket(salt, *keys))
            .where(F.col("bucket") <= F.col("rate")))


def assign_weighted(df: DataFrame, key: str, weights: DataFrame, label_col: str,
                    weight_col: str, salt: str, out_col: str) -> DataFrame:
    """Put each row in one weighted variant.

    Variants are ordered by ``label_col`` and given cumulative ranges of their
    weights; a row's ``roll`` (1..total, from ``salt|key``) picks the first
    variant whose running total is at least the roll.
    """
    ranges = running_total(weights.select(label_col, weight_col), weight_col, [label_col],
                           "_upper").withColumn("_lower", F.col("_upper") - F.col(weight_col))
    total = int(weights.agg(F.coalesce(F.sum(weight_col), F.lit(0))).first()[0])
    if total <= 0:
        return df.select(key, F.lit(None).cast("int").alias("roll"),
                         F.lit(None).cast("string").alias(out_col))
    rolled = df.select(key, hash_bucket(salt, key, n=total).alias("roll"))
    ranges = broadcast_if_small(ranges.where(F.col(weight_col) > 0), 100_000)
    picked = rolled.join(
        ranges, (F.col("roll") > F.col("_lower")) & (F.col("roll") <= F.col("_upper")), "left")
    return picked.select(key, "roll", F.col(label_col).alias(out_col))


# Funnel step pairs whose delays are measured: (parent type, child type).
LATENCY_PAIRS = [
    ("content_view", "play_start"),
    ("play_start", "play_complete"),
    ("play_start", "ad_start"),
    ("content_view", "add_watchlist"),
    ("play_complete", "subscription_upgrade"),
]


def step_latency(events: DataFrame, pairs=LATENCY_PAIRS) -> DataFrame:
    """Seconds from a session's first parent event to its first child at or
    after it, per pair: sessions measured, min, mean and max.

    Times are truncated to whole seconds first. One aggregate gives each
    session's first parent times, one join brings them to the child events,
    and a partial aggregate per (session, pair) keeps hot sessions spread out.
    """
    spark = events.sparkSession
    parents = sorted({p for p, _ in pairs})
    et = F.col("event_type")
    t = truncate_seconds("event_time")
    firsts = events.where(et.isin(*parents)).groupBy("session_id").agg(
        *[F.min(F.when(et == p, t)).alias(f"p_{p}") for p in parents])
    pair_ids = {i: pc for i, pc in enumerate(pairs)}
    children = events.where(et.isin(*{c for _, c in pairs})).select(
        "session_id", "event_type", t.alias("t"))
    hot = hot_keys(events.where(et.isin(*{c for _, c in pairs})).select("session_id"),
                   "session_id", HOT_SHARE / 4)
    joined = salted_join(children, firsts, "session_id", hot=hot)
    # Each child event closes the pairs it is the child of, when at or after the parent.
    closes = F.array(*[
        F.when((et == c) & (F.col("t") >= F.col(f"p_{p}")),
               F.struct(F.lit(i).alias("pair"), F.col(f"p_{p}").alias("p")))
        for i, (p, c) in pair_ids.items()])
    rows = joined.select("session_id", "t", F.explode(
        F.filter(closes, lambda x: x.isNotNull())).alias("x")).select(
        "x.pair", "session_id", "x.p", "t")
    per_session = rows.groupBy("pair", "session_id").agg(
        F.first("p").alias("p"), F.min("t").alias("c"))
    secs = F.timestamp_diff("SECOND", F.col("p"), F.col("c"))
    stats = per_session.groupBy("pair").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min(secs).alias("min_seconds"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"))
    pair_df = spark.createDataFrame(
        [(i, p, c) for i, (p, c) in pair_ids.items()], "pair int, parent string, child string")
    return pair_df.join(stats, "pair", "left").select(
        "parent", "child",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.col("min_seconds").cast("long").alias("min_seconds"),
        F.col("mean_seconds").cast("double").alias("mean_seconds"),
        F.col("max_seconds").cast("long").alias("max_seconds"))
