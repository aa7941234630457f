"""Approximate reports that stay cheap on very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.plays import PLAY_START, plays
from viewpulse.operators.sketches import approx_distinct_by, approx_quantiles_by, top_counts
from viewpulse.sources.tables import load_table

WATCH_QUANTILES = [0.5, 0.9, 0.99]
TOP_TITLES = 20


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per event date (about 1% standard error)."""
    events = load_table(spark, root, "user_events")
    return approx_distinct_by(events, F.to_date("event_time").alias("day"), "user_id").select(
        "day", F.col("approx").alias("approx_users"))


def approx_watch_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of watch seconds per play,
    by session device; play counts are exact."""
    p = plays(load_table(spark, root, "user_events")).where(F.col("watch_seconds").isNotNull())
    sessions = load_table(spark, root, "sessions").select("session_id", "device_type")
    tagged = p.select("session_id", "watch_seconds").join(sessions, "session_id", "left")
    q = approx_quantiles_by(tagged, "device_type", "watch_seconds", WATCH_QUANTILES)
    return q.select("device_type", F.col("q").cast("double").alias("q"),
                    F.col("n").cast("long").alias("plays"),
                    F.col("value").cast("long").alias("value"))


def approx_top_titles(spark: SparkSession, root: str, k: int = TOP_TITLES) -> DataFrame:
    """The ``k`` most started titles with their start counts."""
    starts = load_table(spark, root, "user_events").where(
        (F.col("event_type") == PLAY_START) & F.col("content_id").isNotNull())
    return top_counts(starts, "content_id", "event_id", k).select(
        "content_id", F.col("n").cast("long").alias("est_starts"))
