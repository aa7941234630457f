"""Plays: the unit behind completion, watch-time and ad metrics.

A play is a ``(session_id, content_id)`` with at least one ``play_start`` of a
non-null title. Its percent and watch seconds are the largest values over its
start and complete events (start rows can exceed 100 percent, and both kinds
carry watch time, so a sum would double count). Its time and viewer are those
of its earliest start, ties broken by the smaller event id.

Every aggregate here is idempotent (min, max, or), so redelivered copies of an
event cannot change a play and the event log needs no global de-duplication
shuffle first. Spark computes them as partial aggregates before the shuffle,
which also keeps one very hot session or title from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_START = "play_start"
PLAY_COMPLETE = "play_complete"
COMPLETION_THRESHOLD = 80


def plays(events: DataFrame, keys=("session_id", "content_id"),
          threshold: float = COMPLETION_THRESHOLD) -> DataFrame:
    """One row per play.

    Columns: the keys, ``play_time``, ``user_id`` and ``start_event_id`` of the
    earliest start, ``percent``, ``watch_seconds``, ``has_complete`` and
    ``completed`` (percent at or above ``threshold``; false when percent is null).
    ``keys`` can add ``user_id`` to restrict a play to one viewer's events.
    """
    keys = list(keys)
    is_start = F.col("event_type") == PLAY_START
    rows = events.where(
        F.col("event_type").isin(PLAY_START, PLAY_COMPLETE) & F.col("content_id").isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.bool_or(is_start).alias("_has_start"),
        F.bool_or(F.col("event_type") == PLAY_COMPLETE).alias("has_complete"),
        F.max("percent_watched").alias("percent"),
        F.max("watch_time_seconds").alias("watch_seconds"),
        F.min(F.when(is_start, F.struct("event_time", "event_id", "user_id"))).alias("_first"),
    )
    out = [*keys, F.col("_first.event_time").alias("play_time")]
    if "user_id" not in keys:
        out.append(F.col("_first.user_id").alias("user_id"))
    out += [
        F.col("_first.event_id").alias("start_event_id"),
        "percent", "watch_seconds", "has_complete",
        F.coalesce(F.col("percent") >= threshold, F.lit(False)).alias("completed"),
    ]
    return agg.where("_has_start").select(*out)


def ads_by_play(events: DataFrame) -> DataFrame:
    """Distinct ad_start events per (session_id, content_id), as ``ads``."""
    return (events.where((F.col("event_type") == "ad_start") & F.col("content_id").isNotNull())
            .groupBy("session_id", "content_id").agg(F.count_distinct("event_id").alias("ads")))


def play_viewers(events: DataFrame) -> DataFrame:
    """Distinct ``(content_id, user_id)`` over play starts of non-null titles."""
    return (events.where((F.col("event_type") == PLAY_START) & F.col("content_id").isNotNull())
            .select("content_id", "user_id").distinct())


def play_summary(plays_df: DataFrame, *group_cols) -> DataFrame:
    """plays, completed_plays, plays_with_complete and watch_seconds per group."""
    return plays_df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if("completed").alias("completed_plays"),
        F.count_if("has_complete").alias("plays_with_complete"),
        F.coalesce(F.sum("watch_seconds"), F.lit(0)).cast("long").alias("watch_seconds"),
    )
