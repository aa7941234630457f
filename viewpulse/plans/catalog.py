"""Catalog and row-level derivations: weights, bands, codes, recomputed
payloads, rounded times and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import (band, classify, label, percent_watched, shift_time,
                                         to_seconds, watch_seconds)
from viewpulse.operators.relational import (lookup_ceiling, running_total,
                                            with_content, with_total)
from viewpulse.operators.sampling import assign_weighted
from viewpulse.sources.tables import distinct_events, load_table


def genre_weight_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each genre weight with the grand total and the running total in genre order."""
    w = load_table(spark, root, "genre_weights")
    return running_total(with_total(w, "weight", "total_weight"), "weight", ["genre"],
                         "running_weight").select(
        "genre", "weight", "total_weight", "running_weight")


def year_band_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each title's first release-year band whose end is at least its year."""
    titles = load_table(spark, root, "titles").select("content_id", "release_year")
    bands = load_table(spark, root, "year_bands")
    j = lookup_ceiling(titles, "release_year", bands, "y_end")
    return j.select("content_id", "release_year", "y_start", "y_end",
                    F.when(F.col("y_end").isNotNull(),
                           F.col("y_start") <= F.col("release_year")).alias("in_band"))


# Running-time bands in minutes: inclusive upper bounds and labels.
DURATION_BOUNDS = [85, 130]
DURATION_LABELS = ["short", "standard", "long"]


def duration_bands(spark: SparkSession, root: str) -> DataFrame:
    """Titles labelled short, standard or long by inclusive upper bounds."""
    titles = load_table(spark, root, "titles")
    return titles.select("content_id", "duration_minutes",
                         band("duration_minutes", DURATION_BOUNDS, DURATION_LABELS).alias("band"))


def catalog_codes(spark: SparkSession, root: str) -> DataFrame:
    """Short display codes: ``Title `` and the id's last three digits."""
    return load_table(spark, root, "titles").select(
        "content_id", label("Title ", "content_id", 3).alias("code"))


def assign_weighted_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each title assigned one genre variant with probability from the weight table."""
    titles = load_table(spark, root, "titles").select("content_id")
    weights = load_table(spark, root, "genre_weights")
    return assign_weighted(titles, "content_id", weights, "genre", "weight", "genre",
                           "assigned_genre")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "user_events")


def recompute_percent_watched(spark: SparkSession, root: str) -> DataFrame:
    """Play starts with percent recomputed from watch time and title length."""
    starts = distinct_events(_events(spark, root).where(
        (F.col("event_type") == "play_start") & F.col("watch_time_seconds").isNotNull())
        .select("event_id", "content_id", "watch_time_seconds", "percent_watched"))
    titles = load_table(spark, root, "titles").select("content_id", "duration_minutes") \
        .where(F.col("duration_minutes") > 0)
    j = with_content(starts, titles).withColumn(
        "computed", percent_watched("watch_time_seconds", "duration_minutes"))
    return j.select("event_id", "percent_watched", "computed",
                    (F.col("percent_watched") == F.col("computed")).alias("matches"))


def recompute_watch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Completions with watch seconds recomputed from percent and title length."""
    completes = distinct_events(_events(spark, root).where(
        (F.col("event_type") == "play_complete") & F.col("percent_watched").isNotNull())
        .select("event_id", "content_id", "watch_time_seconds", "percent_watched"))
    titles = load_table(spark, root, "titles").select("content_id", "duration_minutes") \
        .where(F.col("duration_minutes") > 0)
    j = with_content(completes, titles).withColumn(
        "computed", watch_seconds("percent_watched", "duration_minutes"))
    return j.select("event_id", "watch_time_seconds", "computed",
                    (F.col("watch_time_seconds") == F.col("computed")).alias("matches"))


def session_end_from_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each session's end derived from start and duration, compared with the stored end."""
    s = load_table(spark, root, "sessions")
    computed = shift_time("session_start", "SECOND", "session_duration_seconds")
    return s.select("session_id", computed.alias("computed_end"),
                    (F.col("session_end") == computed).alias("matches"))


def normalize_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event times rounded to whole seconds, half a second rounding up."""
    e = distinct_events(_events(spark, root).select("event_id", "event_time"))
    return e.select("event_id", "event_time", to_seconds("event_time").alias("event_time_s"))


def events_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every event naming an existing title, with the title's metadata."""
    e = distinct_events(_events(spark, root).where(F.col("content_id").isNotNull()).select(
        "event_id", "event_type", "event_time", "content_id"))
    return with_content(e, load_table(spark, root, "titles")).select(
        "event_id", "event_type", "event_time", "content_id", "title", "genre",
        "release_year", "duration_minutes")


# Completion segments: first match on (plan, device), exact comparison.
SEGMENT_RULES = [
    ("Premium", "TV", "premium_tv"),
    ("Premium", None, "premium_other"),
    ("Free", "TV", "free_tv"),
    ("Free", "Web", "free_web"),
    ("Free", "Mobile", "free_mobile"),
]

# Kept percent of play starts per segment (the same first-match order).
SEGMENT_RATES = [
    ("Premium", "TV", 55),
    ("Premium", None, 60),
    ("Free", "TV", 65),
    ("Free", "Web", 70),
    ("Free", "Mobile", 75),
]


def segment_rules(table, plan_col: str = "plan", device_col: str = "device"):
    """(condition, value) pairs for ``classify`` from (plan, device or None, value) rows."""
    rules = []
    for plan, device, value in table:
        cond = F.col(plan_col) == plan
        if device is not None:
            cond = cond & (F.col(device_col) == device)
        rules.append((cond, value))
    return rules


def starts_with_segment_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play starts with the viewer's current plan and the session's device."""
    starts = distinct_events(_events(spark, root).where(F.col("event_type") == "play_start")
                             .select("event_id", "user_id", "session_id"))
    users = load_table(spark, root, "users").select("user_id", F.col("current_plan").alias("plan"))
    sessions = load_table(spark, root, "sessions").select(
        "session_id", F.col("device_type").alias("device"))
    return starts.join(users, "user_id", "left").join(sessions, "session_id", "left")


def completion_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each play start classified by viewer plan and session device."""
    j = starts_with_segment_inputs(spark, root)
    return j.select("event_id", classify(segment_rules(SEGMENT_RULES)).alias("segment"))
