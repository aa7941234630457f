"""Subscription lifecycle: upgrade candidates, upgrade events, plan changes,
history backfill and current-plan updates.

Each step returns only new rows (or, for plan updates, the whole users table),
so the caller decides where to append them. New ids always continue from the
table's highest id, which keeps recovered rows from colliding with live ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import hash_bucket
from viewpulse.operators.numbering import assign_ids
from viewpulse.sources.schemas import LOG_COLUMNS

UPGRADE = "subscription_upgrade"
FREE, PREMIUM = "Free", "Premium"
ENGAGEMENT_UPGRADE = "Engagement Upgrade"
RECOVERED = "Recovered From Event Log"

def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(F.col("event_type") == event_type)


def events_for_plan(events: DataFrame, users: DataFrame, event_type: str, plan: str) -> DataFrame:
    """Events of one type from users whose current plan is ``plan`` (exact match).

    A semi join: each event appears at most once however the users table looks.
    """
    on_plan = users.where(F.col("current_plan") == plan).select("user_id")
    return events_of_type(events, event_type).join(on_plan, "user_id", "left_semi")


def upgrade_candidates(events: DataFrame, users: DataFrame, percent: int = 100,
                       salt: str = "upgrade") -> DataFrame:
    """Distinct ``(user_id, session_id, anchor_time)`` of completions by Free users.

    With ``percent`` below 100, keeps the candidates whose hash bucket of
    ``salt|user_id|session_id`` is at most ``percent``: a repeatable sample
    in which a smaller percent is always contained in a larger one.
    """
    cands = (events_of_type(events, "play_complete")
             .select("user_id", "session_id", F.col("event_time").alias("anchor_time"))
             .distinct())
    if percent < 100:
        cands = cands.where(hash_bucket(salt, "user_id", "session_id") <= percent)
    free = users.where(F.col("current_plan") == FREE).select("user_id")
    return cands.join(free, "user_id", "left_semi")


def upgrade_events(candidates: DataFrame, log: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """One ``subscription_upgrade`` event per candidate, numbered after the log's
    highest id by ``(user_id, anchor_time, session_id)``; payload columns null."""
    rows = candidates.select(
        "user_id", "session_id",
        F.timestamp_add("SECOND", F.lit(delay_seconds), F.col("anchor_time")).alias("event_time"),
        "anchor_time")
    numbered = assign_ids(rows, log, "event_id", ["user_id", "anchor_time", "session_id"])
    return numbered.select(
        "event_id", "user_id", "session_id", "event_time",
        F.lit(UPGRADE).alias("event_type"),
        F.lit(None).cast("long").alias("content_id"),
        F.lit(None).cast("int").alias("watch_time_seconds"),
        F.lit(None).cast("decimal(5,2)").alias("percent_watched"),
        F.lit(None).cast("string").alias("search_query"),
    ).select(*LOG_COLUMNS)


def _history_rows(upgrades: DataFrame, history: DataFrame, reason: str,
                  as_of=None) -> DataFrame:
    change_time = F.col("event_time") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    rows = upgrades.select("user_id", "event_time", "event_id",
                           change_time.alias("change_time"))
    numbered = assign_ids(rows, history, "plan_change_id", ["user_id", "event_time", "event_id"])
    return numbered.select(
        "plan_change_id", "user_id", "change_time",
        F.lit(FREE).alias("from_plan"), F.lit(PREMIUM).alias("to_plan"),
        F.lit(reason).alias("change_reason"))


def record_plan_changes(events: DataFrame, history: DataFrame, as_of=None) -> DataFrame:
    """One Free-to-Premium change per distinct upgrade event, reason
    ``Engagement Upgrade``, ids after the history's highest by
    ``(user_id, event_time, event_id)``. ``as_of`` stamps a fixed change time."""
    upgrades = events_of_type(events, UPGRADE).dropDuplicates(["event_id"])
    return _history_rows(upgrades, history, ENGAGEMENT_UPGRADE, as_of)


def backfill_plan_history(events: DataFrame, history: DataFrame,
                          first_only: bool = False) -> DataFrame:
    """Recover changes for upgrade events of users with no history row at all.

    One row per distinct upgrade event (the earliest per user with
    ``first_only``), reason ``Recovered From Event Log``, at the event's time,
    numbered after the highest existing id. Appending the result and running
    again adds nothing, because those users then have history.
    """
    upgrades = (events_of_type(events, UPGRADE)
                .select("event_id", "user_id", "event_time")
                .dropDuplicates(["event_id"])
                .join(history.select("user_id"), "user_id", "left_anti"))
    if first_only:
        upgrades = upgrades.groupBy("user_id").agg(
            F.min(F.struct("event_time", "event_id")).alias("_f")).select(
            "user_id", "_f.event_time", "_f.event_id")
    return _history_rows(upgrades, history, RECOVERED)


def upgraded_users(events: DataFrame) -> DataFrame:
    """Distinct user ids with at least one upgrade event."""
    return events_of_type(events, UPGRADE).select("user_id").distinct()


def apply_upgrades(users: DataFrame, upgraders: DataFrame) -> DataFrame:
    """Set ``current_plan`` to Premium for the given user ids; every users row
    is kept once and nothing else changes, so applying it twice is a no-op."""
    flagged = upgraders.select("user_id").distinct().withColumn("_up", F.lit(True))
    return users.join(flagged, "user_id", "left").select(
        "user_id", "signup_datetime", "age_group", "region",
        F.when(F.col("_up"), F.lit(PREMIUM)).otherwise(F.col("current_plan")).alias("current_plan"),
        "is_active")


def users_without_history(users: DataFrame, history: DataFrame) -> DataFrame:
    return users.join(history.select("user_id"), "user_id", "left_anti")


def users_with_upgrade(users: DataFrame, events: DataFrame) -> DataFrame:
    return users.join(events_of_type(events, UPGRADE).select("user_id"), "user_id", "left_semi")


def derive_events(anchors: DataFrame, log: DataFrame, event_type: str, time_col: str,
                  order_by, delay_seconds: int = 0) -> DataFrame:
    """Shape rows of another table as new log events of ``event_type`` at
    ``time_col`` plus a delay, numbered after the log's highest id by ``order_by``.
    ``anchors`` must carry ``user_id`` and ``session_id``."""
    rows = anchors.withColumn(
        "event_time", F.timestamp_add("SECOND", F.lit(delay_seconds), F.col(time_col)))
    numbered = assign_ids(rows, log, "event_id", order_by)
    return numbered.select(
        "event_id", "user_id", "session_id", "event_time",
        F.lit(event_type).alias("event_type"),
        F.lit(None).cast("long").alias("content_id"),
        F.lit(None).cast("int").alias("watch_time_seconds"),
        F.lit(None).cast("decimal(5,2)").alias("percent_watched"),
        F.lit(None).cast("string").alias("search_query"))


def missing_app_opens(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """The ``app_open`` event each session lacks, at its start, numbered after
    the log's highest id by ``(session_start, session_id)``."""
    lacking = sessions.join(
        events_of_type(log, "app_open").select("session_id"), "session_id", "left_anti")
    return derive_events(lacking.select("session_id", "user_id", "session_start"), log,
                         "app_open", "session_start", ["session_start", "session_id"])
