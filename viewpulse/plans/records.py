"""Row-level lookups over the log: joins, plan state, samples, numbering and
the lifecycle steps that return new rows without writing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import hash_bucket
from viewpulse.operators import lifecycle
from viewpulse.operators.numbering import number_rows
from viewpulse.operators.plan_state import plan_intervals as intervals_of
from viewpulse.operators.plan_state import with_plan_at
from viewpulse.operators.relational import first_action as first_action_of
from viewpulse.operators.relational import plays_with_context as star_join
from viewpulse.operators.sampling import sample_by_key, sample_by_rule
from viewpulse.plans.catalog import SEGMENT_RATES, segment_rules, starts_with_segment_inputs
from viewpulse.sources.tables import distinct_events, load_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def first_action(spark: SparkSession, root: str) -> DataFrame:
    """Earliest browse or search per (session_id, user_id)."""
    return first_action_of(_t(spark, root, "user_events"))


def plays_with_context(spark: SparkSession, root: str) -> DataFrame:
    """Each play start with the viewer's plan, the session's device and the title's length."""
    starts = distinct_events(_t(spark, root, "user_events")
                             .where(F.col("event_type") == "play_start")
                             .select("event_id", "user_id", "session_id", "content_id",
                                     "event_time"))
    j = star_join(starts, _t(spark, root, "users"), _t(spark, root, "sessions"),
                  _t(spark, root, "titles"))
    return j.select("event_id", "user_id", "session_id", "content_id", "event_time",
                    "current_plan", "device_type", "duration_minutes")


def events_for_plan(spark: SparkSession, root: str, event_type: str = "play_complete",
                    plan: str = "Free") -> DataFrame:
    """Events of one type by users currently on one plan."""
    e = distinct_events(lifecycle.events_of_type(_t(spark, root, "user_events"), event_type)
                        .select("event_id", "user_id", "session_id", "event_time", "event_type"))
    return lifecycle.events_for_plan(e, _t(spark, root, "users"), event_type, plan).select(
        "event_id", "user_id", "session_id", "event_time")


def users_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Users with no plan change on record."""
    return lifecycle.users_without_history(
        _t(spark, root, "users"), _t(spark, root, "plan_history")).select(
        "user_id", "current_plan")


def users_with_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least one upgrade event, once each."""
    return lifecycle.users_with_upgrade(
        _t(spark, root, "users"), _t(spark, root, "user_events")).select(
        "user_id", "current_plan")


def daily_sessions_gapfree(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per calendar day over an unbroken run of dates."""
    s = _t(spark, root, "sessions").select(F.to_date("session_start").alias("day"))
    per_day = s.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"))
    spine = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(
        F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"))


def gapfree_event_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event numbered 1..N by (event_time, event_id), with no gaps."""
    e = distinct_events(_t(spark, root, "user_events").select("event_id", "event_time"))
    return number_rows(e, ["event_time", "event_id"], "seq").select("event_id", "seq")


def hash_buckets(spark: SparkSession, root: str, salt: str = "exp1", n: int = 100) -> DataFrame:
    """A stable experiment bucket 1..n per user from a salted hash of the key."""
    return _t(spark, root, "users").select("user_id",
                                           hash_bucket(salt, "user_id", n=n).alias("bucket"))


def sample_users_by_key(spark: SparkSession, root: str, percent: int = 10,
                        salt: str = "holdout") -> DataFrame:
    """A repeatable holdout of ``percent`` of users by hashed key."""
    return sample_by_key(_t(spark, root, "users"), ["user_id"], percent, salt).select(
        "user_id", "bucket")


def sample_plays_by_rule(spark: SparkSession, root: str, salt: str = "completion") -> DataFrame:
    """Play starts kept at a per-segment rate set by plan and device."""
    j = starts_with_segment_inputs(spark, root)
    return sample_by_rule(j, ["event_id"], segment_rules(SEGMENT_RATES), salt).select(
        "event_id", "rate", "bucket")


def plan_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each play start with the viewer's plan at the moment of the play."""
    raw = (_t(spark, root, "user_events").where(F.col("event_type") == "play_start")
           .select("event_id", "user_id", "event_time"))
    users = _t(spark, root, "users").select("user_id", "current_plan")
    return with_plan_at(distinct_events(raw), "event_time", _t(spark, root, "plan_history"),
                        users, hot_from=raw).select(
        "event_id", "user_id", "event_time", "plan")


def plan_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The change log as half-open validity intervals per user."""
    return intervals_of(_t(spark, root, "plan_history")).select(
        "user_id", "plan_change_id", "plan", "valid_from", "valid_to")


def upgrade_candidates(spark: SparkSession, root: str, percent: int = 100) -> DataFrame:
    """Session-level completions by currently Free users that could anchor an upgrade."""
    return lifecycle.upgrade_candidates(_t(spark, root, "user_events"),
                                        _t(spark, root, "users"), percent)


def upgrade_events(spark: SparkSession, root: str) -> DataFrame:
    """One upgrade event per candidate, numbered after the log's highest id."""
    events = _t(spark, root, "user_events")
    cands = lifecycle.upgrade_candidates(events, _t(spark, root, "users"))
    return lifecycle.upgrade_events(cands, events)


def record_plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """One Free-to-Premium change per upgrade event, numbered after the highest change id."""
    return lifecycle.record_plan_changes(_t(spark, root, "user_events"),
                                         _t(spark, root, "plan_history"))


def missing_app_opens(spark: SparkSession, root: str) -> DataFrame:
    """The app_open event each session lacks (new rows only, not written)."""
    return lifecycle.missing_app_opens(_t(spark, root, "sessions"),
                                       _t(spark, root, "user_events"))
