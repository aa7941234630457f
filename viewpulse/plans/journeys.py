"""Reports on how viewers move: between actions, titles and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.columns import micros_of, safe_ratio
from viewpulse.operators import journeys
from viewpulse.operators.plan_state import CHANGE_ORDER, with_plan_at
from viewpulse.operators.plays import PLAY_COMPLETE, PLAY_START, play_viewers
from viewpulse.operators.relational import broadcast_if_small
from viewpulse.sources.tables import load_table

UPGRADE, FREE, PREMIUM = "subscription_upgrade", "Free", "Premium"
DAY_MICROS = 86_400 * 1_000_000


def journey_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each kind of action follows another in a session, and where sessions
    begin and end (null), with the share among all that follow and the mean time between."""
    steps = journeys.transitions(load_table(spark, root, "user_events"))
    total = F.sum("n").over(Window.partitionBy("from_type"))
    inside = F.col("from_type").isNotNull() & F.col("to_type").isNotNull()
    return steps.select(
        "from_type", "to_type", F.col("n").alias("transitions"), safe_ratio(F.col("n"), total).alias("share"),
        F.when(inside, F.col("micros") / F.col("n") / 1_000_000).alias("mean_seconds"))


def upgrade_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per title: how often it was finished, and how many upgrades came right after it."""
    found = journeys.credited(load_table(spark, root, "user_events"), PLAY_COMPLETE, UPGRADE)
    titles = load_table(spark, root, "titles").select("content_id", "title")
    return found.join(broadcast_if_small(titles), "content_id", "left").select(
        "content_id", "title", F.col("causes").alias("completions"), F.col("effects").alias("upgrades"),
        safe_ratio("effects", "causes").alias("upgrade_rate"))


def title_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: the share of a title's viewers who start another title within seven days."""
    starts = load_table(spark, root, "user_events").where(
        (F.col("event_type") == PLAY_START) & F.col("content_id").isNotNull())
    titles = load_table(spark, root, "titles").select("content_id", "genre")
    viewers = journeys.returned_for_another(starts).join(broadcast_if_small(titles), "content_id")
    return viewers.groupBy("genre").agg(
        F.count("*").alias("title_viewers"), F.count_if("returned").alias("retained_viewers")).select(
        "*", safe_ratio("retained_viewers", "title_viewers").alias("retention_rate"))


def also_watched(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per title, the ``n`` others whose audience overlaps most with its own, in relation
    to all viewers of the two."""
    titles = broadcast_if_small(load_table(spark, root, "titles").select("content_id"))
    viewers = play_viewers(load_table(spark, root, "user_events")).join(titles, "content_id", "left_semi")
    sizes = viewers.groupBy("content_id").agg(F.count("*").alias("size"))
    others = sizes.select(F.col("content_id").alias("other_content_id"), F.col("size").alias("other_size"))
    pairs = (journeys.audience_overlap(viewers).join(broadcast_if_small(sizes), "content_id")
             .join(broadcast_if_small(others), "other_content_id"))
    similarity = F.col("shared_viewers") / (F.col("size") + F.col("other_size") - F.col("shared_viewers"))
    both = pairs.select(similarity.alias("similarity"), "shared_viewers", F.explode(F.array(
        F.struct("content_id", "other_content_id"),
        F.struct(F.col("other_content_id").alias("content_id"), F.col("content_id").alias("other_content_id"))))
        .alias("pair")).select("pair.*", "shared_viewers", "similarity")
    best = Window.partitionBy("content_id").orderBy(F.desc("similarity"), F.desc("shared_viewers"), "other_content_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "content_id", "rank", "other_content_id", "shared_viewers", "similarity")


def time_to_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """A survival curve: per full day since their first event, the users who may still
    upgrade, those who do, and the estimated share still on Free after it.

    Users who haven't upgraded count for as long as they have been seen.
    """
    events = load_table(spark, root, "user_events").select("user_id", "event_type", micros_of("event_time").alias("us"))
    per_user = events.groupBy("user_id").agg(
        F.min("us").alias("begin"), F.min(F.when(F.col("event_type") == UPGRADE, F.col("us"))).alias("upgrade"))
    end = events.agg(F.max("us")).first()[0]
    users = load_table(spark, root, "users").select("user_id", "current_plan")
    covered = per_user.join(users, "user_id").where((F.col("current_plan") == FREE) | F.col("upgrade").isNotNull())
    length = F.floor((F.coalesce("upgrade", F.lit(end).cast("long")) - F.col("begin")) / DAY_MICROS).cast("int")
    lengths = covered.groupBy(length.alias("day")).agg(
        F.count("*").alias("users"), F.count("upgrade").alias("upgraded"))
    days = lengths.agg(F.max("day").alias("last")).where("last is not null").select(
        F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    # One row per day of the log from here on, so these windows stay small.
    still = F.sum(F.coalesce("users", F.lit(0))).over(Window.orderBy(F.desc("day")))
    curve = days.join(lengths, "day", "left").select(
        "day", still.alias("at_risk"), F.coalesce("upgraded", F.lit(0)).cast("long").alias("upgraded"))
    return curve.withColumn("still_free", F.product(1 - F.col("upgraded") / F.col("at_risk")).over(Window.orderBy("day")))


def plan_downgrades_share(spark: SparkSession, root: str) -> DataFrame:
    """Per date: users on Premium when it starts, and how many of them are moved to Free.

    A sweep over the days with changes: each adds a user to the Premium base of the
    next day or takes one from it, so there is never a row per user and day.
    """
    history, users = load_table(spark, root, "plan_history"), load_table(spark, root, "users")
    order = F.struct(*CHANGE_ORDER)
    downgrade = (F.col("from_plan") == PREMIUM) & (F.col("to_plan") == FREE)
    changes = history.groupBy("user_id", F.to_date("change_time").alias("day")).agg(
        F.min_by("from_plan", order).alias("first"), F.max_by("to_plan", order).alias("last"),
        F.bool_or(downgrade).alias("downgraded"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    was = F.coalesce(F.lag("last").over(by_day), F.col("first")) == PREMIUM
    changes = changes.select("day", (F.row_number().over(by_day) == 1).alias("begins"), was.alias("was"),
                             (F.col("last") == PREMIUM).alias("is"), "downgraded")
    moved = changes.groupBy("day").agg(
        F.count_if(F.col("begins") & F.col("was")).alias("began"),
        (F.count_if("is") - F.count_if("was")).alias("added"),
        F.count_if(F.col("was") & F.col("downgraded")).alias("downgraded_users"))
    unchanged = users.where(F.col("current_plan") == PREMIUM).select("user_id").distinct().join(
        history.select("user_id"), "user_id", "left_anti").count()
    days = moved.agg(F.min("day").alias("a"), F.max("day").alias("z")).where("a is not null").select(
        F.explode(F.sequence("a", "z")).alias("day"))
    joined = days.join(moved, "day", "left").na.fill(0)
    began = F.sum("began").over(Window.partitionBy())
    added = F.sum("added").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return joined.select("day", (F.lit(unchanged) + began + F.coalesce(added, F.lit(0))).alias("premium_users"),
                         "downgraded_users").select(
        "*", safe_ratio("downgraded_users", "premium_users").alias("downgrade_share"))


def ad_load_return(spark: SparkSession, root: str) -> DataFrame:
    """Free viewers' sessions with a play, by number of ads shown: how many of their viewers
    are back, and how many upgrade, within a week."""
    events, sessions = load_table(spark, root, "user_events"), load_table(spark, root, "sessions")
    starts = sessions.select("session_id", "user_id", F.col("session_start").alias("event_time"))
    upgrades = events.where(F.col("event_type") == UPGRADE).select("user_id", "event_time")
    followed = journeys.with_next(starts, upgrades)
    played = events.where(F.col("event_type").isin(PLAY_START, "ad_start")).groupBy("session_id").agg(
        F.bool_or(F.col("event_type") == PLAY_START).alias("played"),
        F.count_distinct(F.when(F.col("event_type") == "ad_start", F.col("event_id"))).alias("ads"))
    free = with_plan_at(followed.join(played.where("played"), "session_id"), "event_time",
                        load_table(spark, root, "plan_history"),
                        load_table(spark, root, "users").select("user_id", "current_plan"), hot_from=starts)
    return free.where(F.col("plan") == FREE).groupBy("ads").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("next_session") <= journeys.WEEK_MICROS).alias("returned_sessions"),
        F.count_if(F.col("next_upgrade") <= journeys.WEEK_MICROS).alias("upgraded_sessions")).select(
        "ads", "sessions", "returned_sessions", safe_ratio("returned_sessions", "sessions").alias("return_rate"),
        "upgraded_sessions", safe_ratio("upgraded_sessions", "sessions").alias("upgrade_rate"))
