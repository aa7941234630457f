"""Engagement, monetization and subscription metrics.

Each function takes ``(spark, root)``, reads the tables under ``root`` and
returns the metric as a DataFrame. Plays are built with idempotent aggregates
(see ``viewpulse.operators.plays``), so redelivered copies of an event never
need a separate de-duplication pass; counts of events use the event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.columns import band, safe_ratio, week_start
from viewpulse.operators.funnel import VIEWING_STEPS, funnel_counts, sessions_by_step, steps_reached
from viewpulse.operators.plan_state import with_plan_at
from viewpulse.operators.plays import PLAY_START, ads_by_play, play_summary, play_viewers, plays
from viewpulse.operators.relational import broadcast_if_small, one_row, tasks_for
from viewpulse.operators.sampling import step_latency as latency_by_pair
from viewpulse.sources.tables import distinct_events, load_table

UPGRADE = "subscription_upgrade"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching each step from opening the app to finishing a title,
    with step rate, drop-off and overall rate."""
    return funnel_counts(_t(spark, root, "user_events"), VIEWING_STEPS).orderBy("step")


def funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    """The viewing funnel per session device (null devices form a group)."""
    events = _t(spark, root, "user_events")
    sessions = _t(spark, root, "sessions").select("session_id", "device_type")
    # Sessions with events but without the first step count for their device, with nothing reached.
    tasks = tasks_for(events)
    seen = events.select("session_id").repartition(tasks, "session_id").distinct()
    reached = (sessions.repartition(tasks, "session_id").join(seen, "session_id", "left_semi")
               .join(steps_reached(events, VIEWING_STEPS), "session_id", "left"))
    counts = sessions_by_step(reached, VIEWING_STEPS, "device_type")
    first = F.first("sessions").over(Window.partitionBy("device_type").orderBy("step"))
    return counts.select("device_type", F.col("step").cast("int").alias("step"), F.col("sessions").cast("long"),
                         safe_ratio(F.col("sessions"), first).alias("overall_rate"))


def completion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of plays watched to at least 80 percent and share with a completion event."""
    s = play_summary(plays(_t(spark, root, "user_events")))
    return s.select(
        F.col("plays").cast("long"), F.col("completed_plays").cast("long"),
        safe_ratio("completed_plays", "plays").alias("completion_rate"),
        F.col("plays_with_complete").cast("long"),
        safe_ratio("plays_with_complete", "plays").alias("complete_event_rate"),
        "watch_seconds")


def _free_plays(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Plays tagged with the viewer's plan at play time, and the event log."""
    events = _t(spark, root, "user_events")
    history = _t(spark, root, "plan_history")
    users = _t(spark, root, "users").select("user_id", "current_plan")
    p = plays(events).select("session_id", "content_id", "user_id", "play_time")
    starts = events.where(F.col("event_type") == PLAY_START).select("user_id")
    return with_plan_at(p, "play_time", history, users, hot_from=starts), events


def ad_exposure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of Free-plan plays (plan at play time) that showed at least one ad."""
    tagged, events = _free_plays(spark, root)
    free = tagged.where(F.col("plan") == "Free")
    j = free.join(ads_by_play(events), ["session_id", "content_id"], "left")
    return j.agg(F.count(F.lit(1)).alias("free_plays"),
                 F.count_if(F.col("ads") > 0).alias("free_plays_with_ad")).select(
        "free_plays", "free_plays_with_ad",
        safe_ratio("free_plays_with_ad", "free_plays").alias("ad_exposure_rate"))


def upgrade_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of users who began on Free (Free now, or upgraded) that upgraded."""
    events = _t(spark, root, "user_events")
    users = _t(spark, root, "users").select("user_id", "current_plan")
    per_user = events.groupBy("user_id").agg(
        F.bool_or(F.col("event_type") == UPGRADE).alias("upgraded"))
    j = users.join(per_user, "user_id").where(
        (F.col("current_plan") == "Free") | F.col("upgraded"))
    return j.agg(F.count(F.lit(1)).alias("eligible_users"),
                 F.count_if("upgraded").alias("converted_users")).select(
        "eligible_users", "converted_users",
        safe_ratio("converted_users", "eligible_users").alias("conversion_rate"))


def watchlist_intent(spark: SparkSession, root: str) -> DataFrame:
    """How often viewed titles are added to the watchlist, and how often added
    titles are later started by the same user."""
    events = _t(spark, root, "user_events").where(F.col("content_id").isNotNull())
    et = F.col("event_type")
    viewed = (events.where(et.isin("content_view", "add_watchlist"))
              .groupBy("session_id", "content_id")
              .agg(F.bool_or(et == "content_view").alias("v"),
                   F.bool_or(et == "add_watchlist").alias("a"))
              .where("v")
              .agg(F.count(F.lit(1)).alias("viewed_pairs"),
                   F.count_if("a").alias("viewed_pairs_added")))
    added = (events.where(et.isin("add_watchlist", PLAY_START))
             .groupBy("user_id", "content_id")
             .agg(F.min(F.when(et == "add_watchlist", F.col("event_time"))).alias("first_add"),
                  F.max(F.when(et == PLAY_START, F.col("event_time"))).alias("last_start"))
             .where(F.col("first_add").isNotNull())
             .agg(F.count(F.lit(1)).alias("added_pairs"),
                  F.count_if(F.col("last_start") >= F.col("first_add"))
                  .alias("added_pairs_played")))
    return one_row(viewed, added).select(
        F.col("viewed_pairs").cast("long"), F.col("viewed_pairs_added").cast("long"),
        safe_ratio("viewed_pairs_added", "viewed_pairs").alias("add_rate"),
        F.col("added_pairs").cast("long"), F.col("added_pairs_played").cast("long"),
        safe_ratio("added_pairs_played", "added_pairs").alias("follow_through_rate"))


def _session_plays(events: DataFrame) -> DataFrame:
    """Per session: plays, completed plays and watch seconds."""
    return play_summary(plays(events), "session_id")


def device_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per device: sessions, mean length, events per session, plays, completion
    rate and watch seconds."""
    events = _t(spark, root, "user_events")
    sessions = _t(spark, root, "sessions").select(
        "session_id", "device_type", "session_duration_seconds")
    ev_counts = (events.select("session_id", "event_id").distinct()
                 .groupBy("session_id").agg(F.count(F.lit(1)).alias("events")))
    j = (sessions.join(ev_counts, "session_id", "left")
         .join(_session_plays(events), "session_id", "left"))
    g = j.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("session_duration_seconds").alias("mean_duration_seconds"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        F.coalesce(F.sum("completed_plays"), F.lit(0)).alias("completed_plays"),
        F.coalesce(F.sum("watch_seconds"), F.lit(0)).alias("watch_seconds"))
    return g.select(
        "device_type", F.col("sessions").cast("long"),
        F.col("mean_duration_seconds").cast("double"),
        safe_ratio("events", "sessions").alias("events_per_session"),
        F.col("plays").cast("long"),
        safe_ratio("completed_plays", "plays").alias("completion_rate"),
        F.col("watch_seconds").cast("long"))


def engagement_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per day of session start: active users, sessions, plays, completed plays
    and watch seconds."""
    events = _t(spark, root, "user_events")
    sessions = _t(spark, root, "sessions").select(
        "session_id", "user_id", F.to_date("session_start").alias("day"))
    j = sessions.join(_session_plays(events), "session_id", "left")
    return j.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("plays"),
        F.coalesce(F.sum("completed_plays"), F.lit(0)).cast("long").alias("completed_plays"),
        F.coalesce(F.sum("watch_seconds"), F.lit(0)).cast("long").alias("watch_seconds"),
    ).select("day", F.col("active_users").cast("long"), F.col("sessions").cast("long"),
             "plays", "completed_plays", "watch_seconds")


def _first_upgrades(events: DataFrame) -> DataFrame:
    """Per user: the date of the earliest upgrade event."""
    return (events.where(F.col("event_type") == UPGRADE).groupBy("user_id")
            .agg(F.to_date(F.min("event_time")).alias("day")))


def _day_spine(events: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest event date (empty log: no rows)."""
    bounds = events.agg(F.to_date(F.min("event_time")).alias("lo"),
                        F.to_date(F.max("event_time")).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))


def subscription_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per date without gaps: first-time upgraders and the running Premium total,
    starting from users who began Premium."""
    events = _t(spark, root, "user_events")
    users = _t(spark, root, "users").select("user_id", "current_plan")
    firsts = _first_upgrades(events)
    base = (users.where(F.col("current_plan") == "Premium")
            .join(firsts, "user_id", "left_anti").count())
    per_day = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("new_upgraders"))
    days = _day_spine(events).join(per_day, "day", "left").select(
        "day", F.coalesce("new_upgraders", F.lit(0)).cast("long").alias("new_upgraders"))
    running = F.sum("new_upgraders").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(
        "day", "new_upgraders", (F.lit(base) + running).cast("long").alias("premium_total"))


def device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, distinct users and share of all sessions per stored device value."""
    sessions = _t(spark, root, "sessions")
    g = sessions.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"))
    total = F.sum("sessions").over(Window.partitionBy())
    return g.select("device_type", F.col("sessions").cast("long"), F.col("users").cast("long"),
                    safe_ratio(F.col("sessions"), total).alias("session_share"))


def monetization(spark: SparkSession, root: str) -> DataFrame:
    """Per date: Free-plan plays, their ad starts, ads per Free play and
    first-time upgraders."""
    tagged, events = _free_plays(spark, root)
    free = tagged.where(F.col("plan") == "Free").join(
        ads_by_play(events), ["session_id", "content_id"], "left")
    play_days = free.groupBy(F.to_date("play_time").alias("day")).agg(
        F.count(F.lit(1)).alias("free_plays"),
        F.coalesce(F.sum("ads"), F.lit(0)).alias("ad_starts"))
    up_days = _first_upgrades(events).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_upgraders"))
    j = play_days.join(up_days, "day", "full")
    return j.select(
        "day",
        F.coalesce("free_plays", F.lit(0)).cast("long").alias("free_plays"),
        F.coalesce("ad_starts", F.lit(0)).cast("long").alias("ad_starts"),
        safe_ratio(F.coalesce("ad_starts", F.lit(0)), F.coalesce("free_plays", F.lit(0)))
        .alias("ads_per_free_play"),
        F.coalesce("new_upgraders", F.lit(0)).cast("long").alias("new_upgraders"))


def completion_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Plays, completion rate and watch seconds per catalog genre."""
    titles = _t(spark, root, "titles").select("content_id", "genre")
    p = plays(_t(spark, root, "user_events")).join(broadcast_if_small(titles), "content_id")
    s = play_summary(p, "genre")
    return s.select("genre", F.col("plays").cast("long"), F.col("completed_plays").cast("long"),
                    safe_ratio("completed_plays", "plays").alias("completion_rate"),
                    "watch_seconds")


def _title_stats(events: DataFrame) -> DataFrame:
    """Per title: plays, viewers, completed plays and watch seconds."""
    s = play_summary(plays(events), "content_id")
    viewers = play_viewers(events).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("viewers"))
    return s.join(viewers, "content_id", "left")


def watch_time_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Per played title: plays, distinct viewers, completed plays and watch seconds."""
    s = _title_stats(_t(spark, root, "user_events"))
    return s.select("content_id", F.col("plays").cast("long"),
                    F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
                    F.col("completed_plays").cast("long"), "watch_seconds")


def top_titles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most played titles (ties by smaller id) with distinct viewers."""
    events = _t(spark, root, "user_events")
    starts = events.where((F.col("event_type") == PLAY_START) & F.col("content_id").isNotNull())
    per_title = (starts.select("session_id", "content_id").distinct()
                 .groupBy("content_id").agg(F.count(F.lit(1)).alias("plays")))
    top = per_title.orderBy(F.col("plays").desc(), F.col("content_id").asc()).limit(n)
    viewers = (play_viewers(events).join(F.broadcast(top.select("content_id")), "content_id")
               .groupBy("content_id").agg(F.count(F.lit(1)).alias("viewers")))
    titles = _t(spark, root, "titles").select("content_id", "title")
    ranked = (top.join(viewers, "content_id", "left")
              .join(titles.join(F.broadcast(top.select("content_id")), "content_id"),
                    "content_id", "left"))
    rank = F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("content_id")))
    return ranked.select(rank.cast("int").alias("rank"), "content_id", "title",
                         F.col("plays").cast("long"),
                         F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Searches, sessions and users per normalized search term (trimmed,
    inner white space collapsed, lower-cased)."""
    events = _t(spark, root, "user_events")
    searches = distinct_events(
        events.where(F.col("event_type") == "search")
        .select("event_id", "session_id", "user_id", "search_query"))
    t = searches.select("event_id", "session_id", "user_id",
                        normalized_term().alias("term")).where(
        F.col("term").isNotNull() & (F.length("term") > 0))
    return t.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"))


def user_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per account: sessions, events, plays, completions, watch seconds,
    first and last activity, and whether it ever upgraded."""
    users = _t(spark, root, "users").select("user_id", "current_plan")
    sessions = _t(spark, root, "sessions").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"))
    events = _t(spark, root, "user_events")
    ev = (events.select("user_id", "event_id", "event_time", "event_type")
          .groupBy("user_id", "event_id")
          .agg(F.min("event_time").alias("t"),
               F.bool_or(F.col("event_type") == UPGRADE).alias("up"))
          .groupBy("user_id")
          .agg(F.count(F.lit(1)).alias("events"), F.min("t").alias("first_seen"),
               F.max("t").alias("last_seen"), F.bool_or("up").alias("upgraded")))
    pl = play_summary(plays(events, keys=("user_id", "session_id", "content_id")), "user_id")
    j = users.join(sessions, "user_id", "left").join(ev, "user_id", "left").join(
        pl, "user_id", "left")
    return j.select(
        "user_id", "current_plan",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("completed_plays", F.lit(0)).cast("long").alias("completed_plays"),
        F.coalesce("watch_seconds", F.lit(0)).cast("long").alias("watch_seconds"),
        "first_seen", "last_seen",
        F.coalesce("upgraded", F.lit(False)).alias("upgraded"))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention: users by week of first session, and how many of them had
    sessions in each later week (weeks start on Monday)."""
    sessions = _t(spark, root, "sessions")
    week = week_start("session_start")
    user_weeks = sessions.select("user_id", week.alias("week")).distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    last_week = sessions.agg(week_start(F.max("session_start"))).first()[0]
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_weeks.join(cohorts, "user_id")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("active_users")))
    if last_week is None:
        last_week = "1970-01-05"
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0),
                             (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int")))
        .alias("week_offset"))
    j = grid.join(active, ["cohort_week", "week_offset"], "left")
    return j.select(
        "cohort_week", F.col("week_offset").cast("int"), F.col("cohort_size").cast("long"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        safe_ratio(F.coalesce("active_users", F.lit(0)), F.col("cohort_size")).alias("retention"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: events, events arriving over an hour late, the largest
    lag and the late share, to size streaming lateness allowances."""
    events = distinct_events(_t(spark, root, "user_events").select(
        "event_id", "event_time", "received_at"))
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) / 1e6
    g = events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > 3600).alias("late_events"),
        F.max(lag).alias("max_lag_seconds"))
    return g.select("day", F.col("events").cast("long"), F.col("late_events").cast("long"),
                    F.col("max_lag_seconds").cast("double"),
                    safe_ratio("late_events", "events").alias("share_late"))


def plan_downgrades(spark: SparkSession, root: str) -> DataFrame:
    """Per date of change: Premium-to-Free changes in the log and the distinct
    users they affect (support reversals), to watch churn back to Free."""
    history = _t(spark, root, "plan_history")
    down = history.where((F.col("from_plan") == "Premium") & (F.col("to_plan") == "Free"))
    return down.groupBy(F.to_date("change_time").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("downgrades"),
        F.count_distinct("user_id").cast("long").alias("users"))


def ad_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per session device: Free-plan plays (plan at play time), their ad starts,
    ads per play, and how many plays showed no ad, one, two, or three or more."""
    tagged, events = _free_plays(spark, root)
    sessions = _t(spark, root, "sessions").select("session_id", "device_type")
    free = (tagged.where(F.col("plan") == "Free")
            .join(ads_by_play(events), ["session_id", "content_id"], "left")
            .join(sessions, "session_id", "left")
            .withColumn("ads", F.coalesce("ads", F.lit(0))))
    g = free.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("free_plays"),
        F.sum("ads").alias("ad_starts"),
        F.count_if(F.col("ads") == 0).alias("plays_0_ads"),
        F.count_if(F.col("ads") == 1).alias("plays_1_ad"),
        F.count_if(F.col("ads") == 2).alias("plays_2_ads"),
        F.count_if(F.col("ads") >= 3).alias("plays_3_plus_ads"))
    return g.select("device_type", F.col("free_plays").cast("long"),
                    F.col("ad_starts").cast("long"),
                    safe_ratio("ad_starts", "free_plays").alias("ads_per_play"),
                    *[F.col(c).cast("long") for c in
                      ("plays_0_ads", "plays_1_ad", "plays_2_ads", "plays_3_plus_ads")])


# Session length bands: inclusive upper bounds in seconds and their labels;
# sessions still open (no duration) are labelled "open".
SESSION_BOUNDS = [30, 600, 1800, 3600]
SESSION_BANDS = ["bounce", "short", "medium", "long", "very_long"]


def session_length_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per session device and length band: sessions, distinct users, plays and
    events per session, to see how engagement grows with session length."""
    events = _t(spark, root, "user_events")
    sessions = _t(spark, root, "sessions").select(
        "session_id", "user_id", "device_type",
        F.coalesce(band("session_duration_seconds", SESSION_BOUNDS, SESSION_BANDS),
                   F.lit("open")).alias("band"))
    ev_counts = (events.select("session_id", "event_id").distinct()
                 .groupBy("session_id").agg(F.count(F.lit(1)).alias("events")))
    j = (sessions.join(ev_counts, "session_id", "left")
         .join(_session_plays(events).select("session_id", "plays"), "session_id", "left"))
    g = j.groupBy("device_type", "band").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"))
    return g.select("device_type", "band", F.col("sessions").cast("long"),
                    F.col("users").cast("long"), F.col("plays").cast("long"),
                    safe_ratio("events", "sessions").alias("events_per_session"))


def normalized_term(col: str = "search_query"):
    """Search text trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(
        F.regexp_replace(F.col(col), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""),
        r"\p{IsWhite_Space}+", " "))


def search_to_play(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized search term: searches, and how many were followed in the
    same session by a content view and by a play start at or after the search."""
    events = _t(spark, root, "user_events")
    et = F.col("event_type")
    searches = distinct_events(
        events.where(et == "search").select("event_id", "session_id", "event_time",
                                            "search_query"))
    later = (events.where(et.isin("content_view", PLAY_START)).groupBy("session_id").agg(
        F.max(F.when(et == "content_view", F.col("event_time"))).alias("last_view"),
        F.max(F.when(et == PLAY_START, F.col("event_time"))).alias("last_start")))
    t = (searches.select("event_id", "session_id", "event_time",
                         normalized_term().alias("term"))
         .where(F.col("term").isNotNull() & (F.length("term") > 0))
         .join(later, "session_id", "left"))
    g = t.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("last_view") >= F.col("event_time")).alias("with_view"),
        F.count_if(F.col("last_start") >= F.col("event_time")).alias("with_play"))
    return g.select("term", F.col("searches").cast("long"),
                    F.col("with_view").cast("long").alias("searches_with_view"),
                    F.col("with_play").cast("long").alias("searches_with_play"),
                    safe_ratio("with_play", "searches").alias("play_rate"))


def step_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between funnel steps per session, summarised per step pair."""
    return latency_by_pair(_t(spark, root, "user_events"))
