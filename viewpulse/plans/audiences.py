"""Reports on who watches: audience slices, shared accounts and how well recommendations fit."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.columns import safe_ratio
from viewpulse.operators.overlaps import overlaps
from viewpulse.operators.plays import PLAY_START, play_summary, plays
from viewpulse.operators.recommend import recommend
from viewpulse.operators.relational import broadcast_if_small, one_row, shuffled_on
from viewpulse.sources.tables import load_table

UPGRADE = "subscription_upgrade"
DIMENSIONS = ["age_group", "region", "current_plan", "device_type"]


def audience_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, viewers, upgraded viewers and plays for every combination of age group,
    region, plan and device, with all subtotals.

    Sessions are first summed per account and device, and these sums per account. So each
    row that goes into a subtotal is one viewer there, and none has to be told apart.
    """
    events, sessions = load_table(spark, root, "user_events"), load_table(spark, root, "sessions")
    upgraded = events.where(F.col("event_type") == UPGRADE).select("user_id").distinct().withColumn("upgraded", F.lit(1))
    users = load_table(spark, root, "users").select("user_id", *DIMENSIONS[:3]).join(upgraded, "user_id", "left")
    played = play_summary(plays(events), "session_id").select("session_id", "plays", "completed_plays")
    sums = [F.sum(c).alias(c) for c in ("sessions", "plays", "completed_plays")]
    by_device = (sessions.select("session_id", "user_id", "device_type").join(played, "session_id", "left")
                 .withColumn("sessions", F.lit(1)).groupBy("user_id", "device_type").agg(*sums)
                 .join(shuffled_on(users, "user_id"), "user_id"))
    by_user = by_device.groupBy("user_id", *DIMENSIONS[:3], "upgraded").agg(*sums)

    def subtotals(rows: DataFrame, always: list[str]) -> DataFrame:
        sets = [[*c, *always] for n in range(4) for c in combinations(DIMENSIONS[:3], n)]
        dimensions = [*DIMENSIONS[:3], *always]
        split = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in dimensions])
        return rows.groupingSets(sets, *dimensions).agg(
            split.alias("split_by"), F.count("*").alias("viewers"), F.count("upgraded").alias("upgraded_viewers"), *sums)

    cube = subtotals(by_device, ["device_type"]).unionByName(subtotals(by_user, []), allowMissingColumns=True)
    # Without any sessions, the grand total would be a row of nothing.
    return cube.where("viewers > 0").select("split_by", *DIMENSIONS, "sessions", "viewers", "upgraded_viewers", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("plays", "completed_plays")])


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with two or more sessions in progress at once: how many sessions overlap,
    how many at most, and for how long."""
    seconds = F.make_dt_interval(secs=F.col("session_duration_seconds"))
    spans = load_table(spark, root, "sessions").select(
        "user_id", F.col("session_start").alias("event_time"),
        F.coalesce("session_end", F.col("session_start") + seconds).alias("end_time"))
    return overlaps(spans).where("most_at_once > 1").select(
        "user_id", "sessions", "overlapping_sessions", "most_at_once",
        (F.col("shared_micros") / 1_000_000).alias("shared_seconds"))


def evaluate_recommendations(spark: SparkSession, root: str, days: int = 14, n: int = 10) -> DataFrame:
    """How many viewers started a recommended title in the last ``days``, for personal
    lists made from what came before, and for lists of the most popular titles.

    Only viewers who then started a title new to them count, and lists leave out what
    they had started before.
    """
    events, titles = load_table(spark, root, "user_events"), load_table(spark, root, "titles")
    last = events.agg(F.to_date(F.max("event_time"))).first()[0]
    cut = F.date_sub(F.lit(last).cast("date"), days).cast("timestamp_ntz")
    catalog = broadcast_if_small(titles.select("content_id"))
    starts = events.where((F.col("event_type") == PLAY_START) & F.col("content_id").isNotNull()).join(
        catalog, "content_id", "left_semi")
    firsts = starts.groupBy("user_id", "content_id").agg(F.min("event_time").alias("first")).select(
        "user_id", "content_id", (F.col("first") < cut).alias("known"))
    tested = firsts.groupBy("user_id").agg(F.bool_or("known").alias("a"), F.bool_or(~F.col("known")).alias("b")).where(
        "a and b").select("user_id")
    popular = firsts.where("known").groupBy("content_id").agg(F.count("*").alias("viewers")).select(
        "content_id", F.row_number().over(Window.orderBy(F.desc("viewers"), "content_id")).alias("place"))
    # A title's place in a user's own list is its place among all, less the known titles before it.
    before = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    listed = firsts.join(tested, "user_id", "left_semi").join(broadcast_if_small(popular), "content_id").select(
        "user_id", "known", (F.col("place") - F.count_if("known").over(before)).alias("place"))
    popular_hits = listed.where(~F.col("known") & (F.col("place") <= n)).select("user_id").distinct()
    personal = recommend(events.where(F.col("event_time") < cut), titles, tested, n)
    personal_hits = firsts.where("not known").join(
        personal.select("user_id", "content_id"), ["user_id", "content_id"]).select("user_id").distinct()
    counts = one_row(*[df.agg(F.count("*").alias(name)) for df, name in (
        (tested, "test_users"), (popular_hits, "popular_hits"), (personal_hits, "personal_hits"))])
    return counts.select("test_users", "popular_hits", safe_ratio("popular_hits", "test_users").alias("popular_hit_rate"),
                         "personal_hits", safe_ratio("personal_hits", "test_users").alias("personal_hit_rate"))
