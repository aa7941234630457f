"""Unwatched-title recommendations from everyone's viewing.

Titles are ranked by how many plays they drew, overall and within each genre.
The best-ranked titles that a user has never started, overall and from their
most-watched genres, are the candidates. They are ordered by plays times how much
more than others the user watches the title's genre. That factor is held near 1 until
a user has started many titles, so a few starts don't outweigh what everyone watches.

Skipping watched titles is exact without pairing users with titles: in a
ranked list, the k-th title a user has not watched sits at rank
``k + #{watched title i : rank_i - i < k}``, where watched titles are numbered
i = 1, 2, ... in rank order (``rank_i - i`` counts the unwatched titles ranked
above title i). So per user and list one row with ``n`` such counts is kept, and the
output is ``n`` rows per list. Titles' names are added to the result only. Windows run over one user's genres or watched titles,
which the catalog bounds, never over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.operators.plays import PLAY_START
from viewpulse.operators.relational import tasks_for

POPULAR = "popular"

# Titles a user must have started for their own taste to count as much as everyone's.
TASTE_WEIGHT = 20

# Largest catalog whose ranked lists are broadcast to every executor.
CATALOG_BROADCAST_MAX = 1_000_000


def ranked_titles(events: DataFrame, titles: DataFrame) -> DataFrame:
    """Catalog titles with plays, overall rank and rank within genre."""
    starts = events.where((F.col("event_type") == PLAY_START) & F.col("content_id").isNotNull())
    pop = (starts.select("session_id", "content_id").distinct()
           .groupBy("content_id").agg(F.count(F.lit(1)).alias("plays")))
    catalog = titles.select("content_id", "title", "genre").dropDuplicates(["content_id"])
    t = catalog.join(pop, "content_id", "left").fillna(0, ["plays"])
    order = [F.col("plays").desc(), F.col("content_id").asc()]
    return t.select(
        "*",
        F.row_number().over(Window.orderBy(*order)).alias("overall_rank"),
        F.row_number().over(Window.partitionBy("genre").orderBy(*order)).alias("genre_rank"))


def ranked_lists(ranked: DataFrame) -> DataFrame:
    """Every ranked list as rows (list_key, rank, content_id, title, genre, plays)."""
    by_genre = ranked.where(F.col("genre").isNotNull()).select(
        F.concat(F.lit("genre:"), "genre").alias("list_key"), F.col("genre_rank").alias("rank"),
        "content_id", "title", "genre", "plays")
    overall = ranked.select(F.lit(POPULAR).alias("list_key"), F.col("overall_rank").alias("rank"),
                            "content_id", "title", "genre", "plays")
    return by_genre.unionByName(overall)


def recommend(events: DataFrame, titles: DataFrame, users: DataFrame, n: int = 10,
              top_genres: int = 3) -> DataFrame:
    """Up to ``n`` unwatched titles per account in ``users``: user_id, rank,
    content_id, title, genre and source (``genre`` or ``popular``)."""
    # The ranked lists have one or two rows per catalog title, so one count of
    # the catalog bounds both broadcasts.
    small = titles.limit(CATALOG_BROADCAST_MAX + 1).count() <= CATALOG_BROADCAST_MAX
    tasks = tasks_for(events)
    ranked = ranked_titles(events, titles)
    lists = ranked_lists(ranked)
    if small:
        ranked, lists = F.broadcast(ranked), F.broadcast(lists)
    watched = (events.where((F.col("event_type") == PLAY_START) & F.col("content_id").isNotNull())
               .select("user_id", "content_id").distinct())
    # The user's genres by number of titles started there, best first.
    affinity = (watched.join(ranked.select("content_id", "genre"), "content_id")
                .where(F.col("genre").isNotNull())
                .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_titles")))
    pick = F.row_number().over(Window.partitionBy("user_id").orderBy(
        F.col("n_titles").desc(), F.col("genre").asc()))
    accounts = users.select("user_id").distinct()
    genre_lists = (affinity.join(accounts, "user_id", "left_semi")
                   .select("user_id", "genre", pick.alias("priority"))
                   .where(F.col("priority") <= top_genres)
                   .select("user_id", F.concat(F.lit("genre:"), "genre").alias("list_key"),
                           "priority"))
    user_lists = genre_lists.unionByName(accounts.select(
        "user_id", F.lit(POPULAR).alias("list_key"), F.lit(top_genres + 1).alias("priority")))
    user_lists = user_lists.repartition(tasks, "user_id", "list_key")

    # Watched titles' ranks in each of the user's lists, numbered in rank order.
    seen = (watched.join(lists.select("list_key", "content_id", "rank"), "content_id")
            .repartition(tasks, "user_id", "list_key")
            .join(user_lists.select("user_id", "list_key"), ["user_id", "list_key"], "left_semi"))
    i = F.row_number().over(Window.partitionBy("user_id", "list_key").orderBy("rank"))
    skipped = (seen.select("user_id", "list_key", (F.col("rank") - i).alias("d"))
               .groupBy("user_id", "list_key")
               .agg(F.array(*[F.count_if(F.col("d") < k) for k in range(1, n + 1)]).alias("skipped")))
    none = F.array(*[F.lit(0).cast("long")] * n)
    picks = (user_lists.join(skipped, ["user_id", "list_key"], "left")
             .select("user_id", "list_key", "priority", F.posexplode(F.coalesce("skipped", none)).alias("k", "above"))
             .withColumn("rank", F.col("k") + 1 + F.col("above"))
             .join(lists.select("list_key", "rank", "content_id"), ["list_key", "rank"]))
    best = (picks.select("user_id", "content_id", "priority").repartition(tasks, "user_id")
            .groupBy("user_id", "content_id").agg(F.min("priority").alias("priority"))
            .join(ranked.select("content_id", "title", "genre", "plays"), "content_id"))
    # A genre's share of all titles started says how much of it to expect from anyone.
    shares = affinity.groupBy("genre").agg(F.sum("n_titles").alias("n")).select(
        "genre", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    taste = (affinity.join(F.broadcast(shares) if small else shares, "genre")
             .select("user_id", F.struct("genre", F.col("n_titles") / F.col("share")).alias("taste"))
             .repartition(tasks, "user_id").groupBy("user_id")
             .agg(F.map_from_entries(F.collect_list("taste")).alias("taste")))
    score = F.col("plays") * (F.coalesce(F.try_element_at("taste", "genre"), F.lit(0.0)) + TASTE_WEIGHT)
    order = F.row_number().over(Window.partitionBy("user_id").orderBy(score.desc(), "content_id"))
    out = best.join(taste, "user_id", "left").withColumn("rec_rank", order)
    return out.where(F.col("rec_rank") <= n).select(
        "user_id", F.col("rec_rank").cast("int").alias("rank"), "content_id", "title", "genre",
        F.when(F.col("priority") > top_genres, F.lit("popular")).otherwise(F.lit("genre"))
        .alias("source"))
