"""What follows what: neighbours and as-of lookups in the ordered events of a session or user.

Each lookup is one window over the events of a key in time order. A key that holds
a large share of all events (a shared account, say) is cut into slices of time
with about as many events each, so its events are ordered in many tasks; what a
slice needs from the ones next to it is a row or two.

Copies of an event stand next to each other in these orders, so they are told
apart on the way, without a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.columns import micros_of
from viewpulse.operators.relational import HOT_SHARE, SALTS, hot_keys

WEEK_MICROS = 7 * 86_400 * 1_000_000


def time_sliced(events: DataFrame, key: str, hot: list | None = None,
                slices: int = SALTS) -> tuple[DataFrame, DataFrame | None]:
    """Add ``_us`` (the event's time in microseconds) and ``_slice``.

    The slice is 0 except for hot keys, whose events are cut at quantiles of their
    times; events of one instant stay together. Also returns the hot keys' events,
    or None when there are none. ``hot`` names the keys instead of looking for them.
    """
    timed = events.withColumn("_us", micros_of("event_time"))
    hot = hot_keys(events, key, HOT_SHARE / 4) if hot is None else hot
    if not hot:
        return timed.withColumn("_slice", F.lit(0)), None
    cuts = timed.where(F.col(key).isin(hot)).groupBy(key).agg(
        F.percentile_approx("_us", [i / slices for i in range(1, slices)], 10_000)).collect()
    bounds = F.create_map(*[F.lit(x) for k, at in cuts for x in (k, sorted(set(at)))])
    passed = F.size(F.filter(bounds[F.col(key)], lambda at: at <= F.col("_us")))
    sliced = timed.withColumn("_slice", F.when(F.col(key).isin(hot), passed).otherwise(0))
    return sliced, sliced.where(F.col(key).isin(hot))


def transitions(events: DataFrame, hot: list | None = None) -> DataFrame:
    """How often an event type follows another in a session: from_type, to_type, n, micros.

    Null stands for the session's beginning and end. ``micros`` adds up the time between.
    """
    sliced, busy = time_sliced(events.select("session_id", "event_id", "event_time", "event_type"),
                               "session_id", hot)
    order = Window.partitionBy("session_id", "_slice").orderBy("_us", "event_id")
    steps = sliced.select(
        "event_type", F.lead("event_type").over(order).alias("next_type"),
        (F.lead("_us").over(order) - F.col("_us")).alias("micros"),
        F.lag("event_id").over(order).isNull().alias("begins"),
        (~F.coalesce(F.lead("event_id").over(order) == F.col("event_id"), F.lit(False))).alias("goes_on"))
    counted = steps.groupBy("event_type", "next_type", "begins", "goes_on").agg(
        F.count("*").alias("n"), F.sum("micros").alias("micros"))
    null, zero = F.lit(None).cast("string"), F.lit(0).cast("long")
    parts = [counted.where("goes_on").select(F.col("event_type").alias("from_type"),
                                             F.col("next_type").alias("to_type"), "n", "micros"),
             counted.where("begins").select(null.alias("from_type"), F.col("event_type").alias("to_type"), "n",
                                            zero.alias("micros"))]
    if busy is not None:
        # Between slices, an end and a beginning become one step.
        event = F.struct("_us", "event_id", "event_type")
        borders = busy.groupBy("session_id", "_slice").agg(F.min(event).alias("first"), F.max(event).alias("last"))
        borders = borders.withColumn("next", F.lead("first").over(
            Window.partitionBy("session_id").orderBy("_slice"))).where("next is not null")
        last, next_ = F.col("last.event_type"), F.col("next.event_type")
        parts += [borders.select(last.alias("from_type"), next_.alias("to_type"), F.lit(1).cast("long").alias("n"),
                                 (F.col("next._us") - F.col("last._us")).alias("micros")),
                  borders.select(last.alias("from_type"), null.alias("to_type"), F.lit(-1).cast("long").alias("n"),
                                 zero.alias("micros")),
                  borders.select(null.alias("from_type"), next_.alias("to_type"), F.lit(-1).cast("long").alias("n"),
                                 zero.alias("micros"))]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy("from_type", "to_type").agg(
        F.sum("n").alias("n"), F.sum("micros").alias("micros")).where("n > 0")


def credited(events: DataFrame, cause: str, effect: str, hot: list | None = None) -> DataFrame:
    """Count events of type ``cause`` by title, and ``effect`` events by the title of their cause.

    An effect's cause is the latest one in its session at or before it (ties: the larger
    event_id). Returns content_id, causes and effects; null takes what has no title.
    """
    kinds = events.where(F.col("event_type").isin(cause, effect)).select(
        "session_id", "event_id", "event_time", "content_id", (F.col("event_type") == effect).alias("is_effect"))
    sliced, busy = time_sliced(kinds, "session_id", hot)
    order = Window.partitionBy("session_id", "_slice").orderBy("_us", "is_effect", "event_id")
    title = F.when(~F.col("is_effect"), F.struct("content_id"))
    found = sliced.select(
        "session_id", "_slice", "is_effect",
        F.last(title, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("title"),
        F.coalesce(F.lag("event_id").over(order) == F.col("event_id"), F.lit(False)).alias("copy")).where("not copy")
    if busy is not None:
        # An effect before the first cause of its slice takes the last one of the slices before.
        latest = busy.groupBy("session_id", "_slice").agg(
            F.max(F.when(~F.col("is_effect"), F.struct("_us", "event_id", F.struct("content_id").alias("title"))))
            .alias("latest"))
        before = Window.partitionBy("session_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        latest = latest.select("session_id", "_slice",
                               F.last("latest.title", ignorenulls=True).over(before).alias("earlier"))
        found = found.join(F.broadcast(latest), ["session_id", "_slice"], "left").withColumn(
            "title", F.coalesce("title", "earlier"))
    return found.groupBy("title.content_id").agg(
        F.count_if(~F.col("is_effect")).alias("causes"), F.count_if("is_effect").alias("effects"))


def _first_two(starts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The earliest of (time, title) pairs, and the earliest of another title."""
    first = min(starts)
    return [first, *sorted(s for s in starts if s[1] != first[1])[:1]]


def returned_for_another(starts: DataFrame, within: int = WEEK_MICROS, hot: list | None = None) -> DataFrame:
    """For each user and title: did the user start another title soon after first starting this one?

    ``starts`` has user_id, content_id and event_time. Returns user_id, content_id and
    ``returned``: a start of a different title at or up to ``within`` microseconds after.
    """
    sliced, busy = time_sliced(starts.select("user_id", "content_id", "event_time"), "user_id", hot)
    # Backwards in time, the rows already passed are those that come after.
    order = Window.partitionBy("user_id", "_slice").orderBy(F.desc("_us"), F.desc("content_id"))
    earlier = F.lead(F.struct("_us", "content_id")).over(order)
    changed = F.coalesce(earlier["content_id"] != F.col("content_id"), F.lit(False))
    rows = sliced.select("user_id", "_slice", "content_id", "_us", changed.alias("changed"),
                         (changed & (earlier["_us"] == F.col("_us"))).alias("at_once"))
    next_other = F.last(F.when(F.col("changed"), F.col("_us")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("next_other", next_other)
    if busy is not None:
        firsts = busy.groupBy("user_id", "_slice", "content_id").agg(F.min("_us").alias("_us")).groupBy(
            "user_id", "_slice").agg(F.collect_list(F.struct("_us", "content_id")).alias("starts"))
        later, after = [], {}
        for user, part, found in sorted(firsts.collect(), reverse=True, key=lambda r: r[:2]):
            if user in after:
                (t1, title), *other = after[user]
                later.append((user, part, title, t1, other[0][0] if other else None))
            after[user] = _first_two([*map(tuple, found), *after.get(user, [])])
        later = starts.sparkSession.createDataFrame(
            later, "user_id long, _slice int, later_title long, later_start long, later_other long")
        rows = rows.join(F.broadcast(later), ["user_id", "_slice"], "left").withColumn("next_other", F.coalesce(
            "next_other", F.when(F.col("later_title") != F.col("content_id"), F.col("later_start"))
            .otherwise(F.col("later_other"))))
    soon = F.col("at_once") | F.coalesce(F.col("next_other") - F.col("_us") <= within, F.lit(False))
    first = F.min(F.struct("_us", (~soon).alias("alone")))
    return rows.groupBy("user_id", "content_id").agg((~first["alone"]).alias("returned"))


def audience_overlap(viewers: DataFrame, block: int = 500) -> DataFrame:
    """Users that two titles have in common: content_id < other_content_id, shared_viewers.

    ``viewers`` has each content_id and user_id once. The titles of a busy user are
    dealt to blocks, and each block is paired with all of the user's titles, so
    an account that watches the whole catalog is spread over many tasks.
    """
    blocks = F.ceil(F.count("*").over(Window.partitionBy("user_id")) / block).cast("int")
    counted = viewers.select("user_id", "content_id", blocks.alias("blocks"))
    left = counted.select("user_id", "content_id", F.pmod(F.xxhash64("content_id"), "blocks").cast("int").alias("block"))
    right = counted.select("user_id", F.col("content_id").alias("other_content_id"),
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return (left.join(right, ["user_id", "block"]).where("content_id < other_content_id")
            .groupBy("content_id", "other_content_id").agg(F.count("*").alias("shared_viewers")))


def with_next(sessions: DataFrame, upgrades: DataFrame, hot: list | None = None) -> DataFrame:
    """Add ``next_session`` and ``next_upgrade``: microseconds from a session's start to the
    user's next later start, and to their next upgrade at or after it; null if there is none.

    ``sessions`` has user_id, event_time (the start) and any other columns; ``upgrades``
    has user_id and event_time.
    """
    both = sessions.withColumn("_upgrade", F.lit(False)).unionByName(
        upgrades.select("user_id", "event_time", F.lit(True).alias("_upgrade")), allowMissingColumns=True)
    sliced, busy = time_sliced(both, "user_id", hot)
    begun, upgraded = F.when(~F.col("_upgrade"), F.col("_us")), F.when(F.col("_upgrade"), F.col("_us"))
    # Backwards in time, a frame that only grows holds what comes after.
    later = Window.partitionBy("user_id", "_slice").orderBy(F.desc("_us"))
    found = sliced.withColumns({
        "next_session": F.min(begun).over(later.rangeBetween(Window.unboundedPreceding, -1)),
        "next_upgrade": F.min(upgraded).over(later.rangeBetween(Window.unboundedPreceding, 0))}).where("not _upgrade")
    if busy is not None:
        after = Window.partitionBy("user_id").orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
        firsts = busy.groupBy("user_id", "_slice").agg(F.min(begun).alias("_s"), F.min(upgraded).alias("_u")).select(
            "user_id", "_slice", F.min("_s").over(after).alias("_s"), F.min("_u").over(after).alias("_u"))
        found = found.join(F.broadcast(firsts), ["user_id", "_slice"], "left").withColumns({
            "next_session": F.coalesce("next_session", "_s"), "next_upgrade": F.coalesce("next_upgrade", "_u")})
    return found.select(*sessions.columns, *[(F.col(c) - F.col("_us")).alias(c) for c in ("next_session", "next_upgrade")])
