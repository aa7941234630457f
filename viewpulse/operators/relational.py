"""Joins, profiles, distributions and small-table windows.

Broadcasts are only used behind an explicit row-count check
(``broadcast_if_small``); beyond the bound the join falls back to a shuffled
join, where adaptive execution may still convert it at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest row count a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check is one count over the (small) dimension, which bounds the
    broadcast's size by proof rather than by estimate.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Rows of a table per task, where a task sorts its share for several joins.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many partitions keep each near ``ROWS_PER_TASK`` rows of ``df``.

    Adaptive execution merges partitions by their compressed size, so the memory of
    a task with many sorts would grow with the table.
    """
    return max(1, -(-df.count() // ROWS_PER_TASK))


# Size of the table of bits by which rows are chosen before a join: 4 MB, at any number of keys.
KEY_BITS = 1 << 25


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def flag_possible_match(df: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false where the row's key is not in ``keys``, a table of one column that ``df`` has too.

    Where it is true the key is mostly in ``keys``, which only a join can tell. ``df`` is not shuffled.
    """
    key, part, bits = keys.columns[0], unused_name(df, "key_part"), unused_name(df, "key_bits")
    bit = F.pmod(F.xxhash64(key), F.lit(KEY_BITS)) + 1
    place = F.bitmap_bit_position(bit)
    table = keys.groupBy(F.bitmap_bucket_number(bit).alias(part)).agg(F.bitmap_construct_agg(place).alias(bits))
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return df.join(F.broadcast(table), F.bitmap_bucket_number(bit) == F.col(part), "left").select(
        *(F.col(f"`{c}`") for c in df.columns), found.alias(flag))


# Salting of hot keys: a key is treated as hot when it may hold this share of
# a join's rows, and its rows are spread over this many salts.
HOT_SHARE = 0.02
SALTS = 32


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the rows of ``df``.

    A pass of ``freqItems`` (a frequent-items sketch) proposes candidates and
    misses no hot key; a second pass counts just those candidates exactly, so
    lighter keys the sketch let through are dropped. Both passes read only the
    key column, and at most ``1 / share`` candidates reach the driver.
    """
    candidates = [k for k in df.select(key).freqItems([key], support=share).first()[0]
                  if k is not None]
    if not candidates:
        return []
    counts = (df.select(F.when(F.col(key).isin(candidates), F.col(key)).alias("_k"))
              .groupBy("_k").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(r["n"] for r in counts)
    return sorted(r["_k"] for r in counts if r["_k"] is not None and r["n"] >= share * total)


def salted(facts: DataFrame, dims: DataFrame, key: str, dim_key: str | None = None,
           hot: list | None = None, salts: int = SALTS) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join on ``key``.

    Fact rows of hot keys get a salt from a hash of the whole row (so reruns
    agree); the other side's rows for hot keys are repeated once per salt, and
    every other row has salt 0. Joining on the key and ``_salt`` then gives
    the same rows as joining on the key alone, but a key holding a large
    share of the facts is spread over ``salts`` tasks instead of one.

    ``hot`` lists the keys to salt; by default they are found on ``facts``.
    When ``facts`` is itself an aggregate, pass keys found on the raw rows it
    comes from (``hot_keys`` of those rows), so it is not computed twice.
    """
    dim_key = dim_key or key
    if hot is None:
        hot = hot_keys(facts, key)
    if not hot:
        return facts.withColumn("_salt", F.lit(0)), dims.withColumn("_salt", F.lit(0))
    is_hot = F.col(key).isin(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts)).cast("int")
    facts = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(F.lit(0)))
    dims = dims.withColumn("_salt", F.explode(F.when(
        F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.lit(0)))))
    return facts, dims


def salted_join(facts: DataFrame, dims: DataFrame, key: str, how: str = "inner",
                hot: list | None = None) -> DataFrame:
    """Join ``facts`` to ``dims`` on ``key``, salting hot keys when there are any
    (see ``salted``); with no hot key it is a plain join."""
    if hot is None:
        hot = hot_keys(facts, key)
    if not hot:
        return facts.join(dims, key, how)
    f, d = salted(facts, dims, key, hot=hot)
    return f.join(shuffled_on(d, key, "_salt"), [key, "_salt"], how).drop("_salt")


def shuffled_on(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition the smaller side of a join on its keys.

    Adaptive execution splits a hot key on the other side only when both join
    inputs come straight from a shuffle. Tables that end in an aggregate,
    window or union are already partitioned by the key, so Spark would join
    them without one and skip the split; this shuffle of the smaller side lets
    a key holding a large share of the facts be spread over many tasks.
    """
    return df.repartition(*keys)


def with_content(events: DataFrame, titles: DataFrame) -> DataFrame:
    """Events joined to their title's metadata; events without a known title drop out."""
    return events.where(F.col("content_id").isNotNull()).join(
        broadcast_if_small(titles), "content_id")


def plays_with_context(starts: DataFrame, users: DataFrame, sessions: DataFrame,
                       titles: DataFrame) -> DataFrame:
    """Play starts with the viewer's current plan, the session's device and the
    title's length (inner joins: starts missing any side drop out)."""
    return (starts
            .join(broadcast_if_small(titles.select("content_id", "duration_minutes")),
                  "content_id")
            .join(sessions.select("session_id", "device_type"), "session_id")
            .join(users.select("user_id", "current_plan"), "user_id"))


def lookup_ceiling(df: DataFrame, col: str, bands: DataFrame, bound: str,
                   keep=("y_start", "y_end")) -> DataFrame:
    """Attach the first band (by ``bound`` ascending) whose ``bound`` is at least
    ``df[col]``; band columns are null when none qualifies.

    Bands become disjoint half-open ranges (previous bound, bound], so the
    lookup is a broadcast range join of a bounded lookup table.
    """
    w = Window.orderBy(bound, *[c for c in keep if c != bound])
    ranges = bands.select(*keep, F.lag(bound).over(w).alias("_lo"))
    ranges = broadcast_if_small(ranges, 100_000)
    v = F.col(col)
    cond = (v <= F.col(bound)) & (F.col("_lo").isNull() | (v > F.col("_lo")))
    return df.join(ranges, cond, "left").drop("_lo")


def with_total(df: DataFrame, col: str, out: str = "total") -> DataFrame:
    """``SUM(col) OVER ()`` on every row.

    For lookup tables such as weights and bands: the window has no partition key.
    """
    return df.withColumn(out, F.sum(col).over(Window.partitionBy()).cast("long"))


def running_total(df: DataFrame, col: str, order_by: list[str], out: str = "running") -> DataFrame:
    """Running ``SUM(col)`` in ``order_by`` order (rows up to and including this one).

    For lookup tables such as weights and bands: the window has no partition key.
    """
    w = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w).cast("long"))


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def distribution(df: DataFrame, col: str) -> DataFrame:
    """Row count per stored value of ``col`` (null is its own value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def by_frequency(counts: DataFrame, label: str, n: str = "n") -> DataFrame:
    """Groups by count descending, then label ascending with null last."""
    return counts.orderBy(F.col(n).desc(), F.col(label).asc_nulls_last())


def first_action(events: DataFrame, types=("browse", "search")) -> DataFrame:
    """Earliest event of ``types`` per (session_id, user_id)."""
    return (events.where(F.col("event_type").isin(*types))
            .groupBy("session_id", "user_id")
            .agg(F.min("event_time").alias("first_action_time")))


def row_count(df: DataFrame, table: str, key: str) -> DataFrame:
    """Stored rows and distinct non-null first-column values of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(F.col(key)).alias("distinct_keys")).select(
        F.lit(table).alias("table_name"), "row_count", "distinct_keys")


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates with different columns into one row.

    A union followed by a global ``first`` takes each column from the frame
    that has it, without joining the frames.
    """
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in u.columns])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def content_profile(titles: DataFrame) -> DataFrame:
    """Title count and the ranges of duration and release year."""
    return titles.agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.min("duration_minutes").alias("min_duration"),
        F.max("duration_minutes").alias("max_duration"),
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
    )
