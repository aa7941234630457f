"""Row validation for loads: each row gets the name of the first rule it breaks.

Rules are column conditions that are true for a bad row; the first one that
holds names the rejection. Key uniqueness and parent lookups are computed
with aggregates and joins (never a window over the key). Parent lookups first
find the keys without a parent, from the key columns alone. Those are few, so
the rows themselves are rarely moved; if they are many, hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import classify
from viewpulse.operators.relational import BROADCAST_MAX_ROWS, broadcast_if_small, salted_join
from viewpulse.session import checkpointed


def any_null(cols: Sequence[str]) -> Column:
    out = None
    for c in cols:
        cond = F.col(c).isNull()
        out = cond if out is None else out | cond
    return out if out is not None else F.lit(False)


def too_long(widths: dict[str, int]) -> Column:
    """True when a non-null value is longer than its width in code points."""
    out = None
    for c, w in widths.items():
        cond = F.coalesce(F.length(F.col(c)) > w, F.lit(False))
        out = cond if out is None else out | cond
    return out if out is not None else F.lit(False)


def flag_repeated_key(df: DataFrame, key: str, flag: str = "_dup") -> DataFrame:
    """Add ``flag``: true when ``key`` occurs in more than one row of ``df``."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(key, F.lit(True).alias(flag)))
    return (df.join(broadcast_if_small(repeated), key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def flag_missing_parent(df: DataFrame, col: str, parent: DataFrame, parent_key: str,
                        flag: str, keys_from: DataFrame | None = None) -> DataFrame:
    """Add ``flag``: true when non-null ``col`` matches no parent key.

    ``keys_from``, the raw rows ``df`` was derived from, is where the keys are
    read (only that column), so ``df`` is not computed an extra time.
    """
    used = (df if keys_from is None else keys_from).select(col).where(F.col(col).isNotNull()).distinct()
    orphans = checkpointed(used.join(parent.select(F.col(parent_key).alias(col)), col, "left_anti")
                           .withColumn(flag, F.lit(True)))
    if orphans.count() <= BROADCAST_MAX_ROWS:
        joined = df.join(F.broadcast(orphans), col, "left")
    else:
        joined = salted_join(df, orphans, col, "left")
    return joined.withColumn(flag, F.coalesce(flag, F.lit(False)))


def first_failed(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failing condition holds, else null."""
    return classify([(cond, name) for name, cond in rules])
