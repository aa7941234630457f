"""Approximate aggregates for large logs: distinct counts, quantiles, heavy hitters.

All run as partial aggregates: each task builds a small summary (a
HyperLogLog++ register set, a quantile digest, per-title counts), only the
summaries are shuffled and merged, so cost grows with the data scanned, not
with the number of distinct values kept in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch; 1% keeps a 5% bound
# about five standard errors away.
DISTINCT_RSD = 0.01

# Quantile digest accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group_col, value_col: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``value_col`` per group (HyperLogLog++). Repeats of a
    value, such as redelivered events, cannot change the estimate."""
    return df.groupBy(group_col).agg(
        F.approx_count_distinct(value_col, rsd).cast("double").alias("approx"))


def approx_quantiles_by(df: DataFrame, group_col: str, value_col: str, qs: list[float],
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact count and approximate ``qs`` quantiles of ``value_col``,
    one row per quantile."""
    g = df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, qs, accuracy).alias("vals"))
    return g.select(
        group_col, "n",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                              F.col("vals").alias("value"))))


def top_counts(df: DataFrame, key: str, id_col: str, k: int) -> DataFrame:
    """The ``k`` keys with the most distinct ``id_col`` (ties by smaller key).

    Distinct ids per key are found with a partial aggregate on (key, id), so a
    redelivered id counts once and a hot key is spread over many tasks; the
    per-key counts then reduce map-side, and only the top ``k`` are kept.
    """
    counts = (df.select(key, id_col).distinct()
              .groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
