"""Gap-free numbering and id assignment.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are
range-partitioned on the total order and sorted within each range, then
checkpointed once (the sampled range bounds must not change between the two
passes). The per-range row counts, one small row per partition, give each
range its starting offset, and a row's number is that offset plus its position
inside the range. Every range is numbered in parallel and nothing but the
per-partition counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.session import checkpointed

_LOW_BITS = (1 << 33) - 1


def high_water_mark(df: DataFrame, id_col: str) -> int:
    """Largest non-null value of ``id_col``, or 0 when there is none."""
    return int(df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).first()[0])


def number_rows(df: DataFrame, order_by: Sequence[str | Column], out_col: str = "seq",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, without gaps.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id()))
    ranged = checkpointed(ranged)
    counts = sorted((r["_pid"], r["n"]) for r in
                    ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    if not counts:
        return ranged.drop("_pid", "_rid").withColumn(out_col, F.lit(None).cast("long"))
    # An array of constants, so finding a row's offset takes one step at any length.
    offsets, total = [0] * (counts[-1][0] + 1), start
    for pid, cnt in counts:
        offsets[pid] = total
        total += cnt
    base = F.get(F.lit(offsets), F.col("_pid"))
    seq = base + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
    return ranged.withColumn(out_col, seq.cast("long")).drop("_pid", "_rid")


def assign_ids(new_rows: DataFrame, existing: DataFrame, id_col: str,
               order_by: Sequence[str | Column]) -> DataFrame:
    """Give ``new_rows`` ids continuing ``existing``'s: its highest id (0 if none)
    plus each row's rank by ``order_by`` from 1."""
    offset = high_water_mark(existing, id_col)
    return number_rows(new_rows, order_by, out_col=id_col, start=offset + 1)
