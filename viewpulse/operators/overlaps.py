"""Sessions of one account that are in progress at the same time.

A sweep over starts and ends in time order keeps the number in progress. An account
with a large share of all sessions is cut into slices of time; each slice takes over
what the slices before it left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.columns import micros_of
from viewpulse.operators.journeys import time_sliced


def overlaps(spans: DataFrame, hot: list | None = None) -> DataFrame:
    """Per user: sessions, overlapping_sessions, most_at_once and shared_micros.

    ``spans`` has user_id, event_time (the start, included) and end_time (excluded).
    Spans without an end after their start are left out.
    """
    spans = spans.where("end_time > event_time").select(
        "user_id", "event_time", "end_time", micros_of("end_time").alias("end"))
    return _in_progress(spans, hot).join(_overlapping(spans, hot), "user_id")


def _in_progress(spans: DataFrame, hot: list | None) -> DataFrame:
    """The most sessions at once, and the time with more than one."""
    start = F.struct("event_time", F.lit(1).alias("step"))
    end = F.struct(F.col("end_time").alias("event_time"), F.lit(-1).alias("step"))
    points = spans.select("user_id", F.explode(F.array(start, end)).alias("p")).select("user_id", "p.*")
    # Points of one instant are one step, so a session that starts as another ends doesn't overlap it.
    points = points.groupBy("user_id", "event_time").agg(F.sum("step").alias("step"))
    sliced, busy = time_sliced(points, "user_id", hot)
    order = Window.partitionBy("user_id", "_slice").orderBy("_us")
    counted = sliced.select("user_id", "_slice", "_us", F.sum("step").over(order).alias("open"),
                            F.lead("_us").over(order).alias("until"))
    if busy is not None:
        slices = Window.partitionBy("user_id").orderBy("_slice")
        borders = busy.groupBy("user_id", "_slice").agg(F.sum("step").alias("left"), F.min("_us").alias("first")).select(
            "user_id", "_slice", F.sum("left").over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
            F.lead("first").over(slices).alias("following"))
        counted = counted.join(F.broadcast(borders), ["user_id", "_slice"], "left").withColumns({
            "open": F.col("open") + F.coalesce("carried", F.lit(0)), "until": F.coalesce("until", "following")})
    shared = F.when(F.col("open") > 1, F.col("until") - F.col("_us")).otherwise(0)
    return counted.groupBy("user_id").agg(F.max("open").alias("most_at_once"), F.sum(shared).alias("shared_micros"))


def _overlapping(spans: DataFrame, hot: list | None) -> DataFrame:
    """All sessions, and those that begin before an earlier one ends or end after a later one begins."""
    sliced, busy = time_sliced(spans, "user_id", hot)
    order = Window.partitionBy("user_id", "_slice").orderBy("_us", "end")
    near = sliced.select("user_id", "_slice", "_us", "end", F.lead("_us").over(order).alias("next"),
                         F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"))
    if busy is not None:
        slices = Window.partitionBy("user_id").orderBy("_slice")
        borders = busy.groupBy("user_id", "_slice").agg(F.max("end").alias("last"), F.min("_us").alias("first")).select(
            "user_id", "_slice", F.max("last").over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
            F.lead("first").over(slices).alias("following"))
        near = near.join(F.broadcast(borders), ["user_id", "_slice"], "left").withColumns({
            "latest": F.greatest("latest", "carried"), "next": F.coalesce("next", "following")})
    together = (F.col("latest") > F.col("_us")) | (F.col("next") < F.col("end"))
    return near.groupBy("user_id").agg(F.count("*").alias("sessions"), F.count_if(together).alias("overlapping_sessions"))
