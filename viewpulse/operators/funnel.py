"""Ordered funnels over the event log.

Per key (a session by default), step 1's time is the earliest event of its
types; step k's time is the earliest event of step k's types at or after step
k-1's time (equal times count). A key reaches step k when every step up to k
has a time.

The plan is one chain of joins, one fewer than there are steps. It carries a row
per session with the steps reached so far and the time of the last one. Each
step's events are joined to it and reduced to their earliest time, so no
per-session array is ever built. Sessions holding a large share of the events
(found with one frequent-items pass) are salted, so they are joined in many tasks.
The chain runs in as many tasks as the log's length asks for, since each of them
sorts its share of every step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.columns import safe_ratio
from viewpulse.operators.relational import HOT_SHARE, hot_keys, salted, tasks_for
from viewpulse.sources.tables import lookup_table

# The viewing funnel: (step name, event types that reach it).
VIEWING_STEPS = [
    ("app_open", ["app_open"]),
    ("browse_or_search", ["browse", "search"]),
    ("content_view", ["content_view"]),
    ("play_start", ["play_start"]),
    ("play_complete", ["play_complete"]),
]


def _check_steps(steps: Sequence[tuple[str, Sequence[str]]]) -> None:
    seen: set[str] = set()
    for _, types in steps:
        if seen & set(types):
            raise ValueError("funnel steps must have disjoint event types")
        seen |= set(types)


def steps_reached(events: DataFrame, steps=VIEWING_STEPS, key: str = "session_id") -> DataFrame:
    """The last step each key reaches, as ``reached``; keys without the first step are left out."""
    _check_steps(steps)
    all_types = [t for _, types in steps for t in types]
    hot = hot_keys(events.where(F.col("event_type").isin(*all_types)), key, HOT_SHARE / 4)

    tasks = tasks_for(events)

    def times(types: Sequence[str]) -> DataFrame:
        return events.where(F.col("event_type").isin(*types)).select(key, "event_time")

    first = times(steps[0][1]) if hot else times(steps[0][1]).repartition(tasks, key)
    reach = first.groupBy(key).agg(F.lit(1).alias("reached"), F.min("event_time").alias("t"))
    for i, (_, types) in enumerate(steps[1:], start=2):
        # Who stopped at an earlier step has no time here, and so matches no event.
        step, before = salted(times(types), reach, key, hot=hot)
        if hot:
            step, before = step.repartition(tasks, key, "_salt"), before.repartition(tasks, key, "_salt")
        else:
            step = step.repartition(tasks, key)
        found = before.join(step.withColumnRenamed(key, "_key").withColumnRenamed("_salt", "_part"),
                            (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_part"))
                            & (F.col("event_time") >= F.col("t")), "left")
        reach = found.groupBy(key).agg(
            F.max(F.when(F.col("event_time").isNotNull(), i).otherwise(F.col("reached"))).alias("reached"),
            F.min("event_time").alias("t"))
    return reach.select(key, "reached")


def sessions_by_step(reached: DataFrame, steps=VIEWING_STEPS, *group_cols: str) -> DataFrame:
    """Per group and step, how many rows of ``reached`` got at least that far."""
    return reached.groupBy(*group_cols).agg(
        *[F.count_if(F.col("reached") >= i + 1).alias(f"_{i}") for i in range(len(steps))]).select(
        *group_cols, F.posexplode(F.array(*[f"_{i}" for i in range(len(steps))])).alias("step", "sessions")).withColumn(
        "step", F.col("step") + 1)


def step_names(spark, steps=VIEWING_STEPS) -> DataFrame:
    return lookup_table(spark, [(i + 1, name) for i, (name, _) in enumerate(steps)], "step int, step_name string")


def funnel_counts(events: DataFrame, steps=VIEWING_STEPS, key: str = "session_id") -> DataFrame:
    """One row per step: keys reaching it, step rate, drop-off and overall rate.

    Step 1 has null step rate and drop-off; rates are null on a zero denominator.
    """
    counts = sessions_by_step(steps_reached(events, steps, key), steps)
    return with_rates(counts.join(F.broadcast(step_names(events.sparkSession, steps)), "step"))


def with_rates(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add step_rate, drop_off and overall_rate to per-step counts (a handful of rows)."""
    w = Window.partitionBy(*group_cols).orderBy("step")
    prev = F.lag("sessions").over(w)
    first = F.first("sessions").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(
        *group_cols, F.col("step").cast("int").alias("step"), "step_name",
        F.col("sessions").cast("long").alias("sessions"),
        safe_ratio(F.col("sessions"), prev).alias("step_rate"),
        (prev - F.col("sessions")).cast("long").alias("drop_off"),
        safe_ratio(F.col("sessions"), first).alias("overall_rate"),
    )
