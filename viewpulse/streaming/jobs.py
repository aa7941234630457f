"""Structured Streaming jobs over the arriving event log.

The source is a folder where event files land in arrival order; each
micro-batch is handled with ``foreachBatch`` against a ``Warehouse``, and
every sink write is idempotent for its epoch, so a restart from the streaming
checkpoint neither loses nor repeats rows:

* ingestion skips event ids already in the log or the quarantine;
* daily KPIs recompute only the days a batch touches, from a de-duplicated
  log partitioned by date, so late events (days late) update their own day;
* plan changes skip upgrade events already recorded;
* the session funnel keeps per-session step state in Spark's state store and
  applies count changes once per epoch.

Each micro-batch adds files to the log. ``compact_event_log`` merges them; run it
from time to time, as suits the rate at which events arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import micros_of
from viewpulse.operators.funnel import VIEWING_STEPS
from viewpulse.operators.numbering import high_water_mark, number_rows
from viewpulse.plans.jobs import ingest_batch
from viewpulse.session import staged
from viewpulse.sources.eventlog import append_log, new_events, read_log
from viewpulse.sources.schemas import USER_EVENTS
from viewpulse.sources.warehouse import Warehouse
from viewpulse.sources.tables import load_table


def event_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving event files under ``landing``, read with the declared schema,
    oldest file first."""
    return (spark.readStream.schema(USER_EVENTS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(stream: DataFrame, handler, warehouse: Warehouse, name: str, available_now: bool = True,
         output_mode: str = "append", conf: dict[str, str] | None = None):
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
              .outputMode(output_mode)
              .queryName(f"{name}_{warehouse.root.rsplit('/', 1)[-1]}".replace("-", "_")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings it was started with.
    settings, before = stream.sparkSession.conf, {}
    for key, value in (conf or {}).items():
        before[key] = settings.get(key, None)
        settings.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in before.items():
            settings.unset(key) if value is None else settings.set(key, value)
    if available_now:
        query.awaitTermination()
    return query


# -- ingestion -----------------------------------------------------------------

def run_ingest_stream(spark: SparkSession, landing: str, root: str, warehouse: Warehouse,
                      available_now: bool = True, files_per_batch: int = 1):
    """Append arriving events to the warehouse's log exactly once, validated against
    the static users, sessions and titles under ``root``."""
    users, sessions, titles = (load_table(spark, root, t) for t in ("users", "sessions", "titles"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # A stream's batch is read as whole rows each time, its copy by column.
        with staged(batch) as rows:
            ingest_batch(warehouse, rows, users, sessions, titles)

    return _run(event_stream(spark, landing, files_per_batch), handle, warehouse, "ingest",
                available_now)


# -- daily activity --------------------------------------------------------------

KPI_LOG, KPI_TABLE = "kpi_events", "daily_activity"
KPI_SCHEMA = ("day date, active_users bigint, active_sessions bigint, play_starts bigint, "
              "play_completes bigint")


def daily_activity(events: DataFrame) -> DataFrame:
    """Per event date over distinct events: users, sessions, starts and completes."""
    et = F.col("event_type")
    return events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("active_sessions"),
        F.count_if(et == "play_start").alias("play_starts"),
        F.count_if(et == "play_complete").alias("play_completes"))


def dedup_append(warehouse: Warehouse, batch: DataFrame, table: str) -> None:
    """Append the batch's events that the table does not hold yet."""
    append_log(warehouse, new_events(warehouse, batch, table), table)


def run_activity_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                        available_now: bool = True, files_per_batch: int = 1):
    """Keep per-day activity counts current as events arrive, however late."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        with staged(batch) as rows:
            days = [r[0] for r in rows.select(F.to_date("event_time")).distinct().collect()
                    if r[0] is not None]
            if not days:
                return
            dedup_append(warehouse, rows, KPI_LOG)
        fresh = daily_activity(read_log(warehouse, KPI_LOG, with_date=True)
                               .where(F.col("event_date").isin(days)))
        if warehouse.exists(KPI_TABLE):
            kept = warehouse.read(KPI_TABLE).where(~F.col("day").isin(days))
            fresh = kept.unionByName(fresh)
        warehouse.replace(KPI_TABLE, fresh.coalesce(1))

    return _run(event_stream(spark, landing, files_per_batch), handle, warehouse, "activity",
                available_now)


def activity_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    if not warehouse.exists(KPI_TABLE):
        return spark.createDataFrame([], KPI_SCHEMA)
    return warehouse.read(KPI_TABLE).select(
        "day", *[F.col(c).cast("long") for c in
                 ("active_users", "active_sessions", "play_starts", "play_completes")])


# -- plan changes ----------------------------------------------------------------

# What the stream recorded, with the event behind each change.
RECORDED_CHANGES = "streamed_plan_changes"


def run_plan_change_stream(spark: SparkSession, landing: str, root: str, warehouse: Warehouse,
                           available_now: bool = True, files_per_batch: int = 1):
    """Record one Free-to-Premium plan change per arriving upgrade event, with
    change ids after every id present before; each event is recorded once."""
    warehouse.ensure("plan_history", lambda: load_table(spark, root, "plan_history"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = (batch.where(F.col("event_type") == "subscription_upgrade")
               .select("event_id", "user_id", "event_time").dropDuplicates(["event_id"]))
        start = high_water_mark(warehouse.read("plan_history"), "plan_change_id")
        if warehouse.exists(RECORDED_CHANGES):
            recorded = warehouse.read(RECORDED_CHANGES)
            new = new.join(recorded.select("event_id"), "event_id", "left_anti")
            start = max(start, high_water_mark(recorded, "plan_change_id"))
        numbered = number_rows(new, ["user_id", "event_time", "event_id"], "plan_change_id", start=start + 1)
        if not numbered.isEmpty():
            warehouse.append(RECORDED_CHANGES, numbered.select(
                "event_id", "plan_change_id", "user_id", F.col("event_time").alias("change_time"),
                F.lit("Free").alias("from_plan"), F.lit("Premium").alias("to_plan"),
                F.lit("Engagement Upgrade").alias("change_reason")))
        if warehouse.exists(RECORDED_CHANGES):
            # Also those that a stop kept from reaching the change log.
            changes = warehouse.read(RECORDED_CHANGES).drop("event_id")
            missing = changes.join(warehouse.read("plan_history").select("plan_change_id", "user_id", "change_time"),
                                   ["plan_change_id", "user_id", "change_time"], "left_anti")
            warehouse.append("plan_history", missing)

    return _run(event_stream(spark, landing, files_per_batch), handle, warehouse, "plan_changes",
                available_now)


def stream_plan_change_rows(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RECORDED_CHANGES)


# -- session funnel --------------------------------------------------------------

FUNNEL_COUNTS = "funnel_counts"
N_STEPS = len(VIEWING_STEPS)

# Sessions' steps are kept on the executors' disks, so memory doesn't bound their number.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def reached_step(times_per_step: list[list[int]]) -> int:
    """How far a session got: step 1 at its earliest time, each later step at
    its earliest time at or after the previous step's."""
    t = None
    for k, times in enumerate(times_per_step):
        eligible = [x for x in times if t is None or x >= t]
        if not eligible:
            return k
        t = min(eligible)
    return len(times_per_step)


def step_in(events: Column) -> Column:
    """``reached_step`` of an array of (t, step) structs: in order of time, and of steps
    at equal times, each event that is the next step takes the session there."""
    return F.aggregate(F.sort_array(events), F.lit(0),
                       lambda at, event: F.when(event["step"] == at + 1, at + 1).otherwise(at))


def _step_of():
    expr = None
    for i, (_, types) in enumerate(VIEWING_STEPS):
        cond = F.col("event_type").isin(*types)
        expr = F.when(cond, i + 1) if expr is None else expr.when(cond, i + 1)
    return expr


def run_funnel_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                      available_now: bool = True, files_per_batch: int = 1):
    """Maintain the per-step session counts of the viewing funnel as events
    arrive; late and redelivered events end in the same counts as batch."""
    stream = event_stream(spark, landing, files_per_batch)
    # A micro-batch has one timestamp, also when it is run again. It tells what a session
    # did before from what the batch adds.
    now = F.current_timestamp()
    steps = (stream.select("session_id", _step_of().alias("step"),
                           micros_of("event_time").alias("t"), now.alias("seen"))
             .where(F.col("step").isNotNull()))
    sessions = steps.groupBy("session_id").agg(F.collect_set(F.struct("t", "step", "seen")).alias("events"))
    updates = sessions.select(
        "session_id", step_in(F.filter("events", lambda e: e["seen"] != now)).alias("old_step"),
        step_in(F.col("events")).alias("new_step"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        current = None
        if warehouse.exists(FUNNEL_COUNTS):
            current = warehouse.read(FUNNEL_COUNTS)
            if current.agg(F.max("epoch")).first()[0] >= epoch_id:
                # Counted before a restart. Reading the batch still saves the sessions' state.
                batch.write.format("noop").mode("overwrite").save()
                return
        delta = (batch.where(F.col("new_step") > F.col("old_step"))
                 .select(F.explode(F.sequence(F.col("old_step") + 1, F.col("new_step")))
                         .alias("step"))
                 .groupBy("step").agg(F.count(F.lit(1)).alias("sessions")))
        grid = spark.range(1, N_STEPS + 1).select(F.col("id").cast("int").alias("step"))
        base = grid if current is None else current.select("step", "sessions")
        merged = (base.join(delta.withColumnRenamed("sessions", "d"), "step", "left")
                  .select("step", (F.coalesce("sessions", F.lit(0))
                                   + F.coalesce("d", F.lit(0))).cast("long").alias("sessions"))
                  if current is not None else
                  grid.join(delta, "step", "left").select(
                      "step", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")))
        warehouse.replace(FUNNEL_COUNTS, merged.withColumn("epoch", F.lit(epoch_id)).coalesce(1))

    return _run(updates, handle, warehouse, "funnel", available_now, output_mode="update", conf=STATE_STORE)


def funnel_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    names = spark.createDataFrame([(i + 1, n) for i, (n, _) in enumerate(VIEWING_STEPS)],
                                  "step int, step_name string")
    if not warehouse.exists(FUNNEL_COUNTS):
        return names.select("step", "step_name", F.lit(0).cast("long").alias("sessions"))
    counts = warehouse.read(FUNNEL_COUNTS).select("step", "sessions")
    return names.join(counts, "step", "left").select(
        F.col("step").cast("int"), "step_name",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"))
