"""Jobs that write: validated loads, event ingestion, derived events, the
subscription upgrade run, reconciliation, compaction, clustered layouts and
dashboard exports.

Every job writes Spark tables into a ``Warehouse`` (one of its own below the shared
folder unless it is given) and returns what it wrote, read back. Appends filter
out rows the table already holds and replacements switch to a complete new
version, so a rerun, or a restart after a failure at any step, leaves the tables
as a single clean run would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import lifecycle
from viewpulse.operators.numbering import high_water_mark, number_rows
from viewpulse.operators.relational import content_profile, distribution, union_all
from viewpulse.operators.validation import (any_null, first_failed, flag_missing_parent,
                                            flag_repeated_key, too_long)
from viewpulse.plans import metrics
from viewpulse.session import checkpointed
from viewpulse.sources.eventlog import (LOG_TABLE, append_log, log_rows, new_events, read_log,
                                        replace_log)
from viewpulse.sources.schemas import EVENT_LOG, SCHEMAS
from viewpulse.sources.warehouse import Warehouse
from viewpulse.sources.tables import load_table


def _warehouse(spark: SparkSession, warehouse: Warehouse | None, job: str) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.fresh(spark, job)


def _import(warehouse: Warehouse, spark: SparkSession, root: str, *names: str) -> None:
    """Bring raw tables into the warehouse once, as their first version."""
    for name in names:
        if name == LOG_TABLE:
            if not warehouse.exists(LOG_TABLE):
                replace_log(warehouse, load_table(spark, root, LOG_TABLE))
        else:
            warehouse.ensure(name, lambda n=name: load_table(spark, root, n))


def _table(warehouse: Warehouse, name: str) -> DataFrame:
    if name == LOG_TABLE:
        return read_log(warehouse)
    return warehouse.read(name, SCHEMAS[name])


# -- validated loads ---------------------------------------------------------

def _load(warehouse: Warehouse, name: str, checked: DataFrame, columns: list[str]) -> DataFrame:
    """Split rows by ``rule``: quarantine the bad ones, store the good ones."""
    checked = checkpointed(checked)
    warehouse.append(f"{name}_quarantine", checked.where(F.col("rule").isNotNull()).select(
        *columns, "rule", F.current_timestamp().alias("loaded_at")))
    warehouse.replace(name, checked.where(F.col("rule").isNull()).select(*columns))
    return warehouse.read(name, SCHEMAS[name])


def _report(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    warehouse.append(f"{name}_load_report", df.withColumn("loaded_at", F.current_timestamp()))


def validate_titles(titles: DataFrame) -> DataFrame:
    cols = SCHEMAS["titles"].fieldNames()
    flagged = flag_repeated_key(titles, "content_id")
    return flagged.withColumn("rule", first_failed([
        ("not_null", any_null(cols)),
        ("too_long", too_long({"title": 200, "genre": 50})),
        ("duplicate_key", F.col("_dup")),
    ])).drop("_dup")


def load_titles(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the catalog with validated titles, quarantining rows that break
    the declared constraints, and record a profile of the loaded catalog."""
    warehouse = _warehouse(spark, warehouse, "load_titles")
    loaded = _load(warehouse, "titles", validate_titles(load_table(spark, root, "titles")),
                   SCHEMAS["titles"].fieldNames())
    _report(warehouse, "titles", content_profile(loaded))
    return loaded


def validate_users(users: DataFrame) -> DataFrame:
    cols = SCHEMAS["users"].fieldNames()
    defaulted = users.withColumn("is_active", F.coalesce("is_active", F.lit(True)))
    flagged = flag_repeated_key(defaulted, "user_id")
    return flagged.withColumn("rule", first_failed([
        ("not_null", any_null(cols)),
        ("too_long", too_long({"age_group": 20, "region": 50, "current_plan": 10})),
        ("duplicate_key", F.col("_dup")),
    ])).drop("_dup")


def _counts_by(df: DataFrame, cols: list[str]) -> DataFrame:
    return union_all([distribution(df, c).select(
        F.lit(c).alias("column_name"), F.col(c).alias("value"), "n") for c in cols])


def load_users(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the users table with validated accounts (``is_active`` defaults
    to true), quarantining rows that break the declared constraints."""
    warehouse = _warehouse(spark, warehouse, "load_users")
    loaded = _load(warehouse, "users", validate_users(load_table(spark, root, "users")),
                   SCHEMAS["users"].fieldNames())
    _report(warehouse, "users", _counts_by(loaded, ["age_group", "region", "current_plan"]))
    return loaded


def validate_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    cols = SCHEMAS["sessions"].fieldNames()
    flagged = flag_missing_parent(flag_repeated_key(sessions, "session_id"),
                                  "user_id", users, "user_id", "_no_user")
    return flagged.withColumn("rule", first_failed([
        ("not_null", any_null(cols)),
        ("too_long", too_long({"device_type": 10})),
        ("duplicate_key", F.col("_dup")),
        ("missing_user", F.col("_no_user")),
    ])).drop("_dup", "_no_user")


def load_sessions(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the sessions table with validated sessions whose owner exists,
    quarantining the rest."""
    warehouse = _warehouse(spark, warehouse, "load_sessions")
    checked = validate_sessions(load_table(spark, root, "sessions"),
                                load_table(spark, root, "users"))
    loaded = _load(warehouse, "sessions", checked, SCHEMAS["sessions"].fieldNames())
    _report(warehouse, "sessions", _counts_by(loaded, ["device_type"]))
    return loaded


# -- event ingestion ---------------------------------------------------------

def validate_events(events: DataFrame, users: DataFrame, sessions: DataFrame,
                    titles: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Add ``rule``: not_null, too_long, missing_user, missing_session or missing_title.

    ``raw`` is the batch ``events`` was derived from, scanned for the keys it refers to.
    """
    flagged = flag_missing_parent(events, "user_id", users, "user_id", "_no_user", raw)
    flagged = flag_missing_parent(flagged, "session_id", sessions, "session_id", "_no_session", raw)
    flagged = flag_missing_parent(flagged, "content_id", titles, "content_id", "_no_title", raw)
    return flagged.withColumn("rule", first_failed([
        ("not_null", any_null(["event_id", "user_id", "session_id", "event_time", "event_type"])),
        ("too_long", too_long({"event_type": 30, "search_query": 200})),
        ("missing_user", F.col("_no_user")),
        ("missing_session", F.col("_no_session")),
        ("missing_title", F.col("_no_title")),
    ])).drop("_no_user", "_no_session", "_no_title")


def ingest_batch(warehouse: Warehouse, batch: DataFrame, users: DataFrame, sessions: DataFrame,
                 titles: DataFrame) -> None:
    """Append the valid, not yet stored events of ``batch`` to the log once each;
    quarantine invalid ones once each.

    Redelivered copies collapse to one row; events already in the log or the
    quarantine (on the dates the batch touches) are skipped, so replaying a
    batch after a stop adds nothing. Events without an id are told apart by
    what they hold.
    """
    fresh = new_events(warehouse, batch, LOG_TABLE, "user_events_quarantine")
    checked = validate_events(fresh, users, sessions, titles, raw=batch)
    append_log(warehouse, checkpointed(checked.where(F.col("rule").isNotNull())), "user_events_quarantine",
               extra=("rule",))
    append_log(warehouse, checked.where(F.col("rule").isNull()).drop("rule"))


def ingest_events(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the raw event batch to the event log once per event, after schema
    and key validation; returns the log's nine columns."""
    warehouse = _warehouse(spark, warehouse, "ingest_events")
    ingest_batch(warehouse, load_table(spark, root, "user_events"),
                 load_table(spark, root, "users"), load_table(spark, root, "sessions"),
                 load_table(spark, root, "titles"))
    if not warehouse.exists(LOG_TABLE):
        return spark.createDataFrame([], EVENT_LOG)
    return log_rows(read_log(warehouse))


# -- derived events and the subscription lifecycle ----------------------------

def derive_missing_app_opens(spark: SparkSession, root: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Create the app_open event each session lacks, numbered after the log's
    highest id, append them to the log and return the new rows."""
    warehouse = _warehouse(spark, warehouse, "derive_missing_app_opens")
    _import(warehouse, spark, root, "sessions", LOG_TABLE)
    new = lifecycle.missing_app_opens(_table(warehouse, "sessions"), read_log(warehouse))
    new = checkpointed(new)
    if not new.isEmpty():
        append_log(warehouse, new)
    return log_rows(new)


UPGRADE_SAMPLE_PERCENT = 5


def subscription_upgrade_run(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                             run_id: str | None = None,
                             percent: int = UPGRADE_SAMPLE_PERCENT) -> DataFrame:
    """Turn sampled completions of Free users into upgrade events, plan changes
    and Premium plans.

    Candidates are frozen in a table before any write. A run that was stopped is taken
    up again by the next call on the same warehouse, which re-uses them: events and
    changes that are missing are numbered after the highest ids of that moment, so
    another job may add rows in between. Returns the upgrade events of the run.
    """
    warehouse = _warehouse(spark, warehouse, "subscription_upgrade_run")
    finished = {n.removeprefix("finished_") for n in warehouse.names("finished_upgrade_run_")}
    unfinished = [n for n in warehouse.names("upgrade_run_") if n not in finished]
    run = f"upgrade_run_{run_id}" if run_id else min(unfinished, default=f"upgrade_run_{uuid.uuid4().hex[:12]}")
    _import(warehouse, spark, root, "users", "plan_history", LOG_TABLE)
    log, history = read_log(warehouse), _table(warehouse, "plan_history")
    if not warehouse.exists(run):
        candidates = lifecycle.upgrade_candidates(log, _table(warehouse, "users"), percent, salt="upgrade")
        warehouse.replace(run, candidates.select(
            "user_id", "session_id", "anchor_time",
            F.lit(high_water_mark(log, "event_id")).alias("events_before"),
            F.lit(high_water_mark(history, "plan_change_id")).alias("changes_before")))
    frozen = warehouse.read(run)
    order = ["user_id", "anchor_time", "session_id"]

    def written(table: DataFrame, new_id: str, before: str, time: str, *on: str) -> DataFrame:
        """The run's own rows in a table: newer than the run, for a candidate's user and time."""
        rows = table.withColumnRenamed(time, "anchor_time")
        own = frozen.select("anchor_time", before, *on).distinct()
        return rows.join(own, ["anchor_time", *on]).where(F.col(new_id) > F.col(before))

    def events() -> DataFrame:
        rows = read_log(warehouse).where(F.col("event_type") == lifecycle.UPGRADE)
        return written(rows, "event_id", "events_before", "event_time", "user_id", "session_id")

    def changes() -> DataFrame:
        rows = _table(warehouse, "plan_history").where(F.col("change_reason") == lifecycle.ENGAGEMENT_UPGRADE)
        return written(rows, "plan_change_id", "changes_before", "change_time", "user_id")

    missing = frozen.join(events(), order, "left_anti").select(*order)
    if not missing.isEmpty():
        append_log(warehouse, number_rows(missing, order, "event_id", high_water_mark(log, "event_id") + 1).select(
            "event_id", "user_id", "session_id", F.col("anchor_time").alias("event_time"),
            F.lit(lifecycle.UPGRADE).alias("event_type")))
    missing = frozen.join(changes(), ["user_id", "anchor_time"], "left_anti").select(*order)
    if not missing.isEmpty():
        first = high_water_mark(history, "plan_change_id") + 1
        warehouse.append("plan_history", number_rows(missing, order, "plan_change_id", first).select(
            "plan_change_id", "user_id", F.col("anchor_time").alias("change_time"),
            F.lit(lifecycle.FREE).alias("from_plan"), F.lit(lifecycle.PREMIUM).alias("to_plan"),
            F.lit(lifecycle.ENGAGEMENT_UPGRADE).alias("change_reason")))
    warehouse.replace("users", lifecycle.apply_upgrades(_table(warehouse, "users"), frozen.select("user_id")))
    warehouse.replace(f"finished_{run}", frozen.agg(F.count("*").alias("upgrades")))
    return events().select("event_id", "user_id", "session_id", F.col("anchor_time").alias("event_time"), "event_type")


def backfill_plan_history(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append changes recovered from upgrade events of users with no history, and
    return them; a second run on the same warehouse finds nothing to add."""
    warehouse = _warehouse(spark, warehouse, "backfill_plan_history")
    _import(warehouse, spark, root, "plan_history")
    new = checkpointed(lifecycle.backfill_plan_history(load_table(spark, root, LOG_TABLE),
                                                       _table(warehouse, "plan_history")))
    if not new.isEmpty():
        warehouse.append("plan_history", new)
    return new


def apply_upgrades(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the users table with current plan Premium where an upgrade event
    exists, and return it; a second run changes nothing."""
    warehouse = _warehouse(spark, warehouse, "apply_upgrades")
    _import(warehouse, spark, root, "users")
    upgraders = lifecycle.upgraded_users(load_table(spark, root, LOG_TABLE))
    warehouse.replace("users", lifecycle.apply_upgrades(_table(warehouse, "users"), upgraders))
    return _table(warehouse, "users")


def reconcile_subscriptions(spark: SparkSession, root: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild subscription state from the log: append backfilled plan changes
    for users with no history, then set every upgraded user to Premium.
    Returns the users table after the run; a second run changes nothing."""
    warehouse = _warehouse(spark, warehouse, "reconcile_subscriptions")
    _import(warehouse, spark, root, "users", "plan_history", LOG_TABLE)
    log = read_log(warehouse)
    recovered = lifecycle.backfill_plan_history(log, _table(warehouse, "plan_history"))
    if recovered.limit(1).count():
        warehouse.append("plan_history", recovered)
    warehouse.replace("users", lifecycle.apply_upgrades(_table(warehouse, "users"),
                                                    lifecycle.upgraded_users(log)))
    return _table(warehouse, "users")


# -- layouts and exports -------------------------------------------------------

def compact_event_log(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """Rewrite the event log with one row per event, partitioned by event date
    and ordered by session and time within a date. The new log becomes current
    only once completely written. Returns the rows read back."""
    warehouse = _warehouse(spark, warehouse, "compact_event_log")
    events = source if source is not None else load_table(spark, root, LOG_TABLE)
    replace_log(warehouse, events.dropDuplicates(["event_id"]))
    return read_log(warehouse)


def write_clustered_tables(spark: SparkSession, root: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Lay out sessions by (user, start), plan changes by (user, time) and events
    by date then (session, time), rows unchanged; returns written rows per day."""
    warehouse = _warehouse(spark, warehouse, "write_clustered_tables")
    sessions = load_table(spark, root, "sessions")
    history = load_table(spark, root, "plan_history")
    warehouse.replace("sessions", sessions.repartitionByRange("user_id", "session_start")
                  .sortWithinPartitions("user_id", "session_start"))
    warehouse.replace("plan_history", history.repartitionByRange("user_id", "change_time")
                  .sortWithinPartitions("user_id", "change_time"))
    replace_log(warehouse, load_table(spark, root, LOG_TABLE))

    def per_day(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.groupBy(F.to_date(col).alias("day")).agg(
            F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "day", "row_count")

    return union_all([
        per_day("sessions", _table(warehouse, "sessions"), "session_start"),
        per_day("plan_history", _table(warehouse, "plan_history"), "change_time"),
        per_day("user_events", read_log(warehouse), "event_time"),
    ])


DASHBOARD_REPORTS = {
    "engagement_kpis": metrics.engagement_kpis,
    "subscription_growth": metrics.subscription_growth,
    "device_breakdown": metrics.device_breakdown,
    "monetization": metrics.monetization,
}


# Spark's CSV writer would trim values by default, and so merge "Web " with "Web".
CSV = {"header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_dashboard_reports(spark: SparkSession, root: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Write the four dashboard reports as Parquet and as CSV (header, comma, UTF-8)
    and return each table's row count as read back.

    Each report and format is one table, ``{report}_{format}``. A new export takes the
    earlier one's place once it is complete.
    """
    warehouse = _warehouse(spark, warehouse, "export_dashboard_reports")
    rows = []
    for name, job in DASHBOARD_REPORTS.items():
        parquet, csv = f"{name}_parquet", f"{name}_csv"
        warehouse.replace(parquet, job(spark, root).coalesce(1))
        warehouse.replace(csv, warehouse.read(parquet).coalesce(1), source="csv", **CSV)
        rows += [(name, "parquet", warehouse.read(parquet).count()), (name, "csv", warehouse.read(csv).count())]
    return spark.createDataFrame(rows, "report string, format string, row_count bigint")
