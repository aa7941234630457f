"""Jobs that set up the service's tables and the ones derived from them for reporting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.numbering import number_rows
from viewpulse.operators.plan_state import with_plan_at
from viewpulse.operators.plays import PLAY_START, ads_by_play, plays
from viewpulse.operators.relational import broadcast_if_small, union_all
from viewpulse.operators.validation import any_null, first_failed, flag_missing_parent, too_long
from viewpulse.session import staged
from viewpulse.sources.schemas import (CORE_TABLES, DOMAINS, EVENT_LOG, FOREIGN_KEYS, NOT_NULL, SCHEMAS,
                                       WIDTHS)
from viewpulse.sources.tables import load_table, lookup_table
from viewpulse.sources.warehouse import Warehouse

# What can become of a row: it is stored, or the first of these rules that it breaks.
RULES = ["not_null", "too_long", "missing_parent"]
STORED = "stored"
DECLARED = {**SCHEMAS, "user_events": EVENT_LOG}


def with_first_failed_rule(rows: DataFrame, name: str, parents: dict[str, DataFrame],
                           raw: DataFrame | None = None) -> DataFrame:
    """Add ``rule``, the first declared rule of table ``name`` that a row breaks, else null.

    ``parents`` has the stored rows of the tables that ``name`` refers to, so
    whatever was refused there is missing here too. ``raw`` are the rows that ``rows``
    was derived from, if any; the keys in use are read there.
    """
    missing, flags, raw = F.lit(False), [], rows if raw is None else raw
    for child, column, parent, key in FOREIGN_KEYS:
        if child == name:
            flags.append(f"_no_{column}")
            rows = flag_missing_parent(rows, column, parents[parent], key, flags[-1], raw)
            missing = missing | F.col(flags[-1])
    widths = {column: width for table, column, width in WIDTHS if table == name}
    failed = [any_null(NOT_NULL[name]), too_long(widths), missing]
    return rows.withColumn("rule", first_failed(list(zip(RULES, failed)))).drop(*flags)


def create_and_load_tables(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Set up the five tables anew and load them from the raw tables below ``root``.

    Earlier tables are dropped, children first, and created without rows. Parents are
    then loaded before children: a row whose parent was refused is refused too.
    Refused rows go to ``{table}_quarantine`` with the rule they break. Copies of an
    event are stored once. Plan changes get new ids, because the raw ones repeat.

    Returns the number of rows per table and status. A rerun, also after a stop,
    begins anew and ends in the same tables.
    """
    warehouse = warehouse or Warehouse.fresh(spark, "create_and_load_tables")
    for name in reversed(CORE_TABLES):
        warehouse.drop(f"{name}_quarantine")
        warehouse.drop(name)
    for name in CORE_TABLES:
        warehouse.create(name, DECLARED[name])
    counts = None
    for name in CORE_TABLES:
        columns = DECLARED[name].fieldNames()
        rows = raw = load_table(spark, root, name).select(*columns)
        if name == "user_events":
            rows = rows.distinct()  # copies are equal in all columns
        with staged(with_first_failed_rule(rows, name, {p: warehouse.read(p) for p in CORE_TABLES}, raw)) as checked:
            good = checked.where("rule is null").drop("rule")
            if name == "plan_history":
                order = ["change_time", "user_id", *[c for c in columns if c not in ("change_time", "user_id")]]
                good = number_rows(good.withColumnRenamed("plan_change_id", "old_id"),
                                   [c if c != "plan_change_id" else "old_id" for c in order], "plan_change_id")
            warehouse.append(name, good.select(*columns))
            warehouse.append(f"{name}_quarantine", checked.where("rule is not null"))
        refused = warehouse.read(f"{name}_quarantine").select("rule")
        found = warehouse.read(name).select(F.lit(STORED).alias("status")).union(refused).groupBy("status").agg(
            F.count("*").alias("n"))
        listed = lookup_table(spark, [(s,) for s in [STORED, *RULES]], "status string")
        table = listed.join(F.broadcast(found), "status", "left").select(
            F.lit(name).alias("table_name"), "status", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
        counts = table if counts is None else counts.unionByName(table)
    return counts


PLAY_FACTS = "play_facts"


def play_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per play with its viewer, plan at that moment, device, genre, watching and ads.

    A play without its session, title or account in the tables is kept, with nulls.
    """
    events, sessions, titles = (load_table(spark, root, t) for t in ("user_events", "sessions", "titles"))
    starts = events.where(F.col("event_type") == PLAY_START).select("user_id")
    facts = with_plan_at(plays(events), "play_time", load_table(spark, root, "plan_history"),
                         load_table(spark, root, "users").select("user_id", "current_plan"), hot_from=starts)
    return (facts.join(ads_by_play(events), ["session_id", "content_id"], "left")
            .join(sessions.select("session_id", "device_type"), "session_id", "left")
            .join(broadcast_if_small(titles.select("content_id", "genre")), "content_id", "left")
            .select("session_id", "content_id", "user_id", F.col("play_time").alias("started_at"), "plan",
                    "device_type", "genre", "watch_seconds", F.col("percent").alias("percent_watched"),
                    "completed", F.coalesce("ads", F.lit(0)).cast("long").alias("ads")))


def build_play_facts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the table of plays that reporting draws on, partitioned by the date of the play.

    The new version takes the old one's place once it is complete, so there is
    always one copy of each play. Returns the table without its partition column.
    """
    warehouse = warehouse or Warehouse.fresh(spark, "build_play_facts")
    facts = play_facts(spark, root).withColumn("play_date", F.to_date("started_at"))
    warehouse.replace(PLAY_FACTS, facts.repartitionByRange("play_date", "session_id"), ["play_date"])
    return warehouse.read(PLAY_FACTS).drop("play_date")


# Change reasons are free text for support staff, all other listed columns have fixed spellings.
SPELLED = [(table, column, values) for table, column, values in DOMAINS if column != "change_reason"]


def standard_spelling(column: str, values: list[str]) -> Column:
    """The listed value that ``column`` means: case of A-Z and white space around it don't
    matter. Anything else stays as it is."""
    trimmed = F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")
    listed = F.create_map(*[F.lit(x) for v in values for x in (v.lower(), v)])
    lower = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    # Nearly all values are right, and need only this first test.
    return F.when(F.col(column).isin(values), F.col(column)).otherwise(F.coalesce(listed[lower], F.col(column)))


def standardize_values(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write all five tables with plans, regions, devices, genres and event types in their
    listed spelling; rows and other columns stay as they are.

    Returns what became of each stored value, whether it is known now, and its number of
    rows. Run on the written tables, the job changes nothing.
    """
    warehouse = warehouse or Warehouse.fresh(spark, "standardize_values")
    reports = []
    for name in CORE_TABLES:
        table, spelled = load_table(spark, root, name), [(c, v) for t, c, v in SPELLED if t == name]
        warehouse.replace(name, table.withColumns({c: standard_spelling(c, v) for c, v in spelled}))
        for column, values in spelled:
            standard = standard_spelling("stored_value", values)
            reports.append(table.groupBy(F.col(column).alias("stored_value")).agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "stored_value",
                standard.alias("standard_value"), F.coalesce(standard.isin(values), F.lit(False)).alias("known"), "row_count"))
    return union_all(reports)
