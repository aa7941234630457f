"""Data-quality reports and table profiles.

The constraint checks count violations rather than reject rows, because the
tables are stored as Parquet, which enforces nothing; ``data_quality_audit``
publishes all of them as one report and can fail a pipeline in strict mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import quality
from viewpulse.operators.relational import (by_frequency, content_profile, distribution,
                                            preview, row_count, union_all)
from viewpulse.sources.schemas import CORE_TABLES, SCHEMAS
from viewpulse.sources.warehouse import Warehouse
from viewpulse.sources.tables import distinct_events, load_table


def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: load_table(spark, root, t) for t in CORE_TABLES}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every required column, per table."""
    return quality.check_not_null(_core(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Values longer than their declared column width."""
    return quality.check_types(_core(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Key values stored more than once, per table."""
    return quality.check_primary_key(_core(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference points to no parent, for the five foreign keys."""
    return quality.check_foreign_keys(_core(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each column's allowed list."""
    return quality.check_domains(_core(spark, root))


def audit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and events contradicting session facts."""
    t = _core(spark, root)
    return quality.audit_sessions(t["sessions"], t["user_events"], t["users"])


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    """Events out of sequence, lacking payload, under-completed, or ads to Premium."""
    t = _core(spark, root)
    return quality.audit_events(t["user_events"], t["plan_history"], t["users"])


class QualityViolation(RuntimeError):
    """Raised by a strict audit when any check finds a violation."""


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All checks as rows of (check_name, table_name, rule, violations)."""
    def tagged(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), "table_name", "rule", "violations")

    audits_s = quality.audit_sessions(tables["sessions"], tables["user_events"], tables["users"])
    audits_e = quality.audit_events(tables["user_events"], tables["plan_history"],
                                    tables["users"])
    return union_all([
        quality.all_row_rules(tables),
        tagged("check_foreign_keys", quality.check_foreign_keys(tables)),
        tagged("audit_sessions", audits_s.withColumn("table_name", F.lit("sessions"))),
        tagged("audit_events", audits_e.withColumn("table_name", F.lit("user_events"))),
        tagged("check_primary_key", quality.primary_key_summary(tables)),
    ])


def data_quality_audit(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                       strict: bool = False) -> DataFrame:
    """Run every check over the five tables, write the report as the new version
    of table ``quality_report`` and return it as read back.

    In strict mode the job fails after writing when any count is above zero.
    """
    warehouse = warehouse if warehouse is not None else Warehouse.fresh(spark, "data_quality_audit")
    report = quality_report(_core(spark, root))
    warehouse.replace("quality_report", report.coalesce(1))
    written = warehouse.read("quality_report")
    if strict:
        bad = written.where(F.col("violations") > 0).limit(1).collect()
        if bad:
            raise QualityViolation(f"data quality check failed: {bad[0].asDict()}")
    return written


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct first-column values of each table."""
    names = ["users", "titles", "sessions", "plan_history", "user_events", "genre_weights",
             "year_bands"]
    return union_all([
        row_count(load_table(spark, root, n), n, SCHEMAS[n].fields[0].name) for n in names])


def titles_profile(spark: SparkSession, root: str) -> DataFrame:
    """Title count and the ranges of duration and release year."""
    return content_profile(load_table(spark, root, "titles")).select(
        F.col("movie_count").cast("long"), "min_duration", "max_duration", "min_year",
        "max_year")


def preview_titles(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalog rows with the smallest content ids."""
    return preview(load_table(spark, root, "titles"), "content_id", 10)


def distribution_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users by age group, region and plan; sessions by device; events by type."""
    users = load_table(spark, root, "users")
    sessions = load_table(spark, root, "sessions")
    events = distinct_events(load_table(spark, root, "user_events")
                             .select("event_id", "event_type"))
    parts = [
        ("users", "age_group", users), ("users", "region", users),
        ("users", "current_plan", users), ("sessions", "device_type", sessions),
        ("user_events", "event_type", events),
    ]
    frames = [distribution(df, col).select(
        F.lit(t).alias("table_name"), F.lit(col).alias("column_name"),
        F.col(col).alias("value"), F.col("n").cast("long")) for t, col, df in parts]
    return by_frequency(union_all(frames), "value").orderBy(
        "table_name", "column_name", F.col("n").desc(), F.col("value").asc_nulls_last())


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Highest id used in each id-assigning table, 0 when empty."""
    parts = [("user_events", "event_id"), ("plan_history", "plan_change_id"),
             ("sessions", "session_id")]
    return union_all([
        load_table(spark, root, t).agg(F.coalesce(F.max(c), F.lit(0)).cast("long")
                                       .alias("max_id"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("id_column"), "max_id")
        for t, c in parts])
