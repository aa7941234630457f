"""Typed scans of the raw tables.

A table named ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of
Parquet files). Reads always apply the declared schema, so a job never depends
on inference, and Catalyst pushes column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.sources.schemas import LOG_COLUMNS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table under ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id.

    Redelivered rows are exact copies, so any copy serves. Spark plans this as a
    partial aggregate before the shuffle, so even a huge group of copies collapses
    map-side instead of landing in one task.
    """
    return events.dropDuplicates(["event_id"])


def log_rows(events: DataFrame) -> DataFrame:
    """The nine event-log columns, in declared order."""
    return events.select(*LOG_COLUMNS)


def lookup_table(spark: SparkSession, rows, schema) -> DataFrame:
    """An inline relation (weights, bands, rules) given as Python rows."""
    return spark.createDataFrame(rows, schema)


def spine(spark: SparkSession, n: int | None = None, start=None, end=None) -> DataFrame:
    """A gap-free run of numbers or dates.

    ``spine(spark, n)`` gives ``n`` in 1..n. With ``start``/``end`` columns or
    literals it gives every date from start to end inclusive as ``day``.
    """
    if start is None:
        return spark.range(1, n + 1).withColumnRenamed("id", "n")
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
