"""The event log as a stored table: partitioned by event date, clustered by
session and time inside each date.

Date partitions let a job that only touches a few days (a late batch, a
stream's micro-batch, a time-range report) read just those folders. Rows are
range-partitioned on (date, session, time) before writing, so each task writes
one contiguous, sorted slice and no single day has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.relational import BROADCAST_MAX_ROWS, flag_possible_match
from viewpulse.session import checkpointed
from viewpulse.sources.schemas import LOG_COLUMNS, USER_EVENTS
from viewpulse.sources.warehouse import Warehouse

LOG_TABLE = "user_events"
STORED_COLUMNS = [f.name for f in USER_EVENTS.fields]


def laid_out(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows in stored layout: the ten columns, any ``extra`` ones and
    ``event_date``, range-clustered."""
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(USER_EVENTS[c].dataType).alias(c)
            for c in STORED_COLUMNS]
    out = df.select(*cols, *extra).withColumn("event_date", F.to_date("event_time"))
    return (out.repartitionByRange("event_date", "session_id", "event_time")
            .sortWithinPartitions("event_date", "session_id", "event_time"))


def append_log(warehouse: Warehouse, df: DataFrame, table: str = LOG_TABLE,
               extra: tuple[str, ...] = ()) -> None:
    warehouse.append(table, laid_out(df, extra), ["event_date"])


def replace_log(warehouse: Warehouse, df: DataFrame, table: str = LOG_TABLE) -> None:
    warehouse.replace(table, laid_out(df), ["event_date"])


def read_log(warehouse: Warehouse, table: str = LOG_TABLE, with_date: bool = False) -> DataFrame:
    return warehouse.read(table).select(*STORED_COLUMNS, *["event_date"] * with_date)


def log_rows(df: DataFrame) -> DataFrame:
    """The nine event-log columns."""
    return df.select(*LOG_COLUMNS)


def event_key(df: DataFrame) -> Column:
    """What identifies an event: its id, or what the row holds where the id is null."""
    row = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in STORED_COLUMNS))
    return F.coalesce(F.col("event_id").cast("string"), F.concat(F.lit("row "), row.cast("string")))


def new_events(warehouse: Warehouse, batch: DataFrame, *tables: str) -> DataFrame:
    """One row for each event of ``batch`` that none of ``tables`` holds yet.

    Events that come several times or are stored already are found from the keys alone.
    Only their rows are moved to choose one of each, and that choice is written down. All
    others stay where they are, so the result may be read several times and is the same.
    """
    keyed = batch.withColumn("event_key", event_key(batch))
    keys = keyed.select("event_key", F.lit(False).alias("stored"))
    tables = [t for t in tables if warehouse.exists(t)]
    if tables:
        dates = [r[0] for r in batch.select(F.to_date("event_time")).distinct().collect()]
        for table in tables:
            keys = keys.union(keys_on_dates(warehouse, dates, table).select("event_key", F.lit(True)))
    again = checkpointed(keys.groupBy("event_key").agg(F.count(F.lit(1)).alias("n"), F.bool_or("stored").alias("stored"))
                         .where("n > 1").drop("n"))
    found = again.select("event_key")
    if again.count() <= BROADCAST_MAX_ROWS:
        flagged = keyed.join(F.broadcast(found.withColumn("again", F.lit(True))), "event_key", "left") \
            .withColumn("again", F.coalesce("again", F.lit(False)))
    else:
        flagged = flag_possible_match(keyed, found, "again")
    chosen = checkpointed(flagged.where("again").join(again, "event_key", "left").where("stored is null or not stored")
                          .dropDuplicates(["event_key"]).select(*batch.columns))
    return flagged.where("not again").select(*batch.columns).union(chosen)


def keys_on_dates(warehouse: Warehouse, dates: Sequence[date | None], table: str = LOG_TABLE) -> DataFrame:
    """Keys of the events already stored on the event dates of a batch.

    Copies of an event share its event_time, so a repeat can only sit in the
    same date partition (the null one for events without a time); the distinct
    dates of a batch are few, and filtering on them prunes every other
    partition from the scan.
    """
    day = F.col("event_date")
    on_dates = day.isin([d for d in dates if d is not None])
    stored = read_log(warehouse, table, with_date=True)
    stored = stored.where(on_dates | day.isNull() if None in dates else on_dates)
    return stored.select(event_key(stored).alias("event_key"))
