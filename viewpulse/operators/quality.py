"""Constraint checks and consistency audits.

Parquet enforces none of the declared constraints, so each becomes a count of
violating rows. Checks over the event log pre-aggregate per key before any
join, so the shuffle carries distinct keys rather than the whole log, and a
hot key compresses to one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.plan_state import with_plan_at
from viewpulse.operators.relational import HOT_SHARE, hot_keys, salted_join
from viewpulse.sources.schemas import DOMAINS, FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, WIDTHS

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _not_null_rules() -> list[tuple[str, str, str, object]]:
    return [("check_not_null", t, c, F.count_if(F.col(c).isNull()))
            for t, cols in NOT_NULL.items() for c in cols]


def _width_rules() -> list[tuple[str, str, str, object]]:
    return [("check_types", t, c, F.count_if(F.length(F.col(c)) > width))
            for t, c, width in WIDTHS]


def _domain_rules() -> list[tuple[str, str, str, object]]:
    return [("check_domains", t, c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)))
            for t, c, values in DOMAINS]


def row_rule_counts(tables: dict[str, DataFrame], rules) -> DataFrame:
    """(check_name, table_name, rule, violations) for row-level rules, computed
    with a single aggregate pass over each table however many rules it has."""
    by_table: dict[str, list] = {}
    for check, t, rule, expr in rules:
        by_table.setdefault(t, []).append((check, rule, expr))
    frames = []
    for t, items in by_table.items():
        wide = tables[t].agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(f"c{i}")
                               for i, (_, _, e) in enumerate(items)])
        frames.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.lit(t).alias("table_name"),
                     F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
            for i, (check, rule, _) in enumerate(items)]))))
    return _union(frames)


def _one_check(tables: dict[str, DataFrame], rules) -> DataFrame:
    return row_rule_counts(tables, rules).drop("check_name")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in each required column; repeated rows counted each time."""
    return _one_check(tables, _not_null_rules())


def check_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values longer than the declared width, in Unicode code points."""
    return _one_check(tables, _width_rules())


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values outside each column's allowed list, compared exactly."""
    return _one_check(tables, _domain_rules())


def all_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, width and domain counts of every table, one scan per table."""
    return row_rule_counts(tables, _not_null_rules() + _width_rules() + _domain_rules())


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values stored in two or more rows, with their row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per repeated key value: table_name, key_value, occurrences."""
    return _union([
        duplicate_keys(tables[t], key).select(
            F.lit(t).alias("table_name"), F.col(key).cast("long").alias("key_value"),
            "occurrences")
        for t, key in PRIMARY_KEYS.items()])


def primary_key_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: the number of key values that occur more than once."""
    return _union([
        duplicate_keys(tables[t], key).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(t).alias("table_name"), F.lit(key).alias("rule"), "violations")
        for t, key in PRIMARY_KEYS.items()])


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows (repeats counted) whose non-null ``col`` matches no parent key.

    The child is first reduced to (value, rows), so the anti join shuffles one
    row per distinct value instead of every child row.
    """
    per_value = (child.where(F.col(col).isNotNull()).groupBy(col)
                 .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull())
    return per_value.join(parents, col, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows (repeats counted) whose non-null reference matches no parent.

    Each reference column is read on its own (Parquet reads only that column)
    and reduced to (value, rows) before the anti join.
    """
    return _union([
        orphans(tables[child], col, tables[parent], pkey)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit(child).alias("table_name"), F.lit(col).alias("rule"), "violations")
        for child, col, parent, pkey in FOREIGN_KEYS])


def audit_sessions(sessions: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """Counts of sessions and events contradicting session facts.

    Events are attributed by session_id, never by time; events of unknown
    sessions and sessions of unknown owners count under no rule. Repeated copies
    of an event are counted once through their event_id.
    """
    s = sessions
    end_mismatch = s.agg(F.count_if(
        F.col("session_end") != F.timestamp_add(
            "SECOND", F.col("session_duration_seconds"), F.col("session_start"))
    ).alias("v")).select(F.lit("end_mismatch").alias("rule"), "v")
    before_signup = (s.select("user_id", "session_start")
                     .join(users.select("user_id", "signup_datetime"), "user_id")
                     .agg(F.count_if(F.col("session_start") < F.col("signup_datetime")).alias("v"))
                     .select(F.lit("session_before_signup").alias("rule"), "v"))
    ev = events.select("event_id", "session_id", F.col("user_id").alias("ev_user"), "event_time")
    joined = ev.join(s.select("session_id", "user_id", "session_start", "session_end"),
                     "session_id")
    user_bad = F.col("ev_user") != F.col("user_id")
    outside = ((F.col("event_time") < F.col("session_start"))
               | (F.col("session_end").isNotNull() & (F.col("event_time") > F.col("session_end"))))
    flagged = (joined.where(user_bad | outside)
               .select("event_id", user_bad.alias("u"), outside.alias("o"))
               .groupBy("event_id").agg(F.bool_or("u").alias("u"), F.bool_or("o").alias("o")))
    ev_counts = flagged.agg(F.count_if("u").alias("u"), F.count_if("o").alias("o"))
    ev_rows = ev_counts.select(F.inline(F.array(
        F.struct(F.lit("user_mismatch").alias("rule"), F.col("u").alias("v")),
        F.struct(F.lit("event_outside_session").alias("rule"), F.col("o").alias("v")))))
    return (end_mismatch.unionByName(ev_rows).unionByName(before_signup)
            .select("rule", F.col("v").cast("long").alias("violations")))


# Each child event type and the event types that must precede it in its session.
PREDECESSORS = {
    "content_view": ["browse", "search"],
    "play_start": ["content_view"],
    "add_watchlist": ["content_view"],
    "play_complete": ["play_start"],
    "ad_start": ["play_start"],
    "subscription_upgrade": ["play_complete"],
}

PAYLOAD_TYPES = ["content_view", "play_start", "play_complete", "ad_start", "add_watchlist"]


def audit_events(events: DataFrame, history: DataFrame, users: DataFrame) -> DataFrame:
    """Counts of events out of sequence, lacking payload, completed under 80
    percent, or showing an ad while the viewer was Premium at event time."""
    et = F.col("event_type")
    parent_sets = {tuple(v) for v in PREDECESSORS.values()}
    parents = sorted({t for ps in parent_sets for t in ps})
    firsts = events.where(et.isin(*parents)).groupBy("session_id").agg(*[
        F.min(F.when(et.isin(*ps), F.col("event_time"))).alias("p_" + "_".join(ps))
        for ps in sorted(parent_sets)])
    children = events.where(et.isin(*PREDECESSORS)).select(
        "event_id", "session_id", "event_type", "event_time")
    no_parent = None
    for child, ps in PREDECESSORS.items():
        first = F.col("p_" + "_".join(ps))
        cond = (et == child) & (first.isNull() | (F.col("event_time") < first))
        no_parent = cond if no_parent is None else no_parent | cond
    hot = hot_keys(events.where(et.isin(*PREDECESSORS)).select("session_id"), "session_id",
                   HOT_SHARE / 4)
    seq = (salted_join(children, firsts, "session_id", "left", hot=hot).where(no_parent)
           .agg(F.count_distinct("event_id").alias("v"))
           .select(F.lit("no_predecessor").alias("rule"), "v"))

    missing = (et.isin(*PAYLOAD_TYPES) & F.col("content_id").isNull()) \
        | (et.isin("play_start", "play_complete")
           & (F.col("watch_time_seconds").isNull() | F.col("percent_watched").isNull())) \
        | ((et == "search") & F.col("search_query").isNull())
    under = (et == "play_complete") & (F.col("percent_watched") < 80)
    local = events.where(missing | under).select(
        "event_id", missing.alias("m"), under.alias("u")).dropDuplicates(["event_id"])
    local_rows = local.agg(F.count_if("m").alias("m"), F.count_if("u").alias("u")).select(
        F.inline(F.array(
            F.struct(F.lit("missing_payload").alias("rule"), F.col("m").alias("v")),
            F.struct(F.lit("complete_under_80").alias("rule"), F.col("u").alias("v")))))

    raw_ads = events.where(et == "ad_start").select("event_id", "user_id", "event_time")
    ads = raw_ads.dropDuplicates(["event_id"])
    ad_rows = (with_plan_at(ads, "event_time", history, users, hot_from=raw_ads)
               .agg(F.count_if(F.col("plan") == "Premium").alias("v"))
               .select(F.lit("ad_while_premium").alias("rule"), "v"))
    return (seq.unionByName(local_rows).unionByName(ad_rows)
            .select("rule", F.col("v").cast("long").alias("violations")))
