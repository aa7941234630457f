"""Physical plans stay on the JVM, never pair every row with every row, prune
columns at the scan, and give the same answers however the data is split."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark, sf_dir
from viewpulse.functions.columns import hash_bucket
from viewpulse.operators import funnel, relational
from viewpulse.operators.funnel import VIEWING_STEPS, steps_reached
from viewpulse.operators.numbering import number_rows
from viewpulse.operators.recommend import recommend
from viewpulse.operators.validation import flag_missing_parent
from viewpulse.plans import JOBS, metrics
from viewpulse.sources.tables import load_table

WRITE_OR_MODEL = {"load_titles", "load_users", "load_sessions", "ingest_events",
                  "derive_missing_app_opens", "subscription_upgrade_run",
                  "reconcile_subscriptions", "compact_event_log", "write_clustered_tables",
                  "export_dashboard_reports", "data_quality_audit", "upgrade_propensity",
                  "create_and_load_tables", "build_play_facts", "standardize_values"}
# Range lookups against small, size-checked, broadcast lookup tables.
RANGE_LOOKUPS = {"year_band_lookup", "assign_weighted_variants"}
READ_ONLY = sorted(set(JOBS) - WRITE_OR_MODEL)


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_is_jvm_only_and_pair_free(spark, name):
    plan = executed_plan(JOBS[name](spark, sf_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert marker not in plan, f"{name}: {marker}"
    if name not in RANGE_LOOKUPS:
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_funnel_reads_only_needed_columns(spark):
    plan = executed_plan(JOBS["funnel"](spark, sf_dir("sf0.001")))
    schemas = {s.split("ReadSchema: ")[1].split("\n")[0] for s in plan.split("FileScan")[1:]}
    assert schemas, plan
    for s in schemas:
        assert "received_at" not in s and "search_query" not in s and "percent" not in s, s


def test_events_filter_pushed_to_scan(spark):
    plan = executed_plan(JOBS["events_for_plan"](spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,play_complete)" in plan


def test_numbering_independent_of_partitioning(spark):
    events = spark.read.parquet(f"{sf_dir('odd')}/user_events.parquet").dropDuplicates(
        ["event_id"]).select("event_id", "event_time")
    one = rows_of_spark(number_rows(events, ["event_time", "event_id"], num_partitions=1))
    seven = rows_of_spark(number_rows(events.repartition(5), ["event_time", "event_id"],
                                      num_partitions=7))
    assert one == seven
    seqs = sorted(r[-1] for r in one)
    assert seqs == list(range(1, len(seqs) + 1))


def test_buckets_independent_of_partitioning(spark):
    users = spark.read.parquet(f"{sf_dir('sf0.01')}/users.parquet").select("user_id")
    a = rows_of_spark(users.select("user_id", hash_bucket("s", "user_id").alias("b")))
    b = rows_of_spark(users.repartition(13).select("user_id", hash_bucket("s", "user_id")))
    assert a == b
    assert spark.range(1).select(hash_bucket("s", F.lit(42)).alias("b")).first().b == 48


def test_smaller_holdout_inside_larger(spark):
    from viewpulse.operators.sampling import sample_by_key
    users = spark.read.parquet(f"{sf_dir('sf0.01')}/users.parquet")
    five = {r.user_id for r in sample_by_key(users, ["user_id"], 5, "holdout").collect()}
    ten = {r.user_id for r in sample_by_key(users, ["user_id"], 10, "holdout").collect()}
    assert five < ten


def test_results_independent_of_shuffle_partitions(spark):
    root = sf_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = {}
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got[n] = [rows_of_spark(JOBS[q](spark, root))
                      for q in ("funnel", "device_engagement", "plan_as_of", "audit_events")]
        assert got["3"] == got["17"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_time_functions_ignore_session_zone(spark):
    from viewpulse.functions.columns import to_seconds, truncate_seconds, week_start
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone whose clocks skip 02:00-03:00 on 2026-03-08 and repeat 01:00-02:00 on 2026-11-01.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [("2026-03-08 02:30:00.5",), ("2026-11-01 01:30:00.4",), ("2026-03-08 23:59:59.9",)],
            "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        got = [(str(r.r), str(r.f), str(r.w)) for r in df.select(
            to_seconds("t").alias("r"), truncate_seconds("t").alias("f"),
            week_start("t").alias("w")).collect()]
        assert got == [("2026-03-08 02:30:01", "2026-03-08 02:30:00", "2026-03-02"),
                       ("2026-11-01 01:30:00", "2026-11-01 01:30:00", "2026-10-26"),
                       ("2026-03-09 00:00:00", "2026-03-08 23:59:59", "2026-03-02")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hot_key_is_salted_without_changing_the_join(spark):
    from viewpulse.operators.relational import SALTS, hot_keys, salted
    # One key holds a third of the rows, as a shared demo account might.
    facts = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("k"),
        F.col("id").alias("v"))
    dims = spark.range(1, 600).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    assert hot_keys(facts, "k") == [1]
    f, d = salted(facts, dims, "k")
    spread = f.where("k = 1").select("_salt").distinct().count()
    assert spread > SALTS // 2
    assert d.where("k = 1").count() == SALTS and d.where("k = 2").count() == 1
    plain = rows_of_spark(facts.join(dims, "k", "left"))
    salted_rows = rows_of_spark(f.join(d, ["k", "_salt"], "left").drop("_salt"))
    assert plain == salted_rows


def test_command_line_lists_every_job(capsys):
    from viewpulse.__main__ import main
    main(["list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_funnel_is_one_chain_of_joins(spark):
    df = metrics.funnel(spark, sf_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    joins = re.findall(r"(?:SortMergeJoin|ShuffledHashJoin|BroadcastHashJoin)[^\n]*LeftOuter", plan)
    assert len(joins) == len(VIEWING_STEPS) - 1


def test_funnel_with_a_busy_session(spark, monkeypatch):
    """Salting a session changes nothing."""
    events = load_table(spark, sf_dir("sf0.001"), "user_events")
    plain = sorted(map(tuple, steps_reached(events).collect()))
    busy = [r[0] for r in events.groupBy("session_id").count().orderBy(F.desc("count"), "session_id").limit(20).collect()]
    monkeypatch.setattr(funnel, "hot_keys", lambda *_: busy)
    assert sorted(map(tuple, steps_reached(events).collect())) == plain


def test_funnel_tasks_grow_with_the_log(spark, monkeypatch):
    """However small the compressed steps are, no task gets more than its share."""
    events = spark.range(1000).selectExpr("id % 500 as session_id", "if(id < 500, 'app_open', 'search') as event_type",
                                          "timestamp_ntz'2026-06-01' as event_time")
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)
    assert steps_reached(events).rdd.getNumPartitions() == 20


def test_recommendation_tasks_grow_with_the_log(spark, monkeypatch):
    titles = spark.range(30).selectExpr("id as content_id", "concat('title ', id) as title", "'Drama' as genre")
    events = spark.range(1000).selectExpr("id % 100 as user_id", "id as session_id", "'play_start' as event_type",
                                          "id % 7 as content_id")
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)
    assert recommend(events, titles, events.select("user_id").distinct()).rdd.getNumPartitions() == 20


def test_parent_check_leaves_rows_in_place(spark):
    """Only keys are shuffled, not the rows that refer to them."""
    rows = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("user_id"))
    with_null = rows.unionByName(spark.range(1).select("id", F.lit(None).cast("long").alias("user_id")))
    # Keys without statistics, so that Spark can't tell that they are few.
    users = spark.range(5).repartition(3).rdd.toDF("user_id long")
    flagged = flag_missing_parent(with_null, "user_id", users, "user_id", "missing")
    assert flagged.where("missing").count() == rows.where("user_id in (5, 6)").count()
    assert flagged.count() == 1001
    assert "hashpartitioning" not in executed_plan(flagged)
