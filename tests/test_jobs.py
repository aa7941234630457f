"""Write jobs: reruns add nothing, restarts resume, quarantines hold the rejects,
and reports read back what was written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark, sf_dir
from viewpulse.plans import checks, jobs, metrics
from viewpulse.operators.numbering import high_water_mark
from viewpulse.session import checkpointed
from viewpulse.sources import eventlog
from viewpulse.sources.eventlog import LOG_TABLE, STORED_COLUMNS, append_log, read_log
from viewpulse.sources.schemas import USER_EVENTS
from viewpulse.sources.warehouse import Warehouse
from viewpulse.sources.tables import load_table
from viewpulse.streaming import jobs as streams

ROOT = "sf0.001"


@pytest.fixture()
def warehouse(spark):
    return Warehouse.fresh(spark, "tests")


def test_log_appends_read_as_one_scan(spark, warehouse):
    events = spark.read.parquet(f"{sf_dir(ROOT)}/user_events.parquet").dropDuplicates(["event_id"])
    a, b = events.randomSplit([0.5, 0.5], seed=7)
    append_log(warehouse, a)
    append_log(warehouse, b)
    log = read_log(warehouse)
    assert log.count() == events.count()
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_staged_copy_is_removed(spark):
    from viewpulse.session import staged
    df = spark.range(5)
    with staged(df) as frozen:
        path = frozen.inputFiles()[0].rsplit("/", 1)[0]
        assert frozen.count() == 5
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    assert not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def test_ingest_rerun_adds_nothing(spark, warehouse):
    root = sf_dir(ROOT)
    first = jobs.ingest_events(spark, root, warehouse)
    n = first.count()
    again = jobs.ingest_events(spark, root, warehouse)
    assert again.count() == n
    assert again.select("event_id").distinct().count() == n
    quarantined = read_log(warehouse, "user_events_quarantine")
    q_ids = quarantined.select("event_id").distinct().count()
    assert quarantined.count() == q_ids
    raw_ids = spark.read.parquet(f"{root}/user_events.parquet").select("event_id").distinct()
    assert n + q_ids == raw_ids.count()


def test_ingest_quarantine_rules(spark, warehouse):
    root = sf_dir("odd")
    jobs.ingest_events(spark, root, warehouse)
    q = warehouse.read("user_events_quarantine")
    rules = {r.rule for r in q.select("rule").distinct().collect()}
    assert rules <= {"not_null", "too_long", "missing_user", "missing_session", "missing_title"}
    assert "missing_session" in rules and "missing_title" in rules


def test_load_titles_quarantine_first_rule(spark, warehouse):
    root = sf_dir("odd")
    loaded = jobs.load_titles(spark, root, warehouse)
    q = warehouse.read("titles_quarantine")
    raw = spark.read.parquet(f"{root}/titles.parquet")
    assert loaded.count() + q.count() == raw.count()
    too_long = q.where(F.col("rule") == "too_long")
    assert too_long.where(F.length("title") <= 200).where(F.length("genre") <= 50).count() == 0
    assert warehouse.read("titles_load_report").count() == 1


def test_load_users_rerun_writes_same_table(spark, warehouse):
    root = sf_dir("odd")
    a = rows_of_spark(jobs.load_users(spark, root, warehouse))
    b = rows_of_spark(jobs.load_users(spark, root, warehouse))
    assert a == b


def test_derive_app_opens_second_run_adds_nothing(spark, warehouse):
    root = sf_dir(ROOT)
    new = jobs.derive_missing_app_opens(spark, root, warehouse)
    ids = sorted(r.event_id for r in new.collect())
    raw_max = spark.read.parquet(f"{root}/user_events.parquet").agg(F.max("event_id")).first()[0]
    assert ids == list(range(raw_max + 1, raw_max + 1 + len(ids)))
    assert jobs.derive_missing_app_opens(spark, root, warehouse).count() == 0


def test_upgrade_run_restart_writes_nothing_twice(spark, warehouse):
    root = sf_dir("sf0.01")
    first = rows_of_spark(jobs.subscription_upgrade_run(spark, root, warehouse, run_id="r1"))
    log_n = read_log(warehouse).count()
    hist_n = warehouse.read("plan_history").count()
    again = rows_of_spark(jobs.subscription_upgrade_run(spark, root, warehouse, run_id="r1"))
    assert first == again
    assert read_log(warehouse).count() == log_n
    assert warehouse.read("plan_history").count() == hist_n
    users = warehouse.read("users")
    upgraded = {r[1] for r in first}
    plans = {r.user_id: r.current_plan for r in users.collect()}
    assert all(plans[u] == "Premium" for u in upgraded)


def test_upgrade_sample_nested(spark):
    from viewpulse.operators.lifecycle import upgrade_candidates
    root = sf_dir("sf0.01")
    ev = spark.read.parquet(f"{root}/user_events.parquet")
    users = spark.read.parquet(f"{root}/users.parquet")
    five = {tuple(r) for r in upgrade_candidates(ev, users, 5).collect()}
    ten = {tuple(r) for r in upgrade_candidates(ev, users, 10).collect()}
    assert five <= ten and len(five) < len(ten)


def test_reconcile_second_run_changes_nothing(spark, warehouse):
    root = sf_dir("sf0.01")
    a = rows_of_spark(jobs.reconcile_subscriptions(spark, root, warehouse))
    hist = warehouse.read("plan_history").count()
    b = rows_of_spark(jobs.reconcile_subscriptions(spark, root, warehouse))
    assert a == b
    assert warehouse.read("plan_history").count() == hist


def test_compact_on_own_output(spark, warehouse):
    root = sf_dir(ROOT)
    once = jobs.compact_event_log(spark, root, warehouse)
    other = Warehouse.fresh(spark, "tests")
    twice = jobs.compact_event_log(spark, root, other, source=once)
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert all("/event_date=" in f for f in warehouse.read("user_events").inputFiles())


def test_export_counts_match_reports(spark, warehouse):
    root = sf_dir(ROOT)
    out = {(r.report, r.format): r.row_count
           for r in jobs.export_dashboard_reports(spark, root, warehouse).collect()}
    for name, job in jobs.DASHBOARD_REPORTS.items():
        n = job(spark, root).count()
        assert out[(name, "parquet")] == n == out[(name, "csv")]


def test_quality_audit_repeats_checks(spark, warehouse):
    root = sf_dir("odd")
    report = {(r.check_name, r.table_name, r.rule): r.violations
              for r in checks.data_quality_audit(spark, root, warehouse).collect()}
    for r in checks.check_not_null(spark, root).collect():
        assert report[("check_not_null", r.table_name, r.rule)] == r.violations
    for r in checks.audit_events(spark, root).collect():
        assert report[("audit_events", "user_events", r.rule)] == r.violations
    dup = checks.check_primary_key(spark, root).where("table_name = 'user_events'").count()
    assert report[("check_primary_key", "user_events", "event_id")] == dup
    with pytest.raises(checks.QualityViolation):
        checks.data_quality_audit(spark, root, Warehouse.fresh(spark, "tests"), strict=True)


def test_metrics_ignore_redelivered_copies(spark):
    root = sf_dir("odd")
    events = spark.read.parquet(f"{root}/user_events.parquet")
    assert events.count() > events.select("event_id").distinct().count()
    funnel = [r.sessions for r in metrics.funnel(spark, root).collect()]
    assert funnel == sorted(funnel, reverse=True)


def test_clustered_layout(spark, warehouse):
    import pyarrow.parquet as pq
    root = sf_dir("sf0.01")
    counts = jobs.write_clustered_tables(spark, root, warehouse)
    assert counts.where("table_name = 'sessions'").agg(F.sum("row_count")).first()[0] == \
        spark.read.parquet(f"{root}/sessions.parquet").count()
    ranges = []
    for f in sorted(f.replace("file:", "").replace("///", "/") for f in warehouse.read("sessions").inputFiles()):
        t = pq.read_table(f, columns=["user_id", "session_start"]).to_pylist()
        keys = [(r["user_id"], r["session_start"]) for r in t]
        assert keys == sorted(keys), f
        if keys:
            ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for a, b in zip(ranges, ranges[1:]):
        assert a[1] <= b[0]
    days = {f.split("/")[-2] for f in warehouse.read("user_events").inputFiles()}
    assert len(days) > 80 and all(d.startswith("event_date=") for d in days)


def test_events_without_id_or_time_are_quarantined_once(spark, warehouse):
    """Made-up events: distinct ones without an id stay apart, and a rerun adds none."""
    root = sf_dir("sf0.001")
    users, sessions, titles = (load_table(spark, root, n) for n in ("users", "sessions", "titles"))
    some = load_table(spark, root, "user_events").where("event_type = 'browse'").dropDuplicates(["event_id"])
    some = some.orderBy("event_id").limit(30)
    no_id = some.limit(20).withColumn("event_id", F.lit(None).cast("long"))
    no_time = some.withColumn("event_time", F.lit(None).cast("timestamp_ntz")).withColumn("event_id", F.col("event_id") + 10 ** 12)
    batch = no_id.unionByName(no_id).unionByName(no_time).select(some.columns)
    for _ in range(2):
        jobs.ingest_batch(warehouse, batch, users, sessions, titles)
        assert warehouse.read("user_events_quarantine").count() == no_id.distinct().count() + 30


@pytest.mark.parametrize("stop_at", ["user_events", "plan_history", "users"])
def test_stopped_upgrade_run_is_taken_up_again(spark, warehouse, monkeypatch, stop_at):
    root, clean = sf_dir("sf0.001"), Warehouse.fresh(spark, "tests")
    expected = jobs.subscription_upgrade_run(spark, root, clean, percent=50).count()

    def stop_after(write):
        def stopped(self, name, *args, **options):
            write(self, name, *args, **options)
            if name == stop_at and self.names("upgrade_run_"):
                raise RuntimeError("stopped")
        return stopped

    with monkeypatch.context() as patch:
        for method in ("append", "replace"):
            patch.setattr(Warehouse, method, stop_after(getattr(Warehouse, method)))
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.subscription_upgrade_run(spark, root, warehouse, percent=50)
    # Meanwhile another job adds an event with the next free id (made up for the test).
    other = read_log(warehouse).limit(1).withColumn("event_id", F.lit(high_water_mark(read_log(warehouse), "event_id") + 1))
    append_log(warehouse, checkpointed(other))
    assert jobs.subscription_upgrade_run(spark, root, warehouse, percent=50).count() == expected
    log = read_log(warehouse)
    assert log.count() == read_log(clean).count() + 1
    assert log.select("event_id").distinct().count() == read_log(clean).select("event_id").distinct().count() + 1
    for table in ("plan_history", "users"):
        ours, theirs = warehouse.read(table), clean.read(table)
        assert ours.exceptAll(theirs).isEmpty() and theirs.exceptAll(ours).isEmpty()


def test_later_exports_replace_earlier_ones(spark, warehouse):
    first = rows_of_spark(jobs.export_dashboard_reports(spark, sf_dir("odd"), warehouse))
    again = rows_of_spark(jobs.export_dashboard_reports(spark, sf_dir(ROOT), warehouse))
    assert len(warehouse.names()) == len(again) == len(first) == 8
    for name, job in jobs.DASHBOARD_REPORTS.items():
        for form in ("parquet", "csv"):
            assert rows_of_spark(warehouse.read(f"{name}_{form}")) == rows_of_spark(job(spark, sf_dir(ROOT)))


def test_lifecycle_writes_are_stored_once(spark, warehouse):
    root = sf_dir("sf0.01")
    assert jobs.backfill_plan_history(spark, root, warehouse).count() > 0
    stored = warehouse.read("plan_history").count()
    assert jobs.backfill_plan_history(spark, root, warehouse).count() == 0
    assert warehouse.read("plan_history").count() == stored
    first = jobs.apply_upgrades(spark, root, warehouse).collect()
    assert sorted(first) == sorted(jobs.apply_upgrades(spark, root, warehouse).collect())
    assert warehouse.read("users").where("current_plan = 'Premium'").count() == sum(r["current_plan"] == "Premium" for r in first)


def _made_up_events(spark, rows):
    """Events made up for the test, from (event_id, event_type)."""
    return spark.createDataFrame(rows, "event_id long, event_type string").select(
        "event_id", F.lit(1).cast("long").alias("user_id"), F.lit(2).cast("long").alias("session_id"),
        F.lit("2025-03-01 10:00:00").cast("timestamp_ntz").alias("event_time"), "event_type",
        *[F.lit(None).cast(USER_EVENTS[c].dataType).alias(c) for c in STORED_COLUMNS[5:]]).select(*STORED_COLUMNS)


@pytest.mark.parametrize("few", [0, 1000])
def test_only_events_that_come_again_are_moved(spark, warehouse, monkeypatch, few):
    monkeypatch.setattr(eventlog, "BROADCAST_MAX_ROWS", few)
    append_log(warehouse, _made_up_events(spark, [(1, "browse"), (2, "browse"), (None, "search")]))
    batch = checkpointed(_made_up_events(
        spark, [(2, "browse"), (3, "browse"), (3, "browse"), (4, "browse"), (None, "search"), (None, "browse"), (None, "browse")]))
    new = eventlog.new_events(warehouse, batch, LOG_TABLE)
    assert sorted((r["event_id"] or 0, r["event_type"]) for r in new.collect()) == [(0, "browse"), (3, "browse"), (4, "browse")]
    if few:
        assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run, step", [("run_ingest_stream", "ingest_batch"), ("run_activity_stream", "dedup_append")])
def test_stream_batches_are_read_by_column(spark, warehouse, monkeypatch, run, step):
    landing, plans, work = f"{warehouse.root}/_landing", [], getattr(streams, step)
    _made_up_events(spark, [(1, "browse"), (2, "play_start")]).write.parquet(landing)

    def watched(*args):
        rows = next(a for a in args if hasattr(a, "columns"))
        plans.append(rows.select("event_id")._jdf.queryExecution().executedPlan().toString())
        work(*args)

    monkeypatch.setattr(streams, step, watched)
    getattr(streams, run)(spark, landing, *[sf_dir("sf0.001")] * (run == "run_ingest_stream"), warehouse, files_per_batch=100)
    assert plans and all("ReadSchema: struct<event_id:bigint>" in p for p in plans)
