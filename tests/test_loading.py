"""Setting up the tables, the play facts and the standard spellings, with reruns.

The service's rows are the small hand-built ones; what is broken in them is made up for the test.
"""

from __future__ import annotations

import pytest

from tests.conftest import rows_of_spark, sf_dir
from tests.test_golden import golden_tables, write_tables
from viewpulse.plans import loading
from viewpulse.sources.schemas import CORE_TABLES
from viewpulse.sources.tables import load_table
from viewpulse.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark, "tests")


def counts(df):
    return {(r.table_name, r.status): r.row_count for r in df.collect() if r.row_count}


def test_refusal_cascades(spark, warehouse, tmp_path):
    tables = golden_tables()
    tables["users"][2][3] = None  # account 3 has two sessions, with 13 events
    tables["titles"][0][1] = "x" * 201
    tables["user_events"] += tables["user_events"][:4]
    tables["plan_history"] += [[1, 1, *tables["plan_history"][0][2:]], [9, 3, *tables["plan_history"][0][2:]]]
    root = write_tables(str(tmp_path), tables)
    first = counts(loading.create_and_load_tables(spark, root, warehouse))
    assert first[("users", "not_null")] == 1 and first[("titles", "too_long")] == 1
    assert first[("sessions", "missing_parent")] == 2 and first[("plan_history", "missing_parent")] == 1
    lost = [e for e in golden_tables()["user_events"] if e[1] == 3 or e[5] == 1]
    assert first[("user_events", "missing_parent")] == len(lost)
    assert first[("user_events", "stored")] == len(golden_tables()["user_events"]) - len(lost)
    history = warehouse.read("plan_history")
    assert sorted(r.plan_change_id for r in history.collect()) == [1, 2]
    assert {r.rule for r in warehouse.read("user_events_quarantine").collect()} == {"missing_parent"}
    stored = {name: rows_of_spark(warehouse.read(name)) for name in CORE_TABLES}
    assert counts(loading.create_and_load_tables(spark, root, warehouse)) == first
    assert stored == {name: rows_of_spark(warehouse.read(name)) for name in CORE_TABLES}


def test_load_starts_anew_after_a_stop(spark, warehouse, tmp_path, monkeypatch):
    root = write_tables(str(tmp_path), golden_tables())
    with monkeypatch.context() as patch:
        patch.setattr(loading, "number_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loading.create_and_load_tables(spark, root, warehouse)
    assert warehouse.read("sessions").count() == 7 and warehouse.read("user_events").count() == 0
    assert sum(counts(loading.create_and_load_tables(spark, root, warehouse)).values()) == 5 + 2 + 7 + 1 + 34


def test_play_facts_hold_each_play_once(spark, warehouse):
    root = sf_dir("odd")
    first = rows_of_spark(loading.build_play_facts(spark, root, warehouse))
    assert rows_of_spark(loading.build_play_facts(spark, root, warehouse)) == first
    assert rows_of_spark(warehouse.read("play_facts").drop("play_date")) == first
    assert len({r[:2] for r in first}) == len(first)
    day = warehouse.read("play_facts").where("play_date = '2026-07-01'")
    assert "PartitionFilters: [isnotnull(play_date" in day._jdf.queryExecution().toString()


def test_standard_spelling_changes_nothing_twice(spark, warehouse, tmp_path):
    root = sf_dir("odd")
    report = loading.standardize_values(spark, root, warehouse).collect()
    assert any(r.stored_value != r.standard_value for r in report)
    for name in CORE_TABLES:
        raw, written = load_table(spark, root, name), warehouse.read(name)
        spelled = [c for t, c, _ in loading.SPELLED if t == name]
        assert written.columns == raw.columns
        assert rows_of_spark(written.drop(*spelled)) == rows_of_spark(raw.drop(*spelled))
        written.write.parquet(f"{tmp_path}/{name}.parquet")
    again = loading.standardize_values(spark, str(tmp_path), Warehouse.fresh(spark, "tests")).collect()
    assert all(r.stored_value == r.standard_value for r in again)


def test_spelling_ignores_case_and_any_white_space(spark):
    values = [" TV ", "tv", " Tv\n", "T V", "", None, "TV​"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(loading.standard_spelling("v", ["Web", "TV"])).collect()]
    assert got == ["TV", "TV", "TV", *values[3:]]


def test_warehouse_switches_versions(spark, warehouse):
    warehouse.append("t", spark.range(3))
    warehouse.append("t", spark.range(3, 5))
    old = warehouse.read("t")
    warehouse.replace("t", warehouse.read("t").where("id > 0"))
    assert sorted(r.id for r in warehouse.read("t").collect()) == [1, 2, 3, 4] and old.count() == 5
    assert warehouse.names() == ["t"]
    spark.range(1).write.saveAsTable(warehouse.full_name("own"))
    with pytest.raises(ValueError):
        warehouse.drop("own")
