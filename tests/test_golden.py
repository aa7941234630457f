"""A small hand-built service whose answers can be checked by hand, and dirty
copies of it that must each add exactly one violation.

The rows are made up for the test. Event 29 is missing on purpose, so new ids
must come from the maximum id, not the row count.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from viewpulse.operators import lifecycle
from viewpulse.plans import checks, metrics, records
from viewpulse.sources.tables import load_table

USERS = """1,2024-01-01 00:00:00,18-24,Midwest,Free,true
2,2024-01-01 00:00:00,25-34,South,Premium,true
3,2024-01-02 00:00:00,35-44,West,Free,true
4,2024-01-02 00:00:00,55+,International,Free,false
5,2024-01-03 00:00:00,45-54,Northeast,Premium,true"""

TITLES = """1,Movie 001,Drama,2024,100
2,Movie 002,Comedy,2015,70"""

SESSIONS = """10,1,2024-01-10 10:00:00,2024-01-10 10:10:00,Mobile,600
11,1,2024-01-11 10:00:00,2024-01-11 10:01:00,Web,60
12,2,2024-01-10 20:00:00,2024-01-10 21:40:00,TV,6000
13,3,2024-01-12 09:00:00,2024-01-12 09:20:00,Mobile,1200
14,3,2024-01-13 09:00:00,2024-01-13 10:30:00,Web,5400
15,5,2024-01-14 18:00:00,2024-01-14 19:30:00,TV,5400
16,1,2024-01-09 10:00:00,2024-01-09 10:05:00,Mobile,300"""

HISTORY = """1,5,2024-01-14 19:10:00,Free,Premium,Engagement Upgrade"""

EVENTS = """1,1,10,2024-01-10 10:00:00,app_open,,,,
2,1,10,2024-01-10 10:00:00,browse,,,,
3,1,10,2024-01-10 10:01:00,content_view,1,,,
4,1,10,2024-01-10 10:02:00,play_start,1,600,10.00,
5,1,10,2024-01-10 10:05:00,ad_start,1,,,
6,1,11,2024-01-11 10:00:00,app_open,,,,
7,2,12,2024-01-10 20:00:00,app_open,,,,
8,2,12,2024-01-10 20:00:30,search,,,,Search 7
9,2,12,2024-01-10 20:01:00,content_view,2,,,
10,2,12,2024-01-10 20:02:00,play_start,2,5399,128.55,
11,2,12,2024-01-10 20:03:00,add_watchlist,2,,,
12,3,13,2024-01-12 09:00:00,app_open,,,,
13,3,13,2024-01-12 09:00:10,browse,,,,
14,3,13,2024-01-12 09:01:00,content_view,1,,,
15,3,13,2024-01-12 09:02:00,play_start,1,900,15.00,
16,3,13,2024-01-12 09:40:00,play_complete,1,4800,80.00,
17,3,13,2024-01-12 09:50:00,subscription_upgrade,,,,
18,3,14,2024-01-13 09:00:00,app_open,,,,
19,3,14,2024-01-13 09:00:20,browse,,,,
20,3,14,2024-01-13 09:01:00,content_view,2,,,
21,3,14,2024-01-13 09:02:00,play_start,2,1000,23.81,
22,3,14,2024-01-13 09:05:00,ad_start,2,,,
23,3,14,2024-01-13 10:00:00,play_complete,2,3402,81.00,
24,3,14,2024-01-13 10:10:00,subscription_upgrade,,,,
25,5,15,2024-01-14 18:00:00,app_open,,,,
26,5,15,2024-01-14 18:00:05,browse,,,,
27,5,15,2024-01-14 18:01:00,content_view,1,,,
28,5,15,2024-01-14 18:02:00,play_start,1,1800,30.00,
30,5,15,2024-01-14 19:00:00,play_complete,1,6000,100.00,
31,5,15,2024-01-14 19:10:00,subscription_upgrade,,,,
32,1,16,2024-01-09 10:00:00,app_open,,,,
33,1,16,2024-01-09 10:00:10,search,,,,Search 3
34,1,16,2024-01-09 10:01:00,content_view,1,,,
35,1,16,2024-01-09 10:03:00,add_watchlist,1,,,"""

TS = pa.timestamp("us")
SCHEMAS = {
    "users": [("user_id", pa.int64()), ("signup_datetime", TS), ("age_group", pa.string()),
              ("region", pa.string()), ("current_plan", pa.string()), ("is_active", pa.bool_())],
    "titles": [("content_id", pa.int64()), ("title", pa.string()), ("genre", pa.string()),
               ("release_year", pa.int32()), ("duration_minutes", pa.int32())],
    "sessions": [("session_id", pa.int64()), ("user_id", pa.int64()), ("session_start", TS),
                 ("session_end", TS), ("device_type", pa.string()),
                 ("session_duration_seconds", pa.int32())],
    "plan_history": [("plan_change_id", pa.int64()), ("user_id", pa.int64()),
                     ("change_time", TS), ("from_plan", pa.string()), ("to_plan", pa.string()),
                     ("change_reason", pa.string())],
    "user_events": [("event_id", pa.int64()), ("user_id", pa.int64()), ("session_id", pa.int64()),
                    ("event_time", TS), ("event_type", pa.string()), ("content_id", pa.int64()),
                    ("watch_time_seconds", pa.int32()), ("percent_watched", pa.decimal128(5, 2)),
                    ("search_query", pa.string()), ("received_at", TS)],
}


def _value(text: str, typ):
    if text == "":
        return None
    if typ == TS:
        return dt.datetime.fromisoformat(text)
    if pa.types.is_boolean(typ):
        return text == "true"
    if pa.types.is_integer(typ):
        return int(text)
    if pa.types.is_decimal(typ):
        return decimal.Decimal(text)
    return text


def _rows(csv: str, name: str) -> list[list]:
    fields = SCHEMAS[name]
    out = []
    for line in csv.strip().splitlines():
        cells = line.split(",")
        if name == "user_events":
            cells.append(cells[3])  # arrival time equals event time
        out.append([_value(c, t) for c, (_, t) in zip(cells, fields)])
    return out


def write_tables(root: str, tables: dict[str, list[list]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(cols, schema.types)],
                                     schema=schema)
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))
    for name, schema in {"genre_weights": [("genre", pa.string()), ("weight", pa.int32())],
                         "year_bands": [("y_start", pa.int32()), ("y_end", pa.int32()),
                                        ("weight", pa.int32())]}.items():
        s = pa.schema(schema)
        pq.write_table(pa.Table.from_arrays([pa.array([], t) for t in s.types], schema=s),
                       os.path.join(root, f"{name}.parquet"))
    return root


def golden_tables() -> dict[str, list[list]]:
    return {"users": _rows(USERS, "users"), "titles": _rows(TITLES, "titles"),
            "sessions": _rows(SESSIONS, "sessions"), "plan_history": _rows(HISTORY, "plan_history"),
            "user_events": _rows(EVENTS, "user_events")}


@pytest.fixture(scope="module")
def golden():
    return write_tables(tempfile.mkdtemp(prefix="golden-"), golden_tables())


def test_funnel(spark, golden):
    assert [r.sessions for r in metrics.funnel(spark, golden).collect()] == [7, 6, 6, 5, 3]


def test_completion_and_watch_time(spark, golden):
    r = metrics.completion_rate(spark, golden).first()
    assert (r.plays, r.completed_plays, r.plays_with_complete, r.watch_seconds) == (5, 4, 3, 20201)


def test_ad_exposure_after_backfill(spark, golden, tmp_path):
    tables = golden_tables()
    events = load_table(spark, golden, "user_events")
    history = load_table(spark, golden, "plan_history")
    new = lifecycle.backfill_plan_history(events, history).collect()
    assert sorted(r.plan_change_id for r in new) == [2, 3]
    tables["plan_history"] += [list(r) for r in new]
    root = write_tables(str(tmp_path), tables)
    r = metrics.ad_exposure_rate(spark, root).first()
    assert (r.free_plays_with_ad, r.free_plays) == (1, 3)


def test_backfill_first_only(spark, golden):
    events = load_table(spark, golden, "user_events")
    history = load_table(spark, golden, "plan_history")
    assert lifecycle.backfill_plan_history(events, history, first_only=True).count() == 1


def test_conversion_and_watchlist(spark, golden):
    c = metrics.upgrade_conversion(spark, golden).first()
    assert (c.converted_users, c.eligible_users) == (2, 3)
    w = metrics.watchlist_intent(spark, golden).first()
    assert (w.viewed_pairs_added, w.viewed_pairs) == (2, 6)
    assert (w.added_pairs_played, w.added_pairs) == (1, 2)


def test_device_engagement(spark, golden):
    got = {r.device_type: (r.sessions, r.mean_duration_seconds)
           for r in metrics.device_engagement(spark, golden).collect()}
    assert got == {"Mobile": (3, 700.0), "TV": (2, 5700.0), "Web": (2, 2730.0)}


def test_candidates_and_ids(spark, golden):
    cands = sorted((r.user_id, r.session_id) for r in records.upgrade_candidates(spark, golden).collect())
    assert cands == [(3, 13), (3, 14)]
    hw = {r.table_name: r.max_id for r in checks.high_water_marks(spark, golden).collect()}
    assert hw["user_events"] == 35
    new = records.upgrade_events(spark, golden).collect()
    assert sorted(r.event_id for r in new) == [36, 37]


def test_events_outside_session(spark, golden):
    got = {r.rule: r.violations for r in checks.audit_sessions(spark, golden).collect()}
    assert got == {"end_mismatch": 0, "user_mismatch": 0, "event_outside_session": 2,
                   "session_before_signup": 0}


def _counts(df, key_cols):
    return {tuple(r[c] for c in key_cols): r.violations for r in df.collect()}


DIRTY = {
    "null_event_time": ("user_events", lambda rows: [r[:3] + [None] + r[4:] if r[0] == 6 else r
                                                     for r in rows]),
    "long_title": ("titles", lambda rows: [[r[0], "x" * 201] + r[2:] if r[0] == 1 else r
                                           for r in rows]),
    "repeated_user": ("users", lambda rows: rows + [r for r in rows if r[0] == 4]),
    "unknown_title": ("user_events", lambda rows: [r[:5] + [99] + r[6:] if r[0] == 3 else r
                                                   for r in rows]),
    "console_device": ("sessions", lambda rows: [r[:4] + ["Console"] + r[5:] if r[0] == 11 else r
                                                 for r in rows]),
    "bad_duration": ("sessions", lambda rows: [r[:5] + [61] if r[0] == 11 else r for r in rows]),
    "orphan_watchlist": ("user_events", lambda rows: [r for r in rows if r[0] != 34]),
}


def _all_checks(spark, root):
    out = {}
    for name in ("check_not_null", "check_types", "check_foreign_keys", "check_domains"):
        for (t, rule), v in _counts(getattr(checks, name)(spark, root),
                                    ["table_name", "rule"]).items():
            out[(name, t, rule)] = v
    for name in ("audit_sessions", "audit_events"):
        for (rule,), v in _counts(getattr(checks, name)(spark, root), ["rule"]).items():
            out[(name, rule)] = v
    out["repeated_keys"] = checks.check_primary_key(spark, root).count()
    return out


@pytest.mark.parametrize("variant,expected", [
    ("null_event_time", ("check_not_null", "user_events", "event_time")),
    ("long_title", ("check_types", "titles", "title")),
    ("repeated_user", "repeated_keys"),
    ("unknown_title", ("check_foreign_keys", "user_events", "content_id")),
    ("console_device", ("check_domains", "sessions", "device_type")),
    ("bad_duration", ("audit_sessions", "end_mismatch")),
    ("orphan_watchlist", ("audit_events", "no_predecessor")),
])
def test_dirty_variant_adds_one_violation(spark, golden, tmp_path, variant, expected):
    base = _all_checks(spark, golden)
    tables = golden_tables()
    name, change = DIRTY[variant]
    tables[name] = change(tables[name])
    dirty = _all_checks(spark, write_tables(str(tmp_path), tables))
    changed = {k: (base.get(k), v) for k, v in dirty.items() if base.get(k) != v}
    assert set(changed) == {expected}, changed
    before, after = changed[expected]
    assert after == before + 1


def test_empty_tables(spark, tmp_path):
    root = write_tables(str(tmp_path), {n: [] for n in SCHEMAS})
    assert [r.sessions for r in metrics.funnel(spark, root).collect()] == [0] * 5
    r = metrics.completion_rate(spark, root).first()
    assert (r.plays, r.completion_rate, r.watch_seconds) == (0, None, 0)
    assert records.upgrade_events(spark, root).count() == 0
    hw = {r.table_name: r.max_id for r in checks.high_water_marks(spark, root).collect()}
    assert hw == {"user_events": 0, "plan_history": 0, "sessions": 0}
    assert metrics.subscription_growth(spark, root).count() == 0
    assert records.gapfree_event_numbers(spark, root).count() == 0
