"""Properties on generated data: the funnel operator, the streaming funnel's
state helper and a plain reading of the funnel rule agree; the plan at a
moment agrees with a direct lookup in the change log.

Inputs are small generated tables with ties, repeats and unrelated event
types mixed in.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewpulse.operators.funnel import VIEWING_STEPS, steps_reached
from viewpulse.operators.plan_state import with_plan_at
from viewpulse.streaming.jobs import reached_step, step_in

TYPES = [t for _, types in VIEWING_STEPS for t in types] + ["ad_start", "heartbeat"]
BASE = dt.datetime(2026, 6, 1)

events_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(TYPES), st.integers(0, 8)),
    min_size=0, max_size=40)


def brute_force_reach(rows):
    """Steps reached per session, read directly from the rule."""
    step_of = {t: i for i, (_, types) in enumerate(VIEWING_STEPS) for t in types}
    per_session: dict[int, list[list[int]]] = {}
    for sid, etype, minute in rows:
        times = per_session.setdefault(sid, [[] for _ in VIEWING_STEPS])
        if etype in step_of:
            times[step_of[etype]].append(minute)
    out = {}
    for sid, times in per_session.items():
        t, k = None, 0
        for step_times in times:
            eligible = [x for x in step_times if t is None or x >= t]
            if not eligible:
                break
            t, k = min(eligible), k + 1
        if k:
            out[sid] = k
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events_strategy)
def test_funnel_operator_matches_rule(spark, rows):
    data = [(i, sid, etype, BASE + dt.timedelta(minutes=m))
            for i, (sid, etype, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, session_id long, event_type string, "
                                     "event_time timestamp_ntz")
    reached = steps_reached(df).withColumnRenamed("reached", "k")
    got = {r.session_id: r.k for r in reached.collect()}
    want = brute_force_reach(rows)
    assert got == want
    step_of = {t: i for i, (_, types) in enumerate(VIEWING_STEPS) for t in types}
    for sid in {r[0] for r in rows}:
        times = [sorted({m for s, e, m in rows if s == sid and step_of.get(e) == i})
                 for i in range(len(VIEWING_STEPS))]
        assert reached_step(times) == want.get(sid, 0)
    counts = [sum(1 for k in want.values() if k >= s) for s in range(1, 6)]
    assert counts == sorted(counts, reverse=True)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=st.lists(st.lists(st.tuples(st.integers(0, 8), st.integers(1, 5)), max_size=12), min_size=1, max_size=12))
def test_step_column_matches_rule(spark, sessions):
    """Ties, repeats and events in any order, as late ones arrive."""
    df = spark.createDataFrame(list(enumerate(sessions)), "n int, events array<struct<t: long, step: int>>")
    got = dict(df.select("n", step_in(F.col("events"))).collect())
    assert got == {n: reached_step([[t for t, k in events if k == step] for step in range(1, 6)])
                   for n, events in enumerate(sessions)}


history_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 20), st.sampled_from(["Free", "Premium"]),
              st.sampled_from(["Free", "Premium"])),
    min_size=0, max_size=8)
probe_strategy = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 22)), min_size=1,
                          max_size=15)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=history_strategy, probes=probe_strategy,
       plans=st.lists(st.sampled_from(["Free", "Premium", "Trial"]), min_size=4, max_size=4))
def test_plan_at_matches_lookup(spark, history, probes, plans):
    # Change ids are unique here, so the order (time, id) leaves no ties.
    hist = [(i + 1, u, BASE + dt.timedelta(hours=h), f, t) for i, (u, h, f, t) in enumerate(history)]
    users = [(u, plans[u - 1]) for u in (1, 2, 3)]
    h_df = spark.createDataFrame(hist, "plan_change_id long, user_id long, "
                                       "change_time timestamp_ntz, from_plan string, to_plan string")
    u_df = spark.createDataFrame(users, "user_id long, current_plan string")
    p_df = spark.createDataFrame([(i, u, BASE + dt.timedelta(hours=h))
                                  for i, (u, h) in enumerate(probes)],
                                 "probe long, user_id long, at timestamp_ntz")
    got = {r.probe: r.plan for r in with_plan_at(p_df, "at", h_df, u_df).collect()}
    assert len(got) == len(probes)
    for i, (u, h) in enumerate(probes):
        at = BASE + dt.timedelta(hours=h)
        rows = sorted((c for c in hist if c[1] == u), key=lambda c: (c[2], c[0]))
        before = [c for c in rows if c[2] <= at]
        if before:
            want = before[-1][4]
        elif rows:
            want = rows[0][3]
        else:
            want = dict(users).get(u)
        assert got[i] == want, (u, h, rows)
