"""Overlapping sessions and the test of recommendations, against plain Python.

The sessions are made up for the test: they are short and often touch or coincide.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.conftest import duck, sf_dir
from viewpulse.operators.overlaps import overlaps
from viewpulse.operators.recommend import recommend
from viewpulse.plans import audiences
from viewpulse.sources.tables import load_table

START = dt.datetime(2026, 6, 1)


@pytest.mark.parametrize("hot", [None, [1, 2, 3]])
def test_overlaps(spark, hot):
    rng = random.Random(9)
    rows = [(rng.choice([1, 1, 2, 3, 4]), a := rng.randint(0, 400), a + rng.choice([-1, 0, 1, 2, 3, 60])) for _ in range(260)]
    rows += [(5, 0, 10), (5, 10, 20), (6, 3, 4), (6, 3, 4)]
    at = lambda minute: START + dt.timedelta(minutes=minute)
    spans = spark.createDataFrame([(u, at(a), at(z)) for u, a, z in rows] + [(7, at(0), None)],
                                  "user_id long, event_time timestamp_ntz, end_time timestamp_ntz")
    by_user, want = defaultdict(list), {}
    for user, a, z in rows:
        if z > a:
            by_user[user].append((a, z))
    for user, own in by_user.items():
        open_ = [sum(a <= minute < z for a, z in own) for minute in range(500)]
        together = sum(any(i != j and a < y and x < z for j, (x, y) in enumerate(own)) for i, (a, z) in enumerate(own))
        want[user] = (len(own), together, max(open_), 60_000_000 * sum(n > 1 for n in open_))
    got = {r.user_id: (r.sessions, r.overlapping_sessions, r.most_at_once, r.shared_micros)
           for r in overlaps(spans, hot).collect()}
    assert got == want


def test_recommendations_are_tested_on_later_starts(spark):
    root = sf_dir("sf0.01")
    starts = duck(root).execute("""
        select user_id, content_id, min(event_time) < (select max(event_time)::date - 14 from user_events) as known
        from user_events where event_type = 'play_start' and content_id in (select content_id from titles)
        group by all""").fetchall()
    known, new, viewers = defaultdict(set), defaultdict(set), defaultdict(int)
    for user, title, before in starts:
        (known if before else new)[user].add(title)
        viewers[title] += before
    tested = known.keys() & new.keys()
    ranking = sorted((t for t, n in viewers.items() if n), key=lambda t: (-viewers[t], t))
    popular = sum(bool(new[u] & set([t for t in ranking if t not in known[u]][:10])) for u in tested)
    cut = duck(root).execute("select max(event_time)::date - 14 from user_events").fetchone()[0]
    lists = recommend(load_table(spark, root, "user_events").where(f"event_time < '{cut:%Y-%m-%d}'"),
                      load_table(spark, root, "titles"), spark.createDataFrame([(u,) for u in tested], "user_id long"))
    personal = {r.user_id for r in lists.collect() if r.content_id in new[r.user_id]}
    got = audiences.evaluate_recommendations(spark, root).first()
    assert tuple(got) == (len(tested), popular, popular / len(tested), len(personal), len(personal) / len(tested))
    assert popular and personal
