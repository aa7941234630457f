"""Ordered lookups against plain Python, with busy sessions and users cut into slices.

The events are made up for the test: many fall on the same instant, and some are repeated.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from viewpulse.operators import journeys

START = dt.datetime(2026, 6, 1)
TYPES = ["browse", "play_complete", "subscription_upgrade", "search"]
SCHEMA = "event_id long, session_id long, user_id long, event_time timestamp_ntz, event_type string, content_id long"
HOT = [None, [1, 2, 3]]  # as found on the rows, and all of them cut


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 2, 3]), START + dt.timedelta(hours=rng.randint(0, 900)),
             rng.choice(TYPES), rng.choice([None, 1, 2, 3])) for i in range(600)]
    made += [(1000 + i, 2, 2, START + dt.timedelta(hours=i // 2), "browse", 1) for i in range(60)]
    return made


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows + rows[::7], SCHEMA).repartition(4)


def by(rows, column):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[3], r[0])):
        groups[row[column]].append(row)
    return groups


@pytest.mark.parametrize("hot", HOT)
def test_transitions(events, rows, hot):
    want, micros = Counter(), Counter()
    for session in by(rows, 1).values():
        for a, b in zip([None, *session], [*session, None]):
            pair = (a and a[4], b and b[4])
            want[pair] += 1
            micros[pair] += (b[3] - a[3]) // dt.timedelta(microseconds=1) if a and b else 0
    got = {(r.from_type, r.to_type): (r.n, r.micros or 0) for r in journeys.transitions(events, hot).collect()}
    assert got == {pair: (n, micros[pair]) for pair, n in want.items()}


@pytest.mark.parametrize("hot", HOT)
def test_effects_are_credited_to_the_latest_cause(events, rows, hot):
    causes, effects = Counter(r[5] for r in rows if r[4] == "play_complete"), Counter()
    for session in by(rows, 1).values():
        for upgrade in (r for r in session if r[4] == "subscription_upgrade"):
            before = [r for r in session if r[4] == "play_complete" and r[3] <= upgrade[3]]
            effects[before[-1][5] if before else None] += 1
    got = journeys.credited(events, "play_complete", "subscription_upgrade", hot).collect()
    assert {r.content_id: (r.causes, r.effects) for r in got} == {
        c: (causes[c], effects[c]) for c in {*causes, *effects}}


@pytest.mark.parametrize("hot", HOT)
@pytest.mark.parametrize("hours", [0, 5, 100])
def test_return_for_another_title(events, rows, hot, hours):
    starts = events.where("content_id is not null")
    want = {}
    for user, seen in by([r for r in rows if r[5]], 2).items():
        for title in {r[5] for r in seen}:
            first = min(r[3] for r in seen if r[5] == title)
            want[user, title] = any(r[5] != title and first <= r[3] <= first + dt.timedelta(hours=hours) for r in seen)
    got = journeys.returned_for_another(starts, hours * 3_600_000_000, hot).collect()
    assert {(r.user_id, r.content_id): r.returned for r in got} == want


@pytest.mark.parametrize("hot", HOT)
def test_next_session_and_upgrade(events, rows, hot):
    sessions = events.where("event_type = 'browse'").dropDuplicates(["event_id"])
    upgrades = events.where("event_type = 'subscription_upgrade'").select("user_id", "event_time")
    micro = dt.timedelta(microseconds=1)
    got = {r.event_id: (r.next_session, r.next_upgrade) for r in journeys.with_next(sessions, upgrades, hot).collect()}
    assert len(got) == sum(r[4] == "browse" for r in rows)
    for row in (r for r in rows if r[4] == "browse"):
        same = [r for r in rows if r[2] == row[2]]
        assert got[row[0]] == (
            min(((r[3] - row[3]) // micro for r in same if r[4] == "browse" and r[3] > row[3]), default=None),
            min(((r[3] - row[3]) // micro for r in same if r[4] == "subscription_upgrade" and r[3] >= row[3]), default=None))


@pytest.mark.parametrize("block", [3, 500])
def test_audience_overlap_of_busy_accounts(spark, block):
    rng = random.Random(8)
    seen = {(1, t) for t in range(40)} | {(rng.randint(2, 20), rng.randint(0, 39)) for _ in range(150)}
    viewers = spark.createDataFrame(sorted(seen), "user_id long, content_id long")
    users = defaultdict(set)
    for user, title in seen:
        users[title].add(user)
    got = {(r.content_id, r.other_content_id): r.shared_viewers for r in journeys.audience_overlap(viewers, block).collect()}
    assert got == {(a, b): len(users[a] & users[b]) for a in users for b in users if a < b and users[a] & users[b]}


def test_no_events(events):
    none = events.limit(0)
    assert journeys.transitions(none).count() == 0
    assert journeys.credited(none, "a", "b").count() == 0
    assert journeys.returned_for_another(none).count() == 0
