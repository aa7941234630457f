"""Approximate reports against exact answers, the propensity model on held-out
users, and recommendations against a brute-force version."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, sf_dir
from viewpulse.operators import propensity
from viewpulse.operators.recommend import TASTE_WEIGHT
from viewpulse.plans import approx, models


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_daily_active_users_within_bound(spark, folder):
    root = sf_dir(folder)
    got = {r.day: r.approx_users for r in approx.approx_daily_active_users(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT CAST(event_time AS DATE), count(DISTINCT user_id) FROM user_events GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_watch_quantiles_rank_bound(spark, folder):
    root = sf_dir(folder)
    rows = approx.approx_watch_time_quantiles(spark, root).collect()
    values = defaultdict(list)
    for dev, w in duck(root).execute("""
        WITH e AS (SELECT DISTINCT * FROM user_events),
        p AS (SELECT session_id, content_id, max(watch_time_seconds) AS w FROM e
              WHERE event_type IN ('play_start', 'play_complete') AND content_id IS NOT NULL
              GROUP BY 1, 2 HAVING bool_or(event_type = 'play_start'))
        SELECT s.device_type, p.w FROM p LEFT JOIN sessions s ON s.session_id = p.session_id
        WHERE p.w IS NOT NULL""").fetchall():
        values[dev].append(w)
    assert {(r.device_type, r.q) for r in rows} == {(d, q) for d in values for q in (0.5, 0.9, 0.99)}
    for r in rows:
        vals = sorted(values[r.device_type])
        n = len(vals)
        assert r.plays == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, r
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), (r, ranks[:3], n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_top_titles_bounds(spark, folder):
    root = sf_dir(folder)
    got = {r.content_id: r.est_starts for r in approx.approx_top_titles(spark, root).collect()}
    exact = dict(duck(root).execute("""
        SELECT content_id, count(DISTINCT event_id) FROM user_events
        WHERE event_type = 'play_start' AND content_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for cid, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert cid in got


def test_propensity_beats_chance_on_held_out_users(spark):
    root = sf_dir("sf0.1")
    feats = models.propensity_features(spark, root).cache()
    train, test = propensity.holdout_split(feats)
    assert test.count() > 100 and test.where("label = 1").count() > 10
    model = propensity.fit(train)
    auc = propensity.area_under_roc(model, test)
    assert auc > 0.6, auc


def test_propensity_scores_free_users_only(spark):
    root = sf_dir("sf0.01")
    out = models.upgrade_propensity(spark, root)
    users = spark.read.parquet(f"{root}/users.parquet")
    ups = spark.read.parquet(f"{root}/user_events.parquet").where(
        "event_type = 'subscription_upgrade'").select("user_id")
    rows = out.collect()
    assert rows and all(0.0 <= r.upgrade_score <= 1.0 for r in rows)
    assert {r.score_decile for r in rows} <= set(range(1, 11))
    ids = [r.user_id for r in rows]
    assert len(ids) == len(set(ids))
    assert out.join(users.where("current_plan <> 'Free'"), "user_id").count() == 0
    assert out.join(ups, "user_id").count() == 0
    want = users.where("current_plan = 'Free'").join(ups, "user_id", "left_anti").count()
    assert len(ids) == want


def _brute_force_recommendations(root, n=10, top_genres=3):
    con = duck(root)
    titles = con.execute("SELECT DISTINCT ON (content_id) content_id, genre FROM titles").fetchall()
    plays = dict(con.execute("""
        SELECT content_id, count(DISTINCT (session_id, content_id)) FROM user_events
        WHERE event_type = 'play_start' AND content_id IS NOT NULL GROUP BY 1""").fetchall())
    genre_of = dict(titles)
    order = sorted(genre_of, key=lambda c: (-plays.get(c, 0), c))
    watched = defaultdict(set)
    for u, c in con.execute("""SELECT DISTINCT user_id, content_id FROM user_events
                               WHERE event_type = 'play_start' AND content_id IS NOT NULL""").fetchall():
        watched[u].add(c)
    started = defaultdict(int)
    for seen in watched.values():
        for c in seen:
            if genre_of.get(c) is not None:
                started[genre_of[c]] += 1
    out = {}
    for (u,) in con.execute("SELECT user_id FROM users").fetchall():
        seen = watched.get(u, set())
        counts = defaultdict(int)
        for c in seen:
            if c in genre_of and genre_of[c] is not None:
                counts[genre_of[c]] += 1
        genres = sorted(counts, key=lambda g: (-counts[g], g))[:top_genres]
        picks = []
        for g in genres:
            picks += [c for c in order if genre_of[c] == g and c not in seen][:n]
        picks += [c for c in order if c not in seen][:n]
        taste = {g: counts[g] / (started[g] / sum(started.values())) for g in counts}
        out[u] = sorted(set(picks), key=lambda c: (-plays.get(c, 0) * (taste.get(genre_of[c], 0.0) + TASTE_WEIGHT), c))[:n]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations_match_brute_force(spark, folder):
    root = sf_dir(folder)
    got = defaultdict(list)
    for r in models.title_recommendations(spark, root).orderBy("user_id", "rank").collect():
        got[r.user_id].append(r.content_id)
    want = _brute_force_recommendations(root)
    assert set(got) == {u for u, v in want.items() if v}
    for u, v in want.items():
        assert got.get(u, []) == v, u


def test_recommendations_skip_watched(spark):
    root = sf_dir("sf0.01")
    recs = models.title_recommendations(spark, root)
    starts = spark.read.parquet(f"{root}/user_events.parquet").where(
        "event_type = 'play_start'").select("user_id", "content_id")
    assert recs.join(starts, ["user_id", "content_id"]).count() == 0
    per_user = recs.groupBy("user_id").count()
    assert per_user.agg(F.max("count")).first()[0] == 10
    assert not math.isnan(per_user.count())
