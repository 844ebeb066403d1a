"""Approximate jobs stay inside their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from encore.operators import sessions
from encore.plans import approximate, reports


def test_distinct_listener_estimates_within_bound(spark, odd):
    est = approximate.approx_listeners_per_track(spark, odd)
    exact = reports.clean(spark, odd).groupBy("musicbrainz_track_id").agg(
        F.countDistinct("userid").alias("x"), F.count(F.lit(1)).alias("p")
    )
    j = est.join(exact, "musicbrainz_track_id", "full").collect()
    assert all(abs(r.listeners - r.x) <= 0.15 * r.x + 1 and r.plays == r.p for r in j)


def test_distinct_tracks_per_user_within_bound(spark, odd):
    est = approximate.approx_distinct_tracks_per_user(spark, odd)
    exact = reports.clean(spark, odd).groupBy("userid").agg(F.countDistinct("musicbrainz_track_id").alias("x"))
    assert all(abs(r.tracks - r.x) <= 0.15 * r.x + 1 for r in est.join(exact, "userid").collect())


def test_heavy_hitters_have_no_misses_and_no_false_hits(spark, odd):
    clean = reports.clean(spark, odd)
    total = clean.count()
    exact = {(r[0], r[1]): r[2] for r in clean.groupBy("musicbrainz_track_id", "track_name").count().collect()}
    got = {(r[0], r[1]): r[2] for r in approximate.approx_heavy_hitter_songs(spark, odd).collect()}
    assert {k for k, v in exact.items() if v >= 0.001 * total} <= set(got)
    assert all(exact[k] >= 0.0005 * total and abs(v - exact[k]) <= 0.0005 * total for k, v in got.items())


def test_duration_quantiles_within_rank_error(spark, odd):
    t = sessions.find_sessions(reports.clean(spark, odd)).timed()
    durs = {}
    for r in t.select("userid", (F.col("last_sec") - F.col("first_sec")).alias("d")).collect():
        durs.setdefault(r.userid, []).append(r.d)
    for r in approximate.approx_session_duration_quantiles(spark, odd).collect():
        d = sorted(durs[r.userid])
        n = len(d)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= math.ceil(0.01 * n) for k in ranks)


def test_sample_keeps_every_user_and_repeats(spark, odd):
    a = approximate.sample_plays_per_user(spark, odd)
    b = approximate.sample_plays_per_user(spark, odd)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    users = {r[0] for r in reports.clean(spark, odd).select("userid").distinct().collect()}
    counts = {r[0]: r[1] for r in a.groupBy("userid").count().collect()}
    assert set(counts) == users
    n = {r[0]: r[1] for r in reports.clean(spark, odd).groupBy("userid").count().collect()}
    for u, k in counts.items():
        mu = max(1, 0.01 * n[u])
        assert abs(k - mu) <= 4 * math.sqrt(0.01 * n[u]) + 1
