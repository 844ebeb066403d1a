"""Recommendations on made-up plays with two tastes, and their laws on the play log."""

from __future__ import annotations

import random

from encore.operators.recommendation import unheard_items
from encore.plans.recommendations import recommend_unheard_tracks
from encore.plans.reports import clean


def test_tastes_matter_more_than_popularity(spark, monkeypatch):
    monkeypatch.setattr("encore.operators.recommendation.ITEM_BLOCK", 40)
    r, rows = random.Random(1), []
    for user in range(120):
        kind = "rock" if user % 3 else "jazz"  # so rock is played most
        rows += [(f"u{user:03}", f"{kind}{k:02}") for k in r.sample(range(60), 25) for _ in range(r.randint(1, 4))]
    rows += [("new", None), (None, "rock01"), ("all", "rock01")]
    out = unheard_items(spark.createDataFrame(rows, "user string, track string"), "user", "track").toPandas()
    assert (out.groupby("user").size() == 10).all() and out.user.nunique() == 122
    heard = set(rows)
    assert not any((u, t) in heard for u, t in zip(out.user, out.track, strict=True))
    jazz = out[out.user.str.match("u") & (out.user.str[1:].where(out.user.str.match("u"), "1").astype(int) % 3 == 0)]
    assert jazz.track.str.startswith("jazz").mean() > 0.95


def test_laws_on_the_play_log(spark, sf001):
    out = recommend_unheard_tracks(spark, sf001).toPandas().sort_values(["userid", "rank"])
    plays = clean(spark, sf001).select("userid", "musicbrainz_track_id").distinct().toPandas()
    heard, tracks = set(plays.itertuples(index=False, name=None)), set(plays.musicbrainz_track_id.dropna())
    assert set(out.userid) == set(plays.userid)
    for user, own in out.groupby("userid"):
        left = len(tracks) - sum(u == user and t is not None for u, t in heard)
        assert own["rank"].tolist() == list(range(1, min(10, left) + 1)) and own.score.is_monotonic_decreasing
        assert own.musicbrainz_track_id.is_unique and not heard & {(user, t) for t in own.musicbrainz_track_id}


def test_no_plays(spark):
    assert unheard_items(spark.createDataFrame([], "user string, track string"), "user", "track").count() == 0
