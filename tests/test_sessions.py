"""Sessionizing, cleaning and ranking on small hand-built rows (user ids, track
ids and names are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators import cleaning, ranking, series, sessions
from encore.schema import PLAY_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def plays(spark, rows):
    """rows: (user, seconds after T0 or None, track id, track name)."""
    data = [
        (u, None if s is None else T0 + dt.timedelta(seconds=s), "a1", "artist", t, n) for u, s, t, n in rows
    ]
    return spark.createDataFrame(data, PLAY_SCHEMA)


def labels(df):
    out = sessions.sessionize(df).orderBy("userid", F.col("timestamp").asc_nulls_first(), "track_name").collect()
    return [(r.userid, r.session_id) for r in out]


def test_clean_drops_incomplete_and_unknown_plays(spark):
    df = plays(spark, [("u1", 0, "t1", "n1"), (None, 0, "t1", "n1"), ("u1", 0, None, "n1"), ("u9", 0, "t1", "n1")])
    profiles = spark.createDataFrame([("u1",)], "userid string")
    assert cleaning.clean_plays(df, profiles).count() == 1


def test_repeated_profile_does_not_multiply_plays(spark):
    df = plays(spark, [("u1", 0, "t1", "n1")])
    profiles = spark.createDataFrame([("u1",), ("u1",), (None,)], "userid string")
    assert cleaning.clean_plays(df, profiles).count() == 1


def test_ten_minute_gap_continues_twenty_one_splits(spark):
    df = plays(spark, [("user_1", 0, "t", "a"), ("user_1", 600, "t", "b"), ("user_1", 1860, "t", "c"), ("user_2", 0, "t", "d")])
    out = sessions.sessionize(df).orderBy("userid", "timestamp").collect()
    assert [r.session_id for r in out] == [1, 1, 2, 1]
    assert out[0].global_session_key == "user_1_1"
    assert [r.time_gap_sec for r in out] == [None, 600, 1260, None]
    assert [r.new_session_flag for r in out] == [1, 0, 1, 1]


def test_missing_columns_raise(spark):
    df = spark.createDataFrame([("x",)], "some_col string")
    with pytest.raises(ValueError, match="userid"):
        sessions.sessionize(df)


def test_exact_gap_continues_and_one_more_second_splits(spark):
    assert labels(plays(spark, [("u", 0, "t", "a"), ("u", 1200, "t", "b"), ("u", 2401, "t", "c")])) == [
        ("u", 1), ("u", 1), ("u", 2)
    ]


def test_fractions_of_a_second_are_cut_before_subtracting(spark):
    df = plays(spark, [("u", 0.1, "t", "a"), ("u", 1200.9, "t", "b")])
    assert labels(df) == [("u", 1), ("u", 1)]


def test_plays_in_one_second_share_a_session_in_any_order(spark):
    df = plays(spark, [("u", 5000, "t", "c"), ("u", 0, "t", "a"), ("u", 5000, "t", "b")])
    assert labels(df) == [("u", 1), ("u", 2), ("u", 2)]


def test_null_times_come_first_and_are_sessions_of_their_own(spark):
    df = plays(spark, [("u", None, "t", "a"), ("u", None, "t", "b"), ("u", 0, "t", "c"), ("u", 60, "t", "d")])
    out = labels(df)
    assert sorted(s for _, s in out[:2]) == [1, 2]
    assert out[2:] == [("u", 3), ("u", 3)]


def test_midnight_session_counts_on_both_days(spark):
    start = (dt.datetime(2024, 1, 1, 23, 55) - T0).total_seconds()
    df = plays(spark, [("u", start, "t", "a"), ("u", start + 600, "t", "b")])
    daily = series.daily_session_counts(df, by=[]).orderBy("date").collect()
    assert [(r.date.isoformat(), r.total_session_count) for r in daily] == [("2024-01-01", 1), ("2024-01-02", 1)]


def test_one_user_filter_keeps_user_zero(spark):
    df = plays(spark, [("0", 0, "t", "a"), ("1", 0, "t", "b"), ("1", 5000, "t", "c")])
    d = series.daily_session_counts(df, by=["userid"], userid="0").collect()
    assert [r.total_session_count for r in d] == [1]


def test_ties_in_top_sessions_go_to_the_smaller_user(spark):
    df = plays(spark, [("u10", 0, "t", "a"), ("u10", 60, "t", "b"), ("u2", 0, "t", "c"), ("u2", 60, "t", "d")])
    top = ranking.plays_of_top_sessions(df, 1).select("userid").distinct().collect()
    assert [r.userid for r in top] == ["u10"]


def test_gap_filling_spans_first_to_last_day(spark):
    s = spark.createDataFrame(
        [("u", dt.date(2024, 2, 27), 2), ("u", dt.date(2024, 3, 1), 1)], "userid string, date date, total_session_count long"
    )
    out = series.fill_days(s, ["userid"]).orderBy("date").collect()
    assert [r.total_session_count for r in out] == [2, 0, 0, 1]


def test_track_id_with_two_names_ranks_twice(spark):
    df = plays(spark, [("u", 0, "t1", "Song"), ("u", 10, "t1", "song"), ("u", 20, "t1", "Song")])
    out = ranking.top_items(df, 10).collect()
    assert [(r.track_name, r.play_count) for r in out] == [("Song", 2), ("song", 1)]


def test_keyed_sessions_tie_by_key_and_keep_all_their_rows(spark):
    """Equal play counts and equal lengths at the cut-off, rows out of time order."""
    seconds = {"night": [50, 10, 90], "dawn": [400, 480, 440], "noon": [7], "dusk": [900, 901, 980], "late": [None]}
    df = spark.createDataFrame([(k, t) for k, times in seconds.items() for t in times], "global_session_key string, timestamp long")
    kept = ranking.rows_of_top_keyed_sessions(df, 2)
    assert sorted(r[0] for r in kept.collect()) == ["dawn"] * 3 + ["dusk"] * 3
    longest = ranking.rows_of_top_keyed_sessions(df, 1, "session_duration_sec", time="timestamp")
    assert {(r[0], r[1]) for r in longest.collect()} == {("dawn", 400), ("dawn", 480), ("dawn", 440)}


def test_user_with_most_keys_among_ties_is_the_first(spark):
    keys = {"zoe": ["k1", "k2", "k3"], "ann": ["k4", "k5", "k4", "k6"], "bob": ["k7"] * 9, "eve": [None, None]}
    df = spark.createDataFrame([(u, k) for u, ks in keys.items() for k in ks], "userid string, global_session_key string")
    assert [tuple(r) for r in ranking.top_users_by_key(df, 2).collect()] == [("ann", 3), ("zoe", 3)]


def test_daily_counts_by_key_use_a_given_date(spark):
    rows = [("k1", dt.datetime(2024, 3, 1, 23, 59), dt.date(2024, 3, 1)), ("k1", dt.datetime(2024, 3, 2, 0, 9), dt.date(2024, 3, 1)),
            ("k2", dt.datetime(2024, 3, 2, 5), dt.date(2024, 3, 5)), ("k3", None, None), (None, None, dt.date(2024, 3, 1))]
    df = spark.createDataFrame(rows, "global_session_key string, timestamp timestamp, date date")
    given = [tuple(r) for r in series.daily_counts_by_key(df).collect()]
    assert given == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 5), 1)]
    derived = [tuple(r) for r in series.daily_counts_by_key(df.drop("date")).collect()]
    assert derived == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 2), 2)]


def test_empty_log_gives_empty_results(spark):
    df = spark.createDataFrame([], PLAY_SCHEMA)
    assert sessions.sessionize(df).count() == 0
    assert ranking.top_users_by_sessions(df).count() == 0
    assert series.daily_session_counts(df, by=[]).count() == 0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 20000))), min_size=1, max_size=40
    ),
    st.integers(1, 5),
)
def test_sessions_match_a_per_user_scan_whatever_the_order(spark, rows, parts):
    df = plays(spark, [(u, s, "t", f"n{i}") for i, (u, s) in enumerate(rows)]).repartition(parts)
    got = {(r.userid, r.track_name): r.session_id for r in sessions.sessionize(df).collect()}
    expected = {}
    for user in {u for u, _ in rows}:
        mine = sorted(
            [(s, f"n{i}") for i, (u, s) in enumerate(rows) if u == user], key=lambda x: (x[0] is not None, x[0] or 0)
        )
        sid, prev = 0, None
        nulls = [n for s, n in mine if s is None]
        for s, n in mine:
            if s is None or prev is None or s - prev > 1200:
                sid += 1
            if s is not None:
                expected[(user, n)] = sid
            prev = s
        assert sorted(got[(user, n)] for n in nulls) == list(range(1, len(nulls) + 1))
    assert {k: v for k, v in got.items() if k in expected} == expected
