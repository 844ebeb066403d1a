"""Streaming jobs stopped and restarted as new files arrive end with the rows of
the batch jobs over all the input: nothing lost, nothing doubled."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from encore.operators import cleaning, sessions
from encore.plans import reports, streams
from encore.sources import tables
from encore.streaming import plays as S


def split_into_files(df, folder, name, parts):
    """Write ``df`` as ``parts`` parquet files named like ``name`` in ``folder``."""
    staged = os.path.join(folder, "_staged")
    df.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [(os.path.join(staged, f), os.path.join(folder, f"{name}-{i:03d}.parquet")) for i, f in enumerate(files)]


def arrive(pairs):
    for src, dst in pairs:
        os.link(src, dst)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_session_and_distinct_streams_resume_across_restarts(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    plays = tables.read_plays(spark, odd)
    profiles = tables.read_profiles_table(spark, odd)
    pairs = split_into_files(plays, work, "plays", 4)
    out, ck = os.path.join(work, "sessions"), os.path.join(work, "ck-sessions")
    dout, dck = os.path.join(work, "distinct"), os.path.join(work, "ck-distinct")
    for step in (pairs[:2], pairs[2:]):
        arrive([(s, os.path.join(inbox, os.path.basename(d))) for s, d in step])
        stream = S.play_stream(spark, inbox, pattern="plays-*.parquet", max_files=1)
        S.user_sessions(stream, profiles, out, ck)
        S.distinct_plays(S.play_stream(spark, inbox, pattern="plays-*.parquet"), dout, dck)
    got = rows(S.read_user_sessions(spark, out))
    timed = sessions.find_sessions(cleaning.clean_plays(plays, profiles)).timed()
    expected = rows(timed.select("userid", "first_play", "last_play", "track_count"))
    assert got == expected
    end = timed.agg(F.max("last_sec")).first()[0]
    assert S.read_user_sessions(spark, out, now=end).count() < len(expected) == S.read_user_sessions(spark, out, now=end + 1201).count()
    assert rows(spark.read.parquet(dout)) == rows(plays.distinct())


def test_rerun_of_a_finished_stream_changes_nothing(spark, odd):
    expected = rows(
        reports.clean(spark, odd).groupBy("musicbrainz_track_id", "track_name").agg(F.count(F.lit(1)).alias("n"))
    )
    first = rows(streams.streaming_song_play_counts(spark, odd))
    again = rows(streams.streaming_song_play_counts(spark, odd))
    assert first == again == expected


def test_streams_read_folders_of_files_and_empty_logs(spark, sf001):
    plays, profiles = tables.read_plays(spark, sf001), tables.read_profiles_table(spark, sf001)
    for name, part in (("many", plays.repartition(3)), ("none", plays.where("track_name is null"))):
        folder = os.path.join(tempfile.mkdtemp(prefix="stream-"), name)
        part.write.parquet(f"{folder}/plays.parquet")
        profiles.write.parquet(f"{folder}/profiles.parquet")
        clean = reports.clean(spark, folder)
        assert streams.streaming_distinct_plays(spark, folder).count() == part.distinct().count()
        assert streams.streaming_session_summary(spark, folder).count() == sessions.find_sessions(clean).timed().count()
        assert rows(streams.streaming_daily_session_counts(spark, folder)) == rows(reports.daily_session_counts_per_user(spark, folder).select("userid", "date", "total_session_count"))
        assert (streams.streaming_song_play_counts(spark, folder).count() > 0) == (name == "many") == (streams.streaming_hourly_listeners(spark, folder).count() > 0)


def test_compacted_session_state_reads_the_same(spark, odd):
    inbox, work = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    plays, profiles = tables.read_plays(spark, odd), tables.read_profiles_table(spark, odd)
    pairs = split_into_files(plays, work, "plays", 6)
    out, ck = os.path.join(work, "sessions"), os.path.join(work, "ck")

    def compacted():
        before = rows(S.read_user_daily(spark, out)), rows(S.read_user_sessions(spark, out))
        earlier = S.read_user_daily(spark, out)
        S.compact_user_sessions(spark, out)
        assert before == (rows(S.read_user_daily(spark, out)), rows(S.read_user_sessions(spark, out)))
        assert rows(earlier) == before[0]  # a reader that began before
        return sorted(f for f in os.listdir(f"{out}-compacted"))

    for k, done in ((0, ["batches=2"]), (2, ["batches=2", "batches=4"]), (4, ["batches=4", "batches=6"])):
        arrive([(s, os.path.join(inbox, os.path.basename(d))) for s, d in pairs[k : k + 2]])
        S.user_sessions(S.play_stream(spark, inbox, pattern="plays-*.parquet", max_files=1), profiles, out, ck)
        assert compacted() == done == compacted()
    assert rows(S.read_user_daily(spark, out)) == rows(reports.daily_session_counts_per_user(spark, odd))
    assert sorted(f for f in os.listdir(out) if f.startswith("batch_id")) == ["batch_id=4", "batch_id=5"]
    days = spark.read.parquet(f"{out}-compacted/batches=6")
    assert days.count() == days.select("userid", "date").distinct().count()
    os.makedirs(f"{out}-compacted/batches=9")  # a compaction that was stopped
    assert rows(S.read_user_daily(spark, out)) == rows(reports.daily_session_counts_per_user(spark, odd))
