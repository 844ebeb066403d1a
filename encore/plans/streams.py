"""Streaming jobs over a data folder: the play files (or drop-line files) of the
folder are read as a stream and processed to the end of what is available.

Output tables and checkpoints live in a stable folder per input under
``spark.checkpoint.dir``, so running a job again resumes from its checkpoint: new
files are processed once and nothing already written is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import workspace
from encore.plans import ingest, reports
from encore.schema import PLAY_COLUMNS, PLAY_SCHEMA
from encore.sources import tables
from encore.streaming import plays as S


def _dirs(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = workspace.table_dir(spark, job, data_dir)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct play passed on once from the play stream."""
    out, ck = _dirs(spark, "streaming_distinct_plays", data_dir)
    S.distinct_plays(S.play_stream(spark, data_dir), out, ck)
    return workspace.read_written(spark, out, PLAY_SCHEMA).select(*PLAY_COLUMNS)


def streaming_song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clean play counts per song over the play stream."""
    out, ck = _dirs(spark, "streaming_song_play_counts", data_dir)
    S.song_play_counts(S.play_stream(spark, data_dir), tables.read_profiles_table(spark, data_dir), out, ck)
    return S.read_song_play_counts(spark, out)


STREAMING_SONG_PLAY_COUNTS_SQL = f"""
WITH clean AS ({reports.CLEAN_PLAYS_SQL})
SELECT musicbrainz_track_id, track_name, count(*) AS play_count FROM clean GROUP BY ALL
"""


def streaming_hourly_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per UTC hour over the play stream."""
    out, ck = _dirs(spark, "streaming_hourly_listeners", data_dir)
    S.hourly_listeners(S.play_stream(spark, data_dir), tables.read_profiles_table(spark, data_dir), out, ck)
    return S.read_hourly_listeners(spark, out)


STREAMING_HOURLY_LISTENERS_SQL = f"""
WITH clean AS ({reports.CLEAN_PLAYS_SQL})
SELECT to_timestamp(floor(epoch_us("timestamp") / 3600000000.0) * 3600) AS hour_start,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM clean WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def streaming_ingest_play_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines parsed as they arrive; good plays appended to the log table."""
    base = workspace.table_dir(spark, "streaming_ingest_play_drops", data_dir)
    S.ingest_drops(S.line_stream(spark, data_dir), f"{base}/log", f"{base}/quarantine", f"{base}/checkpoint")
    return workspace.read_written(spark, f"{base}/log", PLAY_SCHEMA).select(*PLAY_COLUMNS)


def streaming_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the clean timed plays, kept current as plays stream in."""
    out, ck = _dirs(spark, "streaming_session_summary", data_dir)
    S.user_sessions(S.play_stream(spark, data_dir), tables.read_profiles_table(spark, data_dir), out, ck)
    return S.read_user_sessions(spark, out)


STREAMING_SESSION_SUMMARY_SQL = f"""
WITH {reports.SESSIONIZED_PLAYS_CTES}
SELECT userid, first_play, last_play, track_count FROM session_rows WHERE first_sec IS NOT NULL
"""


def streaming_daily_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user daily session counts kept current as plays stream in."""
    out, ck = _dirs(spark, "streaming_daily_session_counts", data_dir)
    S.user_sessions(S.play_stream(spark, data_dir), tables.read_profiles_table(spark, data_dir), out, ck)
    return S.read_user_daily(spark, out)


def compact_streamed_session_counts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Take in the plays that have arrived, then compact the stored session state. Returns the
    daily session counts that a reader gets from it."""
    out, ck = _dirs(spark, "streaming_daily_session_counts", data_dir)
    S.user_sessions(S.play_stream(spark, data_dir, max_files=max_files), tables.read_profiles_table(spark, data_dir), out, ck)
    S.compact_user_sessions(spark, out)
    return S.read_user_daily(spark, out)


STREAMING_DISTINCT_PLAYS_SQL = reports.DISTINCT_PLAYS_SQL
STREAMING_INGEST_PLAY_DROPS_SQL = ingest.INGEST_PLAY_DROPS_SQL
STREAMING_DAILY_SESSION_COUNTS_SQL = reports.DAILY_SESSION_COUNTS_PER_USER_SQL
