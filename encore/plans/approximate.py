"""Approximate reports cheap enough for the whole log: distinct listeners and
tracks, session-duration quantiles, heavy-hitter songs and a per-user sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timecols import epoch_seconds, utc_date
from encore.operators import cleaning, sessions, sketches
from encore.plans import reports
from encore.schema import PLAY_COLUMNS, TIME, TRACK_ID, TRACK_NAME, USER
from encore.sources import tables


def approx_listeners_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners and exact plays per track id."""
    return sketches.approx_distinct(reports.clean(spark, data_dir), [TRACK_ID], USER, "listeners").select(
        TRACK_ID, "listeners", "plays"
    )


def approx_distinct_tracks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct track ids and exact plays per user."""
    return sketches.approx_distinct(reports.clean(spark, data_dir), [USER], TRACK_ID, "tracks").select(
        USER, "tracks", "plays"
    )


def approx_daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners and exact plays per UTC day."""
    c = reports.clean(spark, data_dir).where(F.col(TIME).isNotNull())
    c = c.withColumn("date", utc_date(epoch_seconds(F.col(TIME))))
    return sketches.approx_distinct(c, ["date"], USER, "listeners").select("date", "listeners", "plays")


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration per user."""
    t = sessions.find_sessions(reports.clean(spark, data_dir)).timed()
    q = sketches.approx_quantiles(t, [USER], (F.col("last_sec") - F.col("first_sec")).cast("long"), [0.5, 0.9, 0.99])
    return q.select(
        USER,
        F.col("_n").alias("sessions"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least 0.1% of clean plays, with approximate counts."""
    return sketches.heavy_hitters(reports.clean(spark, data_dir), [TRACK_ID, TRACK_NAME], 0.001, 0.0005)


def sample_plays_per_user(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of clean plays that keeps every user."""
    plays = sketches.with_draw(spark.read.parquet(f"{data_dir}/plays.parquet"), seed)
    tagged = cleaning.clean_plays(plays, tables.read_profiles_table(spark, data_dir), PLAY_COLUMNS + ["_u"])
    return sketches.sample_with_floor(tagged, USER, 0.01, PLAY_COLUMNS)
