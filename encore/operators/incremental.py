"""Incremental upkeep of session tables as new plays arrive.

The session state is the table of bucket summaries (see
:mod:`encore.operators.sessions`). Summaries combine by min, max and sum, so
adding new plays means summarising only the new plays, merging them into the
buckets of the users they touch, and renumbering those users' sessions; every
other user's rows stay as they are. The result equals a full recomputation over
old and new plays, because the merge is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import sessions
from encore.operators.sessions import BUCKET
from encore.schema import DEFAULT_GAP_SECONDS, PLAY_COLUMNS, TIME, USER

STATE_COLUMNS = [USER, BUCKET, "_lo", "_hi", "_n", "_first_ts", "_last_ts"]


def session_state(clean: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Numbered bucket summaries of clean plays: the state to keep between runs."""
    return sessions.find_sessions(clean, gap_seconds=gap_seconds).buckets


def merge_state(state: DataFrame, new_clean: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Fold new clean plays into the state; only touched users are renumbered.

    Adds ``_touched``: true on buckets of sessions that hold a new play.
    """
    delta = sessions.summarize_buckets(sessions.with_buckets(new_clean.select(*PLAY_COLUMNS), gap_seconds=gap_seconds))
    affected = delta.select(USER).distinct()
    kept = state.join(affected, on=USER, how="left_anti").select(*STATE_COLUMNS, "_prev_hi", "_starts", "_before", "_session")
    touched_users = state.join(affected, on=USER, how="left_semi").select(*STATE_COLUMNS).withColumn("_new", F.lit(False))
    merged = (
        touched_users.unionByName(delta.select(*STATE_COLUMNS).withColumn("_new", F.lit(True)))
        .groupBy(USER, BUCKET)
        .agg(
            F.min("_lo").alias("_lo"),
            F.max("_hi").alias("_hi"),
            F.sum("_n").cast("long").alias("_n"),
            F.min("_first_ts").alias("_first_ts"),
            F.max("_last_ts").alias("_last_ts"),
            F.max("_new").alias("_new"),
        )
    )
    renumbered = sessions.number_buckets(merged, gap_seconds=gap_seconds)
    new_sessions = renumbered.where(F.col("_new") & (F.col(BUCKET) >= 0)).select(USER, "_session").distinct()
    new_sessions = new_sessions.withColumn("_touched", F.lit(True))
    renumbered = (
        renumbered.join(new_sessions, on=[USER, "_session"], how="left")
        .withColumn("_touched", F.coalesce(F.col("_touched"), F.col("_new") & (F.col(BUCKET) < 0)))
        .drop("_new")
    )
    return kept.withColumn("_touched", F.lit(False)).unionByName(renumbered)


def summary_from_state(state: DataFrame) -> DataFrame:
    """One row per session: ``session_no``, first and last play (null for a
    null-time session) and ``plays``."""
    s = sessions.Sessions(state, USER, TIME, DEFAULT_GAP_SECONDS)
    return s.all().select(
        USER, F.col("session_id").alias("session_no"), "first_play", "last_play", F.col("track_count").alias("plays")
    )


def daily_from_state(state: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per (user, UTC date): distinct sessions with a play and plays."""
    b = sessions.Sessions(state, USER, TIME, gap_seconds).daily_buckets()
    per = b.groupBy(USER, "date", "_session").agg(F.sum("_n").alias("_p"))
    return per.groupBy(USER, "date").agg(F.count(F.lit(1)).alias("sessions"), F.sum("_p").cast("long").alias("plays"))


def touched_dates(state: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """UTC dates whose daily counts may change: dates of sessions holding new plays."""
    b = state.where(F.col("_touched") & (F.col(BUCKET) >= 0))
    return b.select(sessions.bucket_day(F.col(BUCKET), gap_seconds).alias("date")).distinct()
