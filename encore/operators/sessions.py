"""Sessionizing: split each listener's plays into sessions at gaps of inactivity.

A play starts a session when it has no predecessor, when its predecessor's time is
null, or when the gap to the predecessor's start (in whole epoch seconds) exceeds
``gap_seconds``. Plays with a null time sort first and each is a session of its own.

How it scales
-------------
A per-user window over raw plays would put a listener with a third of all rows
into a single task. Instead each play goes into a *bucket*: a slot of
``gap_seconds + 1`` seconds that never crosses UTC midnight. Two plays in one
bucket are at most ``gap_seconds`` apart, so a session never breaks inside a
bucket. Sessions are therefore found from bucket summaries alone (min, max and
count per user and bucket, built with map-side partial aggregation); the only
per-user ordered step runs over those summaries, at most ``span / (gap + 1)`` rows
per user whatever the play volume. Plays with a null time go into salted buckets
so they spread too.

Row-level labels (gap to the previous play, session number) come from one join of
the plays to the bucket summaries on ``(user, bucket)`` and a window over
``(user, bucket)``; both reuse one hash partitioning, so the plays are shuffled
once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timecols import SECONDS_PER_DAY, epoch_seconds, floor_div
from encore.schema import DEFAULT_GAP_SECONDS, TIME, TRACK_ID, TRACK_NAME, USER

# Salted buckets for plays with a null time, so such plays never pile up in one task.
NULL_TIME_SALTS = 64

SEC = "_sec"
BUCKET = "_bucket"


def check_columns(df: DataFrame, user: str, time: str) -> None:
    """Raise ``ValueError`` naming the required columns when one is missing."""
    missing = [c for c in (user, time) if c not in df.columns]
    if missing:
        raise ValueError(
            f"sessionizing needs the columns '{user}' and '{time}'; missing: {', '.join(missing)}"
        )


def bucket_width(gap_seconds: int) -> int:
    """Width in seconds of a bucket inside which no session can break."""
    if gap_seconds < 0:
        raise ValueError("gap_seconds must be non-negative")
    return int(gap_seconds) + 1


def slots_per_day(width: int) -> int:
    return -(-SECONDS_PER_DAY // width)


def with_buckets(df: DataFrame, user: str = USER, time: str = TIME, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Add ``_sec`` (whole epoch seconds) and ``_bucket`` to every row.

    Timed buckets number day-aligned slots in time order; null-time rows get
    negative buckets, salted by track, which sort before every timed one. Only the
    track's columns are read for that, where there are any.
    """
    check_columns(df, user, time)
    width = bucket_width(gap_seconds)
    per_day = slots_per_day(width)
    sec = epoch_seconds(F.col(time), df.schema[time].dataType)
    day = floor_div(F.col(SEC), SECONDS_PER_DAY)
    slot = (F.pmod(F.col(SEC), F.lit(SECONDS_PER_DAY)) / F.lit(width)).cast("long")
    spread = [c for c in (TRACK_ID, TRACK_NAME) if c in df.columns] or df.columns
    salt = F.pmod(F.xxhash64(*spread), F.lit(NULL_TIME_SALTS))
    bucket = F.when(F.col(SEC).isNull(), F.lit(-1) - salt).otherwise(day * F.lit(per_day) + slot)
    return df.withColumn(SEC, sec).withColumn(BUCKET, bucket.cast("long"))


def bucket_day(bucket: Column, gap_seconds: int) -> Column:
    """UTC date of a timed bucket."""
    per_day = slots_per_day(bucket_width(gap_seconds))
    return F.date_from_unix_date(floor_div(bucket, per_day).cast("int"))


def summarize_buckets(rows: DataFrame, user: str = USER, time: str = TIME, extra: list[Column] | None = None) -> DataFrame:
    """Per (user, bucket): ``_lo``/``_hi`` seconds, ``_n`` plays, first and last time."""
    return rows.groupBy(user, BUCKET).agg(
        F.min(SEC).alias("_lo"),
        F.max(SEC).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
        F.min(time).alias("_first_ts"),
        F.max(time).alias("_last_ts"),
        *(extra or []),
    )


def number_buckets(summary: DataFrame, user: str = USER, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Give each bucket its session: ``_starts`` sessions begin in it and ``_before``
    began earlier for that user; a timed bucket belongs to session
    ``_before + _starts``. The window runs over bucket summaries only."""
    w = Window.partitionBy(user).orderBy(BUCKET)
    prev_hi = F.lag("_hi").over(w)
    starts = (
        F.when(F.col(BUCKET) < 0, F.col("_n"))
        .when(prev_hi.isNull() | ((F.col("_lo") - prev_hi) > F.lit(gap_seconds)), F.lit(1))
        .otherwise(F.lit(0))
    )
    before = F.coalesce(
        F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        summary.withColumn("_prev_hi", prev_hi)
        .withColumn("_starts", starts.cast("long"))
        .withColumn("_before", before.cast("long"))
        .withColumn(
            "_session",
            F.when(F.col(BUCKET) >= 0, F.col("_before") + F.col("_starts")).cast("long"),
        )
    )


@dataclass
class Sessions:
    """Bucket summaries with session numbers, from which session-level results
    are computed without touching the plays again."""

    buckets: DataFrame
    user: str
    time: str
    gap_seconds: int

    def timed_buckets(self) -> DataFrame:
        return self.buckets.where(F.col(BUCKET) >= 0)

    def timed(self) -> DataFrame:
        """One row per timed session: ``session_id``, ``track_count``, first and
        last play, first and last whole second."""
        return (
            self.timed_buckets()
            .groupBy(self.user, F.col("_session").alias("session_id"))
            .agg(
                F.sum("_n").cast("long").alias("track_count"),
                F.min("_first_ts").alias("first_play"),
                F.max("_last_ts").alias("last_play"),
                F.min("_lo").alias("first_sec"),
                F.max("_hi").alias("last_sec"),
            )
        )

    def null_time(self) -> DataFrame:
        """One row per null-time session (one play each)."""
        nb = self.buckets.where(F.col(BUCKET) < 0)
        return nb.select(
            self.user,
            F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n"))).alias("session_id"),
        ).select(
            self.user,
            F.col("session_id").cast("long").alias("session_id"),
            F.lit(1).cast("long").alias("track_count"),
            F.lit(None).cast("timestamp").alias("first_play"),
            F.lit(None).cast("timestamp").alias("last_play"),
            F.lit(None).cast("long").alias("first_sec"),
            F.lit(None).cast("long").alias("last_sec"),
        )

    def all(self) -> DataFrame:
        """Every session, timed and null-time."""
        return self.timed().unionByName(self.null_time())

    def per_user_counts(self) -> DataFrame:
        """Distinct sessions per user, null-time ones included."""
        return self.buckets.groupBy(self.user).agg(F.sum("_starts").cast("long").alias("session_count"))

    def daily_buckets(self) -> DataFrame:
        """Timed buckets with their UTC ``date``."""
        return self.timed_buckets().withColumn("date", bucket_day(F.col(BUCKET), self.gap_seconds))


def find_sessions(
    df: DataFrame,
    user: str = USER,
    time: str = TIME,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    extra: list[Column] | None = None,
) -> Sessions:
    """Session structure of ``df`` from bucket summaries (no per-row output)."""
    rows = with_buckets(df.select(*[c for c in df.columns]), user, time, gap_seconds)
    summary = summarize_buckets(rows, user, time, extra)
    return Sessions(number_buckets(summary, user, gap_seconds), user, time, gap_seconds)


def sessionize(
    df: DataFrame,
    user: str = USER,
    time: str = TIME,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    tie_cols: list[str] | None = None,
    keep_internal: bool = False,
) -> DataFrame:
    """Label every row with its session.

    Adds ``time_gap_sec`` (whole seconds since the user's previous play; null for
    the first play or when either time is null), ``new_session_flag`` (1 when the
    gap is null or above ``gap_seconds``), ``session_id`` (1, 2, ... per user) and
    ``global_session_key`` (``user_sessionid``). All input columns are kept and the
    row count is unchanged. ``tie_cols`` order plays within one second.
    """
    check_columns(df, user, time)
    cols = list(df.columns)
    rows = with_buckets(df, user, time, gap_seconds)
    numbered = number_buckets(summarize_buckets(rows, user, time), user, gap_seconds).select(
        user, BUCKET, "_prev_hi", "_starts", "_before"
    )
    ties = tie_cols if tie_cols is not None else [c for c in cols if c not in (user, time)]
    joined = rows.join(numbered, on=[user, BUCKET], how="inner")
    w = Window.partitionBy(user, BUCKET).orderBy(F.col(SEC).asc_nulls_first(), F.col(time), *[F.col(c) for c in ties])
    prev = F.coalesce(F.lag(SEC).over(w), F.col("_prev_hi"))
    gap = (F.col(SEC) - prev).cast("long")
    flag = F.when(gap.isNull() | (gap > F.lit(gap_seconds)), F.lit(1)).otherwise(F.lit(0)).cast("int")
    session = F.when(
        F.col(BUCKET) < 0, F.col("_before") + F.row_number().over(w)
    ).otherwise(F.col("_before") + F.col("_starts"))
    out = (
        joined.withColumn("time_gap_sec", gap)
        .withColumn("new_session_flag", flag)
        .withColumn("session_id", session.cast("long"))
        .withColumn("global_session_key", F.concat_ws("_", F.col(user).cast("string"), F.col("session_id").cast("string")))
    )
    labels = ["time_gap_sec", "new_session_flag", "session_id", "global_session_key"]
    if keep_internal:
        return out.select(*cols, *labels, SEC, BUCKET)
    return out.select(*cols, *labels)


def previous_in_session(
    df: DataFrame,
    value: str = TRACK_ID,
    user: str = USER,
    time: str = TIME,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    order_cols: list[str] | None = None,
) -> DataFrame:
    """Timed rows with ``prev_value``: ``value`` of the previous play in the same
    session (null for a session's first play). Within a session plays are ordered
    by ``time`` then ``order_cols``. The previous bucket's last play is carried in
    the bucket summary, so no window spans a whole user."""
    order_cols = order_cols if order_cols is not None else [TRACK_ID, TRACK_NAME]
    timed = df.where(F.col(time).isNotNull())
    rows = with_buckets(timed, user, time, gap_seconds)
    last = F.max(F.struct(F.col(time), *[F.col(c) for c in order_cols], F.col(value).alias("_v")))["_v"]
    summary = summarize_buckets(rows, user, time, [last.alias("_last_v")])
    w_b = Window.partitionBy(user).orderBy(BUCKET)
    numbered = number_buckets(summary, user, gap_seconds).withColumn(
        "_carry", F.when(F.col("_starts") == 0, F.lag("_last_v").over(w_b))
    ).select(user, BUCKET, "_carry", "_session")
    joined = rows.join(numbered, on=[user, BUCKET], how="inner")
    w = Window.partitionBy(user, BUCKET).orderBy(F.col(time), *[F.col(c) for c in order_cols])
    first_in_bucket = F.row_number().over(w) == 1
    prev = F.when(first_in_bucket, F.col("_carry")).otherwise(F.lag(value).over(w))
    return joined.withColumn("prev_value", prev).withColumnRenamed("_session", "session_id").drop("_carry", SEC, BUCKET)
