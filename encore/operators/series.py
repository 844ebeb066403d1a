"""Daily and weekly session series per listener, gap filling and holdout splits.

Series are long tables ``(keys..., date, value)``. Daily session counts come from
the bucket summaries of :mod:`encore.operators.sessions`, so they need no second
pass over the plays. A session counts on every UTC day it has a play. Per-key
steps (calendar generation, lags) touch at most one row per day of a key's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timecols import epoch_seconds, utc_date, utc_week_start
from encore.operators.sessions import Sessions, find_sessions
from encore.schema import DEFAULT_GAP_SECONDS, TIME, USER


def daily_session_counts(
    df: DataFrame,
    by: list[str] | None = None,
    user: str = USER,
    time: str = TIME,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    userid: str | None = None,
    sessions: Sessions | None = None,
) -> DataFrame:
    """Distinct sessions per (``by``..., UTC date), with plays.

    ``by=[]`` counts over all users, ``by=[user]`` per user. ``userid`` keeps one
    user (tested with ``is not None``, so ``""`` and ``0`` are real ids); the filter
    is on the partition key, so it reaches the scan before any shuffle.
    """
    by = [] if by is None else by
    if userid is not None:
        df = df.where(F.col(user) == F.lit(userid))
    s = sessions or find_sessions(df, user, time, gap_seconds)
    b = s.daily_buckets()
    per_session_day = b.groupBy(user, "date", "_session").agg(F.sum("_n").alias("_plays"))
    return per_session_day.groupBy(*by, "date").agg(
        F.count(F.lit(1)).alias("total_session_count"),
        F.sum("_plays").cast("long").alias("plays"),
        *([F.countDistinct(user).alias("listeners")] if user not in by else []),
    )


def daily_counts_by_key(df: DataFrame, session_key: str = "global_session_key", date: str = "date", time: str = TIME) -> DataFrame:
    """Distinct session keys per date, in date order, for rows that already carry a key.

    A ``date`` column is used as it is; without one the UTC date of ``time`` is. Rows
    without a date are left out.
    """
    if date not in df.columns:
        df = df.withColumn(date, utc_date(epoch_seconds(F.col(time), df.schema[time].dataType)))
    keys = df.where(F.col(date).isNotNull() & F.col(session_key).isNotNull())
    return keys.groupBy(date).agg(F.countDistinct(session_key).alias("total_session_count")).orderBy(date)


def fill_days(series: DataFrame, keys: list[str], value: str = "total_session_count", date: str = "date") -> DataFrame:
    """Every date from each key's first to last date; missing days get 0.

    Null dates are dropped first; a key has each date once. Each row is followed by
    the idle days up to the key's next one, so the series is read once.
    """
    s = series.where(F.col(date).isNotNull())
    following = F.lead(date).over(Window.partitionBy(*keys).orderBy(date))
    days = F.sequence(F.col(date), F.coalesce(F.date_sub("_next", 1), F.col(date)))
    filled = s.withColumn("_next", following).withColumn("_day", F.explode(days))
    count = F.when(F.col("_day") == F.col(date), F.col(value))
    return filled.select(*keys, F.col("_day").alias(date), F.coalesce(count, F.lit(0)).cast("long").alias(value))


def series_extent(dense: DataFrame, keys: list[str], value: str = "total_session_count", date: str = "date") -> DataFrame:
    """First and last day, length, active days and total of each key's series."""
    return dense.groupBy(*keys).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count(F.lit(1)).alias("series_days"),
        F.count(F.when(F.col(value) != 0, True)).alias("active_days"),
        F.sum(value).cast("long").alias("total_sessions"),
    )


def split_holdout(dense: DataFrame, keys: list[str], days: int = 30, date: str = "date") -> DataFrame:
    """Mark each day ``train`` or ``test`` (the last ``days`` dates); keys whose
    series has ``days`` rows or fewer are left out. Adds ``series_days`` and
    ``last_date``."""
    w = Window.partitionBy(*keys)
    out = (
        dense.withColumn("series_days", F.count(F.lit(1)).over(w))
        .withColumn("last_date", F.max(date).over(w))
        .where(F.col("series_days") > days)
    )
    split = F.when(F.col(date) > F.date_sub(F.col("last_date"), days), F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn("split", split)


def weekly_session_counts(
    df: DataFrame, user: str = USER, time: str = TIME, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Per user and ISO week (Monday start): distinct sessions and plays."""
    b = find_sessions(df, user, time, gap_seconds).daily_buckets().withColumn("week_start", utc_week_start(F.col("date")))
    per = b.groupBy(user, "week_start", "_session").agg(F.sum("_n").alias("_plays"))
    return per.groupBy(user, "week_start").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_plays").cast("long").alias("plays")
    )
