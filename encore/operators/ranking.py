"""Rankings: top sessions, songs, artists and users.

Every global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so memory is bounded by k, never by the data. Ties are
broken by ascending key so the result is deterministic. Per-group top-k ranks
aggregated rows with a window partitioned by the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.sessions import find_sessions, sessionize
from encore.schema import DEFAULT_GAP_SECONDS, TIME, TRACK_ID, TRACK_NAME, USER

SONG = [TRACK_ID, TRACK_NAME]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows by ``order`` (a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(int(k))


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small, already limited result 1..n by ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_items(df: DataFrame, item_cols: list[str] = SONG, name: str = "play_count") -> DataFrame:
    """Rows per item, items compared exactly; repeated rows each count."""
    return df.groupBy(*item_cols).agg(F.count(F.lit(1)).alias(name))


def top_items(df: DataFrame, n: int = 10, item_cols: list[str] = SONG, name: str = "play_count") -> DataFrame:
    """The n most frequent items, ties by ascending item columns."""
    counts = count_items(df, item_cols, name)
    order = [F.col(name).desc()] + [F.col(c).asc() for c in item_cols]
    return top_k(counts, n, order).select(*item_cols, name)


def top_items_per_group(
    df: DataFrame, group: list[str], n: int, item_cols: list[str] = SONG, name: str = "play_count"
) -> DataFrame:
    """Each group's n most frequent items with ``rank`` 1..n."""
    counts = df.groupBy(*group, *item_cols).agg(F.count(F.lit(1)).alias(name))
    w = Window.partitionBy(*group).orderBy(F.col(name).desc(), *[F.col(c).asc() for c in item_cols])
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(*group, "rank", *item_cols, name)
    )


def session_metrics(
    df: DataFrame, user: str = USER, time: str = TIME, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Every session with ``track_count`` and ``session_duration_sec`` (null for a
    null-time session)."""
    s = find_sessions(df, user, time, gap_seconds).all()
    return s.withColumn("session_duration_sec", (F.col("last_sec") - F.col("first_sec")).cast("long"))


def top_sessions(
    sessions: DataFrame, m: int, by: str = "track_count", user: str = USER
) -> DataFrame:
    """The m sessions highest on ``by``, nulls last, ties by user then session."""
    order = [F.col(by).desc_nulls_last(), F.col(user).asc(), F.col("session_id").asc()]
    return top_k(sessions, m, order).select(user, "session_id", by)


def plays_of_top_sessions(
    df: DataFrame,
    m: int = 50,
    by: str = "track_count",
    user: str = USER,
    time: str = TIME,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """All rows of the m sessions ranked highest by play count (``track_count``) or
    duration (``session_duration_sec``), with their session labels. The top-m
    keys are at most m rows, so broadcasting them is bounded."""
    top = top_sessions(session_metrics(df, user, time, gap_seconds), m, by, user).select(user, "session_id")
    ties = [c for c in (TRACK_ID, TRACK_NAME) if c in df.columns]
    labelled = sessionize(df, user, time, gap_seconds, tie_cols=ties or None)
    return labelled.join(F.broadcast(top), on=[user, "session_id"], how="left_semi")


def sessions_by_key(df: DataFrame, session_key: str = "global_session_key", time: str | None = None) -> DataFrame:
    """Session metrics when sessions come as one opaque key column."""
    aggs = [F.count(F.lit(1)).alias("track_count")]
    if time is not None:
        sec = F.unix_seconds(F.col(time)) if dict(df.dtypes)[time].startswith("timestamp") else F.col(time).cast("long")
        aggs.append((F.max(sec) - F.min(sec)).cast("long").alias("session_duration_sec"))
    return df.groupBy(session_key).agg(*aggs)


def rows_of_top_keyed_sessions(
    df: DataFrame, m: int, by: str = "track_count", session_key: str = "global_session_key", time: str | None = None
) -> DataFrame:
    """All rows of the m best sessions when sessions come as one key column."""
    metrics = sessions_by_key(df, session_key, time)
    top = top_k(metrics, m, [F.col(by).desc_nulls_last(), F.col(session_key).asc()]).select(session_key)
    return df.join(F.broadcast(top), on=session_key, how="left_semi")


def top_users_by_sessions(
    df: DataFrame,
    k: int = 1,
    user: str = USER,
    time: str = TIME,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """The k users with most sessions, ties by ascending user id."""
    counts = find_sessions(df, user, time, gap_seconds).per_user_counts()
    return top_k(counts, k, [F.col("session_count").desc(), F.col(user).asc()]).select(user, "session_count")


def top_users_by_key(df: DataFrame, k: int = 1, user: str = USER, session_key: str = "global_session_key") -> DataFrame:
    """The k users with most distinct session keys."""
    counts = df.groupBy(user).agg(F.countDistinct(session_key).alias("session_count"))
    return top_k(counts, k, [F.col("session_count").desc(), F.col(user).asc()])
