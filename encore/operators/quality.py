"""Data-quality reports on the play log and profiles.

All are aggregations; none keeps more than one group's aggregate buffer per key in
memory. Those over whole plays, which hardly repeat, deal the rows out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.cleaning import known_profiles
from encore.schema import PLAY_COLUMNS, TIME, TRACK_ID, TRACK_NAME, USER


def _equal_rows_together(plays: DataFrame) -> DataFrame:
    """Deal plays out by all six columns. To group them where they are read would have each
    task hold nearly every row of its part of the file."""
    return plays.repartition(*PLAY_COLUMNS)


def repeated_plays(plays: DataFrame) -> DataFrame:
    """Distinct play rows occurring twice or more, with ``copies`` (nulls equal)."""
    return (
        _equal_rows_together(plays.select(*PLAY_COLUMNS))
        .groupBy(*PLAY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def distinct_plays(plays: DataFrame) -> DataFrame:
    """The play log with exact repeated rows removed (all six columns, nulls equal)."""
    return _equal_rows_together(plays.select(*PLAY_COLUMNS)).dropDuplicates(PLAY_COLUMNS)


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Profile ids with two or more rows; ``variants`` counts distinct attribute tuples."""
    attrs = [c for c in profiles.columns if c != USER]
    tuples = (
        known_profiles(profiles)
        .groupBy(USER, *attrs)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        tuples.groupBy(USER)
        .agg(F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") >= 2)
    )


def unknown_users(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Play-log users with no profile: plays lost, first and last non-null play time."""
    ids = known_profiles(profiles).select(USER)
    return (
        plays.where(F.col(USER).isNotNull())
        .join(ids, on=USER, how="left_anti")
        .groupBy(USER)
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.min(TIME).alias("first_play"),
            F.max(TIME).alias("last_play"),
        )
    )


def track_name_variants(plays: DataFrame) -> DataFrame:
    """Track ids seen under two or more exact names, with the sorted names and plays."""
    per_name = (
        plays.where(F.col(TRACK_ID).isNotNull() & F.col(TRACK_NAME).isNotNull())
        .groupBy(TRACK_ID, TRACK_NAME)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_name.groupBy(TRACK_ID)
        .agg(
            F.array_sort(F.collect_list(TRACK_NAME)).alias("names"),
            F.sum("_n").cast("long").alias("plays"),
            F.count(F.lit(1)).alias("_names"),
        )
        .where(F.col("_names") >= 2)
        .select(TRACK_ID, "names", "plays")
    )


def play_log_quality(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """One-row report: rows, nulls per column, repeats, unknown users, sub-second
    times and the time range."""
    ids = known_profiles(profiles).select(USER).distinct().withColumn("_known", F.lit(True))
    tagged = plays.select(*PLAY_COLUMNS).join(ids, on=USER, how="left")
    per_row = _equal_rows_together(tagged).groupBy(*PLAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_known").alias("_known")
    )
    n = F.col("_copies")

    def nulls(c: str):
        return F.sum(F.when(F.col(c).isNull(), n).otherwise(0)).cast("long")

    return per_row.agg(
        F.sum(n).cast("long").alias("rows"),
        nulls(USER).alias("null_userid"),
        nulls(TIME).alias("null_timestamp"),
        nulls("musicbrainz_artist_id").alias("null_artist_id"),
        nulls("artist_name").alias("null_artist_name"),
        nulls(TRACK_ID).alias("null_track_id"),
        nulls(TRACK_NAME).alias("null_track_name"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col(USER).isNotNull() & F.col("_known").isNull(), n).otherwise(0))
        .cast("long")
        .alias("unknown_user_rows"),
        F.sum(F.when(F.unix_micros(F.col(TIME)) % 1000000 != 0, n).otherwise(0))
        .cast("long")
        .alias("subsecond_rows"),
        F.min(TIME).alias("min_time"),
        F.max(TIME).alias("max_time"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in [
                "null_userid",
                "null_timestamp",
                "null_artist_id",
                "null_artist_name",
                "null_track_id",
                "null_track_name",
                "repeated_rows",
                "unknown_user_rows",
                "subsecond_rows",
            ]
        ],
        "min_time",
        "max_time",
    )


def listener_share(plays: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most rows (ties by ascending id) and their share of all
    rows with a user id, to size skew before any per-user operator."""
    per_user = plays.where(F.col(USER).isNotNull()).groupBy(USER).agg(F.count(F.lit(1)).alias("plays"))
    total = per_user.agg(F.sum("plays")).scalar()
    top = per_user.orderBy(F.col("plays").desc(), F.col(USER).asc()).limit(k)
    return top.select(USER, "plays", (F.col("plays") / total).alias("share"))
