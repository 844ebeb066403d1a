"""Cleaning: keep complete plays of known listeners, and quarantine the rest.

Known listeners are matched with a semi-join, so a listener with several profile
rows still yields each play once. The planner broadcasts the profile ids when its
size estimate (or, with AQE, the measured shuffle size) is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it is a shuffle join whose
skewed partitions AQE splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.schema import PLAY_COLUMNS, PROFILE_COLUMNS, REQUIRED_PLAY_COLUMNS, USER

REJECT_REASONS = ["null_userid", "null_track_id", "null_track_name", "unknown_user"]


def known_profiles(profiles: DataFrame, key: str = USER) -> DataFrame:
    """Profile rows with a non-null key; repeated ids and rows stay."""
    return profiles.where(F.col(key).isNotNull())


def read_profiles(profiles: DataFrame, key: str = USER) -> DataFrame:
    """The profile table as text with the key named ``userid``, keyless rows dropped."""
    df = profiles if key == USER else profiles.withColumnRenamed(key, USER)
    cols = [c for c in PROFILE_COLUMNS if c in df.columns] or df.columns
    return known_profiles(df.select(*[F.col(c).cast("string").alias(c) for c in cols]))


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_PLAY_COLUMNS) -> DataFrame:
    """Rows where every required column is non-null."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return df.where(cond)


def keep_known(df: DataFrame, profiles: DataFrame, key: str = USER) -> DataFrame:
    """Rows whose key exactly equals some non-null profile key (a semi-join)."""
    ids = known_profiles(profiles, key).select(key)
    return df.join(ids, on=key, how="left_semi")


def clean_plays(plays: DataFrame, profiles: DataFrame, columns: list[str] = PLAY_COLUMNS) -> DataFrame:
    """Complete plays of known listeners, with the six log columns unchanged.

    Null times, artist ids and artist names are kept; repeated plays each stay.
    """
    return keep_known(drop_incomplete(plays.select(*columns)), profiles).select(*columns)


def rejected_plays(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays that cleaning drops, each with the first reason it fails.

    Reasons in order: ``null_userid``, ``null_track_id``, ``null_track_name``,
    ``unknown_user``. One pass over the plays: a left join to the distinct profile
    ids marks the known listeners.
    """
    ids = known_profiles(profiles).select(USER).distinct().withColumn("_known", F.lit(True))
    tagged = plays.select(*PLAY_COLUMNS).join(ids, on=USER, how="left")
    reason = (
        F.when(F.col(USER).isNull(), F.lit("null_userid"))
        .when(F.col("musicbrainz_track_id").isNull(), F.lit("null_track_id"))
        .when(F.col("track_name").isNull(), F.lit("null_track_name"))
        .when(F.col("_known").isNull(), F.lit("unknown_user"))
    )
    return (
        tagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*PLAY_COLUMNS, "reason")
    )
