"""Batch reports over a data folder holding ``plays``, ``profiles`` and ``play_lines``.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Next to a job
whose result SQL can state exactly sits its reference query for DuckDB, over views
named ``plays``, ``profiles`` and ``play_lines``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timecols import utc_date, utc_hour, utc_weekday
from encore.operators import cleaning, quality, ranking, series, sessions
from encore.schema import (
    ARTIST_ID,
    ARTIST_NAME,
    DEFAULT_GAP_SECONDS,
    PLAY_COLUMNS,
    PLAY_SCHEMA,
    TIME,
    TRACK_ID,
    TRACK_NAME,
    USER,
)
from encore.sources import sinks, tables, tsv
from encore import workspace

GAP = DEFAULT_GAP_SECONDS
HEAVY_LISTENER = "u000000000"


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_plays(spark, data_dir), tables.read_profiles_table(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, profiles = load(spark, data_dir)
    return cleaning.clean_plays(plays, profiles)


# ---------------------------------------------------------------- reference SQL
# Shared pieces of the DuckDB reference queries: clean plays, then sessions by a
# per-user window in whole seconds (the direct, single-window formulation).

CLEAN_PLAYS_SQL = """
SELECT userid, "timestamp", musicbrainz_artist_id, artist_name, musicbrainz_track_id, track_name
FROM plays
WHERE userid IS NOT NULL AND musicbrainz_track_id IS NOT NULL AND track_name IS NOT NULL
  AND userid IN (SELECT userid FROM profiles WHERE userid IS NOT NULL)
"""

SESSIONIZED_PLAYS_CTES = f"""
clean AS ({CLEAN_PLAYS_SQL}),
s0 AS (
  SELECT *, CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS sec FROM clean
),
s1 AS (
  SELECT *, sec - lag(sec) OVER w AS time_gap_sec FROM s0
  WINDOW w AS (PARTITION BY userid ORDER BY sec NULLS FIRST, "timestamp" NULLS FIRST,
               musicbrainz_artist_id NULLS FIRST, artist_name NULLS FIRST,
               musicbrainz_track_id NULLS FIRST, track_name NULLS FIRST)
),
s2 AS (
  SELECT *, CASE WHEN time_gap_sec IS NULL OR time_gap_sec > 1200 THEN 1 ELSE 0 END AS new_session_flag
  FROM s1
),
sessionized AS (
  SELECT *, CAST(sum(new_session_flag) OVER w AS BIGINT) AS session_id,
         DATE '1970-01-01' + CAST(floor(sec / 86400.0) AS INTEGER) AS play_date
  FROM s2
  WINDOW w AS (PARTITION BY userid ORDER BY sec NULLS FIRST, "timestamp" NULLS FIRST,
               musicbrainz_artist_id NULLS FIRST, artist_name NULLS FIRST,
               musicbrainz_track_id NULLS FIRST, track_name NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
session_rows AS (
  SELECT userid, session_id, count(*) AS track_count,
         min("timestamp") AS first_play, max("timestamp") AS last_play,
         max(sec) - min(sec) AS session_duration_sec,
         count(DISTINCT musicbrainz_track_id) AS distinct_tracks,
         min(sec) AS first_sec
  FROM sessionized GROUP BY userid, session_id
)
"""

DAILY_SESSIONS_PER_USER_CTES = f"""
{SESSIONIZED_PLAYS_CTES},
daily AS (
  SELECT userid, play_date AS date, count(DISTINCT session_id) AS total_session_count
  FROM sessionized WHERE sec IS NOT NULL GROUP BY userid, play_date
),
extent AS (SELECT userid, min(date) AS first_date, max(date) AS last_date FROM daily GROUP BY userid),
dense AS (
  SELECT e.userid, CAST(d.date AS DATE) AS date, CAST(coalesce(daily.total_session_count, 0) AS BIGINT) AS total_session_count
  FROM extent e, LATERAL (SELECT unnest(generate_series(e.first_date, e.last_date, INTERVAL 1 DAY)) AS date) d
  LEFT JOIN daily ON daily.userid = e.userid AND daily.date = CAST(d.date AS DATE)
)
"""


# ---------------------------------------------------------------- sources and cleaning


def read_play_log_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw drop lines parsed leniently by position into the six-column play schema."""
    return tsv.parse_tsv_lines(tables.read_play_lines(spark, data_dir), PLAY_SCHEMA)


READ_PLAY_LOG_TSV_SQL = r"""
WITH l AS (
  SELECT regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t FROM play_lines
), f AS (SELECT string_split(t, chr(9)) AS f FROM l WHERE t <> '')
SELECT nullif(f[1], '') AS userid,
       CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AT TIME ZONE 'UTC' END AS "timestamp",
       nullif(f[3], '') AS musicbrainz_artist_id, nullif(f[4], '') AS artist_name,
       nullif(f[5], '') AS musicbrainz_track_id, nullif(f[6], '') AS track_name
FROM f
"""


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as text with the key ``userid``; rows without a key dropped."""
    return cleaning.read_profiles(tables.read_profiles_table(spark, data_dir))


READ_PROFILES_SQL = """
SELECT userid, gender, age, country, signup FROM profiles WHERE userid IS NOT NULL
"""


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete plays of known listeners with the six log columns."""
    return clean(spark, data_dir)


def rejected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that cleaning drops, each with the first reason it fails."""
    plays, profiles = load(spark, data_dir)
    return cleaning.rejected_plays(plays, profiles)


REJECTED_PLAYS_SQL = """
SELECT * FROM (
  SELECT p.*, CASE WHEN userid IS NULL THEN 'null_userid'
                   WHEN musicbrainz_track_id IS NULL THEN 'null_track_id'
                   WHEN track_name IS NULL THEN 'null_track_name'
                   WHEN userid NOT IN (SELECT userid FROM profiles WHERE userid IS NOT NULL) THEN 'unknown_user'
              END AS reason
  FROM plays p
) WHERE reason IS NOT NULL
"""


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-log users with no profile and the plays lost by that."""
    plays, profiles = load(spark, data_dir)
    return quality.unknown_users(plays, profiles)


UNKNOWN_USERS_SQL = """
SELECT userid, count(*) AS plays, min("timestamp") AS first_play, max("timestamp") AS last_play
FROM plays
WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM profiles WHERE userid IS NOT NULL)
GROUP BY userid
"""


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ids with several rows, which an inner join would multiply."""
    return quality.duplicate_profiles(tables.read_profiles_table(spark, data_dir))


DUPLICATE_PROFILES_SQL = """
SELECT userid, count(*) AS rows,
       count(DISTINCT (gender, age, country, signup)) AS variants
FROM profiles WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) >= 2
"""


def repeated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated play rows with their multiplicity."""
    return quality.repeated_plays(tables.read_plays(spark, data_dir))


REPEATED_PLAYS_SQL = """
SELECT userid, "timestamp", musicbrainz_artist_id, artist_name, musicbrainz_track_id, track_name,
       count(*) AS copies
FROM plays GROUP BY ALL HAVING count(*) >= 2
"""


def distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play log without exact repeats."""
    return quality.distinct_plays(tables.read_plays(spark, data_dir))


DISTINCT_PLAYS_SQL = """
SELECT DISTINCT userid, "timestamp", musicbrainz_artist_id, artist_name, musicbrainz_track_id, track_name
FROM plays
"""


def play_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data quality report of the play log."""
    plays, profiles = load(spark, data_dir)
    return quality.play_log_quality(plays, profiles)


PLAY_LOG_QUALITY_SQL = """
SELECT count(*) AS rows,
       count(*) - count(userid) AS null_userid,
       count(*) - count("timestamp") AS null_timestamp,
       count(*) - count(musicbrainz_artist_id) AS null_artist_id,
       count(*) - count(artist_name) AS null_artist_name,
       count(*) - count(musicbrainz_track_id) AS null_track_id,
       count(*) - count(track_name) AS null_track_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS repeated_rows,
       count(*) FILTER (WHERE userid IS NOT NULL AND userid NOT IN
                        (SELECT userid FROM profiles WHERE userid IS NOT NULL)) AS unknown_user_rows,
       count(*) FILTER (WHERE epoch_us("timestamp") % 1000000 <> 0) AS subsecond_rows,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM plays
"""


def listener_share_of_hot_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and share of all rows held by each of the ten heaviest users."""
    return quality.listener_share(tables.read_plays(spark, data_dir), 10)


LISTENER_SHARE_OF_HOT_USER_SQL = """
WITH u AS (SELECT userid, count(*) AS plays FROM plays WHERE userid IS NOT NULL GROUP BY userid)
SELECT userid, plays, plays / (SELECT sum(plays) FROM u) AS share
FROM u ORDER BY plays DESC, userid LIMIT 10
"""


def track_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids played under more than one exact name."""
    return quality.track_name_variants(tables.read_plays(spark, data_dir))


TRACK_NAME_VARIANTS_SQL = """
SELECT musicbrainz_track_id, list_sort(list(DISTINCT track_name)) AS names, count(*) AS plays
FROM plays WHERE musicbrainz_track_id IS NOT NULL AND track_name IS NOT NULL
GROUP BY musicbrainz_track_id HAVING count(DISTINCT track_name) >= 2
"""


# ---------------------------------------------------------------- rankings


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played (track id, track name) pairs over clean plays."""
    return ranking.top_items(clean(spark, data_dir), 10)


TOP_SONGS_SQL = f"""
WITH clean AS ({CLEAN_PLAYS_SQL})
SELECT musicbrainz_track_id, track_name, count(*) AS play_count FROM clean
GROUP BY ALL ORDER BY play_count DESC, musicbrainz_track_id, track_name LIMIT 10
"""


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most played artists with distinct listeners; artists without an id
    group by name."""
    c = clean(spark, data_dir)
    counts = c.groupBy(ARTIST_ID, ARTIST_NAME).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(USER).alias("listeners")
    )
    order = [F.col("plays").desc(), F.col(ARTIST_ID).asc_nulls_last(), F.col(ARTIST_NAME).asc_nulls_last()]
    return ranking.top_k(counts, 25, order)


TOP_ARTISTS_SQL = f"""
WITH clean AS ({CLEAN_PLAYS_SQL})
SELECT musicbrainz_artist_id, artist_name, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM clean GROUP BY ALL
ORDER BY plays DESC, musicbrainz_artist_id NULLS LAST, artist_name NULLS LAST LIMIT 25
"""


def top_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five most played songs."""
    return ranking.top_items_per_group(clean(spark, data_dir), [USER], 5)


TOP_SONGS_PER_USER_SQL = f"""
WITH clean AS ({CLEAN_PLAYS_SQL}),
c AS (SELECT userid, musicbrainz_track_id, track_name, count(*) AS play_count FROM clean GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY userid ORDER BY play_count DESC,
              musicbrainz_track_id, track_name) AS INTEGER) AS rank FROM c)
SELECT userid, rank, musicbrainz_track_id, track_name, play_count FROM r WHERE rank <= 5
"""


def normalized_country(c):
    """Country trimmed of outer white space and lower-cased; null or empty is 'unknown'."""
    t = F.lower(F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return F.when(t.isNull() | (t == F.lit("")), F.lit("unknown")).otherwise(t)


def top_songs_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs in each listener country.

    Plays are first counted per (user, song), so the join to the user's country
    moves aggregated rows, not plays.
    """
    plays, profiles = load(spark, data_dir)
    c = cleaning.clean_plays(plays, profiles)
    country = (
        cleaning.known_profiles(profiles)
        .groupBy(USER)
        .agg(F.min(normalized_country(F.col("country"))).alias("country"))
    )
    per_user = c.groupBy(USER, TRACK_ID, TRACK_NAME).agg(F.count(F.lit(1)).alias("_n"))
    per_country = (
        per_user.join(country, on=USER, how="inner")
        .groupBy("country", TRACK_ID, TRACK_NAME)
        .agg(F.sum("_n").cast("long").alias("play_count"))
    )
    from pyspark.sql import Window

    w = Window.partitionBy("country").orderBy(F.col("play_count").desc(), F.col(TRACK_ID), F.col(TRACK_NAME))
    return (
        per_country.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("country", "rank", TRACK_ID, TRACK_NAME, "play_count")
    )


TOP_SONGS_PER_COUNTRY_SQL = f"""
WITH clean AS ({CLEAN_PLAYS_SQL}),
pc AS (
  SELECT userid, min(CASE WHEN t IS NULL OR t = '' THEN 'unknown' ELSE t END) AS country
  FROM (SELECT userid, lower(regexp_replace(country, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS t
        FROM profiles WHERE userid IS NOT NULL)
  GROUP BY userid
),
c AS (SELECT pc.country, musicbrainz_track_id, track_name, count(*) AS play_count
      FROM clean JOIN pc USING (userid) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY play_count DESC,
              musicbrainz_track_id, track_name) AS INTEGER) AS rank FROM c)
SELECT country, rank, musicbrainz_track_id, track_name, play_count FROM r WHERE rank <= 10
"""


def top_user_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most sessions (ties by smallest id)."""
    return ranking.top_users_by_sessions(clean(spark, data_dir), 1)


TOP_USER_BY_SESSIONS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT userid, count(DISTINCT session_id) AS session_count FROM sessionized
GROUP BY userid ORDER BY session_count DESC, userid LIMIT 1
"""


def top_users_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with most sessions, ranked."""
    top = ranking.top_users_by_sessions(clean(spark, data_dir), 20)
    return ranking.with_rank(top, [F.col("session_count").desc(), F.col(USER).asc()]).select(
        "rank", USER, "session_count"
    )


TOP_USERS_BY_SESSIONS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
u AS (SELECT userid, count(DISTINCT session_id) AS session_count FROM sessionized GROUP BY userid)
SELECT CAST(row_number() OVER (ORDER BY session_count DESC, userid) AS INTEGER) AS rank, userid, session_count
FROM u ORDER BY session_count DESC, userid LIMIT 20
"""


TOP_SESSION_ROW_COLUMNS = [USER, TIME, TRACK_ID, TRACK_NAME, "global_session_key"]


def top_sessions_by_play_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All play rows of the 50 sessions with the most plays."""
    rows = ranking.plays_of_top_sessions(clean(spark, data_dir), 50, "track_count")
    return rows.select(*TOP_SESSION_ROW_COLUMNS)


TOP_SESSIONS_BY_PLAY_COUNT_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
top AS (SELECT userid, session_id FROM session_rows ORDER BY track_count DESC, userid, session_id LIMIT 50)
SELECT userid, "timestamp", musicbrainz_track_id, track_name,
       userid || '_' || CAST(session_id AS VARCHAR) AS global_session_key
FROM sessionized WHERE (userid, session_id) IN (SELECT (userid, session_id) FROM top)
"""


def top_sessions_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """All play rows of the 50 sessions lasting longest."""
    rows = ranking.plays_of_top_sessions(clean(spark, data_dir), 50, "session_duration_sec")
    return rows.select(*TOP_SESSION_ROW_COLUMNS)


TOP_SESSIONS_BY_DURATION_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
top AS (SELECT userid, session_id FROM session_rows
        ORDER BY session_duration_sec DESC NULLS LAST, userid, session_id LIMIT 50)
SELECT userid, "timestamp", musicbrainz_track_id, track_name,
       userid || '_' || CAST(session_id AS VARCHAR) AS global_session_key
FROM sessionized WHERE (userid, session_id) IN (SELECT (userid, session_id) FROM top)
"""


def top_songs_in_longest_sessions_frame(plays: DataFrame, profiles: DataFrame, m: int = 50, n: int = 10, by: str = "track_count") -> DataFrame:
    """The n most played songs within the m highest-ranked sessions."""
    c = cleaning.clean_plays(plays, profiles)
    return ranking.top_items(ranking.plays_of_top_sessions(c, m, by), n)


SONG_RANKING_SCHEMA = "musicbrainz_track_id string, track_name string, play_count bigint"


def top_songs_in_longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first job: top 10 songs in the 50 sessions with most plays, written as
    CSV with a header (replacing earlier output) and read back."""
    plays, profiles = load(spark, data_dir)
    out = workspace.run_dir(spark, "top_songs_in_longest_sessions")
    sinks.write_csv(top_songs_in_longest_sessions_frame(plays, profiles).coalesce(1), out)
    from pyspark.sql.types import _parse_datatype_string

    ranked = sinks.read_csv(spark, out, _parse_datatype_string(SONG_RANKING_SCHEMA))
    return ranked.orderBy(F.col("play_count").desc(), F.col(TRACK_ID), F.col(TRACK_NAME))


TOP_SONGS_IN_LONGEST_SESSIONS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
top AS (SELECT userid, session_id FROM session_rows ORDER BY track_count DESC, userid, session_id LIMIT 50)
SELECT musicbrainz_track_id, track_name, count(*) AS play_count
FROM sessionized WHERE (userid, session_id) IN (SELECT (userid, session_id) FROM top)
GROUP BY ALL ORDER BY play_count DESC, musicbrainz_track_id, track_name LIMIT 10
"""


def top_songs_in_longest_sessions_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 songs in the 50 sessions lasting longest."""
    plays, profiles = load(spark, data_dir)
    return top_songs_in_longest_sessions_frame(plays, profiles, 50, 10, "session_duration_sec")


TOP_SONGS_IN_LONGEST_SESSIONS_BY_DURATION_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
top AS (SELECT userid, session_id FROM session_rows
        ORDER BY session_duration_sec DESC NULLS LAST, userid, session_id LIMIT 50)
SELECT musicbrainz_track_id, track_name, count(*) AS play_count
FROM sessionized WHERE (userid, session_id) IN (SELECT (userid, session_id) FROM top)
GROUP BY ALL ORDER BY play_count DESC, musicbrainz_track_id, track_name LIMIT 10
"""


def top_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent ordered pairs of consecutive, different tracks within
    sessions."""
    prev = sessions.previous_in_session(clean(spark, data_dir), TRACK_ID)
    pairs = prev.where(F.col("prev_value").isNotNull() & (F.col("prev_value") != F.col(TRACK_ID)))
    counts = pairs.groupBy(F.col("prev_value").alias("from_track_id"), F.col(TRACK_ID).alias("to_track_id")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    return ranking.top_k(counts, 100, [F.col("transitions").desc(), F.col("from_track_id"), F.col("to_track_id")])


TOP_TRACK_TRANSITIONS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
o AS (
  SELECT musicbrainz_track_id AS to_track_id,
         lag(musicbrainz_track_id) OVER (PARTITION BY userid, session_id
             ORDER BY "timestamp", musicbrainz_track_id, track_name) AS from_track_id
  FROM sessionized WHERE sec IS NOT NULL
)
SELECT from_track_id, to_track_id, count(*) AS transitions FROM o
WHERE from_track_id IS NOT NULL AND from_track_id <> to_track_id
GROUP BY ALL ORDER BY transitions DESC, from_track_id, to_track_id LIMIT 100
"""


def repeat_listens_in_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, plays of the same track as the previous play of the session."""
    prev = sessions.previous_in_session(clean(spark, data_dir), TRACK_ID)
    return prev.groupBy(USER).agg(
        F.count(F.when(F.col("prev_value") == F.col(TRACK_ID), True)).alias("repeats"),
        F.count(F.lit(1)).alias("plays"),
    )


REPEAT_LISTENS_IN_SESSIONS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
o AS (
  SELECT userid, musicbrainz_track_id AS cur,
         lag(musicbrainz_track_id) OVER (PARTITION BY userid, session_id
             ORDER BY "timestamp", musicbrainz_track_id, track_name) AS prev
  FROM sessionized WHERE sec IS NOT NULL
)
SELECT userid, count(*) FILTER (WHERE prev = cur) AS repeats, count(*) AS plays FROM o GROUP BY userid
"""


# ---------------------------------------------------------------- sessions


def sessionize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean play labelled with its session number and key."""
    return sessions.sessionize(clean(spark, data_dir))


SESSIONIZE_PLAYS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT userid, "timestamp", musicbrainz_artist_id, artist_name, musicbrainz_track_id, track_name,
       time_gap_sec, CAST(new_session_flag AS INTEGER) AS new_session_flag, session_id,
       userid || '_' || CAST(session_id AS VARCHAR) AS global_session_key
FROM sessionized
"""


def session_summary_frame(df: DataFrame, gap_seconds: int = GAP) -> DataFrame:
    """One row per timed session with play count, first and last play, duration in
    whole seconds and distinct track ids.

    Play counts and times come from the bucket summaries; distinct tracks are
    de-duplicated per (user, bucket, track) before joining to the bucket's session.
    """
    found = sessions.find_sessions(df, gap_seconds=gap_seconds)
    timed = found.timed()
    rows = sessions.with_buckets(df.where(F.col(TIME).isNotNull()), gap_seconds=gap_seconds)
    tracks = rows.where(F.col(TRACK_ID).isNotNull()).groupBy(USER, sessions.BUCKET, TRACK_ID).agg(F.count(F.lit(1)).alias("_c"))
    owner = found.timed_buckets().select(USER, sessions.BUCKET, F.col("_session").alias("session_id"))
    distinct = (
        tracks.join(owner, on=[USER, sessions.BUCKET], how="inner")
        .groupBy(USER, "session_id")
        .agg(F.countDistinct(TRACK_ID).alias("distinct_tracks"))
    )
    return (
        timed.join(distinct, on=[USER, "session_id"], how="left")
        .select(
            USER,
            "session_id",
            "track_count",
            "first_play",
            "last_play",
            (F.col("last_sec") - F.col("first_sec")).cast("long").alias("session_duration_sec"),
            F.coalesce("distinct_tracks", F.lit(0)).cast("long").alias("distinct_tracks"),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per timed listening session."""
    return session_summary_frame(clean(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT userid, session_id, track_count, first_play, last_play, session_duration_sec, distinct_tracks
FROM session_rows WHERE first_sec IS NOT NULL
"""


def sessions_crossing_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with plays on two or more UTC dates."""
    b = sessions.find_sessions(clean(spark, data_dir)).daily_buckets()
    return (
        b.groupBy(USER, F.col("_session").alias("session_id"))
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.countDistinct("date").alias("days"))
        .where(F.col("days") >= 2)
    )


SESSIONS_CROSSING_MIDNIGHT_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT userid, session_id, min(play_date) AS first_date, max(play_date) AS last_date,
       count(DISTINCT play_date) AS days
FROM sessionized WHERE sec IS NOT NULL GROUP BY userid, session_id HAVING count(DISTINCT play_date) >= 2
"""


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per play count, null-time sessions included."""
    s = sessions.find_sessions(clean(spark, data_dir)).all()
    return s.groupBy("track_count").agg(F.count(F.lit(1)).alias("sessions"))


SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT track_count, count(*) AS sessions FROM session_rows GROUP BY track_count
"""


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, plays, plays per session, mean and longest duration."""
    s = sessions.find_sessions(clean(spark, data_dir)).all()
    dur = (F.col("last_sec") - F.col("first_sec")).cast("long")
    return s.groupBy(USER).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("track_count").cast("long").alias("plays"),
        (F.sum("track_count") / F.count(F.lit(1))).alias("avg_plays_per_session"),
        F.avg(dur).alias("avg_session_duration_sec"),
        F.max(dur).alias("longest_session_sec"),
    )


USER_SESSION_STATS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT userid, count(*) AS sessions, sum(track_count) AS plays,
       sum(track_count) / count(*) AS avg_plays_per_session,
       avg(session_duration_sec) AS avg_session_duration_sec,
       max(session_duration_sec) AS longest_session_sec
FROM session_rows GROUP BY userid
"""


def session_starts_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and users by the UTC weekday and hour of the session's first play."""
    t = sessions.find_sessions(clean(spark, data_dir)).timed()
    return (
        t.withColumn("weekday", utc_weekday(F.col("first_sec")))
        .withColumn("hour", utc_hour(F.col("first_sec")))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct(USER).alias("users"))
    )


SESSION_STARTS_BY_WEEKDAY_HOUR_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES},
t AS (SELECT userid, DATE '1970-01-01' + CAST(floor(first_sec / 86400.0) AS INTEGER) AS d,
             CAST(floor((first_sec % 86400) / 3600) AS INTEGER) AS hour
      FROM session_rows WHERE first_sec IS NOT NULL)
SELECT CAST(isodow(d) AS INTEGER) AS weekday, hour, count(*) AS sessions, count(DISTINCT userid) AS users
FROM t GROUP BY ALL
"""


GAPS_TO_COMPARE = [300, 600, 1200, 1800, 3600, 43200]


def session_count_by_gap_frame(df: DataFrame, gaps: list[int] = GAPS_TO_COMPARE) -> DataFrame:
    """Sessions, users and the largest session for several gap thresholds.

    One pass over the plays builds bucket summaries at the smallest gap; no session
    at a larger gap can break inside those buckets either, so every threshold is
    answered from the same summaries.
    """
    finest = min(gaps)
    summary = sessions.summarize_buckets(sessions.with_buckets(df, gap_seconds=finest))
    parts = []
    for g in gaps:
        s = sessions.Sessions(sessions.number_buckets(summary, gap_seconds=g), USER, TIME, g)
        longest_timed = s.timed().agg(F.max("track_count")).scalar()
        per_user = s.buckets.groupBy(USER).agg(
            F.sum("_starts").alias("_s"),
            F.max(F.when(F.col(sessions.BUCKET) < 0, F.lit(1)).otherwise(F.lit(0))).alias("_has_null"),
        )
        stats = per_user.agg(
            F.sum("_s").cast("long").alias("sessions"),
            F.count(F.lit(1)).alias("users"),
            F.max("_has_null").alias("_has_null"),
        )
        parts.append(
            stats.select(
                F.lit(g).cast("int").alias("gap_sec"),
                F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                "users",
                F.greatest(F.coalesce(longest_timed, F.lit(0)), F.coalesce("_has_null", F.lit(0)))
                .cast("long")
                .alias("max_plays"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_count_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts for gaps of 5, 10, 20, 30, 60 minutes and 12 hours."""
    return session_count_by_gap_frame(clean(spark, data_dir))


SESSION_COUNT_BY_GAP_SQL = f"""
WITH clean AS ({CLEAN_PLAYS_SQL}),
s0 AS (SELECT *, CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS sec FROM clean),
g AS (SELECT unnest([300, 600, 1200, 1800, 3600, 43200]) AS gap_sec),
s1 AS (
  SELECT g.gap_sec, s0.*, sec - lag(sec) OVER w AS gap FROM s0, g
  WINDOW w AS (PARTITION BY g.gap_sec, userid ORDER BY sec NULLS FIRST, "timestamp" NULLS FIRST,
               musicbrainz_artist_id NULLS FIRST, artist_name NULLS FIRST,
               musicbrainz_track_id NULLS FIRST, track_name NULLS FIRST)
),
s2 AS (SELECT *, CASE WHEN gap IS NULL OR gap > gap_sec THEN 1 ELSE 0 END AS f FROM s1),
s3 AS (
  SELECT *, sum(f) OVER w AS sid FROM s2
  WINDOW w AS (PARTITION BY gap_sec, userid ORDER BY sec NULLS FIRST, "timestamp" NULLS FIRST,
               musicbrainz_artist_id NULLS FIRST, artist_name NULLS FIRST,
               musicbrainz_track_id NULLS FIRST, track_name NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ss AS (SELECT gap_sec, userid, sid, count(*) AS n FROM s3 GROUP BY ALL)
SELECT CAST(gap_sec AS INTEGER) AS gap_sec, count(*) AS sessions, count(DISTINCT userid) AS users,
       max(n) AS max_plays
FROM ss GROUP BY gap_sec
"""


# ---------------------------------------------------------------- daily and weekly series


def daily_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per UTC day over all users, in date order."""
    d = series.daily_session_counts(clean(spark, data_dir), by=[])
    return d.select("date", "total_session_count").orderBy("date")


DAILY_SESSION_COUNTS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT play_date AS date, count(DISTINCT (userid, session_id)) AS total_session_count
FROM sessionized WHERE sec IS NOT NULL GROUP BY play_date ORDER BY play_date
"""


def daily_session_counts_one_user(spark: SparkSession, data_dir: str, userid: str = HEAVY_LISTENER) -> DataFrame:
    """Distinct sessions per UTC day for one user (the heaviest listener by default)."""
    d = series.daily_session_counts(clean(spark, data_dir), by=[USER], userid=userid)
    return d.select("date", "total_session_count").orderBy("date")


DAILY_SESSION_COUNTS_ONE_USER_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT play_date AS date, count(DISTINCT session_id) AS total_session_count
FROM sessionized WHERE sec IS NOT NULL AND userid = '{HEAVY_LISTENER}' GROUP BY play_date ORDER BY play_date
"""


def daily_session_counts_per_user_frame(df: DataFrame) -> DataFrame:
    return series.daily_session_counts(df, by=[USER]).select(USER, "date", "total_session_count")


def daily_session_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse daily session series of every user."""
    return daily_session_counts_per_user_frame(clean(spark, data_dir))


DAILY_SESSION_COUNTS_PER_USER_SQL = f"""
WITH {DAILY_SESSIONS_PER_USER_CTES}
SELECT userid, date, total_session_count FROM daily
"""


def dense_daily_series_frame(df: DataFrame) -> DataFrame:
    return series.fill_days(daily_session_counts_per_user_frame(df), [USER])


def dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily session series per user, idle days as zero."""
    return dense_daily_series_frame(clean(spark, data_dir))


DENSE_DAILY_SERIES_SQL = f"""
WITH {DAILY_SESSIONS_PER_USER_CTES}
SELECT userid, date, total_session_count FROM dense
"""


def top_user_plays(c: DataFrame) -> DataFrame:
    """Clean plays of the user with most sessions, kept by a semi-join on the
    one-row ranking (no value passes through the driver)."""
    top = ranking.top_users_by_sessions(c, 1).select(USER)
    return c.join(F.broadcast(top), on=USER, how="left_semi")


def top_user_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free daily session series of the user with most sessions."""
    return dense_daily_series_frame(top_user_plays(clean(spark, data_dir)))


TOP_USER_DENSE_SERIES_SQL = f"""
WITH {DAILY_SESSIONS_PER_USER_CTES},
top AS (SELECT userid FROM (SELECT userid, count(DISTINCT session_id) AS n FROM sessionized GROUP BY userid)
        ORDER BY n DESC, userid LIMIT 1)
SELECT userid, date, total_session_count FROM dense WHERE userid IN (SELECT userid FROM top)
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test marks for a 30-day backtest of every long enough user series."""
    d = series.split_holdout(dense_daily_series(spark, data_dir), [USER], 30)
    return d.select(USER, "date", "total_session_count", "split", "series_days", "last_date")


HOLDOUT_SPLIT_SQL = f"""
WITH {DAILY_SESSIONS_PER_USER_CTES},
x AS (SELECT *, count(*) OVER (PARTITION BY userid) AS series_days,
             max(date) OVER (PARTITION BY userid) AS last_date FROM dense)
SELECT userid, date, total_session_count,
       CASE WHEN date > last_date - 30 THEN 'test' ELSE 'train' END AS split, series_days, last_date
FROM x WHERE series_days > 30
"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, first and last day, active days and sessions of each user series."""
    return series.series_extent(dense_daily_series(spark, data_dir), [USER])


SERIES_EXTENT_SQL = f"""
WITH {DAILY_SESSIONS_PER_USER_CTES}
SELECT userid, min(date) AS first_date, max(date) AS last_date, count(*) AS series_days,
       count(*) FILTER (WHERE total_session_count <> 0) AS active_days,
       CAST(sum(total_session_count) AS BIGINT) AS total_sessions
FROM dense GROUP BY userid
"""


def daily_avg_session_duration_frame(df: DataFrame) -> DataFrame:
    t = sessions.find_sessions(df).timed()
    return (
        t.withColumn("date", utc_date(F.col("first_sec")))
        .groupBy(USER, "date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg((F.col("last_sec") - F.col("first_sec")).cast("double")).alias("avg_duration_sec"),
        )
    )


def daily_avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day, sessions started and their mean duration."""
    return daily_avg_session_duration_frame(clean(spark, data_dir))


DAILY_AVG_SESSION_DURATION_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT userid, DATE '1970-01-01' + CAST(floor(first_sec / 86400.0) AS INTEGER) AS date,
       count(*) AS sessions, avg(session_duration_sec) AS avg_duration_sec
FROM session_rows WHERE first_sec IS NOT NULL GROUP BY ALL
"""


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct listeners, plays and sessions."""
    d = series.daily_session_counts(clean(spark, data_dir), by=[])
    return d.select(
        "date", F.col("listeners").cast("long").alias("listeners"), "plays", F.col("total_session_count").alias("sessions")
    )


DAILY_ACTIVE_LISTENERS_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT play_date AS date, count(DISTINCT userid) AS listeners, count(*) AS plays,
       count(DISTINCT (userid, session_id)) AS sessions
FROM sessionized WHERE sec IS NOT NULL GROUP BY play_date
"""


def weekly_session_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and ISO week: distinct sessions and plays."""
    return series.weekly_session_counts(clean(spark, data_dir))


WEEKLY_SESSION_COUNTS_PER_USER_SQL = f"""
WITH {SESSIONIZED_PLAYS_CTES}
SELECT userid, CAST(date_trunc('week', play_date) AS DATE) AS week_start,
       count(DISTINCT session_id) AS sessions, count(*) AS plays
FROM sessionized WHERE sec IS NOT NULL GROUP BY ALL
"""
