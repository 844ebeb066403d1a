"""Column names, schemas and defaults shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

USER = "userid"
TIME = "timestamp"
ARTIST_ID = "musicbrainz_artist_id"
ARTIST_NAME = "artist_name"
TRACK_ID = "musicbrainz_track_id"
TRACK_NAME = "track_name"

# The six fields of one play, in the order of the tab-separated log.
PLAY_COLUMNS = [USER, TIME, ARTIST_ID, ARTIST_NAME, TRACK_ID, TRACK_NAME]

PLAY_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.StringType(), True),
        T.StructField(TIME, T.TimestampType(), True),
        T.StructField(ARTIST_ID, T.StringType(), True),
        T.StructField(ARTIST_NAME, T.StringType(), True),
        T.StructField(TRACK_ID, T.StringType(), True),
        T.StructField(TRACK_NAME, T.StringType(), True),
    ]
)

# Profile columns, all text as they come from the tab-separated profile file.
PROFILE_COLUMNS = [USER, "gender", "age", "country", "signup"]

# Plays must carry these to be analysed.
REQUIRED_PLAY_COLUMNS = [USER, TRACK_ID, TRACK_NAME]

# A gap between play starts longer than this many seconds starts a new session.
DEFAULT_GAP_SECONDS = 1200

# The time layout of the raw drop files, for example 2023-01-05T10:00:00Z.
DROP_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
DROP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
