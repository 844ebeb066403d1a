"""Song charts by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timecols import epoch_seconds, utc_date, utc_week_start
from encore.operators.ranking import SONG, top_items_per_group
from encore.plans import reports
from encore.schema import TIME

PLACES = 40


def song_chart(plays: DataFrame, places: int = PLACES) -> DataFrame:
    """The most played songs of each week from Monday to Sunday (UTC), with their place the
    week before, their best place so far and how many charts they have been in.

    Songs are counted by week first, and each task passes on its ``places`` best of a week
    only. A song's history has one row a week at most.
    """
    weeks = plays.where(F.col(TIME).isNotNull()).withColumn("week_start", utc_week_start(utc_date(epoch_seconds(TIME))))
    chart = top_items_per_group(weeks, ["week_start"], places)
    history = Window.partitionBy(*SONG).orderBy("week_start")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(history) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", *SONG, "play_count",
        F.when(week_before, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count("*").over(so_far).alias("weeks_on_chart"),
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 most played songs of every week."""
    return song_chart(reports.clean(spark, data_dir))


WEEKLY_SONG_CHART_SQL = f"""
WITH clean AS ({reports.CLEAN_PLAYS_SQL}),
counts AS (
  SELECT DATE '1970-01-05' + 7 * CAST(floor((epoch_us("timestamp") / 1000000.0 - 345600) / 604800) AS INTEGER) AS week_start,
         musicbrainz_track_id, track_name, count(*) AS play_count
  FROM clean WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, musicbrainz_track_id, track_name) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= {PLACES}
)
SELECT CAST(c.week_start AS DATE) AS week_start, c.rank, c.musicbrainz_track_id, c.track_name, c.play_count,
       max(CASE WHEN e.week_start = c.week_start - 7 THEN e.rank END) AS previous_rank,
       min(e.rank) AS peak_rank, count(*) AS weeks_on_chart
FROM chart c JOIN chart e
  ON e.musicbrainz_track_id = c.musicbrainz_track_id AND e.track_name = c.track_name AND e.week_start <= c.week_start
GROUP BY ALL
"""
