"""Reports on the audience: who stays, and how unevenly plays are spread over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timecols import epoch_seconds, floor_div, utc_date
from encore.plans import reports
from encore.schema import TIME, USER

#: An hour, a day, a week and 30 days, in seconds.
BUCKET_WIDTHS = [3600, 86400, 604800, 2592000]


def session_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and bucket width: plays, buckets with plays, and the most plays in one.

    Shows how many rows one bucket of a user would bring to a task. All widths are
    whole hours, so plays are counted by hour once and the hours are added up.
    """
    timed = reports.clean(spark, data_dir).where(F.col(TIME).isNotNull())
    hours = timed.groupBy(USER, floor_div(epoch_seconds(F.col(TIME)), 3600).alias("hour")).agg(F.count("*").alias("n"))
    widths = F.explode(F.array(*[F.lit(w).cast("long") for w in BUCKET_WIDTHS]))
    buckets = (
        hours.select(USER, "hour", "n", widths.alias("bucket_sec"))
        .groupBy(USER, "bucket_sec", F.floor(F.col("hour") * 3600 / F.col("bucket_sec")).alias("bucket"))
        .agg(F.sum("n").alias("n"))
    )
    return buckets.groupBy(USER, "bucket_sec").agg(
        F.sum("n").alias("plays"), F.count("*").alias("buckets"), F.max("n").alias("largest_bucket")
    )


SESSION_SKEW_REPORT_SQL = f"""
WITH clean AS ({reports.CLEAN_PLAYS_SQL}),
b AS (SELECT userid, bucket_sec, floor(epoch_us("timestamp") / 1000000.0 / bucket_sec) AS bucket, count(*) AS n
      FROM clean, (SELECT unnest([3600, 86400, 604800, 2592000]) AS bucket_sec)
      WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT userid, bucket_sec, sum(n) AS plays, count(*) AS buckets, max(n) AS largest_bucket FROM b GROUP BY ALL
"""


def listener_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first play and month since then, the share of listeners with a play."""
    month = F.trunc(utc_date(epoch_seconds(F.col(TIME))), "month")
    active = reports.clean(spark, data_dir).where(F.col(TIME).isNotNull()).select(USER, month.alias("month")).distinct()
    cohorts = active.groupBy(USER).agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    listeners = cohorts.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", since).agg(
        F.count("*").alias("active_listeners")
    )
    sizes = listeners.where("months_since = 0").select("cohort_month", F.col("active_listeners").alias("cohort_size"))
    last = listeners.agg(F.max(F.add_months("cohort_month", F.col("months_since"))).alias("last"))
    every = sizes.join(F.broadcast(last)).select(  # one row
        "cohort_month", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"), "cohort_size"
    )
    found = every.join(listeners, ["cohort_month", "months_since"], "left").withColumn("active_listeners", F.coalesce("active_listeners", F.lit(0)))
    return found.select(
        "cohort_month", "months_since", "cohort_size", "active_listeners", (F.col("active_listeners") / F.col("cohort_size")).alias("retention")
    )


LISTENER_RETENTION_BY_COHORT_SQL = f"""
WITH clean AS ({reports.CLEAN_PLAYS_SQL}),
a AS (SELECT DISTINCT userid, date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000.0) AS INTEGER))::DATE AS m
      FROM clean WHERE "timestamp" IS NOT NULL),
c AS (SELECT userid, min(m) AS cohort_month FROM a GROUP BY userid),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
g AS (SELECT cohort_month, cohort_size, unnest(generate_series(cohort_month, (SELECT max(m) FROM a), INTERVAL 1 MONTH))::DATE AS m FROM s),
n AS (SELECT cohort_month, m, count(*) AS n FROM a JOIN c USING (userid) GROUP BY ALL)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       coalesce(n, 0) AS active_listeners, coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN n USING (cohort_month, m)
"""
