"""Forecasts of every user's and of all daily sessions that add up on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import workspace
from encore.operators import series
from encore.operators.forecasting import spark as fc
from encore.operators.forecasting.reconcile import reconcile
from encore.plans import reports
from encore.plans.forecasts import HOLDOUT, HORIZON, VALUE
from encore.schema import USER

KEYS = ["level", USER]
COLUMNS = [*KEYS, "date", "base_sessions", "error_variance", "sessions"]
#: Series that never change would have no error; theirs is taken to be this at least.
LEAST_DEVIATION = 0.1


def series_to(counts: DataFrame, end: dt.date) -> DataFrame:
    """Each user's daily sessions from their first active day to ``end``, idle days as 0
    (``level`` user), and the sum of all (``level`` total, without a userid)."""
    counts = counts.where(F.col("date") <= F.lit(end)).select(USER, "date", VALUE)
    total = counts.groupBy("date").agg(F.sum(VALUE).alias(VALUE)).select(F.lit("total").alias("level"), F.lit(None).cast("string").alias(USER), "date", VALUE)
    both = counts.select(F.lit("user").alias("level"), USER, "date", VALUE).union(total)
    ends = both.select(*KEYS).distinct().select(*KEYS, F.lit(end).alias("date"), F.lit(0).cast("long").alias(VALUE))
    return series.fill_days(both.union(ends).groupBy(*KEYS, "date").agg(F.sum(VALUE).alias(VALUE)), KEYS)


def base_forecasts(dense: DataFrame, steps: int) -> DataFrame:
    """The fitted model's forecast of each series, and the ``deviation`` of its errors a day
    ahead. Series that are too short or can't be fitted go on with their mean, and err by
    their own deviation."""
    found = fc.forecast_per_key(dense, KEYS, VALUE, steps=steps)
    found = found.withColumn("_error", F.min("se").over(Window.partitionBy(*KEYS)))
    own = dense.groupBy(*KEYS).agg(F.avg(VALUE).alias("_mean"), F.stddev_pop(VALUE).alias("_spread"))
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"o.{k}")) for k in KEYS]
    deviation = F.greatest(F.coalesce("_error", "_spread"), F.lit(LEAST_DEVIATION))
    return found.alias("f").join(own.alias("o"), same).select(
        *(f"f.{k}" for k in KEYS), "date", F.coalesce("mean", "_mean").alias("base_sessions"), deviation.alias("deviation")
    )


def reconciled_forecast(counts: DataFrame, end: dt.date, steps: int, path: str) -> DataFrame:
    """Forecasts for the ``steps`` days after ``end``, written to ``path``. The unreconciled
    ones are kept beside them, so that the models are fitted once.

    Users' errors go the same way, as no user has less than no session. The variance of
    their sum is therefore the square of their summed deviations, of which each user gets a
    share by deviation.
    """
    spark = counts.sparkSession
    base_forecasts(series_to(counts, end), steps).write.parquet(f"{path}-base")
    base = spark.read.parquet(f"{path}-base")
    summed = base.where("level = 'user'").groupBy("date").agg(F.sum("deviation").alias("n")).agg(F.max("n")).first()[0]
    other = F.when(F.col("level") == "user", F.lit(summed)).otherwise(F.col("deviation"))
    base = base.withColumn("error_variance", F.col("deviation") * other)
    total = base.where("level = 'total'")
    users = reconcile(base.where("level = 'user'"), total, "base_sessions", "error_variance", name="sessions")
    users.select(*COLUMNS).write.parquet(f"{path}/part=users")
    users = spark.read.parquet(f"{path}/part=users")
    sums = users.groupBy("date").agg(F.sum("sessions").alias("sessions"))
    total.join(sums, "date").select(*COLUMNS).write.parquet(f"{path}/part=total")
    return spark.read.parquet(path).select(*COLUMNS)


def backtest_errors(counts: DataFrame, end: dt.date, path: str, days: int = HOLDOUT) -> DataFrame:
    """Mean absolute error of the last ``days`` days by level, forecast without them, before
    and after reconciling. Users who first came in those days have no forecast."""
    before = end - dt.timedelta(days=days)
    found = reconciled_forecast(counts, before, days, path)
    actual = series_to(counts, end).where(F.col("date") > F.lit(before)).select(*KEYS, "date", VALUE)
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"a.{k}")) for k in [*KEYS, "date"]]
    return found.alias("f").join(actual.alias("a"), same).groupBy("f.level").agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col("base_sessions") - F.col(VALUE))).alias("mae"),
        F.avg(F.abs(F.col("sessions") - F.col(VALUE))).alias("reconciled_mae"),
    )


def reconciled_session_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """90 days of sessions for every user and for all of them, which add up on each day.

    The folder of the run also holds ``backtest``, the errors over the last 30 days with and
    without reconciling. A log without plays gives no rows.
    """
    run = workspace.run_dir(spark, "reconciled_session_forecast")
    reports.daily_session_counts_per_user(spark, data_dir).write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    end = counts.agg(F.max("date")).first()[0]
    if end is None:
        schema = "level string, userid string, date date, base_sessions double, error_variance double, sessions double"
        return spark.createDataFrame([], schema)
    backtest_errors(counts, end, f"{run}/backtest-forecast").write.parquet(f"{run}/backtest")
    return reconciled_forecast(counts, end, HORIZON, f"{run}/forecast")
