"""Forecasting jobs over a data folder: backtests and 90-day forecasts of daily
session counts (and of mean session duration) for every user, the top user or the
whole service.

The fitted model is the weekly seasonal ARIMA (1,1,1)x(1,1,1) with period 7, no
intercept, fitted by exact Gaussian maximum likelihood per series on the
executors. Fixed-coefficient variants have closed forms and reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from encore import workspace
from encore.operators import series
from encore.operators.forecasting import closed_form
from encore.operators.forecasting import spark as fc
from encore.operators.forecasting.sarima import MIN_TRAIN_DAYS
from encore.plans import reports
from encore.schema import USER
from encore.sources import sinks

VALUE = "total_session_count"
HOLDOUT = 30
HORIZON = 90


def user_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily session series of every user."""
    return reports.dense_daily_series(spark, data_dir)


# ---------------------------------------------------------------- fixed coefficients


def forecast_zero_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day forecast with 95% bounds per user under the all-zero model, clipped at 0."""
    f = closed_form.zero_coefficient_forecast(user_series(spark, data_dir), [USER], VALUE, steps=HORIZON)
    f = fc.clip_at_zero(f, ["mean", "lower", "upper"])
    return f.select(
        USER, "step", "date",
        F.col("mean").alias("forecasted_sessions"), F.col("lower").alias("lower_bound"), F.col("upper").alias("upper_bound"),
    )


DENSE_INDEXED_CTES = f"""
{reports.DAILY_SESSIONS_PER_USER_CTES},
ix AS (
  SELECT userid, date, CAST(total_session_count AS DOUBLE) AS y,
         row_number() OVER (PARTITION BY userid ORDER BY date) AS t,
         count(*) OVER (PARTITION BY userid) AS n
  FROM dense
)
"""

FORECAST_ZERO_COEFFICIENTS_SQL = f"""
WITH {DENSE_INDEXED_CTES},
w AS (
  SELECT a.userid, avg(pow(a.y - b.y - c.y + d.y, 2)) AS sigma2
  FROM ix a JOIN ix b ON b.userid = a.userid AND b.t = a.t - 1
            JOIN ix c ON c.userid = a.userid AND c.t = a.t - 7
            JOIN ix d ON d.userid = a.userid AND d.t = a.t - 8
  WHERE a.t >= 9 GROUP BY a.userid
),
u AS (
  SELECT i.userid, i.n, max(i.date) AS last_date,
         max(CASE WHEN i.t = i.n THEN i.y END) AS y_last,
         max(CASE WHEN i.t = i.n - 7 THEN i.y END) AS y_week
  FROM ix i GROUP BY i.userid, i.n HAVING i.n >= 17
),
h AS (SELECT unnest(range(1, 91)) AS step),
f AS (
  SELECT u.userid, CAST(h.step AS INTEGER) AS step, CAST(u.last_date + CAST(h.step AS INTEGER) AS DATE) AS date,
         s.y + ceil(h.step / 7) * (u.y_last - u.y_week) AS m,
         1.959964 * sqrt(w.sigma2 * (SELECT sum(pow(floor(j / 7) + 1, 2)) FROM range(0, h.step) r(j))) AS half
  FROM u CROSS JOIN h JOIN w ON w.userid = u.userid
  JOIN ix s ON s.userid = u.userid AND s.t = u.n + h.step - 7 * ceil(h.step / 7)
)
SELECT userid, step, date,
       greatest(m, 0.0) AS forecasted_sessions, greatest(m - half, 0.0) AS lower_bound,
       greatest(m + half, 0.0) AS upper_bound
FROM f
"""


def backtest_zero_coefficients_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return closed_form.zero_coefficient_backtest(user_series(spark, data_dir), [USER], VALUE, holdout=HOLDOUT)


def backtest_zero_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day holdout backtest per user under the all-zero model, unclipped."""
    b = backtest_zero_coefficients_frame(spark, data_dir)
    return b.select(
        USER, "date", F.col("actual").alias("actual_sessions"), F.col("predicted").alias("predicted_sessions"), "absolute_error"
    )


BACKTEST_ZERO_COEFFICIENTS_CTES = f"""
{DENSE_INDEXED_CTES},
u AS (SELECT DISTINCT userid, n, n - 30 AS m FROM ix WHERE n - 30 >= 17),
p AS (
  SELECT u.userid, a.date, a.y AS actual, a.t - u.m AS h, u.m,
         s.y + ceil((a.t - u.m) / 7) * (yn.y - yw.y) AS predicted, last.date AS last_train_date
  FROM u JOIN ix a ON a.userid = u.userid AND a.t > u.m
  JOIN ix s ON s.userid = u.userid AND s.t = a.t - 7 * ceil((a.t - u.m) / 7)
  JOIN ix yn ON yn.userid = u.userid AND yn.t = u.m
  JOIN ix yw ON yw.userid = u.userid AND yw.t = u.m - 7
  JOIN ix last ON last.userid = u.userid AND last.t = u.m
)
"""

BACKTEST_ZERO_COEFFICIENTS_SQL = f"""
WITH {BACKTEST_ZERO_COEFFICIENTS_CTES}
SELECT userid, date, CAST(actual AS BIGINT) AS actual_sessions, predicted AS predicted_sessions,
       abs(actual - predicted) AS absolute_error
FROM p
"""


def backtest_mae_zero_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per user of the zero-coefficient backtest."""
    b = backtest_zero_coefficients_frame(spark, data_dir)
    return b.groupBy(USER).agg(
        F.avg("absolute_error").alias("mae"), F.count(F.lit(1)).alias("days"), F.max("last_train_date").alias("last_train_date")
    )


BACKTEST_MAE_ZERO_COEFFICIENTS_SQL = f"""
WITH {BACKTEST_ZERO_COEFFICIENTS_CTES}
SELECT userid, avg(abs(actual - predicted)) AS mae, count(*) AS days, max(last_train_date) AS last_train_date
FROM p GROUP BY userid
"""


def forecast_given_ar_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day recursive forecast per user with phi = 0.5, seasonal phi = 0.3 and no
    moving-average terms; bounds from the psi weights, all clipped at 0."""
    f = closed_form.given_ar_forecast(user_series(spark, data_dir), [USER], VALUE, phi=0.5, seasonal_phi=0.3, steps=HORIZON)
    f = fc.clip_at_zero(f, ["mean", "lower", "upper"])
    return f.select(
        USER, "step", "date",
        F.col("mean").alias("forecasted_sessions"), F.col("lower").alias("lower_bound"), F.col("upper").alias("upper_bound"),
    )


def given_ar_forecast_sql(phi: float, seasonal_phi: float, steps: int = HORIZON, s: int = 7) -> str:
    """The forecast with fixed autoregressive coefficients as common table expressions over
    ``dense (userid, date, total_session_count)`` and a query, for Spark and DuckDB.

    With the differences multiplied in, the model says that the weighted sum of a day and
    the 2 s + 2 days before it is noise. ``psi`` is the effect of a day's noise on later
    days, from which the forecast follows as a weighted sum of the last days.
    """
    d = [1.0] + [0.0] * (2 * s + 2)
    for lag, weight in ((1, phi), (1, 1.0), (s, seasonal_phi), (s, 1.0)):
        d = [x - weight * (d[i - lag] if i >= lag else 0.0) for i, x in enumerate(d)]
    order = len(d) - 1
    weights = {i: -x for i, x in enumerate(d) if i and x}
    noise = " ".join(f"- ({a!r}) * lag(y, {i}) OVER u" for i, a in weights.items())
    following = " + ".join(f"({a!r}) * p{i}" for i, a in weights.items())
    shifted = ", ".join(f"p{i}" for i in range(1, order))
    return f"""
weights AS (SELECT * FROM (VALUES {", ".join(f"({i}, CAST({a!r} AS DOUBLE))" for i, a in weights.items())}) AS v(i, a)),
psi AS (
  SELECT 0 AS j, CAST(1 AS DOUBLE) AS p1, {", ".join(f"CAST(0 AS DOUBLE) AS p{i}" for i in range(2, order + 1))}
  UNION ALL
  SELECT j + 1, {following}, {shifted} FROM psi WHERE j < {steps - 1}
),
days AS (
  SELECT userid, date, CAST(total_session_count AS DOUBLE) AS y, row_number() OVER (PARTITION BY userid ORDER BY date DESC) AS back
  FROM dense
),
noise AS (SELECT userid, y {noise} AS e FROM days WINDOW u AS (PARTITION BY userid ORDER BY date)),
users AS (SELECT userid, avg(e * e) AS sigma2 FROM noise GROUP BY userid HAVING count(*) >= {order + 2}),
ends AS (SELECT userid, max(date) AS last_date FROM days GROUP BY userid),
spread AS (SELECT j + 1 AS step, sqrt(sum(p1 * p1) OVER (ORDER BY j)) AS width FROM psi),
shares AS (
  SELECT p.j + w.i - b.back + 1 AS step, b.back, sum(w.a * p.p1) AS share
  FROM psi p CROSS JOIN weights w JOIN (SELECT i AS back FROM (VALUES {", ".join(f"({i})" for i in range(1, order + 1))}) AS v(i)) b ON b.back <= w.i
  WHERE p.j + w.i - b.back + 1 <= {steps}
  GROUP BY p.j + w.i - b.back + 1, b.back
),
means AS (SELECT d.userid, s.step, sum(s.share * d.y) AS mean FROM days d JOIN shares s ON s.back = d.back GROUP BY d.userid, s.step)
SELECT m.userid, m.step, CAST(e.last_date + m.step * INTERVAL '1' DAY AS DATE) AS date,
       greatest(m.mean, 0) AS forecasted_sessions,
       greatest(m.mean - 1.959964 * sqrt(u.sigma2) * s.width, 0) AS lower_bound,
       greatest(m.mean + 1.959964 * sqrt(u.sigma2) * s.width, 0) AS upper_bound
FROM means m JOIN users u ON u.userid = m.userid JOIN ends e ON e.userid = m.userid JOIN spread s ON s.step = m.step
"""


#: For another engine, over the tables ``plays`` and ``profiles``.
FORECAST_GIVEN_AR_COEFFICIENTS_SQL = f"WITH RECURSIVE {reports.DAILY_SESSIONS_PER_USER_CTES}, {given_ar_forecast_sql(0.5, 0.3)}"


def forecast_given_ar_coefficients_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``forecast_given_ar_coefficients`` as an SQL statement."""
    user_series(spark, data_dir).createOrReplaceTempView("dense")
    return spark.sql(f"WITH RECURSIVE {given_ar_forecast_sql(0.5, 0.3)}")


# ---------------------------------------------------------------- fitted model


def fit_seasonal_arima_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood coefficients of every user's daily session series."""
    return fc.fit_per_key(user_series(spark, data_dir), [USER], VALUE)


BACKTEST_COLUMNS = [USER, "date", "actual_sessions", "predicted_sessions", "absolute_error", "status"]


def fitted_backtest(dense: DataFrame) -> DataFrame:
    b = fc.backtest_per_key(dense, [USER], VALUE, holdout=HOLDOUT)
    return b.select(
        USER, "date", F.col("actual").alias("actual_sessions"), F.col("predicted").alias("predicted_sessions"),
        "absolute_error", "status",
    )


def all_users_session_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 30-day holdout backtest of the fitted model, written as a table
    keyed by user and date and read back."""
    out = workspace.run_dir(spark, "all_users_session_backtest")
    fitted_backtest(user_series(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def all_users_backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of each user's fitted 30-day backtest."""
    b = fitted_backtest(user_series(spark, data_dir))
    return b.groupBy(USER).agg(F.avg("absolute_error").alias("mae"), F.count(F.lit(1)).alias("days"))


def model_vs_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, fitted-model MAE beside the zero-coefficient baseline MAE."""
    dense = user_series(spark, data_dir)
    base = closed_form.zero_coefficient_backtest(dense, [USER], VALUE, holdout=HOLDOUT)
    base_mae = base.groupBy(USER).agg(F.avg("absolute_error").alias("baseline_mae"))
    model = fitted_backtest(dense).groupBy(USER).agg(F.avg("absolute_error").alias("model_mae"))
    return base_mae.join(model, on=USER, how="left").select(USER, "model_mae", "baseline_mae")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted-model errors from four forecast origins a week apart, 14 days ahead
    each, per user: one row per (user, origin, horizon)."""
    return fc.rolling_backtest_per_key(user_series(spark, data_dir), [USER], VALUE, origins=4, spacing=7, horizon=14)


def rolling_origin_backtest_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each user's forecast loses accuracy: the mean absolute error 1 to 30 days
    ahead, from every forecast origin that leaves 30, 60, 90 ... days and enough before it."""
    b = fc.rolling_backtest_per_key(user_series(spark, data_dir), [USER], VALUE, origins=None, spacing=HOLDOUT, horizon=HOLDOUT)
    return b.groupBy(USER, "horizon").agg(
        F.count("*").alias("origins"), F.count("predicted").alias("fitted"), F.avg("absolute_error").alias("mae")
    )


FORECAST_COLUMNS = ["date", "forecasted_sessions", "lower_bound", "upper_bound"]


def clipped_forecast(
    dense: DataFrame, keys: list[str], value: str = VALUE, fill_missing: bool = False, min_days: int = MIN_TRAIN_DAYS
) -> DataFrame:
    f = fc.forecast_per_key(dense, keys, value, steps=HORIZON, min_days=min_days, fill_missing=fill_missing)
    f = fc.clip_at_zero(f, ["mean", "lower", "upper"])
    return f.select(
        *keys, "step", "date", "series_days", F.col("mean").alias("forecasted_sessions"),
        F.col("lower").alias("lower_bound"), F.col("upper").alias("upper_bound"), "status",
    )


def all_users_session_forecast_table(spark: SparkSession, data_dir: str, out: str, groups: int = 4) -> str:
    """Write every user's 90-day forecast to ``out``, one folder per hash group of
    users. A group already committed is skipped, so a rerun after a stop completes
    the missing users without writing any twice."""
    missing = [g for g in range(groups) if not workspace.committed(spark, f"{out}/group={g}")]
    if not missing:
        return out
    if not workspace.committed(spark, f"{out}_series"):
        user_series(spark, data_dir).write.mode("overwrite").parquet(f"{out}_series")
    dense = spark.read.parquet(f"{out}_series").withColumn("_group", F.pmod(F.xxhash64(USER), F.lit(groups)))
    for g in missing:
        target = f"{out}/group={g}"
        part = clipped_forecast(dense.where(F.col("_group") == g).drop("_group"), [USER])
        part.write.mode("overwrite").parquet(target)
    return out


FORECAST_TABLE_SCHEMA = (
    "userid string, step int, date date, forecasted_sessions double, lower_bound double,"
    " upper_bound double, status string"
)


def all_users_session_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 90-day forecasts with 95% bounds, written as a resumable table."""
    out = workspace.version_dir(spark, "all_users_session_forecast", f"{data_dir}/plays.parquet", f"{data_dir}/profiles.parquet")
    all_users_session_forecast_table(spark, data_dir, out)
    t = spark.read.schema(_parse_datatype_string(FORECAST_TABLE_SCHEMA)).parquet(out)
    return t.select(USER, *FORECAST_COLUMNS, "status")


def top_user_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_user_dense_series(spark, data_dir)


def top_user_session_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second job, part one: 30-day backtest of the top user's fitted model,
    written as CSV with dates; the one-row MAE is :func:`top_user_backtest_mae`."""
    b = fitted_backtest(top_user_series(spark, data_dir)).drop("status")
    out = workspace.run_dir(spark, "top_user_session_backtest")
    sinks.write_csv(b.coalesce(1), out)
    schema = "userid string, date date, actual_sessions bigint, predicted_sessions double, absolute_error double"
    return sinks.read_csv(spark, out, _parse_datatype_string(schema))


def top_user_backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row mean absolute error of the top user's backtest."""
    b = fitted_backtest(top_user_series(spark, data_dir))
    return b.groupBy(USER).agg(F.avg("absolute_error").alias("mae"), F.count(F.lit(1)).alias("days"))


def top_user_session_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second job, part two: the top user's 90-day forecast with 95% bounds,
    clipped at zero, dates as text, written as CSV with a header. It is made however
    short the user's series is."""
    f = clipped_forecast(top_user_series(spark, data_dir), [USER], min_days=1)
    f = f.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "forecasted_sessions", "lower_bound", "upper_bound")
    out = workspace.run_dir(spark, "top_user_session_forecast")
    sinks.write_csv(f.coalesce(1), out)
    schema = "date string, forecasted_sessions double, lower_bound double, upper_bound double"
    return sinks.read_csv(spark, out, _parse_datatype_string(schema))


def forecast_total_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day forecast of the service-wide daily session count."""
    daily = reports.daily_session_counts(spark, data_dir).withColumn("_all", F.lit("all"))
    dense = series.fill_days(daily, ["_all"])
    return clipped_forecast(dense, ["_all"]).select(*FORECAST_COLUMNS)


def forecast_avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 90-day forecast of mean daily session duration; days without a
    session start are missing observations."""
    d = reports.daily_avg_session_duration(spark, data_dir)
    f = clipped_forecast(d, [USER], "avg_duration_sec", fill_missing=True)
    return f.select(
        USER, "date", F.col("forecasted_sessions").alias("forecasted_duration_sec"), "lower_bound", "upper_bound", "status"
    )


def write_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zero-coefficient forecast table as CSV with a header, replacing
    earlier output, and read it back with its schema."""
    df = forecast_zero_coefficients(spark, data_dir)
    out = workspace.run_dir(spark, "write_results_csv")
    sinks.write_csv(df, out)
    return sinks.read_csv(spark, out, df.schema)


WRITE_RESULTS_CSV_SQL = FORECAST_ZERO_COEFFICIENTS_SQL
