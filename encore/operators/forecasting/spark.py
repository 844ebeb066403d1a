"""Fit, forecast and backtest the seasonal model for every key in parallel.

Input is a long table ``(keys..., date, value)``. Each key's series becomes one row with
a value per day of its span, and each task fits all of its series at the same time, see
:func:`.sarima.fit_many`. Rows are dealt to a fixed number of partitions, as adaptive
execution would merge the small shuffle into one task. A key that is too short or fails
to fit gets a ``status`` and null values; it never fails the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.forecasting import sarima

FIT_FIELDS = [
    ("phi", "double"),
    ("theta", "double"),
    ("seasonal_phi", "double"),
    ("seasonal_theta", "double"),
    ("sigma2", "double"),
    ("loglik", "double"),
    ("n_days", "bigint"),
    ("status", "string"),
]


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


#: Series that a task holds at a time.
_AT_ONCE = 1024

Series = tuple[np.ndarray, np.ndarray]


def _per_series(
    df: DataFrame, keys: list[str], date: str, value: str, columns: str,
    results: Callable[[list[Series]], Iterator[pd.DataFrame]], fill_missing: bool = False,
) -> DataFrame:
    """The rows that ``results`` gives for each series of days and values, with its keys."""
    point = F.struct(F.unix_date(F.col(date)).alias("day"), F.col(value).cast("double").alias("y"))
    rows = df.where(F.col(date).isNotNull()).groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("_series"))
    rows = rows.select(*keys, F.col("_series.day").alias("_days"), F.col("_series.y").alias("_y"))
    names = [*keys, *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[k : k + _AT_ONCE] for b in batches for k in range(0, len(b), _AT_ONCE)):
            series = [(np.asarray(d, np.int64), np.asarray(y, float)) for d, y in zip(batch["_days"], batch["_y"], strict=True)]
            if fill_missing:
                series = [_every_day(*one) for one in series]
            for (_, own), out in zip(batch.iterrows(), results(series), strict=True):
                if len(out):
                    yield out.assign(**{k: [own[k]] * len(out) for k in keys})[names]

    parts = max(int(df.sparkSession.sparkContext.defaultParallelism), 2)
    return rows.repartition(parts, *keys).mapInPandas(run, f"{_key_schema(df, keys)}, {columns}")


def _every_day(days: np.ndarray, y: np.ndarray) -> Series:
    """The series with a NaN for each missing day."""
    out = np.full(days[-1] - days[0] + 1, np.nan)
    out[days - days[0]] = y
    return np.arange(days[0], days[-1] + 1), out


def _dates(days: np.ndarray) -> list:
    return days.astype("datetime64[D]").astype(object).tolist()


def _ahead(series: list[np.ndarray], fits: list[sarima.Fit], steps: int, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts and their standard errors, a row for each series, NaN where the fit gives none."""
    out = np.full((2, len(series), steps), np.nan)
    usable = [i for i, f in enumerate(fits) if f.status in USABLE]
    if usable:
        out[:, usable] = sarima.forecast_many([series[i] for i in usable], [fits[i] for i in usable], steps, season)
    return out[0], out[1]


#: Outcomes of a fit that give a forecast.
USABLE = ("ok", "flat", "unconverged")


def _status(f: sarima.Fit) -> str:
    """A forecast from a fit is fine if the series is flat, or if another start might have
    given slightly better coefficients."""
    return "ok" if f.status in USABLE else f.status


def fit_per_key(
    df: DataFrame,
    keys: list[str],
    value: str,
    date: str = "date",
    season: int = 7,
    min_days: int = sarima.MIN_TRAIN_DAYS,
    fill_missing: bool = False,
) -> DataFrame:
    """One row of maximum-likelihood coefficients per key."""

    def results(series: list[Series]) -> Iterator[pd.DataFrame]:
        for (_, y), f in zip(series, sarima.fit_many([y for _, y in series], season, min_days), strict=True):
            yield pd.DataFrame([{**vars(f), "n_days": len(y)}])

    return _per_series(df, keys, date, value, ", ".join(f"{n} {t}" for n, t in FIT_FIELDS), results, fill_missing)


def forecast_per_key(
    df: DataFrame,
    keys: list[str],
    value: str,
    date: str = "date",
    steps: int = 90,
    season: int = 7,
    level: float = 0.95,
    min_days: int = sarima.MIN_TRAIN_DAYS,
    fill_missing: bool = False,
) -> DataFrame:
    """Fit each key on its whole series and forecast ``steps`` days past its last
    date: ``step``, ``date``, ``series_days``, ``mean``, ``se``, ``lower``, ``upper``,
    ``status``. Bounds are unclipped; see :func:`clip_at_zero`."""
    z = _z(level)

    def results(series: list[Series]) -> Iterator[pd.DataFrame]:
        fits, ahead = sarima.fit_many([y for _, y in series], season, min_days), np.arange(1, steps + 1)
        for (days, y), f, mean, se in zip(series, fits, *_ahead([y for _, y in series], fits, steps, season), strict=True):
            yield pd.DataFrame({
                "step": ahead, "date": _dates(days[-1] + ahead), "series_days": len(y), "mean": mean, "se": se,
                "lower": mean - z * se, "upper": mean + z * se, "status": _status(f),
            })

    columns = "step int, date date, series_days bigint, mean double, se double, lower double, upper double, status string"
    return _per_series(df, keys, date, value, columns, results, fill_missing)


def backtest_per_key(
    df: DataFrame,
    keys: list[str],
    value: str,
    date: str = "date",
    holdout: int = 30,
    season: int = 7,
    min_days: int = sarima.MIN_TRAIN_DAYS,
) -> DataFrame:
    """Hold out each key's last ``holdout`` days, fit on the rest and forecast them.

    Keys with ``holdout`` days or fewer give no rows. Rows: ``date``, ``actual``,
    ``predicted`` (unclipped; null when the fit is not usable), ``absolute_error``,
    ``status``.
    """
    rolling = rolling_backtest_per_key(df, keys, value, date, 1, holdout, holdout, season, min_days)
    return rolling.select(*keys, "date", "actual", "predicted", "absolute_error", "status")


def rolling_backtest_per_key(
    df: DataFrame,
    keys: list[str],
    value: str,
    date: str = "date",
    origins: int | None = 4,
    spacing: int = 7,
    horizon: int = 14,
    season: int = 7,
    min_days: int = sarima.MIN_TRAIN_DAYS,
) -> DataFrame:
    """Backtest from several forecast origins: the last origin leaves ``horizon``
    days after it, earlier ones step back by ``spacing`` days. Without a number of
    ``origins``, all that have ``min_days`` before them are used. One row per (key, origin,
    horizon step) with actual, prediction and absolute error."""

    def results(series: list[Series]) -> Iterator[pd.DataFrame]:
        sizes = []
        for _, y in series:
            most = (len(y) - horizon - (min_days if origins is None else 1)) // spacing + 1
            sizes.append([len(y) - horizon - k * spacing for k in range(max(0, most if origins is None else min(most, origins)))])
        before = [y[:n] for (_, y), own in zip(series, sizes, strict=True) for n in own]
        fits = sarima.fit_many(before, season, min_days)
        means, done = _ahead(before, fits, horizon, season)[0], 0
        for (days, y), own in zip(series, sizes, strict=True):
            if not own:
                yield pd.DataFrame()
                continue
            at = (np.array(own)[:, None] + np.arange(horizon)).ravel()
            actual, predicted = y[at], means[done : done + len(own)].ravel()
            status = [_status(f) for f in fits[done : done + len(own)]]
            done += len(own)
            yield pd.DataFrame({
                "origin_date": _dates(np.repeat(days[np.array(own) - 1], horizon)), "horizon": np.tile(np.arange(1, horizon + 1), len(own)),
                "date": _dates(days[at]), "actual": actual.astype(np.int64), "predicted": predicted,
                "absolute_error": np.abs(actual - predicted), "status": np.repeat(status, horizon),
            })

    columns = "origin_date date, horizon int, date date, actual bigint, predicted double, absolute_error double, status string"
    return _per_series(df, keys, date, value, columns, results)


def clip_at_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Raise each column to 0 where negative; nulls stay null."""
    for c in cols:
        df = df.withColumn(c, F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)))
    return df


def _z(level: float) -> float:
    if abs(level - 0.95) < 1e-12:
        return sarima.Z95
    lo, hi = 0.0, 10.0
    target = 0.5 + level / 2
    for _ in range(100):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
