"""Forecast jobs against what can be worked out again from the series: row counts, dates,
bounds, errors, and which forecasts a nightly run replaces."""

from __future__ import annotations

import shutil

import numpy as np
import pandas as pd
import pytest

from encore.operators.forecasting import sarima
from encore.operators.forecasting import spark as fc
from encore.plans import approximate, forecasts
from tests.compare import duck_rows, spark_rows


@pytest.fixture(scope="module")
def series(spark, sf001) -> dict[str, pd.Series]:
    rows = forecasts.user_series(spark, sf001).toPandas().sort_values("date")
    return {u: pd.Series(r.total_session_count.to_numpy(float), index=r.date) for u, r in rows.groupby("userid")}


def check_forecast(rows: pd.DataFrame, last_day, low: str = "lower_bound", high: str = "upper_bound", value: str = "forecasted_sessions"):
    assert sorted(rows.date) == [last_day + pd.Timedelta(days=k).to_pytimedelta() for k in range(1, 91)]
    known = rows.dropna(subset=[value])
    assert ((0 <= known[low]) & (known[low] <= known[value]) & (known[value] <= known[high])).all()


def test_user_forecasts_and_fits(spark, sf001, series):
    rows = forecasts.all_users_session_forecast(spark, sf001).toPandas()
    fits = forecasts.fit_seasonal_arima_per_user(spark, sf001).toPandas().set_index("userid")
    assert set(rows.userid) == set(series) == set(fits.index)
    for user, own in rows.groupby("userid"):
        y = series[user].to_numpy()
        check_forecast(own, series[user].index[-1])
        assert own.forecasted_sessions.isna().all() == (len(y) < 17)
        if fits.status[user] == "ok":
            better = sarima.concentrated_loglik(y, fits.loc[user, ["phi", "theta", "seasonal_phi", "seasonal_theta"]].astype(float))[0]
            assert better == pytest.approx(fits.loglik[user]) and better >= sarima.concentrated_loglik(y, np.zeros(4))[0]


def test_backtests(spark, sf001, series):
    rows = forecasts.all_users_session_backtest(spark, sf001).toPandas()
    long = {u: y for u, y in series.items() if len(y) > 30}
    assert set(rows.userid) == set(long)
    for user, own in rows.groupby("userid"):
        own = own.sort_values("date")
        assert own.date.tolist() == long[user].index[-30:].tolist() and own.actual_sessions.tolist() == long[user].tolist()[-30:]
        assert np.allclose(own.absolute_error, (own.actual_sessions - own.predicted_sessions).abs(), equal_nan=True)
    mae = rows.groupby("userid").absolute_error.mean()
    assert forecasts.all_users_backtest_mae(spark, sf001).toPandas().set_index("userid").mae.to_dict() == pytest.approx(mae.to_dict(), rel=1e-4, nan_ok=True)
    both = forecasts.model_vs_baseline_backtest(spark, sf001).toPandas().set_index("userid")
    assert set(both.index) == {u for u, y in long.items() if len(y) >= 47}  # 17 days before the held-out ones
    assert both.model_mae.to_dict() == pytest.approx(mae[both.index].to_dict(), rel=1e-4, nan_ok=True) and (both.baseline_mae >= 0).all()
    top = forecasts.top_user_session_backtest(spark, sf001).toPandas()
    assert len(top) == 30 and forecasts.top_user_backtest_mae(spark, sf001).first()["mae"] == pytest.approx(top.absolute_error.mean(), rel=1e-4)


def test_backtests_from_several_origins(spark, sf001, series):
    rows = forecasts.rolling_origin_backtest(spark, sf001).toPandas()
    assert ((pd.to_datetime(rows.date) - pd.to_datetime(rows.origin_date)).dt.days == rows.horizon).all()
    assert all(y == series[u][d] for u, d, y in zip(rows.userid, rows.date, rows.actual, strict=True))
    by_horizon = forecasts.rolling_origin_backtest_by_horizon(spark, sf001).toPandas()
    origins = {u: (len(y) - 17) // 30 for u, y in series.items() if len(y) >= 47}
    assert by_horizon.groupby("userid").origins.unique().map(list).to_dict() == {u: [n] for u, n in origins.items()}
    assert (by_horizon.groupby("userid").size() == 30).all() and (by_horizon.fitted <= by_horizon.origins).all()


def test_other_forecasts(spark, sf001, series):
    last = max(y.index[-1] for y in series.values())
    check_forecast(forecasts.forecast_total_daily_sessions(spark, sf001).toPandas(), last)
    durations = forecasts.forecast_avg_session_duration(spark, sf001).toPandas()
    assert (durations.groupby("userid").size() == 90).all() and set(durations.userid) == set(series)
    top = forecasts.top_user_session_forecast(spark, sf001).toPandas()
    top["date"] = pd.to_datetime(top.date).dt.date
    assert top.date.min() - pd.Timedelta(days=1).to_pytimedelta() in {y.index[-1] for y in series.values()}
    check_forecast(top, top.date.min() - pd.Timedelta(days=1).to_pytimedelta())


def test_short_and_flat_series_get_a_forecast(spark):
    days = pd.date_range("2024-01-01", periods=40).date
    rows = [("flat", d, 2) for d in days] + [("short", d, 1 + i % 3) for i, d in enumerate(days[:12])] + [("one", days[0], 3)]
    dense = spark.createDataFrame(rows, "userid string, date date, total_session_count long")
    assert {r.userid: r.status for r in fc.fit_per_key(dense, ["userid"], "total_session_count").collect()} == {"flat": "flat", "short": "short", "one": "short"}
    out = forecasts.clipped_forecast(dense, ["userid"], min_days=1).toPandas()
    assert len(out) == 270 and out.forecasted_sessions.notna().all() and set(out.status) == {"ok"}
    assert (out[out.userid == "flat"].forecasted_sessions == 2).all()


def test_many_series_are_fitted_as_one_by_one():
    r = np.random.default_rng(3)
    series = [r.poisson(2 + 2 * (np.arange(n) % 7 > 4)).astype(float) for n in (17, 40, 90, 91, 150)]
    series[2][5:8] = np.nan
    for together, alone in zip(sarima.fit_many(series), map(sarima.fit, series), strict=True):
        assert together.loglik == pytest.approx(alone.loglik, abs=1e-5) and together.status == alone.status


def test_joint_filters_equal_those_of_one_series():
    r = np.random.default_rng(5)
    series = [r.poisson(3, n).astype(float) for n in (300, 90, 40, 18)]
    params = np.array([(0.3, 0.2, -0.4, 0.5), (0.0, -0.9, 0.1, -0.95), (-0.6, 0.7, 0.1, -0.3), (0.9, -0.2, 0.8, -0.9)])
    w, lengths = sarima._columns([sarima.difference(y) for y in series], 0.0)
    alone = np.array([sarima.concentrated_loglik(y, p) for y, p in zip(series, params)])
    assert np.stack(sarima.logliks(w, lengths, params)[:2], axis=1) == pytest.approx(alone, rel=1e-8)
    fits = [sarima.Fit(*p, 1.0, 0.0, "ok", len(y)) for y, p in zip(series, params)]
    for y, f, ahead in zip(series, fits, sarima.mean_forecasts(series, fits, 30), strict=True):
        assert ahead == pytest.approx(sarima.forecast(y, f, 30)[0], abs=1e-6)


def test_joint_forecasts_equal_those_of_one_series():
    r = np.random.default_rng(7)
    series = [np.where(r.random(n) < gaps, np.nan, r.poisson(3, n)) for n, gaps in ((200, 0.3), (90, 0.0), (40, 0.3), (30, 0.0), (12, 0.0))]
    fits = [sarima.Fit(0.3, -0.5, -0.4, 0.5, 2.0, 0.0, "ok", len(y)) for y in series]
    for y, f, mean, se in zip(series, fits, *sarima.forecast_many(series, fits, 30), strict=True):
        assert np.stack([mean, se]) == pytest.approx(np.stack(sarima.forecast(y, f, 30)[:2]), abs=1e-4)


def test_joint_filter_of_levels_with_missing_days():
    r = np.random.default_rng(6)
    series = [np.where(r.random(n) < 0.3, np.nan, r.poisson(3, n)) for n in (200, 90, 40)]
    params = np.array([(0.3, 0.2, -0.4, 0.5), (0.0, -0.5, 0.1, -0.5), (1.0, 0.0, 0.0, 0.0)])
    got = np.stack(sarima.level_logliks(sarima._columns(series, np.nan)[0], params), axis=1)
    assert got[:2] == pytest.approx(np.array([sarima.concentrated_loglik(y, p) for y, p in zip(series[:2], params)]), abs=1e-2)
    assert not np.isfinite(got[2, 0])  # isn't stationary, which doesn't stop the others


def fixed_ar(y, phi, sphi, steps):
    """The next days by the recursion on the differences."""
    y = list(y)
    w = [y[t] - y[t - 1] - y[t - 7] + y[t - 8] if t >= 8 else 0.0 for t in range(len(y))]
    for _ in range(steps):
        w.append(phi * w[-1] + sphi * w[-7] - phi * sphi * w[-8])
        y.append(y[-1] + y[-7] - y[-8] + w[-1])
    return y[-steps:]


def test_forecast_with_given_coefficients(spark, sf001, series):
    rows = forecasts.forecast_given_ar_coefficients(spark, sf001)
    for user, own in rows.toPandas().groupby("userid"):
        want = np.maximum(fixed_ar(series[user], 0.5, 0.3, 90), 0)
        assert own.sort_values("step").forecasted_sessions.to_numpy() == pytest.approx(want, abs=1e-6)
    in_sql = {(u, s): v for u, s, *v in forecasts.forecast_given_ar_coefficients_sql(spark, sf001).collect()}
    for u, s, *v in rows.collect():
        assert in_sql.pop((u, s)) == [v[0], *(pytest.approx(x, abs=1e-6) for x in v[1:])]
    assert not in_sql
    spark_side, other = (x for x in (spark_rows(rows, 3), duck_rows(sf001, forecasts.FORECAST_GIVEN_AR_COEFFICIENTS_SQL, 3)))
    assert sum((spark_side - other).values()) <= 0.01 * spark_side.total()  # rounded the other way


def test_approximate_daily_listeners(spark, sf001):
    exact = {r.date: r.listeners for r in forecasts.reports.daily_active_listeners(spark, sf001).collect()}
    got = approximate.approx_daily_active_listeners(spark, sf001).toPandas()
    assert {r[0]: r[1] for r in got.itertuples(index=False)} == pytest.approx(exact, rel=0.1)
