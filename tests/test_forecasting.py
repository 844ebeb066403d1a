"""The seasonal model: closed forms, the exact likelihood, fitting and the
per-key Spark wrappers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from encore.operators.forecasting import sarima
from encore.operators.forecasting import spark as fc

PI_DIGITS = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4, 6]


def zero_fit(y):
    return sarima.Fit(0.0, 0.0, 0.0, 0.0, float(np.mean(sarima.difference(y) ** 2)), 0.0, "ok", len(y))


def test_zero_coefficient_forecast_matches_closed_form():
    y = np.array(PI_DIGITS, float)
    f = zero_fit(y)
    assert f.sigma2 == pytest.approx(162 / 13)
    mean, se, lo, hi = sarima.forecast(y, f, 9)
    assert mean.tolist() == pytest.approx([8, 2, 1, 2, 7, 3, 5, 7, 1])
    assert (hi - mean)[[0, 1, 7]] == pytest.approx([6.9189, 9.7847, 22.9472], abs=1e-4)


def test_repeated_weekly_pattern_continues_with_zero_width_bounds():
    week = [1, 4, 2, 0, 3, 5, 6]
    y = np.array(week * 8, float)
    f = sarima.fit(y)
    assert f.status == "flat"
    mean, se, lo, hi = sarima.forecast(y, f, 14)
    assert mean.tolist() == pytest.approx(week * 2)
    assert np.allclose(hi - lo, 0)


def dense_loglik(w, params):
    ar, ma = sarima.polynomials(*params)
    T, R = sarima.state_space(ar, ma)
    P = sarima.stationary_cov(T, np.outer(R, R))
    n = len(w)
    gammas, Tk = [], np.eye(T.shape[0])
    for _ in range(n):
        gammas.append((Tk @ P)[0, 0])
        Tk = T @ Tk
    G = np.array([[gammas[abs(i - j)] for j in range(n)] for i in range(n)])
    _, logdet = np.linalg.slogdet(G)
    s2 = w @ np.linalg.solve(G, w) / n
    return -0.5 * (n * math.log(2 * math.pi * s2) + n + logdet)


def simulate(n, params, seed=0):
    rng = np.random.default_rng(seed)
    ar, ma = sarima.polynomials(*params)
    e = rng.normal(size=n + 60)
    w = np.zeros(n + 60)
    for t in range(9, n + 60):
        w[t] = ar @ w[t - 1 : t - 9 : -1] + e[t] + ma @ e[t - 1 : t - 9 : -1]
    w = w[60:]
    y = np.zeros(n + 8)
    for t in range(8, n + 8):
        y[t] = y[t - 1] + y[t - 7] - y[t - 8] + w[t - 8]
    return y


def test_kalman_likelihood_equals_dense_gaussian_density():
    y = simulate(150, (0.3, 0.2, -0.4, 0.5))
    y, w = y[:108], sarima.difference(y)[:100]
    for p in [(0.3, 0.2, -0.4, 0.5), (0.0, 0.0, 0.0, 0.0), (-0.6, 0.7, 0.1, -0.3)]:
        assert sarima.concentrated_loglik(y, p)[0] == pytest.approx(dense_loglik(w, p), abs=1e-6)


def dense_levels(y, params, steps):
    """Log-likelihood, up to a constant, and forecast of levels with gaps, from the whole
    covariance matrix, the first eight levels being unknown."""
    n = len(y) + steps
    T, R = sarima.state_space(*sarima.polynomials(*params))
    P, gammas = sarima.stationary_cov(T, np.outer(R, R)), []
    for _ in range(n):
        gammas.append(P[0, 0])
        P = T @ P
    lag = np.abs(np.subtract.outer(np.arange(n - 8), np.arange(n - 8)))
    M = np.eye(n, n)
    for t in range(8, n):  # each level from the eight first ones and the differences
        M[t] += M[t - 1] + M[t - 7] - M[t - 8]
    V = M[:, 8:] @ np.array(gammas)[lag] @ M[:, 8:].T + 1e6 * M[:, :8] @ M[:, :8].T
    seen = np.flatnonzero(~np.isnan(y))
    rest = np.linalg.solve(V[np.ix_(seen, seen)], y[seen])
    k = len(seen) - 8
    s2 = y[seen] @ rest / k
    return -0.5 * (k * math.log(s2) + np.linalg.slogdet(V[np.ix_(seen, seen)])[1]), s2, (V[:, seen] @ rest)[len(y) :]


def test_levels_with_gaps_equal_the_dense_gaussian_calculation():
    true = (0.3, 0.2, -0.4, 0.5)
    y = simulate(90, true, seed=2)
    y[[1, 5, 20, 21, 22, 50, 77, 95, 96, 97]] = np.nan  # at the start, within and at the end
    lls = []
    for p in [true, (0.0, 0.0, 0.0, 0.0), (-0.6, 0.7, 0.1, -0.3)]:
        want, s2, ahead = dense_levels(y, p, 14)
        got, sigma2 = sarima.concentrated_loglik(y, p)
        lls.append(got - want)
        assert sigma2 == pytest.approx(s2, rel=1e-4)
        mean = sarima.forecast(y, sarima.Fit(*p, sigma2, got, "ok", 88), 14)[0]
        assert mean == pytest.approx(ahead, abs=1e-3)
    assert lls == pytest.approx([lls[0]] * 3, abs=1e-3)


def test_fit_says_when_it_has_not_converged():
    y = simulate(60, (0.5, -0.3, 0.0, -0.5), seed=3)
    assert sarima.fit(y, max_evals=20).status == "unconverged"
    y[[10, 30, 31, -1]] = np.nan
    assert sarima.fit(y).status == "ok"


def test_fit_recovers_coefficients_and_beats_zero_model():
    true = (0.5, -0.3, 0.0, -0.5)
    y = simulate(800, true, seed=3)
    f = sarima.fit(y)
    assert f.status == "ok"
    assert f.phi == pytest.approx(true[0], abs=0.2)
    assert f.seasonal_theta == pytest.approx(true[3], abs=0.2)
    ll0, _ = sarima.concentrated_loglik(y, (0, 0, 0, 0))
    assert f.loglik >= ll0


@pytest.mark.parametrize("y", [[0] * 10 + [1, 1] + [0] * 5, [*range(9), 9, 9, *range(11, 17)], [0] * 5 + [*range(1, 9), 10, 12, 14, 16, 18]])
def test_nearly_regular_series_get_a_forecast(y):
    """Their coefficients are at the edge of what is stationary."""
    y = np.array(y, float)
    f = sarima.fit(y)
    mean, se, lo, hi = sarima.forecast(y, f, 14)
    assert np.isfinite([mean, se, lo, hi]).all() and (se >= 0).all()
    assert np.stack(sarima.forecast_many([y], [f], 14))[:, 0] == pytest.approx(np.stack([mean, se]), abs=1e-3)


def test_search_finds_the_likeliest_coefficients():
    y = simulate(200, (0.5, -0.3, 0.0, -0.5), seed=4)
    gaps = np.where(np.arange(len(y)) % 9 == 4, np.nan, y)
    for f, own in zip(sarima.fit_many([y, gaps]), (y, gaps), strict=True):
        best = np.array([f.phi, f.theta, f.seasonal_phi, f.seasonal_theta])
        for change in 0.02 * np.r_[np.eye(4), -np.eye(4)]:
            assert sarima.concentrated_loglik(own, np.clip(best + change, -0.999, 0.999))[0] <= f.loglik + 1e-2


def test_short_series_is_not_fitted():
    assert sarima.fit(np.arange(16.0)).status == "short"


def test_interval_coverage_on_simulated_series():
    hits, total = 0, 0
    for seed in range(12):
        y = simulate(300, (0.4, -0.2, 0.2, -0.4), seed=seed)
        train, test = y[:-7], y[-7:]
        f = sarima.fit(train)
        _, _, lo, hi = sarima.forecast(train, f, 7)
        hits += int(np.sum((test >= lo) & (test <= hi)))
        total += 7
    assert hits / total > 0.8


def test_per_key_jobs_never_fail_on_short_series(spark):
    day0 = dt.date(2024, 1, 1)
    rows = [("long", day0 + dt.timedelta(days=i), int(3 + 2 * math.sin(i))) for i in range(60)]
    rows += [("short", day0 + dt.timedelta(days=i), 1) for i in range(10)]
    dense = spark.createDataFrame(rows, "userid string, date date, total_session_count long")
    fits = {r.userid: r.status for r in fc.fit_per_key(dense, ["userid"], "total_session_count").collect()}
    assert fits == {"long": "ok", "short": "short"}
    f = fc.forecast_per_key(dense, ["userid"], "total_session_count", steps=90).collect()
    assert len(f) == 180
    assert all(r.mean is None for r in f if r.userid == "short")
    b = fc.backtest_per_key(dense, ["userid"], "total_session_count", holdout=30).collect()
    assert {r.userid for r in b} == {"long"} and len(b) == 30
