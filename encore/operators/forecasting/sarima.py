"""Seasonal ARIMA (p=1, d=1, q=1) x (P=1, D=1, Q=1) with period s, for one series.

With ``B`` the one-step lag, the model is

    (1 - phi B)(1 - Phi B^s)(1 - B)(1 - B^s) y[t] = (1 + theta B)(1 + Theta B^s) e[t]

with Gaussian ``e`` of variance ``sigma2`` and no intercept. The differenced series
``w = (1 - B)(1 - B^s) y`` is a stationary ARMA(s+1, s+1); its exact likelihood is
computed by a Kalman filter started from the stationary state covariance (Gardner,
Harvey and Phillips 1980), with ``sigma2`` concentrated out. Coefficients are kept
inside (-1, 1) by a ``tanh`` map and fitted by a quasi-Newton search (BFGS) that starts
no lower than the all-zero model, so the fit is never worse than that. Forecasts propagate the
state at the series' end together with the last ``s + 1`` levels (Durbin and Koopman
2001).

A missing day (NaN) would leave up to four gaps in the differences. A series with such
days is therefore filtered by its levels, whose start is unknown, and each missing day
costs one observation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MIN_TRAIN_DAYS = 17
Z95 = 1.959964


@dataclass
class Fit:
    phi: float
    theta: float
    seasonal_phi: float
    seasonal_theta: float
    sigma2: float
    loglik: float
    status: str
    n_obs: int


def difference(y: np.ndarray, s: int = 7) -> np.ndarray:
    """w[t] = y[t] - y[t-1] - y[t-s] + y[t-s-1], for t = s+1 .. len(y)-1."""
    y = np.asarray(y, dtype=float)
    if len(y) <= s + 1:
        return np.empty(0)
    return y[s + 1 :] - y[s:-1] - y[1 : len(y) - s] + y[: len(y) - s - 1]


def polynomials(phi: float, theta: float, sphi: float, stheta: float, s: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """AR coefficients a[1..s+1] (w[t] = sum a[i] w[t-i] + ...) and MA coefficients
    m[1..s+1] of the multiplied seasonal polynomials."""
    ar = np.zeros(s + 1)
    ma = np.zeros(s + 1)
    ar[0] += phi
    ar[s - 1] += sphi
    ar[s] += -phi * sphi
    ma[0] += theta
    ma[s - 1] += stheta
    ma[s] += theta * stheta
    return ar, ma


def state_space(ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Transition T and noise loading R of the ARMA in companion form."""
    r = max(len(ar), len(ma) + 1)
    T = np.zeros((r, r))
    T[: len(ar), 0] = ar
    T[np.arange(r - 1), np.arange(1, r)] = 1.0
    R = np.zeros(r)
    R[0] = 1.0
    R[1 : len(ma) + 1] = ma
    return T, R


def stationary_cov(T: np.ndarray, RR: np.ndarray) -> np.ndarray:
    """Solve P = T P T' + RR' for the stationary state covariance."""
    r = T.shape[0]
    lhs = np.eye(r * r) - np.kron(T, T)
    return np.linalg.solve(lhs, RR.reshape(-1)).reshape(r, r)


def kalman(w: np.ndarray, T: np.ndarray, R: np.ndarray, tol: float = 1e-9):
    """Run the filter over a complete series with unit innovation variance.

    Returns ``(sum_log_f, sum_v2_over_f, n_obs, a_filt, p_filt)`` where the last two are
    the filtered state mean and covariance at the end. Once the covariance has converged,
    the steady-state gain is used.
    """
    r = T.shape[0]
    RR = np.outer(R, R)
    P = stationary_cov(T, RR)
    a = np.zeros(r)
    a_filt, p_filt = a, P
    sum_log_f = sum_v2f = 0.0
    t, n = 0, len(w)
    steady = False
    while t < n and not steady:
        f = max(P[0, 0], 1.0)  # a day's own noise, which rounding can hide
        v = w[t] - a[0]
        pz = P[:, 0]
        a_filt, p_filt = a + pz * (v / f), P - np.outer(pz, pz) / f
        a = T @ a_filt
        p_new = T @ p_filt @ T.T + RR
        sum_log_f += math.log(f)
        sum_v2f += v * v / f
        if t % 8 == 7:
            steady = float(np.max(np.abs(p_new - P))) < tol
        P = p_new
        t += 1
    if t < n:
        f = max(float(P[0, 0]), 1.0)
        pz = P[:, 0]
        gain, coef, loading = (pz / f).tolist(), T[:, 0].tolist(), (T @ pz / f).tolist()
        state, v = a.tolist(), 0.0
        for x in w[t:].tolist():
            before, first = state, state[0]
            v = x - first
            sum_v2f += v * v / f
            state = [c * first + later + k * v for c, later, k in zip(coef, [*state[1:], 0.0], loading)]
        sum_log_f += (n - t) * math.log(f)
        a_filt, p_filt = np.array(before) + np.array(gain) * v, P - np.outer(pz, pz) / f
    return sum_log_f, sum_v2f, n, a_filt, p_filt


# Variance of the unknown first levels, in innovation variances, and the prediction
# variance above which an observation only serves to find them.
UNKNOWN, VAGUE = 1e8, 1e5


def level_system(T: np.ndarray, R: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Transition and noise loading of the state joined by the last ``s + 1`` levels."""
    r = T.shape[0]
    A = np.zeros((r + s + 1, r + s + 1))
    A[:r, :r] = T
    A[r, :r] = T[0, :]
    A[r, r] += 1.0
    A[r, r + s - 1] += 1.0
    A[r, r + s] -= 1.0
    A[np.arange(r + 1, r + s + 1), np.arange(r, r + s)] = 1.0
    return A, np.concatenate([R, [R[0]], np.zeros(s)])


def level_kalman(y: np.ndarray, T: np.ndarray, R: np.ndarray, s: int = 7):
    """Filter levels with missing days: ``(sum_log_f, sum_v2_over_f, n_obs, mean, cov)``
    of the joined state on the series' last day, observed or not."""
    r = T.shape[0]
    A, B = level_system(T, R, s)
    BB = np.outer(B, B)
    C = np.zeros_like(A)
    C[:r, :r] = stationary_cov(T, np.outer(R, R))
    C[np.arange(r, r + s + 1), np.arange(r, r + s + 1)] = UNKNOWN
    known = y[~np.isnan(y)]
    m = np.zeros(len(A))
    m[r:] = known[0] if len(known) else 0.0
    sum_log_f = sum_v2f = 0.0
    n_obs = 0
    for x in y.tolist():
        m = A @ m
        C = A @ C @ A.T + BB
        if x == x:
            f, v, cz = max(C[r, r], 1.0), x - m[r], C[:, r]
            m = m + cz * (v / f)
            C = C - np.outer(cz, cz / f)
            if f < VAGUE:
                sum_log_f += math.log(f)
                sum_v2f += v * v / f
                n_obs += 1
    return sum_log_f, sum_v2f, n_obs, m, C


def concentrated_loglik(y: np.ndarray, params, s: int = 7) -> tuple[float, float]:
    """Exact Gaussian log-likelihood of the levels y, given their unknown start, with
    sigma2 at its maximum; (loglik, sigma2)."""
    T, R = state_space(*polynomials(*params, s=s))
    slf, sv2, n, _, _ = level_kalman(y, T, R, s) if np.isnan(y).any() else kalman(difference(y, s), T, R)
    if n == 0:
        return float("nan"), float("nan")
    sigma2 = sv2 / n
    if sigma2 <= 0:
        return float("inf"), 0.0
    return -0.5 * (n * math.log(2 * math.pi * sigma2) + n + slf), sigma2


#: Value of points that have none.
NOWHERE = 1e300
#: Coefficients stay below this. A root closer to 1 can't be told from 1 in 10,000 days, but
#: takes the digits that the filters need.
EDGE = 0.9999
#: Where a search may begin: no coefficients, and a level and week that change slowly.
STARTS = np.array([[0.0, 0.0, 0.0, 0.0], [0.0, -1.0, 0.0, -1.0]])


def _coefficients(x: np.ndarray) -> np.ndarray:
    return EDGE * np.tanh(x)


def descent(starts: np.ndarray, max_evals: int, width: float, enough: float):
    """Minimise a function from the best of ``starts`` by BFGS, with slopes over ``width`` to both
    sides, until another step would gain less than ``enough``. Yields arrays of points, is sent their
    values, and returns (x, fx, converged), so that many searches can go on at once."""
    n = starts.shape[1]
    around = width * np.r_[np.zeros((1, n)), np.eye(n), -np.eye(n)]

    def read(values: list[float]) -> tuple[float, np.ndarray, np.ndarray]:
        up, down = np.array(values[1 : n + 1]), np.array(values[n + 1 :])
        usable = np.maximum(up, down) < NOWHERE
        curve = np.where(usable, np.abs(up + down - 2 * values[0]) / width**2, 1.0)
        return values[0], np.where(usable, (up - down) / (2 * width), 0.0), np.diag(1 / np.maximum(curve, 1.0))

    x = starts[int(np.argmin((yield starts)))]
    value, slope, plain = read((yield x + around))
    evals, inverse, fresh = len(starts) + len(around), plain, True
    while evals < max_evals:
        step = -inverse @ slope
        step /= max(1.0, np.abs(step).max())
        if -slope @ step < enough:
            return x, value, True
        for share in (1.0, 0.25, 0.06, 0.015, 0.004):
            found, new_slope, new_plain = read((yield x + share * step + around))
            evals += len(around)
            if found <= value + 1e-4 * share * (slope @ step) or evals >= max_evals:
                break
        if not found < value:
            if fresh:  # no lower point along the slope either
                return x, value, evals < max_evals
            inverse, fresh = plain, True
            continue
        moved, turned = share * step, new_slope - slope
        x, value, slope, plain = x + moved, found, new_slope, new_plain
        fresh = not moved @ turned > 1e-10
        if fresh:
            inverse = plain
        else:
            across = np.eye(n) - np.outer(moved, turned) / (moved @ turned)
            inverse = across @ inverse @ across.T + np.outer(moved, moved) / (moved @ turned)
    return x, value, False


def _start(params: np.ndarray, s: int) -> np.ndarray:
    """Covariance of what the days before a differenced series add to its first ``s + 1`` days.

    It follows from the autocovariances of the purely autoregressive process, which are
    geometric sums.
    """
    phi, theta, sphi, stheta = params.T
    i = np.arange(s + 1)
    later, before = i[:, None] + i + 1, np.where(i[:, None] >= i, i[:, None] - i, -1)
    ma, ar = np.zeros((2, len(params), 2 * s + 3))
    ma[:, 0], ma[:, 1], ma[:, s], ma[:, s + 1] = 1.0, theta, stheta, theta * stheta
    ar[:, 0], ar[:, 1], ar[:, s], ar[:, s + 1] = 1.0, -phi, -sphi, phi * sphi
    effect = ar[:, before] @ ma[:, later] - ma[:, before] @ ar[:, later]
    with np.errstate(all="ignore"):  # there is none on the edge of what is stationary
        lag = (phi[:, None] ** i + sphi[:, None] * phi[:, None] ** (s - i)) / ((1 - sphi * phi**s) * (1 - phi**2) * (1 - sphi**2))[:, None]
        return effect @ lag[:, np.abs(i[:, None] - i)] @ effect.transpose(0, 2, 1)


#: Days that are filtered one after the other, in all stretches of so many days at a time.
_STRETCH = 32


def _without_averages(x: np.ndarray, theta: np.ndarray, stheta: np.ndarray, s: int) -> None:
    """Divide the series in ``x`` (day, ..., series) by both moving-average polynomials, in place."""
    for t in range(s, len(x), s):
        x[t : t + s] -= stheta * x[t - s : min(t, len(x) - s)]
    stretches = x.reshape(-1, _STRETCH, *x.shape[1:])
    for day in range(1, _STRETCH):
        stretches[:, day] -= theta * stretches[:, day - 1]
    powers = np.multiply.accumulate(np.broadcast_to(-theta, (_STRETCH, len(theta))))[:, None]
    for before, now in zip(stretches, stretches[1:]):
        now += powers * before[-1]


def logliks(w: np.ndarray, lengths: np.ndarray, params: np.ndarray, s: int = 7) -> tuple[np.ndarray, ...]:
    """Log-likelihood of many complete differenced series at once, each with its own
    parameters and ``sigma2`` at its maximum, that ``sigma2``, and the expected noise of the
    last ``s + 1`` days, latest first, with its covariance in units of ``sigma2``.

    ``w`` has a column for each series, of ``lengths`` days and zeros after them. The noise of each
    day follows from the series as if nothing had come before it. What did come before is
    then taken out by generalised least squares (Ljung and Box 1979), for which a second,
    backward pass gives all sums.
    """
    phi, theta, sphi, stheta = params.T
    (n, k), m = w.shape, s + 1
    x = np.zeros((-(-max(n, m) // _STRETCH) * _STRETCH, 2, k))  # the noise, and the effect of one unit on the first day
    x[:n, 0] = w
    x[1:n, 0] -= phi * w[:-1]
    x[s:n, 0] -= sphi * w[:-s]
    x[m:n, 0] += phi * sphi * w[:-m]
    x[0, 1] = 1.0
    _without_averages(x, theta, stheta, s)
    for column, length in enumerate(lengths.tolist()):
        x[length:, :, column] = 0.0
    squares = np.einsum("tk,tk->k", x[:, 0], x[:, 0])
    back = lengths[:, None] - 1 - np.arange(2 * m)
    noise, last = np.where(back >= 0, x[np.maximum(back, 0), :, np.arange(k)[:, None]].transpose(2, 0, 1), 0.0)
    _without_averages(x[::-1], theta, stheta, s)
    shared, effects = x[:m, 0].T, np.zeros((k, m, m))
    effects[:, 0] = effects[:, :, 0] = x[:m, 1].T
    for i in range(1, m):
        effects[:, i, i:] = effects[:, i:, i] = effects[:, i - 1, i - 1 : -1] - last[:, i - 1, None] * last[:, i - 1 : s]
    start = _start(params, s)
    with np.errstate(all="ignore"):
        spread = np.eye(m) + start @ effects
        size = np.linalg.det(spread)
        spread[size == 0] = np.nan  # has no solution, but the other series do
        unsure = np.linalg.solve(spread, start)
        before = unsure @ shared[:, :, None]
        sigma2 = (squares - (shared * before[:, :, 0]).sum(axis=1)) / lengths
        value = -0.5 * (lengths * (np.log(2 * math.pi * sigma2) + 1) + np.log(size))
        reach = last[:, np.arange(m)[:, None] + np.arange(m)]
        return value, sigma2, noise[:, :m] - (reach @ before)[:, :, 0], reach @ unsure @ reach.transpose(0, 2, 1)


def _next_day(x: np.ndarray, phi: np.ndarray, sphi: np.ndarray, s: int) -> np.ndarray:
    """The transition of :func:`level_system` applied to the first axis of ``x``, with the
    series on the last one."""
    r = s + 2
    out = np.empty_like(x)
    out[: r - 1], out[r - 1], out[r + 1 :] = x[1:r], 0.0, x[r:-1]
    out[0] += phi * x[0]
    out[s - 1] += sphi * x[0]
    out[s] -= phi * sphi * x[0]
    out[r] = out[0] + x[r] + x[r + s - 1] - x[r + s]
    return out


def _level_noise(params: np.ndarray, s: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """State space of each series, and the covariance of a day's noise in :func:`level_system`."""
    systems = [state_space(*polynomials(*p, s=s)) for p in params]
    noise = np.stack([np.r_[R, R[0], np.zeros(s)] for _, R in systems], axis=1)
    return systems, noise[:, None] * noise


def _filter_levels(y: np.ndarray, params: np.ndarray, s: int, lengths: np.ndarray | None = None):
    """:func:`level_kalman` for many series at once. With ``lengths``, mean and covariance are
    those of each series' own last day."""
    r, k = s + 2, len(params)
    systems, noise = _level_noise(params, s)
    cov = np.zeros((r + s + 1, r + s + 1, k))
    for column, (T, R) in enumerate(systems):
        try:
            cov[:r, :r, column] = stationary_cov(T, np.outer(R, R))
        except np.linalg.LinAlgError:  # on the edge of what is stationary
            cov[:r, :r, column] = np.nan
    cov[np.arange(r, r + s + 1), np.arange(r, r + s + 1)] = UNKNOWN
    mean = np.zeros((r + s + 1, k))
    mean[r:] = y[np.argmax(~np.isnan(y), axis=0), np.arange(k)]
    phi, _, sphi, _ = params.T
    sum_log_f, sum_v2f, n_obs = np.zeros((3, k))
    last_mean, last_cov = np.empty_like(mean), np.empty_like(cov) if lengths is not None else cov
    for day, today in enumerate(y, 1):
        mean = _next_day(mean, phi, sphi, s)
        cov = _next_day(_next_day(cov, phi, sphi, s).swapaxes(0, 1), phi, sphi, s)
        cov += noise
        seen = ~np.isnan(today)
        f, v, cz = np.maximum(cov[r, r], 1.0), np.where(seen, today - mean[r], 0.0), cov[:, r] * seen
        mean += cz * (v / f)
        cov -= cz[:, None] * (cz / f)
        counts = seen & (f < VAGUE)
        sum_log_f += np.where(counts, np.log(f), 0.0)
        sum_v2f += np.where(counts, v * v / f, 0.0)
        n_obs += counts
        if lengths is not None and (ends := lengths == day).any():
            last_mean[:, ends], last_cov[:, :, ends] = mean[:, ends], cov[:, :, ends]
    return sum_log_f, sum_v2f, n_obs, last_mean, last_cov


def level_logliks(y: np.ndarray, params: np.ndarray, s: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood and ``sigma2`` of many series of levels with missing days at once, as
    by :func:`level_kalman`. Days after a series' end are missing too."""
    sum_log_f, sum_v2f, n_obs, _, _ = _filter_levels(y, params, s)
    with np.errstate(all="ignore"):
        sigma2 = sum_v2f / n_obs
        return -0.5 * (n_obs * (np.log(2 * math.pi * sigma2) + 1) + sum_log_f), sigma2


#: Series that are fitted at the same time.
TOGETHER = 128
#: Series of levels that are filtered at the same time, so that their covariances stay in the cache.
_LEVELS_TOGETHER = 256


def _columns(series: list[np.ndarray], fill: float) -> tuple[np.ndarray, np.ndarray]:
    """A column for each series, with ``fill`` after its end, and the lengths."""
    lengths = np.array([len(one) for one in series])
    out = np.full((lengths.max(), len(series)), fill)
    for column, one in enumerate(series):
        out[: len(one), column] = one
    return out, lengths


def _search_many(series: list[np.ndarray], s: int, max_evals: int) -> list[tuple[np.ndarray, bool, float, float]]:
    """Coefficients before the ``tanh`` map, whether the search converged, log-likelihood and
    ``sigma2`` of each series. All are complete, or all have missing days."""
    gaps = bool(np.isnan(series[0]).any())
    w, lengths = _columns(series if gaps else [difference(y, s) for y in series], np.nan if gaps else 0.0)

    def values(columns: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, params = w[: lengths[columns].max(), columns], _coefficients(points)
        if not gaps:
            return logliks(own, lengths[columns], params, s)[:2]
        parts = [slice(k, k + _LEVELS_TOGETHER) for k in range(0, len(columns), _LEVELS_TOGETHER)]
        done = [level_logliks(own[: lengths[columns[part]].max(), part], params[part], s) for part in parts]
        return np.concatenate([a for a, _ in done]), np.concatenate([b for _, b in done])

    # unknown first levels leave rounding noise in the likelihood
    width, enough = (1e-2, 1e-4) if gaps else (1e-3, 1e-6)
    searches = [descent(STARTS, max_evals, width, enough) for _ in series]
    asked = {column: next(search) for column, search in enumerate(searches)}
    found = {}
    while asked:
        columns = np.repeat(list(asked), [len(points) for points in asked.values()])
        got = -values(columns, np.concatenate(list(asked.values())))[0]
        got = np.where(np.isfinite(got), got, NOWHERE).tolist()
        for column, points in list(asked.items()):
            own, got = got[: len(points)], got[len(points) :]
            try:
                asked[column] = searches[column].send(own)
            except StopIteration as stop:
                del asked[column]
                found[column] = stop.value
    ends = [found[column] for column in range(len(series))]
    best = values(np.arange(len(series)), np.stack([x for x, _, _ in ends]))
    return [(x, converged, float(ll), float(sigma2)) for (x, _, converged), ll, sigma2 in zip(ends, *best)]


def fit_many(series: list[np.ndarray], s: int = 7, min_days: int = MIN_TRAIN_DAYS, max_evals: int = 5000) -> list[Fit]:
    """``fit`` for each of ``series``. Those with and those without missing days are filtered
    together."""
    series = [np.asarray(y, dtype=float) for y in series]
    out = [_without_search(y, s, min_days) for y in series]
    noisy = sorted((i for i, done in enumerate(out) if done is None), key=lambda i: -len(series[i]))
    gaps = {i: bool(np.isnan(series[i]).any()) for i in noisy}
    for kind in ([i for i in noisy if gaps[i]], [i for i in noisy if not gaps[i]]):
        for part in (kind[k : k + TOGETHER] for k in range(0, len(kind), TOGETHER)):
            for i, found in zip(part, _search_many([series[i] for i in part], s, max_evals), strict=True):
                out[i] = _fitted(series[i], *found)
    return out


def _complete_ahead(series: list[np.ndarray], params: np.ndarray, steps: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and variances, in units of ``sigma2``, of the days after complete series."""
    m, k = s + 1, len(series)
    noise, unsure = logliks(*_columns([difference(y, s) for y in series], 0.0), params, s)[2:]
    ar, ma = (np.array(x)[:, :, None] for x in zip(*(polynomials(*p, s=s) for p in params)))
    # the forecast itself, what one unit of noise on each of the last days adds to it, and one on the first day ahead
    levels, w, e = np.zeros((m, k, m + 2)), np.zeros((k, m, m + 2)), np.zeros((k, m, m + 2))
    levels[:, :, 0] = np.stack([y[-m:] for y in series], axis=1)
    w[:, :, 0] = np.stack([difference(y[-2 * m :], s)[::-1] for y in series])
    e[:, :, 0], e[:, np.arange(m), np.arange(m) + 1] = noise, 1.0
    days = list(levels)
    for step in range(steps):
        now = np.zeros((k, 1, m + 2))
        now[:, :, -1] = step == 0
        ahead = (ar * w + ma * e).sum(axis=1, keepdims=True) + now
        days.append(ahead[:, 0] + days[-1] + days[-s] - days[-m])
        w, e = np.concatenate([ahead, w[:, :-1]], axis=1), np.concatenate([now, e[:, :-1]], axis=1)
    days = np.stack(days[m:], axis=1)
    reach = days[:, :, 1:-1]
    return days[:, :, 0], np.cumsum(days[:, :, -1] ** 2, axis=1) + ((reach @ unsure) * reach).sum(axis=2)


def _levels_ahead(series: list[np.ndarray], params: np.ndarray, steps: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and variances, in units of ``sigma2``, of the days after series with missing days."""
    y, lengths = _columns(series, np.nan)
    _, _, _, mean, cov = _filter_levels(y, params, s, lengths)
    (phi, _, sphi, _), (_, noise), r = params.T, _level_noise(params, s), s + 2
    means, variances = np.empty((2, steps, len(series)))
    for step in range(steps):
        mean = _next_day(mean, phi, sphi, s)
        cov = _next_day(_next_day(cov, phi, sphi, s).swapaxes(0, 1), phi, sphi, s) + noise
        means[step], variances[step] = mean[r], cov[r, r]
    return means.T, variances.T


def forecast_many(series: list[np.ndarray], fits: list[Fit], steps: int, s: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Means and standard errors as by :func:`forecast`, with a row for each series."""
    series = [np.asarray(y, dtype=float) for y in series]
    out = np.empty((2, len(series), steps))
    kinds = {kind: [] for kind in (_complete_ahead, _levels_ahead)}
    for i, y in enumerate(series):
        if len(y) < 2 * (s + 1):
            out[:, i] = forecast(y, fits[i], steps, s)[:2]
        else:
            kinds[_levels_ahead if np.isnan(y).any() else _complete_ahead].append(i)
    for ahead, own in kinds.items():
        for part in (own[k : k + TOGETHER] for k in range(0, len(own), TOGETHER)):
            params = np.array([[fits[i].phi, fits[i].theta, fits[i].seasonal_phi, fits[i].seasonal_theta] for i in part])
            sigma2 = np.array([fits[i].sigma2 if math.isfinite(fits[i].sigma2) else 0.0 for i in part])
            mean, variance = ahead([series[i] for i in part], params, steps, s)
            out[:, part] = mean, np.sqrt(np.maximum(variance, 0.0) * sigma2[:, None])
    return out[0], out[1]


def mean_forecasts(series: list[np.ndarray], fits: list[Fit], steps: int, s: int = 7) -> np.ndarray:
    """The means of :func:`forecast` for many series."""
    return forecast_many(series, fits, steps, s)[0]


def _without_search(y: np.ndarray, s: int, min_days: int) -> Fit | None:
    """The outcome for a series that is too short, or has no noise."""
    nan = float("nan")
    known = ~np.isnan(y)
    observed = int(np.sum(known))
    if observed < min_days:
        return Fit(nan, nan, nan, nan, nan, nan, "short", observed)
    if np.all(difference(y, s) == 0) or np.all(y[known] == y[known][0]):
        return Fit(0.0, 0.0, 0.0, 0.0, 0.0, nan, "flat", observed)
    return None


def _fitted(y: np.ndarray, x: np.ndarray, converged: bool, loglik: float, sigma2: float) -> Fit:
    nan, observed = float("nan"), int(np.sum(~np.isnan(y)))
    if not (math.isfinite(loglik) and math.isfinite(sigma2)):
        return Fit(nan, nan, nan, nan, nan, nan, "failed", observed)
    return Fit(*map(float, _coefficients(x)), sigma2, loglik, "ok" if converged else "unconverged", observed)


def fit(y: np.ndarray, s: int = 7, min_days: int = MIN_TRAIN_DAYS, max_evals: int = 5000) -> Fit:
    """Maximum-likelihood coefficients for one level series (NaN = missing day).

    ``status`` is ``ok``, ``flat`` (a series without noise, whose coefficients are 0),
    ``short`` (too few days), ``unconverged`` (the coefficients may not be the best) or
    ``failed``.
    """
    return fit_many([y], s, min_days, max_evals)[0]


def forecast(y: np.ndarray, fitted: Fit, steps: int, s: int = 7, z: float = Z95):
    """Mean, standard error, lower and upper bound for steps 1..steps after the last day.
    A series of a season or less is taken to have begun at its first value earlier."""
    y = np.asarray(y, dtype=float)
    y = np.r_[np.full(max(0, s + 1 - len(y)), y[:1]), y]
    T, R = state_space(*polynomials(fitted.phi, fitted.theta, fitted.seasonal_phi, fitted.seasonal_theta, s=s))
    A, B = level_system(T, R, s)
    BB = np.outer(B, B)
    r = T.shape[0]
    if np.isnan(y).any():
        _, _, _, m, C = level_kalman(y, T, R, s)
    else:
        _, _, _, state, cov = kalman(difference(y, s), T, R)
        m = np.concatenate([state, y[-(s + 1) :][::-1]])
        C = np.zeros_like(A)
        C[:r, :r] = cov
    sigma2 = fitted.sigma2 if math.isfinite(fitted.sigma2) else 0.0
    mean = np.empty(steps)
    var = np.empty(steps)
    for h in range(steps):
        m = A @ m
        C = A @ C @ A.T + BB
        mean[h] = m[r]
        var[h] = max(C[r, r], 0.0) * sigma2
    se = np.sqrt(var)
    return mean, se, mean - z * se, mean + z * se
