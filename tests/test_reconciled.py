"""Forecasts that add up: the values are the best ones, and days without plays count."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from encore.operators.forecasting.reconcile import reconcile
from encore.plans import reconciled, reports

DAY = dt.date(2024, 1, 1)


def best(base, variance, total, total_variance):
    """By halving the interval in which the price lies."""
    low, high = -1e6, 1e6
    for _ in range(200):
        price = (low + high) / 2
        x = np.maximum(0, base - variance * price)
        low, high = (price, high) if x.sum() > total + total_variance * price else (low, price)
    return x


def test_values_are_the_nearest_that_add_up(spark):
    r = np.random.default_rng(1)
    days = [DAY + dt.timedelta(days=k) for k in range(6)]
    base, variance = r.normal(1, 3, (6, 40)), r.uniform(0.01, 9, (6, 40))
    total, total_variance = [5.0, 40.0, 400.0, 0.0, -300.0, 60.0], [1.0, 0.01, 25.0, 0.5, 0.01, 1e6]
    parts = spark.createDataFrame([(d, i, float(b), float(v)) for d, bs, vs in zip(days, base, variance, strict=True) for i, (b, v) in enumerate(zip(bs, vs, strict=True))], "date date, id int, b double, v double")
    totals = spark.createDataFrame(list(zip(days, total, total_variance, strict=True)), "date date, b double, v double")
    got = reconcile(parts, totals, "b", "v").toPandas().sort_values(["date", "id"])
    for k, (_, own) in enumerate(got.groupby("date")):
        assert own.reconciled.to_numpy() == pytest.approx(best(base[k], variance[k], total[k], total_variance[k]), abs=1e-6)


def test_series_go_on_to_the_last_day(spark):
    counts = spark.createDataFrame([("a", DAY, 2), ("b", DAY + dt.timedelta(days=1), 1), ("a", DAY + dt.timedelta(days=3), 1)], "userid string, date date, total_session_count long")
    rows = {(r.userid, (r.date - DAY).days): r.total_session_count for r in reconciled.series_to(counts, DAY + dt.timedelta(days=4)).collect()}
    want = {"a": [2, 0, 0, 1, 0], "b": [None, 1, 0, 0, 0], None: [2, 1, 0, 1, 0]}
    assert rows == {(u, k): n for u, own in want.items() for k, n in enumerate(own) if n is not None}


def test_forecasts_add_up_on_every_day(spark, sf001):
    rows = reconciled.reconciled_session_forecast(spark, sf001).toPandas()
    users, total = rows[rows.level == "user"], rows[rows.level == "total"].set_index("date")
    end = reports.clean(spark, sf001).selectExpr("max(to_date(timestamp))").first()[0]
    assert sorted(total.index) == [end + dt.timedelta(days=k) for k in range(1, 91)]
    assert len(users) == 90 * users.userid.nunique() and not rows.drop(columns="userid").isna().any().any()
    assert (rows.sessions >= 0).all() and (rows.error_variance > 0).all()
    assert users.groupby("date").sessions.sum().to_numpy() == pytest.approx(total.sort_index().sessions.to_numpy(), abs=1e-6)
    for day, own in list(users.groupby("date"))[::30]:
        want = best(own.base_sessions.to_numpy(), own.error_variance.to_numpy(), total.base_sessions[day], total.error_variance[day])
        assert own.sessions.to_numpy() == pytest.approx(want, abs=1e-6)
