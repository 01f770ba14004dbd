"""Monthly series, decomposition and forecasting on series the tests build."""

import datetime as dt

import numpy as np
import pytest

from blotter.operators import forecast as fc
from blotter.operators import timeseries as ts

SEASON = [5.0, -3.0, 2.0, 0.0, -1.0, 4.0, -6.0, 1.0, 3.0, -2.0, -4.0, 1.0]


def month(i, start=dt.date(2015, 1, 1)):
    idx = start.year * 12 + start.month - 1 + i
    return dt.date(idx // 12, idx % 12 + 1, 1)


def series_df(spark, values, key="k"):
    return spark.createDataFrame([(key, month(i), float(v)) for i, v in enumerate(values)], "key string, period date, value double")


def test_decompose_recovers_trend_and_season(spark):
    values = [100 + 2 * t + SEASON[t % 12] for t in range(48)]
    out = ts.seasonal_decompose(series_df(spark, values), ["key"]).orderBy("period").collect()
    assert len(out) == 48
    for t, r in enumerate(out):
        if 6 <= t <= 41:
            assert r.trend == pytest.approx(100 + 2 * t)
            assert r.resid == pytest.approx(0.0, abs=1e-9)
        else:
            assert r.trend is None and r.resid is None
        assert r.seasonal == pytest.approx(SEASON[t % 12])


def test_decompose_needs_two_seasons(spark):
    assert ts.seasonal_decompose(series_df(spark, range(23)), ["key"]).count() == 0


def test_decompose_keys_are_independent(spark):
    a = series_df(spark, [100 + 2 * t + SEASON[t % 12] for t in range(36)], "a")
    b = series_df(spark, [10 + t for t in range(20)], "b")
    out = ts.seasonal_decompose(a.unionByName(b), ["key"])
    assert {r.key for r in out.select("key").distinct().collect()} == {"a"}


def test_monthly_counts_fill_gaps(spark):
    rows = [("x", dt.date(2020, 1, 5)), ("x", dt.date(2020, 1, 9)), ("x", dt.date(2020, 4, 1)), ("y", dt.date(2021, 6, 30)), ("x", None)]
    df = spark.createDataFrame(rows, "key string, d date")
    got = {(r.key, r.period): r.n for r in ts.monthly_counts(df, ["key"], "d").collect()}
    assert got == {
        ("x", dt.date(2020, 1, 1)): 2,
        ("x", dt.date(2020, 2, 1)): 0,
        ("x", dt.date(2020, 3, 1)): 0,
        ("x", dt.date(2020, 4, 1)): 1,
        ("y", dt.date(2021, 6, 1)): 1,
    }


def test_forecast_recovers_ar_coefficient():
    rng = np.random.default_rng(7)
    z = np.zeros(400)
    for t in range(1, 400):
        z[t] = 0.6 * z[t - 1] + rng.normal()
    y = 50 + np.cumsum(z)
    orders = fc.Orders(p=1, d=1, q=0, P=0, D=0, Q=0)
    preds, status = fc.fit_predict(y, orders, 7)
    assert status == "ok"
    # One-step prediction of a differenced AR(1): y_t = y_{t-1} + c + phi * (y_{t-1} - y_{t-2}).
    dz = np.diff(y)
    X = np.column_stack([np.ones(len(dz) - 1), dz[:-1]])
    phi = np.linalg.lstsq(X, dz[1:], rcond=None)[0][1]
    assert phi == pytest.approx(0.6, abs=0.1)
    assert np.isnan(preds[:2]).all() and not np.isnan(preds[2:]).any()


def test_forecast_too_short_gets_status(spark):
    orders = fc.Orders(p=5, d=1, q=10, P=6, D=0, Q=0)
    out = fc.forecast(series_df(spark, range(47)), ["key"], "value", 7, orders).collect()
    assert len(out) == 54
    assert {r.status for r in out} == {"too_short"}
    assert all(r.predictions is None for r in out)
    assert sum(r.actual is None for r in out) == 7


def test_forecast_per_key_and_future_months(spark):
    values = [100 + 2 * t + SEASON[t % 12] for t in range(60)]
    out = fc.forecast(series_df(spark, values, "a").unionByName(series_df(spark, values[:10], "b")), ["key"]).collect()
    a = sorted([r for r in out if r.key == "a"], key=lambda r: r.period)
    assert len(a) == 67 and a[-1].period == month(66) and a[-1].actual is None
    assert all(r.predictions is not None for r in a[-7:])
    assert {r.status for r in out if r.key == "b"} == {"too_short"}


def test_accuracy_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0), (None, 5.0), (0.0, 3.0)], "actual double, predictions double")
    r = fc.accuracy(df, []).first()
    assert r.mape == pytest.approx(10.0) and r.accuracy == 90.0 and r.months_scored == 2
