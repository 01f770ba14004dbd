"""Seasonal ARIMA-type forecasts, one independent fit per series.

Spark builds the monthly series and groups them by key; each group is one
short series (a few hundred months at most), fitted inside a Pandas UDF with
NumPy. The estimator is two-stage least squares (Hannan and Rissanen, 1982):
a long autoregression supplies residuals, then the series is regressed on its
own lags, its seasonal lags and the lagged residuals. Seasonal terms enter
additively. Predictions are integrated back to levels.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F

# The per-series fit runs in Python workers; ship this module's code with the
# task so workers need no copy of the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Orders:
    """Model orders: (p, d, q) and seasonal (P, D, Q) with season ``s``."""

    p: int = 1
    d: int = 1
    q: int = 1
    P: int = 1
    D: int = 0
    Q: int = 0
    s: int = 12

    def ar_lags(self) -> list[int]:
        return sorted(set(range(1, self.p + 1)) | {self.s * k for k in range(1, self.P + 1)})

    def ma_lags(self) -> list[int]:
        return sorted(set(range(1, self.q + 1)) | {self.s * k for k in range(1, self.Q + 1)})

    def diff_poly(self) -> np.ndarray:
        poly = np.array([1.0])
        for _ in range(self.d):
            poly = np.convolve(poly, [1.0, -1.0])
        for _ in range(self.D):
            seasonal = np.zeros(self.s + 1)
            seasonal[0], seasonal[-1] = 1.0, -1.0
            poly = np.convolve(poly, seasonal)
        return poly

    def label(self) -> str:
        return f"({self.p},{self.d},{self.q})({self.P},{self.D},{self.Q},{self.s})"


def _lstsq(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    return beta


def fit_predict(y: np.ndarray, orders: Orders, horizon: int) -> tuple[np.ndarray, str]:
    """In-sample one-step predictions and ``horizon`` forecasts for one series.

    Returns an array of length ``len(y) + horizon`` (NaN where the model lacks
    history) and a status: ``ok``, ``too_short`` or ``failed``.
    """
    n = len(y)
    out = np.full(n + horizon, np.nan)
    poly = orders.diff_poly()
    k = len(poly) - 1
    ar, ma = orders.ar_lags(), orders.ma_lags()
    n_params = 1 + len(ar) + len(ma)
    if n - k < 1:
        return out, "too_short"
    z = np.convolve(y, poly)[k:n] if k else y.copy()
    m = (max(ar + ma) + 1) if ma else 0
    start = max([max(ar) if ar else 0, (m + max(ma)) if ma else 0])
    if len(z) - start < n_params + 8 or (ma and len(z) - m < m + 8):
        return out, "too_short"
    try:
        e = np.full(len(z), np.nan)
        if ma:
            rows = np.arange(m, len(z))
            X1 = np.column_stack([np.ones(len(rows))] + [z[rows - i] for i in range(1, m + 1)])
            e[rows] = z[rows] - X1 @ _lstsq(X1, z[rows])
        rows = np.arange(start, len(z))
        X2 = np.column_stack([np.ones(len(rows))] + [z[rows - l] for l in ar] + [e[rows - l] for l in ma])
        beta = _lstsq(X2, z[rows])
    except np.linalg.LinAlgError:
        return out, "failed"
    zhat = np.full(len(z) + horizon, np.nan)
    zhat[rows] = X2 @ beta
    resid = np.where(np.isnan(zhat[: len(z)]), e, z - zhat[: len(z)])
    resid = np.nan_to_num(resid)
    zz = np.concatenate([z, np.zeros(horizon)])
    rr = np.concatenate([resid, np.zeros(horizon)])
    yy = np.concatenate([y, np.zeros(horizon)])
    for t in range(len(z), len(z) + horizon):
        x = [1.0] + [zz[t - l] for l in ar] + [rr[t - l] for l in ma]
        zhat[t] = float(np.dot(x, beta))
        zz[t] = zhat[t]
    # Undo the differencing: y_t = z_t - sum_{j>=1} c_j y_{t-j}.
    for i in range(len(z) + horizon):
        t = i + k
        base = -float(np.dot(poly[1:], yy[t - 1 :: -1][:k])) if k else 0.0
        if not np.isnan(zhat[i]):
            out[t] = base + zhat[i]
        if t >= n:
            yy[t] = out[t]
    return out, "ok"


def _add_months(d: dt.date, months: int) -> dt.date:
    idx = d.year * 12 + d.month - 1 + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def forecast(
    series: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    horizon: int = 7,
    orders: Orders = Orders(),
    log_counts: bool = True,
) -> DataFrame:
    """``(keys..., period, actual, predictions, status)`` for each series plus ``horizon`` months.

    ``series`` holds one row per key and consecutive month. Each key is fitted
    on its own with ``applyInPandas``; a series too short for the orders gets
    status ``too_short`` and null predictions instead of an error. With
    ``log_counts`` the model is fitted to ``log(1 + value)`` and predictions
    are transformed back, which keeps sparse count series (a few incidents a
    month) from dominating the fit and keeps forecasts non-negative.
    """
    keys = list(keys)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema_parts = [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
    schema = ", ".join(schema_parts + ["period date", "actual double", "predictions double", "status string"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        y = pdf[value].astype("float64").to_numpy()
        if log_counts:
            preds, status = fit_predict(np.log1p(np.maximum(y, 0.0)), orders, horizon)
            preds = np.expm1(preds)
        else:
            preds, status = fit_predict(y, orders, horizon)
        periods_ = list(pdf["period"])
        last = periods_[-1]
        periods_ += [_add_months(last, h) for h in range(1, horizon + 1)]
        result = pd.DataFrame(
            {
                "period": periods_,
                "actual": np.concatenate([y, np.full(horizon, np.nan)]),
                "predictions": preds,
                "status": status,
            }
        )
        for k in keys:
            result.insert(keys.index(k), k, pdf[k].iloc[0])
        return result

    selected = series.select(*keys, "period", F.col(value).cast("double").alias(value))
    if keys:
        return selected.groupBy(*keys).applyInPandas(run, schema=schema)
    # One city-wide series: a constant key sends it to a single group.
    return selected.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, schema=schema)


def accuracy(forecasts: DataFrame, keys: Sequence[str], actual: str = "actual", predicted: str = "predictions") -> DataFrame:
    """In-sample MAPE and ``round(100 - MAPE, 2)`` per key over months with both values.

    Months with a zero actual are skipped (the percentage error is undefined).
    One aggregate pass; when the table has a ``status`` column, each key's
    fit status comes along.
    """
    scored = F.col(actual).isNotNull() & F.col(predicted).isNotNull() & (F.col(actual) != 0)
    ape = F.when(scored, F.abs(F.col(actual) - F.col(predicted)) / F.col(actual))
    aggs = []
    if "status" in forecasts.columns:
        aggs.append(F.max("status").alias("status"))
    aggs += [F.count(ape).alias("months_scored"), (F.lit(100.0) * F.avg(ape)).alias("mape")]
    agg = forecasts.groupBy(*keys).agg(*aggs)
    return agg.withColumn("accuracy", F.round(F.lit(100.0) - F.col("mape"), 2))
