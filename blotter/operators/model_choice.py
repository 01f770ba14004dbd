"""Choose a forecast model for each series by testing it on months that it has not seen."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.forecast import Orders, _add_months, fit_predict

# The fits run in Python workers, which need no copy of the package then.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The count of the same month a year before.
NAIVE = "naive"
MODELS = {o.label(): o for o in (Orders(), Orders(q=0), Orders(p=0), Orders(p=2, q=0), Orders(d=0), Orders(d=0, q=0), Orders(D=1, P=0, d=0, q=0))}


def predict(y: np.ndarray, model: str, horizon: int) -> np.ndarray:
    """The next values of a series of counts; not a number where the model can't be fitted."""
    if model == NAIVE:
        return y[len(y) - 12 :][:horizon]
    return np.expm1(fit_predict(np.log1p(y), MODELS[model], horizon)[0][len(y) :])


def _schema(series: DataFrame, keys: Sequence[str], rest: str) -> str:
    return ", ".join([*(f"`{k}` {series.schema[k].dataType.simpleString()}" for k in keys), rest])


def model_errors(series: DataFrame, keys: Sequence[str], months: int = 12) -> DataFrame:
    """Mean absolute error of every model over the last ``months``, each forecast from those before it: ``keys..., model, error``.

    ``series`` has one row (``period``, ``value``) per month. Each series and
    model is a task's group of its own. The error is null if a fit fails.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("period")["value"].to_numpy("float64")
        ahead = np.array([predict(y[:t], pdf["model"].iloc[0], 1)[0] for t in range(len(y) - months, len(y))])
        error = float(np.abs(ahead - y[-months:]).mean())
        return pdf[[*keys, "model"]].head(1).assign(error=error if np.isfinite(error) else None)

    each = series.withColumn("model", F.explode(F.array(*map(F.lit, [NAIVE, *MODELS]))))
    return each.groupBy(*keys, "model").applyInPandas(run, _schema(series, keys, "model string, error double"))


def best_models(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The model with the smallest error of each series, with the naive one's error; that one wins ties."""
    order = F.struct("error", F.col("model") != NAIVE, "model")
    tested = errors.where("error IS NOT NULL")
    best = tested.groupBy(*keys).agg(F.min_by("model", order).alias("model"), F.min("error").alias("error"), F.min(F.when(F.col("model") == NAIVE, F.col("error"))).alias("naive_error"))
    return best.select(*keys, "model", "error", "naive_error")


def forecast_with(series: DataFrame, models: DataFrame, keys: Sequence[str], horizon: int = 7) -> DataFrame:
    """The next months of each series by its own model: ``keys..., model, period, prediction``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        ahead = predict(pdf["value"].to_numpy("float64"), pdf["model"].iloc[0], horizon)
        out = pd.DataFrame({"period": [_add_months(pdf["period"].iloc[-1], h + 1) for h in range(horizon)], "prediction": ahead})
        for k in (*keys, "model"):
            out[k] = pdf[k].iloc[0]
        return out

    chosen = series.join(models.select(*keys, "model"), [*keys])
    return chosen.groupBy(*keys).applyInPandas(run, _schema(series, keys, "model string, period date, prediction double"))
