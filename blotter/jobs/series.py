"""Time-series jobs: monthly series, decompositions and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.jobs import incident_rows
from blotter.operators import forecast as fc
from blotter.operators import model_choice
from blotter.operators import timeseries as ts
from blotter.plans import forecasting
from blotter.session import run_folder
from blotter.sources.tables import read_table
from blotter.sources.versions import replace_table


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.monthly_series(incident_rows(spark, data_dir), [], "date_occ")


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.seasonal_decompose(monthly_series(spark, data_dir), [])


def monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.monthly_rate(incident_rows(spark, data_dir))


def area_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.monthly_series(incident_rows(spark, data_dir), ["area"], "date_occ")


def area_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.seasonal_decompose(area_monthly_series(spark, data_dir), ["area"])


def area_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.keyed_forecast(incident_rows(spark, data_dir), ["area"]).select("area", "period", "actual", "predictions")


def _keyed_accuracy(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return fc.accuracy(forecasting.keyed_forecast(incident_rows(spark, data_dir), [key]), [key])


def area_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area in-sample MAPE and accuracy of :func:`area_forecast`, with each fit's status."""
    return _keyed_accuracy(spark, data_dir, "area")


def crime_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-crime-code in-sample MAPE and accuracy of :func:`crime_forecast`, with each fit's status."""
    return _keyed_accuracy(spark, data_dir, "crm_cd")


def crime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.keyed_forecast(incident_rows(spark, data_dir), ["crm_cd"]).select("crm_cd", "period", "actual", "predictions")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    table = forecasting.rate_forecast(incident_rows(spark, data_dir))
    return forecasting.rate_accuracy(table)


def forecast_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the published forecast table and its accuracy report; return the table.

    The forecast is written once and read back, so the accuracy report and the
    returned rows come from the same fit.
    """
    folder = target or run_folder(spark, "forecast_publish")
    table = forecasting.rate_forecast(incident_rows(spark, data_dir))
    published = replace_table(table, f"{folder}/crime_forecast")
    replace_table(forecasting.rate_accuracy(published), f"{folder}/crime_forecast_accuracy")
    return published.select("month_year", "sl_no", "crime_rate", "predictions")


def area_rate_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the published area rates and their accuracy report; return the rates."""
    folder = target or run_folder(spark, "area_rate_publish")
    rates = forecasting.area_rates(incident_rows(spark, data_dir), read_table(spark, data_dir, "area_population"))
    published = replace_table(rates, f"{folder}/area_rates")
    replace_table(fc.accuracy(published, ["area"], "crime_rate"), f"{folder}/area_rates_accuracy")
    return published.drop("status")


def forecast_holdout(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Forecast months that the model has not seen; errors per area and method go to ``target``."""
    folder = target or run_folder(spark, "forecast_holdout")
    tested = replace_table(forecasting.holdout(incident_rows(spark, data_dir)), f"{folder}/holdout")
    errors = [fc.accuracy(tested, ["area"], "actual", c).withColumn("method", F.lit(c)) for c in ("predictions", "naive")]
    replace_table(errors[0].unionByName(errors[1]), f"{folder}/holdout_accuracy")
    return tested


def area_model_choice(spark: SparkSession, data_dir: str, target: str | None = None, months: int = 36) -> DataFrame:
    """The forecast model that best predicts unseen months of each area with at least ``months`` of them.

    The errors of all models and each area's next seven months by its own model go to ``target``.
    """
    folder = target or run_folder(spark, "area_model_choice")
    counts = ts.drop_last_period(ts.monthly_series(incident_rows(spark, data_dir), ["area"], "date_occ"), ["area"])
    counts = counts.withColumn("known", F.count(F.lit(1)).over(Window.partitionBy("area"))).where(F.col("known") >= months).drop("known")
    counts = replace_table(counts, f"{folder}/series")
    errors = replace_table(model_choice.model_errors(counts, ["area"]), f"{folder}/errors")
    chosen = model_choice.best_models(errors, ["area"])
    replace_table(model_choice.forecast_with(counts, chosen, ["area"]), f"{folder}/forecasts")
    return chosen
