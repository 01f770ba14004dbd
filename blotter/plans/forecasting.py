"""Monthly series, decomposition and forecasts over incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import periods
from blotter.operators import forecast as fc
from blotter.operators import timeseries as ts

POPULATION = 3_800_000
RATE_BASE = 100_000


def monthly_rate(incident_rows: DataFrame) -> DataFrame:
    """City-wide monthly incidents per 100,000 residents; the partial last month dropped."""
    counts = ts.drop_last_period(ts.monthly_counts(incident_rows, [], "date_occ"), [])
    numbered = ts.sequence_number(counts, [])
    return numbered.select(
        "period",
        F.col("n").cast("bigint").alias("crime_count"),
        periods.per_capita_rate("n", POPULATION, RATE_BASE).alias("crime_rate"),
        periods.month_label("period").alias("month_year"),
        "sl_no",
    )


def keyed_forecast(incident_rows: DataFrame, keys: Sequence[str], horizon: int = 7, orders: fc.Orders = fc.Orders()) -> DataFrame:
    """Per key: monthly counts (last month dropped) and a seasonal forecast ``horizon`` months on."""
    counts = ts.drop_last_period(ts.monthly_counts(incident_rows, keys, "date_occ"), keys)
    return fc.forecast(counts.withColumn("value", F.col("n").cast("double")), keys, "value", horizon, orders)


def rate_forecast(incident_rows: DataFrame, horizon: int = 7, orders: fc.Orders = fc.Orders()) -> DataFrame:
    """The published forecast table: month_year, sl_no, crime_rate, predictions (and status).

    The model is fitted to the monthly counts; counts and predictions are then
    both scaled to the per-100,000 rate.
    """
    counts = monthly_rate(incident_rows).select("period", F.col("crime_count").cast("double").alias("value"))
    out = fc.forecast(counts, [], "value", horizon, orders)
    numbered = ts.sequence_number(out, [])
    return numbered.select(
        periods.month_label("period").alias("month_year"),
        "sl_no",
        periods.per_capita_rate("actual", POPULATION, RATE_BASE).alias("crime_rate"),
        periods.per_capita_rate("predictions", POPULATION, RATE_BASE).alias("predictions"),
        "status",
    )


def rate_accuracy(forecast_table: DataFrame, orders: fc.Orders = fc.Orders()) -> DataFrame:
    """In-sample accuracy of the published forecast: months scored, MAPE, accuracy, status."""
    scored = fc.accuracy(forecast_table, [], "crime_rate", "predictions")
    return scored.select("months_scored", "mape", "accuracy", "status", F.lit(orders.label()).alias("orders"))


def area_rates(incident_rows: DataFrame, population: DataFrame, horizon: int = 7) -> DataFrame:
    """Per area: monthly incidents per 100,000 residents with a forecast ``horizon`` months on.

    As for the city, the model is fitted to counts, and counts and predictions
    are scaled by the residents of the month's year; without them both are null.
    """
    out = ts.sequence_number(keyed_forecast(incident_rows, ["area"], horizon), ["area"]).withColumn("year", F.year("period"))
    residents = F.when(F.col("population") >= 1, F.col("population"))
    return out.join(population.select("area", "year", "population"), ["area", "year"], "left").select(
        "area",
        "period",
        periods.month_label("period").alias("month_year"),
        "sl_no",
        F.col("population").cast("bigint").alias("population"),
        F.col("actual").cast("bigint").alias("crime_count"),
        (F.col("actual") / residents * RATE_BASE).alias("crime_rate"),
        (F.col("predictions") / residents * RATE_BASE).alias("predictions"),
        "status",
    )


def holdout(incident_rows: DataFrame, months: int = 7) -> DataFrame:
    """Forecasts of each area's last known months from the earlier ones, beside the count a year before."""
    counts = ts.drop_last_period(ts.monthly_counts(incident_rows, ["area"], "date_occ"), ["area"])
    by_area = Window.partitionBy("area")
    marked = counts.select(
        "area",
        "period",
        F.col("n").cast("double").alias("value"),
        F.lag(F.col("n").cast("double"), 12).over(by_area.orderBy("period")).alias("naive"),
        (F.row_number().over(by_area.orderBy(F.desc("period"))) <= months).alias("held"),
        F.count(F.lit(1)).over(by_area).alias("known"),
    ).where(F.col("known") > months)
    ahead = fc.forecast(marked.where("NOT held"), ["area"], "value", months).select("area", "period", "predictions")
    return marked.where("held").join(ahead, ["area", "period"], "left").select("area", "period", F.col("value").alias("actual"), "naive", "predictions")
