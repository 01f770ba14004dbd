"""All reports of one staging snapshot from a single deduplication.

Every report needs incidents (staging rows distinct over the business
columns), and that dedup is the one full shuffle of the table. The suite runs
it once, writes the incidents as a table in the shared work folder (which
also cuts the lineage, so a lost executor recomputes from that table rather
than from staging) and derives every report from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.dedup import incidents
from blotter.plans import delays, reports
from blotter.plans.forecasting import monthly_rate
from blotter.sources.staging import REPORT_MONTH, by_report_month

REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "by_age_group": lambda inc, labels: reports.by_age_group(inc),
    "by_gender": lambda inc, labels: reports.by_gender(inc),
    "by_descent": reports.by_descent,
    "by_case_status": lambda inc, labels: reports.by_case_status(inc),
    "top_areas": lambda inc, labels: reports.top_areas(inc),
    "top_crimes": lambda inc, labels: reports.top_crimes(inc),
    "top_weapons": lambda inc, labels: reports.top_weapons(inc),
    "hour_by_gender": lambda inc, labels: reports.hour_by_gender(inc),
    "hour_by_descent": reports.hour_by_descent,
    "weekly_trend": lambda inc, labels: reports.weekly_trend(inc),
    "crime_daily_rates": lambda inc, labels: reports.crime_daily_rates(inc),
    "crime_pareto": lambda inc, labels: reports.crime_pareto(inc),
    "delay_mix": lambda inc, labels: reports.delay_mix(inc),
    "slot_month_heatmap": lambda inc, labels: reports.slot_month_heatmap(inc),
    "location_weights": lambda inc, labels: reports.location_weights(inc),
    "age_histogram": lambda inc, labels: reports.age_histogram(inc),
    "age_density": lambda inc, labels: reports.age_density(inc),
    "descent_shares": reports.descent_shares,
    "area_by_descent": reports.area_by_descent,
    "daily_counts": lambda inc, labels: reports.daily_counts(inc),
    "year_month_matrix": lambda inc, labels: reports.year_month_matrix(inc),
    "delay_by_area": lambda inc, labels: delays.delay_by_area(inc),
    "area_crime_month_counts": lambda inc, labels: delays.area_crime_month_counts(inc),
    "monthly_rate": lambda inc, labels: monthly_rate(inc),
}


def materialize_incidents(spark: SparkSession, staging: DataFrame, folder: str) -> DataFrame:
    """Write incidents once, partitioned by report month, and read them back."""
    by_report_month(incidents(staging)).write.mode("overwrite").partitionBy(REPORT_MONTH).parquet(folder)
    return spark.read.parquet(folder).drop(REPORT_MONTH)


def run_reports(spark: SparkSession, staging: DataFrame, code_labels: DataFrame, target: str, names=None) -> dict[str, str]:
    """Write each report table under ``target``; returns report name -> folder."""
    inc = materialize_incidents(spark, staging, f"{target}/incidents")
    written = {}
    for name, build in REPORTS.items():
        if names and name not in names:
            continue
        folder = f"{target}/{name}"
        build(inc, code_labels).write.mode("overwrite").parquet(folder)
        written[name] = folder
    return written
