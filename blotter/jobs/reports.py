"""Report jobs over incidents (staging rows distinct over the business columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs import code_labels, incident_rows, staging
from blotter.operators import approx, profiling
from blotter.operators.dedup import dedup_counts as _dedup_counts
from blotter.operators.sampling import sample_per_group
from blotter.plans import cleaning, delays, patterns, quality, reports, revisions
from blotter.schema import BUSINESS_COLUMNS
from blotter.sources.tables import read_table


def by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_age_group(incident_rows(spark, data_dir))


def by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_gender(incident_rows(spark, data_dir))


def by_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_descent(incident_rows(spark, data_dir), code_labels(spark, data_dir))


def by_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_case_status(incident_rows(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_areas(incident_rows(spark, data_dir))


def top_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_crimes(incident_rows(spark, data_dir))


def top_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_weapons(incident_rows(spark, data_dir))


def hour_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_by_gender(incident_rows(spark, data_dir))


def hour_by_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_by_descent(incident_rows(spark, data_dir), code_labels(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_trend(incident_rows(spark, data_dir))


def crime_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crime_daily_rates(incident_rows(spark, data_dir))


def crime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crime_pareto(incident_rows(spark, data_dir))


def delay_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_mix(incident_rows(spark, data_dir))


def slot_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slot_month_heatmap(incident_rows(spark, data_dir))


def location_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.location_weights(incident_rows(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_histogram(incident_rows(spark, data_dir))


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_density(incident_rows(spark, data_dir))


def descent_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.descent_shares(incident_rows(spark, data_dir), code_labels(spark, data_dir))


def area_by_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.area_by_descent(incident_rows(spark, data_dir), code_labels(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_counts(incident_rows(spark, data_dir))


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_month_matrix(incident_rows(spark, data_dir))


def area_crime_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.area_crime_month_counts(incident_rows(spark, data_dir))


def premises_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.premises_by_area(incident_rows(spark, data_dir))


def area_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.area_delay_trend(incident_rows(spark, data_dir))


def delay_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_by_area(incident_rows(spark, data_dir))


def occurrence_month_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.occurrence_month_revisions(incident_rows(spark, data_dir), read_table(spark, data_dir, "run_log"))


# Profiles of the staging table.


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup_counts(staging(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_info(staging(spark, data_dir))


def null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_percent(staging(spark, data_dir))


def null_percent_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null percent of every column of the clean (analysis) table."""
    clean = cleaning.clean_incidents(staging(spark, data_dir), code_labels(spark, data_dir))
    return profiling.null_percent(clean)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(staging(spark, data_dir), BUSINESS_COLUMNS)


NUMERIC_COLUMNS = ["part_1_2", "crm_cd", "vict_age", "lat", "lon"]
CATEGORICAL_COLUMNS = ["area_name", "crm_cd_desc", "vict_sex", "vict_descent", "premis_desc", "status_desc", "weapon_desc"]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(incident_rows(spark, data_dir), NUMERIC_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(incident_rows(spark, data_dir), CATEGORICAL_COLUMNS)


def span_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.span_summary(incident_rows(spark, data_dir), "date_occ")


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.non_empty_columns(staging(spark, data_dir))


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_flags(staging(spark, data_dir), code_labels(spark, data_dir))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.conflicting_versions(incident_rows(spark, data_dir), "dr_no", BUSINESS_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct(staging(spark, data_dir), BUSINESS_COLUMNS)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = incident_rows(spark, data_dir)
    delay = F.datediff("date_rptd", "date_occ")
    measures = {
        "vict_age": (F.col("vict_age"), F.col("vict_age") >= 1),
        "delay_days": (delay, delay >= 0),
    }
    return approx.approx_quantiles(rows, ["area"], measures)


def approx_top_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_values(incident_rows(spark, data_dir), "premis_desc", 0.01)


def hotspot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.hotspots(incident_rows(spark, data_dir))


def mocode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.method_codes(incident_rows(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.weekly_rhythm(incident_rows(spark, data_dir))


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.near_repeats(incident_rows(spark, data_dir))


def location_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.fill_locations(staging(spark, data_dir), incident_rows(spark, data_dir))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.late_report_nowcast(incident_rows(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 123) -> DataFrame:
    """``k`` incidents of every area for checking by hand, with their weights."""
    return sample_per_group(incident_rows(spark, data_dir), "area", k, seed)
