"""Cleaning jobs: decoders and tidiers per distinct raw value, and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import bins, codes, names, periods, text, times
from blotter.jobs import code_labels, staging
from blotter.operators.lookup import decode_with
from blotter.plans import cleaning
from blotter.session import run_folder
from blotter.sources import files, sinks
from blotter.sources.versions import replace_table


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock time, hour and two-hour slot (both profiles) per distinct raw time."""
    raw = staging(spark, data_dir).select("time_occ").distinct()
    return raw.select(
        "time_occ",
        times.time_of_day("time_occ").alias("time_occurred"),
        times.hour_of_day("time_occ").alias("hour_occurred"),
        times.time_slot("time_occ", "analysis").alias("time_slot"),
        times.time_slot("time_occ", "etl").alias("time_slot_etl"),
    )


def decode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = staging(spark, data_dir).select("vict_sex").distinct()
    return raw.select(
        "vict_sex",
        codes.decode_sex("vict_sex", "analysis").alias("victim_gender"),
        codes.decode_sex("vict_sex", "etl").alias("victim_gender_etl"),
    )


def decode_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = staging(spark, data_dir).select("vict_descent").distinct()
    return decode_with(raw, "vict_descent", code_labels(spark, data_dir), "descent", "victim_descent")


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = staging(spark, data_dir).select("vict_age").distinct()
    return raw.select("vict_age", bins.age_group("vict_age").alias("age_group"))


def delay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    delays = staging(spark, data_dir).select(bins.report_delay("date_rptd", "date_occ").alias("delay_time")).distinct()
    return delays.select(
        F.col("delay_time").cast("int"),
        bins.delay_category("delay_time", "analysis").alias("delay_category"),
        bins.delay_category("delay_time", "etl").alias("delay_category_etl"),
    )


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = staging(spark, data_dir)
    crimes = rows.where(F.col("crm_cd_desc").isNotNull()).select(F.lit("crime").alias("source"), F.col("crm_cd_desc").alias("raw"))
    weapons = rows.select(F.lit("weapon").alias("source"), text.fill_missing("weapon_desc").alias("raw"))
    raw = crimes.unionByName(weapons).distinct()
    return raw.select(
        "source",
        "raw",
        text.clean_description("raw", "analysis").alias("cleaned"),
        text.clean_description("raw", "etl").alias("cleaned_etl"),
    )


def clean_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = staging(spark, data_dir).select("premis_desc").distinct()
    filled = text.fill_missing("premis_desc")
    return raw.select(
        "premis_desc",
        text.clean_location(filled, "analysis").alias("crime_location"),
        text.clean_location(filled, "etl").alias("crime_location_etl"),
    )


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = staging(spark, data_dir).select("location").distinct()
    return raw.select(
        "location",
        text.clean_address("location", "analysis").alias("street_address"),
        text.clean_address("location", "etl").alias("street_address_etl"),
    )


def period_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = staging(spark, data_dir).where(F.col("date_occ").isNotNull()).select("date_occ").distinct()
    return dates.select(
        "date_occ",
        periods.week_period("date_occ").alias("week_period"),
        periods.month_period("date_occ").alias("month_period"),
        F.year("date_occ").alias("year"),
        F.month("date_occ").alias("month"),
        periods.month_label("date_occ").alias("month_label"),
    )


def column_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal, display and warehouse names of the clean table built from staging."""
    clean = cleaning.clean_incidents(staging(spark, data_dir), code_labels(spark, data_dir))
    rows = [r for r in cleaning.column_name_map() if r[1] in clean.columns]
    return spark.createDataFrame(rows, "position int, snake_name string, display_name string, warehouse_name string")


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-column clean table under the analysis profile."""
    return cleaning.clean_incidents(staging(spark, data_dir), code_labels(spark, data_dir), "analysis")


def clean_incidents_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-column clean table under the production job's rules."""
    return cleaning.clean_incidents(staging(spark, data_dir), code_labels(spark, data_dir), "etl")


def clean_csv_export(spark: SparkSession, data_dir: str, ds: str | None = None, target: str | None = None) -> DataFrame:
    """Write the clean table as header CSV named by run date; return what a reader gets back.

    ``ds`` defaults to the latest report date in staging. The export is a
    folder ``clean_incidents_<ds>.csv`` of part files, each with a header and
    no row index column.
    """
    clean = clean_incidents(spark, data_dir)
    if ds is None:
        ds = staging(spark, data_dir).agg(F.max("date_rptd")).first()[0]
    folder = f"{target or run_folder(spark, 'clean_csv_export')}/clean_incidents_{ds}.csv"
    sinks.write_csv_file(clean, folder)
    return files.read_csv(spark, folder, schema=clean.schema)


def warehouse_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the published clean table, whose column names suit a warehouse."""
    folder = target or run_folder(spark, "warehouse_publish")
    clean = clean_incidents(spark, data_dir)
    return replace_table(names.rename_all(clean, lambda c: names.warehouse_name(names.display_name(c))), f"{folder}/incidents")
