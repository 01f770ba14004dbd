"""Staging rows to the 28-column clean incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import bins, check_profile, codes, periods, text, times
from blotter.functions.names import display_name, warehouse_name
from blotter.operators.dedup import incidents
from blotter.operators.lookup import decode_with
from blotter.schema import CLEAN_COLUMNS, CLEAN_NAMES


def clean_rows(incident_rows: DataFrame, code_labels: DataFrame, profile: str = "analysis") -> DataFrame:
    """Parse, decode, fill, tidy and derive, one projection over incident rows.

    ``profile`` picks the rules that differ between the two cleaning dialects:
    delay bins, time slots, sex codes and title case. Everything else is shared.
    """
    check_profile(profile)
    decoded = decode_with(incident_rows, "vict_descent", code_labels, "descent", "_descent")
    delay = bins.report_delay("date_rptd", "date_occ")
    out = decoded.select(
        F.col("dr_no"),
        F.col("date_rptd").alias("date_reported"),
        F.col("date_occ").alias("date_occurred"),
        times.time_of_day("time_occ").alias("time_occurred"),
        times.hour_of_day("time_occ").alias("hour_occurred"),
        F.col("area").alias("area_code"),
        F.col("area_name"),
        F.col("rpt_dist_no"),
        F.col("part_1_2"),
        F.col("crm_cd").alias("crime_code"),
        text.clean_description("crm_cd_desc", profile).alias("crime_description"),
        text.fill_missing("mocodes").alias("modus_operandi"),
        F.col("vict_age").alias("victim_age"),
        codes.decode_sex("vict_sex", profile).alias("victim_gender"),
        F.col("_descent").alias("victim_descent"),
        text.clean_location(text.fill_missing("premis_desc"), profile).alias("crime_location"),
        F.col("status_desc").alias("case_status"),
        F.nullif(F.col("lat"), F.lit(0.0)).alias("latitude"),
        F.nullif(F.col("lon"), F.lit(0.0)).alias("longitude"),
        text.clean_description(text.fill_missing("weapon_desc"), profile).alias("weapon_description"),
        text.fill_missing("cross_street").alias("cross_street"),
        text.clean_address("location", profile).alias("street_address"),
        bins.age_group("vict_age").alias("age_group"),
        delay.alias("delay_time"),
        bins.delay_category(delay, profile).alias("delay_category"),
        periods.week_period("date_occ").alias("week_period"),
        periods.month_period("date_occ").alias("month_period"),
        times.time_slot("time_occ", profile).alias("time_slot"),
    )
    return out.select([F.col(n).cast(t).alias(n) for n, t in CLEAN_COLUMNS])


def clean_incidents(staging: DataFrame, code_labels: DataFrame, profile: str = "analysis") -> DataFrame:
    """Deduplicate staging rows over the business columns, then clean them."""
    return clean_rows(incidents(staging), code_labels, profile)


def column_name_map() -> list[tuple[int, str, str, str]]:
    """(position, snake name, display name, warehouse name) of every clean column."""
    rows = []
    for i, snake in enumerate(CLEAN_NAMES):
        shown = display_name(snake)
        rows.append((i + 1, snake, shown, warehouse_name(shown)))
    return rows
