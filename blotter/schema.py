"""Schemas and column names of the staging and clean incident tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Staging table: a surrogate key, a leftover file index, then the 28 business
# columns of one incident report, in table order.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("_c0", T.IntegerType()),
        T.StructField("dr_no", T.StringType()),
        T.StructField("date_rptd", T.DateType()),
        T.StructField("date_occ", T.DateType()),
        T.StructField("time_occ", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("rpt_dist_no", T.StringType()),
        T.StructField("part_1_2", T.IntegerType()),
        T.StructField("crm_cd", T.IntegerType()),
        T.StructField("crm_cd_desc", T.StringType()),
        T.StructField("mocodes", T.StringType()),
        T.StructField("vict_age", T.IntegerType()),
        T.StructField("vict_sex", T.StringType()),
        T.StructField("vict_descent", T.StringType()),
        T.StructField("premis_cd", T.StringType()),
        T.StructField("premis_desc", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_desc", T.StringType()),
        T.StructField("crm_cd_1", T.StringType()),
        T.StructField("crm_cd_2", T.StringType()),
        T.StructField("crm_cd_3", T.StringType()),
        T.StructField("crm_cd_4", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("weapon_used_cd", T.StringType()),
        T.StructField("weapon_desc", T.StringType()),
        T.StructField("cross_street", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
BUSINESS_SCHEMA = T.StructType(STAGING_SCHEMA.fields[2:])
BUSINESS_COLUMNS = [f.name for f in BUSINESS_SCHEMA.fields]
BUSINESS_TYPES = {f.name: f.dataType for f in BUSINESS_SCHEMA.fields}

# The raw feed and CSV extracts carry every business value as text.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS])

# Clean incident table, in order: (internal name, type).
CLEAN_COLUMNS = [
    ("dr_no", "string"),
    ("date_reported", "date"),
    ("date_occurred", "date"),
    ("time_occurred", "string"),
    ("hour_occurred", "int"),
    ("area_code", "string"),
    ("area_name", "string"),
    ("rpt_dist_no", "string"),
    ("part_1_2", "int"),
    ("crime_code", "int"),
    ("crime_description", "string"),
    ("modus_operandi", "string"),
    ("victim_age", "int"),
    ("victim_gender", "string"),
    ("victim_descent", "string"),
    ("crime_location", "string"),
    ("case_status", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("weapon_description", "string"),
    ("cross_street", "string"),
    ("street_address", "string"),
    ("age_group", "string"),
    ("delay_time", "int"),
    ("delay_category", "string"),
    ("week_period", "date"),
    ("month_period", "date"),
    ("time_slot", "string"),
]
CLEAN_NAMES = [name for name, _ in CLEAN_COLUMNS]

# Display names that do not follow the generic "underscores to spaces, then
# capitalise each word" rule.
DISPLAY_NAME_OVERRIDES = {"part_1_2": "Part 1-2", "delay_time": "Delay"}

# Spark SQL type names as the profiling reports print them.
TYPE_NAMES = {
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.StringType: "string",
    T.DateType: "date",
    T.DoubleType: "double",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp_ntz",
    T.BooleanType: "boolean",
    T.ShortType: "smallint",
    T.ByteType: "tinyint",
    T.FloatType: "float",
}


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a Spark type (``bigint``, ``int``, ``string`` ...)."""
    return TYPE_NAMES.get(type(data_type), data_type.simpleString())
