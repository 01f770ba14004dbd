"""Data-quality checks a cleaning run meets, counted in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import times
from blotter.operators.lookup import bounded_broadcast, code_map
from blotter.schema import BUSINESS_COLUMNS

CHECKS = [
    "duplicate_row",
    "invalid_time",
    "negative_delay",
    "masked_location",
    "missing_location",
    "age_below_1",
    "age_above_100",
    "unknown_descent",
    "missing_sex",
]


def quality_flags(staging: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Rows failing each check and their share of all rows; every check gets a row.

    Row-level checks are one aggregate over a projection; duplicates come from
    grouping on the business columns (a partial aggregate). The descent list
    is a small dictionary joined by bounded broadcast.
    """
    descent = bounded_broadcast(code_map(code_labels, "descent").select(F.col("code").alias("_code")))
    rows = staging.select(*BUSINESS_COLUMNS).join(descent, F.col("vict_descent") == F.col("_code"), "left")
    flags = {
        "invalid_time": ~times.valid_time("time_occ"),
        "negative_delay": F.col("date_rptd") < F.col("date_occ"),
        "masked_location": (F.col("lat") == 0) & (F.col("lon") == 0),
        "missing_location": F.col("lat").isNull() | F.col("lon").isNull(),
        "age_below_1": F.col("vict_age") < 1,
        "age_above_100": F.col("vict_age") > 100,
        "unknown_descent": F.col("vict_descent").isNotNull() & F.col("_code").isNull(),
        "missing_sex": F.col("vict_sex").isNull(),
    }
    grouped = rows.groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags.items()],
    )
    totals = grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicate_row"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in flags],
    )
    out = totals.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("rows")) for name in CHECKS])),
    )
    share = F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("rows") / F.col("_rows"))
    return out.select("check", "rows", share.cast("double").alias("share"))


def reconcile(extracts: DataFrame, staging: DataFrame) -> DataFrame:
    """Per extracted report: its versions in the extracts and in staging, and how many are equal."""
    given = extracts.where("dr_no IS NOT NULL").select(*BUSINESS_COLUMNS)
    staged = staging.select(*BUSINESS_COLUMNS).join(given.select("dr_no").distinct(), "dr_no", "left_semi").select(*BUSINESS_COLUMNS)
    both = given.withColumn("_given", F.lit(1)).withColumn("_staged", F.lit(0)).unionByName(
        staged.withColumn("_given", F.lit(0)).withColumn("_staged", F.lit(1))
    )
    versions = both.groupBy(*BUSINESS_COLUMNS).agg(F.max("_given").alias("_given"), F.max("_staged").alias("_staged"))
    counts = versions.groupBy("dr_no").agg(
        F.sum("_given").cast("int").alias("extract_versions"),
        F.sum("_staged").cast("int").alias("staged_versions"),
        F.sum(F.col("_given") * F.col("_staged")).cast("int").alias("matched"),
    )
    same = F.when(F.col("matched") == F.col("extract_versions"), "same").otherwise("differs")
    return counts.withColumn("state", F.when(F.col("staged_versions") == 0, "missing").otherwise(same))
