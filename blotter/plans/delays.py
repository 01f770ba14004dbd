"""Reporting-delay profiles and how late reports revise past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import bins, periods
from blotter.lookup_bounds import DATES_BROADCAST_MAX_ROWS
from blotter.operators.lookup import bounded_broadcast


def delay_by_area(incident_rows: DataFrame, late_after: int = 30) -> DataFrame:
    """Per area_name: n, mean and median delay, and percent reported after ``late_after`` days."""
    d = bins.report_delay("date_rptd", "date_occ")
    rows = incident_rows.select("area_name", d.alias("delay")).where(
        F.col("area_name").isNotNull() & F.col("delay").isNotNull() & (F.col("delay") >= 0)
    )
    return rows.groupBy("area_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("delay").alias("mean_delay"),
        F.percentile("delay", 0.5).alias("median_delay"),
        (F.lit(100.0) * F.count_if(F.col("delay") > late_after) / F.count(F.lit(1))).alias("late_percent"),
    )


def area_delay_trend(incident_rows: DataFrame, late_after: int = 30) -> DataFrame:
    """Per area and report month: n, mean and median delay, percent reported late.

    Grouped by the month a report came in, so a falling median means areas
    report faster; incidents with a null or negative delay are left out.
    """
    d = bins.report_delay("date_rptd", "date_occ")
    rows = incident_rows.select("area", periods.month_period("date_rptd").alias("report_month"), d.alias("delay")).where(
        F.col("area").isNotNull() & F.col("delay").isNotNull() & (F.col("delay") >= 0)
    )
    return rows.groupBy("area", "report_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("delay").alias("mean_delay"),
        F.percentile("delay", 0.5).alias("median_delay"),
        (F.lit(100.0) * F.count_if(F.col("delay") > late_after) / F.count(F.lit(1))).alias("late_percent"),
    )


def area_crime_month_counts(incident_rows: DataFrame) -> DataFrame:
    """Counts per (area, crime code, month) with area and city subtotals per month.

    One ``rollup``: Spark expands each row into its three grouping levels and
    aggregates partially before the shuffle; ``grouping_id`` tells real nulls
    (kept as their own groups) from subtotal nulls.
    """
    rows = incident_rows.select("area", "crm_cd", periods.month_period("date_occ").alias("month_period"))
    rolled = rows.rollup("month_period", "area", "crm_cd").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "area").when(F.col("_g") == 3, "city")
    return rolled.where(F.col("_g") != 7).select(level.alias("level"), "area", "crm_cd", "month_period", "n")


def occurrence_month_revisions(incident_rows: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per successful run date and occurrence month: incidents known by then.

    Each report date is mapped to the first run on or after it (an equi join
    with a calendar of run intervals, which has one row per day), counts are
    summed per (run, month), and a running sum per month over the runs gives
    what each run knew.
    """
    runs = run_log.where(F.col("state") == "success").select("ds").distinct()
    rows = incident_rows.where(F.col("date_rptd").isNotNull() & F.col("date_occ").isNotNull()).select(
        "date_rptd", periods.month_period("date_occ").alias("month_period")
    )
    by_day = rows.groupBy("date_rptd", "month_period").agg(F.count(F.lit(1)).alias("_c"))
    first_day = by_day.agg(F.min("date_rptd")).scalar()
    # Run dates are a short list (one per scheduled run), so one global window
    # over them is cheap.
    ordered = runs.withColumn("_prev", F.lag("ds").over(Window.orderBy("ds")))
    intervals = ordered.select(
        "ds",
        F.coalesce(F.date_add("_prev", 1), F.least(first_day, F.col("ds"))).alias("_from"),
    )
    calendar = intervals.select("ds", F.explode(F.sequence("_from", "ds")).alias("date_rptd"))
    bucketed = by_day.join(bounded_broadcast(calendar, DATES_BROADCAST_MAX_ROWS), "date_rptd")
    per_run = bucketed.groupBy("ds", "month_period").agg(F.sum("_c").alias("_new"))
    run_list = runs.agg(F.sort_array(F.collect_list("ds"))).scalar()
    starts = per_run.groupBy("month_period").agg(F.min("ds").alias("_start"))
    with_runs = starts.withColumn("_runs", run_list)
    grid = with_runs.select("month_period", F.explode(F.filter("_runs", lambda d: d >= F.col("_start"))).alias("ds"))
    filled = grid.join(per_run, ["ds", "month_period"], "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
    w = Window.partitionBy("month_period").orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("_new").over(w)
    return filled.select("ds", "month_period", known.cast("bigint").alias("known")).where(F.col("known") > 0)
