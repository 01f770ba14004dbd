"""Frequency, ranking, distribution and delay reports over incident rows.

Each report takes incident rows (staging column names, already distinct over
the business columns) and returns the table a chart would draw. Derived
columns use the analysis cleaning profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import bins, codes, periods, text, times
from blotter.operators import frequency as fq
from blotter.operators.lookup import decode_with

OTHERS_LABEL = "Others Races"


def with_descent(incident_rows: DataFrame, code_labels: DataFrame) -> DataFrame:
    return decode_with(incident_rows, "vict_descent", code_labels, "descent", "victim_descent")


def by_age_group(incident_rows: DataFrame) -> DataFrame:
    return fq.count_by(incident_rows.select(bins.age_group("vict_age").alias("age_group")), ["age_group"])


def by_gender(incident_rows: DataFrame) -> DataFrame:
    return fq.count_by(incident_rows.select(codes.decode_sex("vict_sex").alias("victim_gender")), ["victim_gender"])


def by_descent(incident_rows: DataFrame, code_labels: DataFrame) -> DataFrame:
    return fq.count_by(with_descent(incident_rows.select("vict_descent"), code_labels), ["victim_descent"])


def by_case_status(incident_rows: DataFrame) -> DataFrame:
    return fq.count_by(incident_rows.select("status_desc"), ["status_desc"], dropna=True)


def top_areas(incident_rows: DataFrame, k: int = 10) -> DataFrame:
    counts = fq.count_by(incident_rows.select("area_name"), ["area_name"], dropna=True)
    return fq.top_k(counts, "area_name", k)


def relabel_counts(counts: DataFrame, label, out: str, n: str = "n") -> DataFrame:
    """Counts per raw value -> counts per derived label.

    Text cleaning costs far more than counting, so rows are first counted per
    raw value (a partial aggregate), the label is derived once per distinct
    raw value, and the counts are summed per label.
    """
    labelled = counts.select(label.alias(out), F.col(n))
    return labelled.groupBy(out).agg(F.sum(n).cast("bigint").alias(n))


def crime_counts(incident_rows: DataFrame) -> DataFrame:
    # A non-null raw text always cleans to a non-null label. Filters are kept
    # on raw columns: Catalyst pushes predicates on a grouping key below the
    # aggregate, which would run the costly cleaning once per row again.
    raw = fq.count_by(incident_rows.select("crm_cd_desc"), ["crm_cd_desc"], dropna=True)
    return relabel_counts(raw, text.clean_description("crm_cd_desc"), "crime_description")


def top_crimes(incident_rows: DataFrame, k: int = 10) -> DataFrame:
    return fq.top_k(crime_counts(incident_rows), "crime_description", k)


def top_weapons(incident_rows: DataFrame, k: int = 10) -> DataFrame:
    raw = fq.count_by(incident_rows.select("weapon_desc"), ["weapon_desc"])
    counts = relabel_counts(raw, text.clean_description(text.fill_missing("weapon_desc")), "weapon_description")
    return fq.top_k(counts, "weapon_description", k)


def hour_by_gender(incident_rows: DataFrame) -> DataFrame:
    rows = incident_rows.select(
        times.hour_of_day("time_occ").alias("hour"), codes.decode_sex("vict_sex").alias("victim_gender")
    ).where(F.col("victim_gender").isin("Male", "Female") & F.col("hour").isNotNull())
    return fq.count_by(rows, ["hour", "victim_gender"])


def ranked_groups(counts: DataFrame, group: str, k: int, n: str = "n") -> DataFrame:
    """Rows of ``counts`` whose ``group`` is among the ``k`` largest by total ``n``.

    Totals and ranks are windows over the already aggregated rows, so the
    incidents behind them are counted once; ties go to the smaller label.
    """
    total = F.sum(n).over(Window.partitionBy(group))
    ranked = counts.withColumn("_total", total).withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.desc("_total"), F.asc(group)))
    )
    return ranked.where(F.col("_rank") <= k).drop("_total", "_rank")


def hour_by_descent(incident_rows: DataFrame, code_labels: DataFrame, k: int = 10) -> DataFrame:
    decoded = with_descent(incident_rows.select("vict_descent", "time_occ"), code_labels)
    cells = fq.count_by(decoded.select("victim_descent", times.hour_of_day("time_occ").alias("hour")), ["victim_descent", "hour"])
    top = ranked_groups(cells, "victim_descent", k)
    return top.where(F.col("hour").isNotNull()).select("hour", "victim_descent", "n")


def weekly_trend(incident_rows: DataFrame) -> DataFrame:
    rows = incident_rows.where(F.col("date_occ").isNotNull()).select(periods.week_period("date_occ").alias("week_period"))
    return fq.count_by(rows, ["week_period"])


def crime_daily_rates(incident_rows: DataFrame, k: int = 15) -> DataFrame:
    """Top crimes, each divided by the whole table's span in days (no +1)."""
    days = incident_rows.agg(F.datediff(F.max("date_occ"), F.min("date_occ"))).scalar()
    top = fq.top_k(crime_counts(incident_rows), "crime_description", k)
    per_day = F.when(days != 0, F.col("n") / days)
    return top.select("rank", "crime_description", "n", per_day.cast("double").alias("per_day"))


def crime_pareto(incident_rows: DataFrame, percent: int = 75) -> DataFrame:
    return fq.pareto(crime_counts(incident_rows), "crime_description", percent)


def delay_mix(incident_rows: DataFrame, k: int = 15) -> DataFrame:
    """Share of each delay category within each of the ``k`` most frequent crimes."""
    raw = fq.count_by(
        incident_rows.where(F.col("crm_cd_desc").isNotNull()).select(
            "crm_cd_desc", bins.delay_category(bins.report_delay("date_rptd", "date_occ")).alias("delay_category")
        ),
        ["crm_cd_desc", "delay_category"],
    )
    labelled = raw.select(text.clean_description("crm_cd_desc").alias("crime_description"), "delay_category", "n")
    cells = labelled.groupBy("crime_description", "delay_category").agg(F.sum("n").alias("n"))
    # Rank crimes with windows over the small (crime, category) table rather
    # than a semi join, whose inferred not-null filter on the cleaned label
    # would be pushed down to the scan and evaluated once per row.
    crime_total = F.sum("n").over(Window.partitionBy("crime_description"))
    ranked = cells.withColumn("_total", crime_total).withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.desc("_total"), F.asc("crime_description")))
    )
    top = ranked.where(F.col("_rank") <= k)
    as_map = top.groupBy("crime_description").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("delay_category").isNotNull(), F.struct("delay_category", "n")))).alias("_m"),
        F.sum(F.when(F.col("delay_category").isNotNull(), F.col("n"))).alias("_known"),
    )
    labels = F.array(*[F.lit(x) for x in bins.DELAY_LABELS])
    out = as_map.select("crime_description", "_m", "_known", F.explode(labels).alias("delay_category"))
    n = F.coalesce(F.try_element_at(F.col("_m"), F.col("delay_category")), F.lit(0))
    return out.select(
        "crime_description",
        "delay_category",
        F.when(F.col("_known") > 0, n / F.col("_known")).cast("double").alias("share"),
    )


def slot_month_heatmap(incident_rows: DataFrame) -> DataFrame:
    rows = incident_rows.select(
        periods.month_period("date_occ").alias("month_period"), times.time_slot("time_occ").alias("time_slot")
    ).where(F.col("time_slot").isNotNull() & F.col("month_period").isNotNull())
    counts = fq.count_by(rows, ["month_period", "time_slot"])
    out = fq.complete_grid(counts, ["month_period"], "time_slot", times.SLOT_LABELS)
    return out.select("month_period", "time_slot", F.col("n").cast("bigint").alias("n"))


def location_weights(incident_rows: DataFrame, k: int = 200) -> DataFrame:
    raw = fq.count_by(incident_rows.select("premis_desc"), ["premis_desc"])
    counts = relabel_counts(raw, text.clean_location(text.fill_missing("premis_desc")), "crime_location")
    return fq.top_k(counts, "crime_location", k)


def premises_by_area(incident_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cleaned premises of each area, with their share of the area.

    Counts are per (area, raw premises) first, then per cleaned label; the
    ranking window is partitioned by area over those counts, so it never holds
    more than one area's distinct premises.
    """
    raw = fq.count_by(incident_rows.where(F.col("area_name").isNotNull()).select("area_name", "premis_desc"), ["area_name", "premis_desc"])
    labelled = raw.select("area_name", text.clean_location(text.fill_missing("premis_desc")).alias("crime_location"), "n")
    counts = labelled.groupBy("area_name", "crime_location").agg(F.sum("n").cast("bigint").alias("n"))
    w = Window.partitionBy("area_name")
    ranked = counts.withColumn("rank", F.row_number().over(w.orderBy(F.desc("n"), F.asc("crime_location"))).cast("int"))
    ranked = ranked.withColumn("share", F.lit(100.0) * F.col("n") / F.sum("n").over(w))
    return ranked.where(F.col("rank") <= k).select("area_name", "rank", "crime_location", "n", "share")


def _ages_by_gender(incident_rows: DataFrame) -> DataFrame:
    return incident_rows.select(codes.decode_sex("vict_sex").alias("victim_gender"), "vict_age").where(
        (F.col("vict_age") <= 100) & (F.col("vict_age") != 0)
    )


def age_histogram(incident_rows: DataFrame) -> DataFrame:
    """Five-year bins 0..95 per gender, the last bin closed on both sides."""
    return fq.histogram(_ages_by_gender(incident_rows), "vict_age", ["victim_gender"], 0, 95, 5)


def age_density(incident_rows: DataFrame) -> DataFrame:
    """Gaussian density per gender, scaled by the bin width to histogram counts."""
    return fq.kernel_density(_ages_by_gender(incident_rows), "vict_age", ["victim_gender"], points=200, scale=5.0)


def descent_shares(incident_rows: DataFrame, code_labels: DataFrame, k: int = 5) -> DataFrame:
    counts = fq.count_by(with_descent(incident_rows.select("vict_descent"), code_labels), ["victim_descent"])
    ranked = fq.top_k_with_rest(counts, "victim_descent", k, OTHERS_LABEL)
    total = F.sum("n").over(Window.partitionBy())
    pct = F.coalesce(F.try_divide(F.lit(100.0) * F.col("n"), total), F.lit(0.0))
    return ranked.select(
        "rank",
        "victim_descent",
        F.col("n").cast("bigint").alias("n"),
        pct.alias("percent"),
        F.format_string("%s: %.1f%%", F.col("victim_descent"), pct).alias("label"),
    )


def area_by_descent(incident_rows: DataFrame, code_labels: DataFrame, k: int = 3) -> DataFrame:
    decoded = with_descent(incident_rows.select("vict_descent", "area_name"), code_labels)
    cells = fq.count_by(decoded, ["area_name", "victim_descent"])
    top = ranked_groups(cells, "victim_descent", k).where(F.col("area_name").isNotNull())
    area_total = F.sum("n").over(Window.partitionBy("area_name"))
    ranked = top.withColumn("_t", area_total).withColumn(
        "area_rank", F.dense_rank().over(Window.orderBy(F.desc("_t"), F.asc("area_name"))).cast("int")
    )
    return ranked.select("area_name", "victim_descent", "n", "area_rank")


def daily_counts(incident_rows: DataFrame) -> DataFrame:
    rows = incident_rows.where(F.col("date_occ").isNotNull())
    counts = rows.groupBy(F.col("date_occ").alias("date_occurred")).agg(F.count(F.lit(1)).alias("crime_count"))
    return counts.select(
        "date_occurred", "crime_count", F.month("date_occurred").alias("month"), F.year("date_occurred").alias("year")
    )


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def year_month_matrix(incident_rows: DataFrame) -> DataFrame:
    rows = incident_rows.where(F.col("date_occ").isNotNull()).select(
        F.year("date_occ").alias("year"), F.month("date_occ").alias("month")
    )
    counts = fq.count_by(rows, ["year", "month"])
    return fq.pivot_counts(counts, ["year"], "month", list(range(1, 13)), MONTH_COLUMNS)
