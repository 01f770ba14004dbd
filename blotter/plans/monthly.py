"""The scheduled monthly load: ingest a run window, plan restarts, publish clean months."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from blotter.plans import api_loads
from blotter.plans.cleaning import clean_incidents
from blotter.schema import BUSINESS_COLUMNS, BUSINESS_SCHEMA
from blotter.sources import feed
from blotter.sources.staging import REPORT_MONTH, as_date, new_records, with_new_ids
from blotter.sources.versions import VersionedTable


def window_pages(pages: DataFrame, ds) -> DataFrame:
    """Responses of the run window that ends on ``ds`` (all tries)."""
    return pages.where(F.col("window_end") == as_date(ds).isoformat())


def ingest_window(pages: DataFrame, staging: DataFrame, ds) -> DataFrame:
    """Distinct typed records of the window's good pages that equal no staged row."""
    records = feed.feed_records(window_pages(pages, ds), keep=[]).drop("pos")
    return new_records(records, staging)


def latest_window(pages: DataFrame):
    """Run date of the latest window with at least one good data page."""
    good = feed.with_records(pages).where("_good")
    return good.agg(F.max(F.try_to_date("window_end", "yyyy-MM-dd"))).first()[0]


def restart_plan(run_log: DataFrame, pages: DataFrame, size: int = 250) -> DataFrame:
    """Run dates whose latest attempt did not succeed, with the pages still missing.

    Pages are numbered ``0 .. N // size`` from the latest announced count N;
    a page is present when a good data response for it exists in any try.
    """
    latest = run_log.groupBy("ds").agg(F.max_by(F.struct("try_number", "state"), F.col("try_number")).alias("_last"))
    failed = latest.where(F.col("_last.state") != "success").select(
        "ds", F.col("_last.try_number").cast("int").alias("last_try"), F.col("_last.state").alias("last_state")
    )
    announced = feed.announced_counts(pages).withColumnRenamed("window_end", "ds")
    good = (
        feed.with_records(pages)
        .where("_good")
        .groupBy(F.try_to_date("window_end", "yyyy-MM-dd").alias("ds"))
        .agg(F.collect_set(F.col("page_no").cast("int")).alias("_have"))
    )
    out = failed.join(announced, "ds", "left").join(good, "ds", "left")
    expected_pages = (F.floor(F.col("announced") / size) + 1).cast("int")
    have = F.coalesce(F.col("_have"), F.array().cast("array<int>"))
    missing = F.when(
        F.col("announced").isNotNull(),
        F.array_except(F.sequence(F.lit(0), expected_pages - 1), have),
    )
    return out.select(
        "ds",
        "last_try",
        "last_state",
        F.col("announced").cast("bigint").alias("expected_records"),
        expected_pages.alias("expected_pages"),
        F.size(have).cast("int").alias("good_pages"),
        missing.alias("missing_pages"),
    )


def record_attempt(spark: SparkSession, run_log_dir: str, dag_id: str, ds, try_number: int, state: str, started_at, ended_at=None) -> None:
    """Append one attempt row to a run-log table folder."""
    row = [(dag_id, ds, int(try_number), state, started_at, ended_at)]
    schema = "dag_id string, ds date, try_number int, state string, started_at timestamp_ntz, ended_at timestamp_ntz"
    spark.createDataFrame(row, schema).write.mode("append").parquet(run_log_dir)


def retry_window(
    spark: SparkSession,
    plan_row,
    url: str,
    staging: DataFrame,
    staging_append_dir: str,
    page_size: int = 250,
) -> DataFrame:
    """Re-fetch only a failed window's missing pages and stage their new records.

    ``plan_row`` is one row of :func:`restart_plan`. The fetched pages are
    read through the paged API source (one task per page); new records are
    appended with fresh ids exactly as :func:`ingest_window` does.
    """
    from blotter.sources import api

    ds = as_date(plan_row["ds"])
    start_text = month_before(ds).isoformat()
    pages = plan_row["missing_pages"] or []
    if not pages:
        return staging.limit(0).select(*BUSINESS_COLUMNS)
    records = api.read_window(spark, url, start_text, str(ds), page_size, pages)
    fresh = with_new_ids(new_records(records, staging), staging)
    load_dir = f"{staging_append_dir}/ds={ds}/run={plan_row['last_try'] + 1}"
    fresh.write.mode("overwrite").parquet(load_dir)
    return spark.read.parquet(load_dir).select(*BUSINESS_COLUMNS)


def month_before(d: dt.date) -> dt.date:
    """One calendar month earlier, clamped to the month's last day (2024-03-31 -> 2024-02-29)."""
    y, m = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def touched_months(ds) -> list:
    """First days of the report months a run window overlaps."""
    d = as_date(ds)
    start = month_before(d)
    return sorted({dt.date(start.year, start.month, 1), dt.date(d.year, d.month, 1)})


def rebuild_months(staging: VersionedTable, clean: VersionedTable, code_labels: DataFrame, months: list[dt.date], profile: str = "analysis") -> DataFrame:
    """Clean all staged rows of whole report months and put them in the place of what ``clean`` holds of these.

    Whole months keep the rebuild repeatable: the boundary day shared by two
    windows never replaces a month with a part of it. The clean table is kept
    by report month, never by occurrence month, because late reports keep
    changing old occurrence months.
    """
    rows = staging.read()
    if months:
        after = (max(months) + dt.timedelta(days=31)).replace(day=1)
        # A plain range of dates reaches the scan; the list of months skips folders.
        rows = rows.where((F.col("date_rptd") >= F.lit(min(months))) & (F.col("date_rptd") < F.lit(after)))
    rows = rows.where(F.col(REPORT_MONTH).isin([F.lit(m) for m in months]))
    return clean.replace_months(clean_incidents(rows, code_labels, profile), months)


def publish_months(pages: DataFrame, staging: VersionedTable, clean: VersionedTable, code_labels: DataFrame, ds, profile: str = "analysis") -> DataFrame:
    """Stage the new records of the run window, then rebuild each report month that it touches."""
    current = staging.read()
    staging.append(with_new_ids(ingest_window(pages, current, ds), current))
    return rebuild_months(staging, clean, code_labels, touched_months(ds), profile)


def backfill(answers: DataFrame, staging: VersionedTable, clean: VersionedTable, code_labels: DataFrame, folder: str) -> list[tuple]:
    """Load every run date in order; one row ``ds, state, added, months, staging_rows, month_rows`` for each.

    Each load reads the staging table that the one before it left. A window
    without all its pages changes neither table. The answers are parsed once,
    into ``folder``, and read by run date.
    """
    spark = answers.sparkSession
    dates = answers.select(F.try_to_date("window_end", "yyyy-MM-dd").alias("ds")).where("ds IS NOT NULL").distinct()
    whole = api_loads.complete(answers).withColumn("whole", F.lit(True))
    api_loads.window_records(answers, whole.select("ds")).write.partitionBy("ds").parquet(folder)
    records = spark.read.schema(StructType([*BUSINESS_SCHEMA.fields, StructField("ds", DateType())])).parquet(folder)
    total, done = staging.read().count(), []
    for ds, complete in sorted((r.ds, bool(r.whole)) for r in dates.join(whole, "ds", "left").collect()):
        months, added, touched = [], 0, 0
        if complete:
            current = staging.read()
            written = staging.append(with_new_ids(new_records(records.where(F.col("ds") == F.lit(ds)), current), current))
            found = written.groupBy(F.trunc("date_rptd", "month").alias("month")).agg(F.count(F.lit(1)).alias("n")).collect()
            months, added = sorted(r.month for r in found if r.month), sum(r.n for r in found)
        if months:
            rebuild_months(staging, clean, code_labels, months)
            touched = staging.read().where(F.col(REPORT_MONTH).isin([F.lit(m) for m in months])).count()
        total += added
        done.append((ds, "success" if complete else "failed", added, months, total, touched))
    return done
