"""Loading jobs: API responses, CSV extracts, the staging table and the monthly load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.ids import key_tag
from blotter.jobs import code_labels, staging
from blotter.operators.sampling import sample_rows
from blotter.plans import api_loads, monthly, quality, revisions
from blotter.schema import BUSINESS_COLUMNS, CLEAN_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from blotter.session import run_folder
from blotter.sources import api, csv_lines, feed
from blotter.sources import staging as stg
from blotter.sources.tables import has_parquet, read_table
from blotter.sources.versions import VersionedTable, replace_table
from blotter.streaming.current_reports import current_reports as _current_reports


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_records(pages(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Unusable responses with the reason; their bodies are kept under ``target`` for inspection."""
    folder = target or run_folder(spark, "feed_quarantine")
    feed.quarantine(pages(spark, data_dir), keep_body=True).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).drop("fetched_at", "body")


def feed_window_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.window_records(pages(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.completeness(pages(spark, data_dir))


def page_plan(spark: SparkSession, data_dir: str, size: int = 50_000) -> DataFrame:
    return feed.page_plan(pages(spark, data_dir), size)


def latest_loaded_run(spark: SparkSession, data_dir: str):
    """The latest successful run date whose window reached staging."""
    run_log = read_table(spark, data_dir, "run_log")
    last_report = staging(spark, data_dir).agg(F.max("date_rptd")).scalar()
    return run_log.where((F.col("state") == "success") & (F.col("ds") <= last_report)).agg(F.max("ds")).first()[0]


def staging_window(spark: SparkSession, data_dir: str, ds=None) -> DataFrame:
    """Staging rows of one run window; ``ds`` defaults to the latest loaded run date."""
    if ds is None:
        ds = latest_loaded_run(spark, data_dir)
    return stg.run_window(staging(spark, data_dir), ds)


def report_range_count(spark: SparkSession, data_dir: str, a=None, b=None) -> DataFrame:
    return stg.range_count(staging(spark, data_dir), a, b)


def csv_rows_strings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Data rows of the CSV extracts as strings; malformed lines are kept aside under ``target``."""
    folder = target or run_folder(spark, "csv_rows_strings")
    csv_lines.malformed_lines(lines(spark, data_dir)).write.mode("overwrite").parquet(f"{folder}/malformed")
    return csv_lines.string_rows(lines(spark, data_dir))


def csv_rows_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.inferred_rows(csv_lines.string_rows(lines(spark, data_dir)))


def csv_load_replace(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed extract rows replace the warehouse table in full; the table is read back."""
    folder = target or run_folder(spark, "csv_load_replace")
    typed = csv_lines.typed_rows(csv_lines.string_rows(lines(spark, data_dir)))
    return replace_table(typed, f"{folder}/crime_extract")


def sample_and_tag(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """A repeatable ~``fraction`` sample of the extract rows, each with a 32-hex-digit tag.

    Each row is kept when a hash of its key and the seed falls below
    ``fraction``: an independent draw per row that gives the same rows when a
    task is retried, whatever the partitioning.
    """
    rows = csv_lines.string_rows(lines(spark, data_dir))
    kept = sample_rows(rows, fraction, seed, key=["file_name", "line_no"])
    return kept.withColumn("tag", key_tag("file_name", "line_no", seed=seed))


def staging_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    folder = target or run_folder(spark, "staging_snapshot")
    return stg.snapshot(spark, staging(spark, data_dir), folder)


def staging_compact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Put the staging table below ``target`` in the place of itself without repeated rows.

    The loads that share this folder read the compacted rows from then on,
    kept by report month, while running ones can finish with the old files.
    """
    table = staging_table(spark, data_dir, target or run_folder(spark, "staging_compact"))
    return table.replace(stg.compact(table.read())).select(*STAGING_COLUMNS)


def staging_create(spark: SparkSession, data_dir: str, location: str | None = None, name: str = "crime_staging") -> DataFrame:
    """Create the staging table at ``location`` if absent and list its columns.

    The given staging table's schema must match the declared one; its column
    listing is what the created table has too.
    """
    folder = location or f"{run_folder(spark, 'staging_create')}/crime_staging"
    listing = stg.create_staging(spark, name, folder)
    given = staging(spark, data_dir)
    if given.columns != STAGING_COLUMNS:
        raise ValueError(f"staging columns differ from the declared schema: {given.columns}")
    return listing


def current_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge staged rows and feed records into the current-reports table keyed by dr_no.

    The table is written under ``target`` and read back; applying the same
    pages again gives the same table.
    """
    folder = target or run_folder(spark, "current_reports")
    _current_reports(staging(spark, data_dir), pages(spark, data_dir)).write.mode("overwrite").parquet(f"{folder}/current_reports")
    return spark.read.parquet(f"{folder}/current_reports")


def staging_table(spark: SparkSession, data_dir: str, folder: str) -> VersionedTable:
    """The staging table that all loads below ``folder`` share; it begins with the stored one."""
    return VersionedTable(spark, f"{folder}/crime_staging", STAGING_SCHEMA, initial=staging(spark, data_dir))


def clean_table(spark: SparkSession, folder: str) -> VersionedTable:
    """The clean table of the loads below ``folder``, kept by report month."""
    schema = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in CLEAN_COLUMNS))
    return VersionedTable(spark, f"{folder}/clean", schema, "date_reported")


def api_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the API answered, to first and to repeated requests."""
    columns = api_loads.ANSWER_COLUMNS
    return pages(spark, data_dir).select(*columns).unionByName(read_table(spark, data_dir, "retry_pages").select(*columns))


def api_load(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Stage the new records of every window that the API answered in full, repeated requests included.

    Loads go to ``staging_dir``; a second run with the same folder adds nothing.
    """
    folder = staging_dir or run_folder(spark, "api_load")
    table = staging_table(spark, data_dir, folder)
    current = table.read()
    return table.append(stg.with_new_ids(api_loads.complete_windows(api_answers(spark, data_dir), current), current)).select(*BUSINESS_COLUMNS)


def run_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Catch up the monthly schedule: load every run date in order and rebuild the report months each one touches.

    Staging is compacted first, so that every later run reads distinct rows.
    Both tables stay below ``target``; a second backfill there adds nothing.
    """
    folder = target or run_folder(spark, "run_backfill")
    table = staging_table(spark, data_dir, folder)
    if not table.version()[0]:
        table.replace(stg.compact(table.read()))
    parsed = f"{folder}/parsed/{uuid.uuid4().hex}"
    done = monthly.backfill(api_answers(spark, data_dir), table, clean_table(spark, folder), code_labels(spark, data_dir), parsed)
    return spark.createDataFrame(done, "ds date, state string, added bigint, months array<date>, staging_rows bigint, month_rows bigint")


def report_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every version of each report below ``target`` and read them back."""
    folder = target or run_folder(spark, "report_history")
    revisions.report_history(staging(spark, data_dir), pages(spark, data_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def counts_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load what the API answered, then bring the stored incident counts up to date and list those that changed.

    Staging and counts stay below ``target``; a second refresh there finds nothing new.
    """
    folder = target or run_folder(spark, "counts_refresh")
    schema = StructType.fromDDL("area string, crm_cd int, month_period date, reported date, n long")
    added = api_load(spark, data_dir, folder)
    return revisions.refresh_counts(VersionedTable(spark, f"{folder}/counts", schema, "reported"), staging_table(spark, data_dir, folder), added)


def fetch_window(spark: SparkSession, data_dir: str, url: str, ds, staging_dir: str, page_size: int = 50_000) -> DataFrame:
    """Fetch one run window from the API at ``url`` and stage its new records below ``staging_dir``.

    Each page is one task, so Spark asks again for a page whose answer was bad.
    """
    table, end = staging_table(spark, data_dir, staging_dir), stg.as_date(ds)
    current = table.read()
    records = api.read_window(spark, url, monthly.month_before(end).isoformat(), end.isoformat(), page_size)
    return table.append(stg.with_new_ids(stg.new_records(records, current), current)).select(*BUSINESS_COLUMNS)


def fetch_log(spark: SparkSession, url: str, windows: list[tuple[str, str]], target: str, page_size: int = 250, pause: float = 1.0) -> DataFrame:
    """Fetch run windows (first and last report date) from the API at ``url`` and log how each request went.

    All answers, with their records or errors, are kept below ``target``.
    """
    for start, end in windows:
        answers = api.read_answers(spark, url, start, end, page_size, pause=pause).withColumn("ds", F.lit(end).cast("date"))
        answers.write.mode("append").parquet(f"{target}/answers")
    return api_loads.fetch_log(spark.read.parquet(f"{target}/answers"))


def restart_runs(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Restart failed run dates: take only their missing pages, stage new records, log the attempts.

    Loads and attempts go to ``staging_dir``; a date that succeeded there is not restarted again.
    """
    folder = staging_dir or run_folder(spark, "restart_runs")
    table, first, again = staging_table(spark, data_dir, folder), pages(spark, data_dir), read_table(spark, data_dir, "retry_pages")
    current = table.read()
    run_log = read_table(spark, data_dir, "run_log")
    if has_parquet(spark, f"{folder}/run_log"):
        run_log = run_log.unionByName(spark.read.parquet(f"{folder}/run_log").select(run_log.columns))
    attempt = f"{folder}/attempts/{uuid.uuid4().hex}"
    api_loads.restarts(run_log, first, again).write.parquet(attempt)
    plan = spark.read.parquet(attempt)
    api_loads.restarted_records(plan, first, again, current).write.parquet(f"{attempt}-records")
    staged = spark.read.parquet(f"{attempt}-records")
    table.append(stg.with_new_ids(staged, current))
    now = F.current_timestamp().cast("timestamp_ntz")
    last_id = run_log.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    job = run_log.groupBy("ds").agg(F.max("dag_id").alias("dag_id"))
    logged = plan.join(job, "ds").withColumns({"run_id": F.lit(last_id) + 1 + F.monotonically_increasing_id(), "started_at": now, "ended_at": now})
    logged.select(run_log.columns).write.mode("append").parquet(f"{folder}/run_log")
    rows = staged.groupBy("ds").agg(F.count(F.lit(1)).alias("staged_rows"))
    return plan.join(rows, "ds", "left").select(*plan.columns, F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"))


def staging_month_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.month_layout(read_table(spark, data_dir, "crime_staging"))


def extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the CSV extracts that staging lacks or holds with other values."""
    extracts = csv_lines.typed_rows(csv_lines.string_rows(lines(spark, data_dir)))
    return quality.reconcile(extracts, staging(spark, data_dir))


def ingest_window(spark: SparkSession, data_dir: str, ds=None, staging_dir: str | None = None) -> DataFrame:
    """Append the new records of one run window to staging; return the appended rows.

    ``ds`` defaults to the latest window with good pages. Appends go to
    ``staging_dir``, whose table begins with the stored one; records
    already staged there or in the stored table are skipped, so running the
    same ``ds`` again appends nothing.
    """
    all_pages = pages(spark, data_dir)
    if ds is None:
        ds = monthly.latest_window(all_pages)
    folder = staging_dir or run_folder(spark, "ingest_window")
    table = staging_table(spark, data_dir, folder)
    current = table.read()
    feed.quarantine(monthly.window_pages(all_pages, ds), keep_body=True).write.mode("append").parquet(f"{folder}/quarantine")
    return table.append(stg.with_new_ids(monthly.ingest_window(all_pages, current, ds), current)).select(*BUSINESS_COLUMNS)


def restart_plan(spark: SparkSession, data_dir: str, size: int = 250) -> DataFrame:
    return monthly.restart_plan(read_table(spark, data_dir, "run_log"), pages(spark, data_dir), size)


def monthly_publish(spark: SparkSession, data_dir: str, ds=None, target: str | None = None) -> DataFrame:
    """Ingest the window, rebuild its report months, overwrite those clean partitions."""
    all_pages = pages(spark, data_dir)
    if ds is None:
        ds = monthly.latest_window(all_pages)
    folder = target or run_folder(spark, "monthly_publish")
    written = monthly.publish_months(all_pages, staging_table(spark, data_dir, folder), clean_table(spark, folder), code_labels(spark, data_dir), ds)
    return stg.by_report_month(written, "date_reported")
