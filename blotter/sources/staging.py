"""The staging table: create, read by run window, append, compact, snapshot.

A staging table is a folder of Parquet files. Appends add files; compaction
rewrites the table into a new folder, so a reader of the old version is never
cut off mid-read and a lost task can simply be retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dedup import earliest_copies, incidents
from blotter.schema import BUSINESS_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA, type_name
from blotter.sources.tables import conform


# Partition column of stored staging and clean tables: first day of the report month.
REPORT_MONTH = "report_month"


def by_report_month(df: DataFrame, date_col: str = "date_rptd") -> DataFrame:
    """Add the report-month partition column."""
    return df.withColumn(REPORT_MONTH, F.trunc(F.col(date_col), "month"))


def staging_ddl() -> str:
    parts = []
    for f in STAGING_SCHEMA.fields:
        null = "" if f.nullable else " NOT NULL"
        parts.append(f"`{f.name}` {f.dataType.simpleString()}{null}")
    return ", ".join(parts)


def create_staging(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the staging table at ``location`` if absent; existing rows are kept.

    Returns the table's column listing ``(position, column_name, data_type)``.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({staging_ddl()}) USING parquet LOCATION '{location}'")
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def window_start(ds) -> Column:
    """One calendar month before ``ds``, clamped to month end (2024-03-31 -> 2024-02-29)."""
    return F.add_months(F.lit(ds).cast("date"), -1)


def run_window(staging: DataFrame, ds, date_col: str = "date_rptd") -> DataFrame:
    """Rows reported from one calendar month before ``ds`` through ``ds``, both inclusive.

    A plain range predicate on the date column, so it reaches the Parquet
    reader as a pushed filter (and prunes partitions when the table is
    partitioned by report month).
    """
    d = F.lit(ds).cast("date")
    window = staging.where(F.col(date_col).between(window_start(ds), d))
    if REPORT_MONTH in staging.columns:
        # Stored by report month: the same range on the partition column prunes folders.
        window = window.where(F.col(REPORT_MONTH).between(F.trunc(window_start(ds), "month"), F.trunc(d, "month")))
    return window


def range_count(staging: DataFrame, a=None, b=None) -> DataFrame:
    """Rows and distinct incidents with ``a <= date_rptd <= b``; a missing end is open.

    Rows with a null report date count only when both ends are open.
    """
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col("date_rptd") >= F.lit(a).cast("date"))
    if b is not None:
        cond = cond & (F.col("date_rptd") <= F.lit(b).cast("date"))
    sel = staging.where(cond)
    groups = sel.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("incidents")
    ).select(F.lit(a).cast("date").alias("a"), F.lit(b).cast("date").alias("b"), "rows", "incidents")


def new_records(records: DataFrame, staging: DataFrame) -> DataFrame:
    """Distinct records (business columns) that equal no staging row."""
    return not_staged(incidents(records), staging)


def not_staged(records: DataFrame, staging: DataFrame) -> DataFrame:
    """Rows of ``records``, distinct over the business columns, that equal no staging row there.

    Equality is null-safe on all 28 columns. The report dates of the records
    bound the staging scan with plain values, which reach the Parquet reader
    and prune report-month folders. Both sides are distinct, so the anti join
    matches unique keys and a hot group of copies cannot skew it.
    """
    date = F.col("date_rptd")
    low, high, undated = records.agg(F.min(date), F.max(date), F.count_if(date.isNull())).first()
    for column, first in ((REPORT_MONTH, low and low.replace(day=1)), ("date_rptd", low)):
        if column in staging.columns:
            within = F.col(column).between(F.lit(first).cast("date"), F.lit(high).cast("date"))
            staging = staging.where(within | F.col(column).isNull() if undated else within)
    existing = incidents(staging).select(*[F.col(c).alias(f"_s_{c}") for c in BUSINESS_COLUMNS])
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in BUSINESS_COLUMNS]
    return records.join(existing, cond, "left_anti")


def month_layout(staging: DataFrame) -> DataFrame:
    """Rows per report month and stored file, which shows what a partition overwrite has to rewrite."""
    by = staging.groupBy(F.trunc("date_rptd", "month").alias("report_month"), F.col("_metadata.file_name").alias("file"))
    return by.agg(F.count(F.lit(1)).alias("rows"))


def with_new_ids(rows: DataFrame, staging: DataFrame | None = None, base=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging-shaped rows (and the columns ``keep``) with fresh unique ids above the table's current maximum.

    ``monotonically_increasing_id`` is unique without a global sort. The base
    is either given (a stream computes it once at start) or a scalar subquery
    over the table's ``id`` column, the only column that query reads.
    """
    if base is None:
        base = staging.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    else:
        base = F.lit(int(base))
    out = rows.withColumn("id", base + F.monotonically_increasing_id() + 1)
    return out.select("id", F.lit(None).cast("int").alias("_c0"), *BUSINESS_COLUMNS, *keep)


def append(rows: DataFrame, location: str) -> None:
    """Append staging-shaped rows to the table folder."""
    conform(rows, STAGING_SCHEMA).write.mode("append").parquet(location)


def compact(staging: DataFrame) -> DataFrame:
    """Keep the earliest copy (smallest id) of each group of rows equal in the business columns."""
    return earliest_copies(staging.select(*STAGING_COLUMNS), "id").select(*STAGING_COLUMNS)


def snapshot(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a typed Parquet snapshot and read it back."""
    df.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
