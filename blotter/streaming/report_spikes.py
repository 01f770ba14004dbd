"""Alerts for days on which an area reports unusually many incidents, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.streaming import file_stream

KEYS = ["area", "date_rptd", "dr_no"]


def start(spark: SparkSession, staging_folder: str, state_dir: str, files_per_batch: int | None = None):
    """Start following staging rows; returns the ``StreamingQuery``.

    Each batch leaves its distinct reports under its own number, so a batch that
    runs again after a stop replaces its first attempt. Reports that come
    again, or late, are counted once and on their day when alerts are read.
    """
    rows = file_stream(spark, staging_folder, spark.read.parquet(staging_folder).schema, files_per_batch=files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*KEYS).dropna().distinct().write.mode("overwrite").parquet(f"{state_dir}/reports/batch={batch_id}")

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()


def alerts(spark: SparkSession, state_dir: str, days: int = 28, deviations: int = 3) -> DataFrame:
    """Days with more reports than the mean of the ``days`` before by over ``deviations`` standard deviations.

    Compared in whole numbers, so that no rounding decides. The first ``days`` of an area give no alerts.
    """
    reports = spark.read.schema("area string, date_rptd date, dr_no string").parquet(f"{state_dir}/reports")
    counts = reports.select(*KEYS).distinct().groupBy("area", F.col("date_rptd").alias("report_date")).agg(F.count(F.lit(1)).alias("n"))
    day = F.unix_date("report_date")
    before = Window.partitionBy("area").orderBy(day).rangeBetween(-days, -1)
    counts = counts.withColumns(
        {
            "s": F.coalesce(F.sum("n").over(before), F.lit(0)),
            "q": F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)),
            "age": day - F.min(day).over(Window.partitionBy("area")),
        }
    )
    above = F.lit(days) * F.col("n") - F.col("s")
    spread = F.lit(days) * F.col("q") - F.col("s") * F.col("s")
    found = counts.where((F.col("age") >= days) & (above > 0) & (above * above > deviations * deviations * spread))
    return found.select("area", "report_date", "n", (F.col("s") / days).alias("mean"))
