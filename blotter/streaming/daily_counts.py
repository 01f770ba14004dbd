"""Incidents per occurrence day, maintained while staging rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import BUSINESS_COLUMNS
from blotter.streaming import file_stream


def start(spark: SparkSession, staging_folder: str, state_dir: str, pattern: str | None = None, files_per_batch: int | None = None):
    """Start the counting stream; returns the ``StreamingQuery``.

    Rows are deduplicated over the business columns in streaming state, so a
    copy that arrives after its twin does not count again. No watermark is
    set: late reports for long-past days must still count, so the dedup state
    keeps every distinct incident (use the RocksDB state store provider to
    hold it on disk). The per-day counts are small (one row per day) and are
    rewritten in full each batch.
    """
    reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    schema = reader.parquet(staging_folder).schema
    rows = file_stream(spark, staging_folder, schema, pattern, files_per_batch)
    counts = (
        rows.select(*BUSINESS_COLUMNS)
        .dropDuplicates(BUSINESS_COLUMNS)
        .where(F.col("date_occ").isNotNull())
        .groupBy(F.col("date_occ").alias("date_occurred"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/daily_counts")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/daily_counts").select("date_occurred", F.col("crime_count").cast("bigint"))
