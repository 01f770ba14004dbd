"""Current version of each report, upserted from streamed API records.

The table is merge-on-read: a base snapshot plus one change set per batch,
each row carrying its version order. Reading the table keeps, per report
number, the row with the latest order, which is the merge; ``compact``
folds the change sets into a new base snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.upsert import latest_versions
from blotter.schema import BUSINESS_COLUMNS
from blotter.sources import feed
from blotter.streaming import file_stream, has_parquet

ORDER = ["_src", "_fetched_at", "_request_id", "_pos"]
EPOCH = dt.datetime(1900, 1, 1)


def staged_versions(staging: DataFrame) -> DataFrame:
    """Staging rows as versions: older than any feed record, ordered by id."""
    return staging.select(
        *BUSINESS_COLUMNS,
        F.lit(0).alias("_src"),
        F.lit(EPOCH).cast("timestamp_ntz").alias("_fetched_at"),
        F.lit(-1).cast("bigint").alias("_request_id"),
        F.col("id").cast("bigint").alias("_pos"),
    )


def feed_versions(pages: DataFrame) -> DataFrame:
    """Records of good pages as versions ordered by (fetched_at, request_id, position)."""
    recs = feed.feed_records(pages, keep=["request_id", "fetched_at"])
    return recs.select(
        *BUSINESS_COLUMNS,
        F.lit(1).alias("_src"),
        F.col("fetched_at").cast("timestamp_ntz").alias("_fetched_at"),
        F.col("request_id").cast("bigint").alias("_request_id"),
        F.col("pos").cast("bigint").alias("_pos"),
    )


def merge(versions: DataFrame) -> DataFrame:
    """Latest version per non-null dr_no, with its order columns."""
    return latest_versions(versions, "dr_no", ORDER, [*BUSINESS_COLUMNS, *ORDER])


def current_reports(staging: DataFrame, pages: DataFrame) -> DataFrame:
    """Batch form: staged rows, then feed records, last version per dr_no wins."""
    merged = merge(staged_versions(staging).unionByName(feed_versions(pages)))
    return merged.select(*BUSINESS_COLUMNS)


def start(
    spark: SparkSession,
    pages_folder: str,
    staging: DataFrame,
    state_dir: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
):
    """Seed the table from staging (once) and start the upsert stream."""
    base_dir = f"{state_dir}/table/base"
    if not has_parquet(spark, base_dir):
        merge(staged_versions(staging)).write.mode("overwrite").parquet(base_dir)
    reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    schema = reader.parquet(pages_folder).schema
    stream = file_stream(spark, pages_folder, schema, pattern, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        winners = merge(feed_versions(batch))
        winners.write.mode("overwrite").parquet(f"{state_dir}/table/changes/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read(spark: SparkSession, state_dir: str) -> DataFrame:
    """The merged table: base snapshot and change sets, latest version per dr_no."""
    versions = spark.read.parquet(f"{state_dir}/table/base")
    changes = f"{state_dir}/table/changes"
    if has_parquet(spark, changes):
        versions = versions.unionByName(spark.read.parquet(changes).drop("batch_id"))
    return merge(versions).select(*BUSINESS_COLUMNS)


def compact(spark: SparkSession, state_dir: str, version: str) -> str:
    """Fold base and change sets into a new snapshot folder ``table/compacted/<version>``."""
    target = f"{state_dir}/table/compacted/{version}"
    versions = spark.read.parquet(f"{state_dir}/table/base")
    changes = f"{state_dir}/table/changes"
    if has_parquet(spark, changes):
        versions = versions.unionByName(spark.read.parquet(changes).drop("batch_id"))
    merge(versions).write.mode("overwrite").parquet(target)
    return target
