"""Stream API responses into staging: each new record appended exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import BUSINESS_COLUMNS, STAGING_COLUMNS
from blotter.sources import feed
from blotter.sources.staging import new_records, with_new_ids
from blotter.schema import STAGING_SCHEMA
from blotter.streaming import file_stream, has_parquet


def _batch_writer(spark: SparkSession, staging: DataFrame, state_dir: str, base_id: int):
    appended_dir = f"{state_dir}/appended"
    quarantine_dir = f"{state_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        feed.quarantine(batch, keep_body=True).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        records = feed.feed_records(batch, keep=[]).drop("pos")
        known = staging.select(*STAGING_COLUMNS)
        base = base_id
        if has_parquet(spark, appended_dir):
            earlier = spark.read.parquet(appended_dir).where(F.col("batch_id") != batch_id).select(*STAGING_COLUMNS)
            known = known.unionByName(earlier)
            # Appended rows are few next to staging, so their max id is cheap to read.
            base = max(base, earlier.agg(F.max("id")).first()[0] or 0)
        fresh = with_new_ids(new_records(records, known), base=base)
        fresh.write.mode("overwrite").parquet(f"{appended_dir}/batch_id={batch_id}")
        batch.unpersist()

    return write


def start(
    spark: SparkSession,
    pages_folder: str,
    staging: DataFrame,
    state_dir: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
):
    """Start the ingest stream; returns the ``StreamingQuery``.

    ``staging`` is the table as it was before the stream started. Good pages
    are parsed with the declared schema; records equal to a staged row or to a
    record appended by an earlier batch are skipped; the rest get new ids and
    are written under ``state_dir/appended/batch_id=N``. Bad responses go to
    ``state_dir/quarantine``. Progress lives in ``state_dir/checkpoint``, so a
    restart resumes after the last committed batch and a replayed batch
    replaces its own earlier output.
    """
    reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    schema = reader.parquet(pages_folder).schema
    stream = file_stream(spark, pages_folder, schema, pattern, files_per_batch)
    # The staging maximum is read once per stream start, not once per batch.
    base_id = staging.agg(F.max("id")).first()[0] or 0
    return (
        stream.writeStream.foreachBatch(_batch_writer(spark, staging, state_dir, base_id))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def appended(spark: SparkSession, state_dir: str) -> DataFrame:
    """Business columns of every record the stream has appended so far."""
    if not has_parquet(spark, f"{state_dir}/appended"):
        return spark.createDataFrame([], STAGING_SCHEMA).select(*BUSINESS_COLUMNS)
    return spark.read.parquet(f"{state_dir}/appended").select(*BUSINESS_COLUMNS)
