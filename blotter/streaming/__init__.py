"""Structured Streaming jobs: feed ingest, daily counts and current reports.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder and writes with ``foreachBatch`` into tables whose
per-batch output is keyed by the batch id, so a batch replayed after a crash
overwrites its own earlier attempt instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import has_parquet

__all__ = ["file_stream", "has_parquet"]


def file_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` (optionally only names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
