"""Runnable jobs: each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``. Jobs that write
(staging appends, compaction, exports, published tables, stream state) write
under the shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.dedup import incidents
from blotter.sources.tables import read_staging, read_table


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir)


def incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows made distinct over the 28 business columns."""
    return incidents(read_staging(spark, data_dir))


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_labels")
