"""Read the stored tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import STAGING_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the columns of ``schema`` in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table with its declared column order and types."""
    return conform(read_table(spark, data_dir, "crime_staging"), STAGING_SCHEMA)


def has_parquet(spark: SparkSession, folder: str) -> bool:
    """False when ``folder`` is absent or empty; data that can't be read is an error."""
    try:
        spark.read.parquet(folder).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
