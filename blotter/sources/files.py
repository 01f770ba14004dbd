"""Plain file and JDBC readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.sinks import CSV_TEXT_OPTIONS


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """CSV files with a header row: declared ``schema``, inferred types, or all strings."""
    reader = spark.read.option("header", True).option("multiLine", True).options(**CSV_TEXT_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_jdbc_window(
    spark: SparkSession,
    url: str,
    table: str,
    start,
    end,
    date_column: str = "date_rptd",
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of a JDBC table with ``start <= date_column <= end``, read in parallel.

    The date range splits the read into ``partitions`` range queries, one per
    task, and the same range is applied as a filter, which Spark pushes into
    the database's WHERE clause.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", date_column)
        .option("lowerBound", str(start))
        .option("upperBound", str(end))
        .option("numPartitions", partitions)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.where(F.col(date_column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
