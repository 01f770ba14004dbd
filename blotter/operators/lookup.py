"""Joins against small dimension tables (code dictionaries, top-k lists)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.lookup_bounds import DIMENSION_BROADCAST_MAX_ROWS as BROADCAST_MAX_ROWS


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``dim`` only when its row count is proven to be within ``max_rows``.

    The check runs ``limit(max_rows + 1).count()``, which stops reading once the
    bound is passed. Beyond the bound the join stays a shuffle join, where
    adaptive execution can still switch strategy or split skewed partitions.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def code_map(code_labels: DataFrame, list_name: str) -> DataFrame:
    """``(code, label)`` rows of one code list."""
    return (
        code_labels.where(F.col("list_name") == list_name)
        .select("code", "label")
        .dropDuplicates(["code"])
    )


def decode_with(
    df: DataFrame,
    column: str,
    code_labels: DataFrame,
    list_name: str,
    out: str,
    null_label: str | None = "Data Missing",
) -> DataFrame:
    """Add ``out``: the label of ``column`` in one code list.

    Null becomes ``null_label``; a code missing from the list passes through
    unchanged. Codes match exactly.
    """
    codes = bounded_broadcast(
        code_map(code_labels, list_name).withColumnRenamed("code", "_code").withColumnRenamed("label", "_label")
    )
    joined = df.join(codes, F.col(column) == F.col("_code"), "left")
    decoded = F.when(F.col(column).isNull(), F.lit(null_label)).otherwise(F.coalesce(F.col("_label"), F.col(column)))
    return joined.withColumn(out, decoded).drop("_code", "_label")
