"""Incidents: staging rows made distinct over the business columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.schema import BUSINESS_COLUMNS


def incidents(staging: DataFrame) -> DataFrame:
    """Distinct rows over the 28 business columns (nulls equal, text exact).

    The surrogate ``id`` and the file index ``_c0`` are dropped first, so a
    report staged twice counts once. Spark plans this as a partial (map-side)
    aggregate followed by one shuffle, so even one group of copies holding a
    large share of the table collapses before it is shuffled.
    """
    return staging.select(*BUSINESS_COLUMNS).dropDuplicates(BUSINESS_COLUMNS)


def dedup_counts(staging: DataFrame) -> DataFrame:
    """Table shape before and after removing rows equal in all business columns."""
    n_cols = len(staging.columns)
    groups = staging.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicates"),
        F.lit(n_cols).cast("int").alias("columns_before"),
        F.lit(len(BUSINESS_COLUMNS)).cast("int").alias("columns_after"),
    )


def earliest_copies(staging: DataFrame, order_col: str = "id") -> DataFrame:
    """One row per group of rows equal in the business columns: the smallest ``order_col``.

    The aggregate begins before the shuffle, so a hot group of copies is reduced
    there. Plain columns keep it a hash aggregate; a struct would sort all rows.
    """
    others = [c for c in staging.columns if c not in (*BUSINESS_COLUMNS, order_col)]
    kept = staging.groupBy(*BUSINESS_COLUMNS).agg(F.min(order_col).alias(order_col), *[F.min_by(c, order_col).alias(c) for c in others])
    return kept.select(*staging.columns)
