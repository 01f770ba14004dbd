"""Sketch-based estimates: distinct counts, quantiles and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass.

    Values are stacked into ``(column_name, value)`` pairs and grouped by
    column, so each task keeps one fixed-size sketch per column whatever the
    data size, and the generated aggregation code stays small.
    """
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns]))
    )
    est = pairs.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).cast("bigint").alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(est, "column_name", "left").select("column_name", F.coalesce("approx_distinct", F.lit(0)).alias("approx_distinct"))


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    measures: dict,
    probs: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group and measure: exact ``n`` and Greenwald-Khanna quantile estimates.

    ``measures`` maps a measure name to ``(value column, filter column)``; each
    measure is stacked into long form so one aggregate serves all of them. The
    rank error is at most ``n / accuracy``.
    """
    long = df.select(
        *group,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("measure"), F.when(keep, value.cast("double")).alias("_x"))
                    for name, (value, keep) in measures.items()
                ]
            )
        ),
    ).where(F.col("_x").isNotNull())
    for g in group:
        long = long.where(F.col(g).isNotNull())
    pa = F.percentile_approx("_x", F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    agg = long.groupBy(*group, "measure").agg(F.count(F.lit(1)).alias("n"), pa.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select(*group, "measure", F.inline(pairs), "n").select(
        *group, "measure", F.col("p").cast("double"), F.col("n").cast("bigint"), F.col("value").cast("double")
    )


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Values whose share of rows is at least ``support``, with their counts.

    Counting is a partial aggregate (one running count per value and task), so
    a value holding a large share of the rows is combined before the shuffle;
    the counts it reports are exact, inside any error bound. The total is the
    sum of the per-value counts (null included), taken over the aggregated
    table, so the input is read and shuffled once.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("est_n"))
    total = F.sum("est_n").over(Window.partitionBy())
    kept = counts.withColumn("_total", total).where(F.col(column).isNotNull() & (F.col("est_n") >= F.lit(support) * F.col("_total")))
    return kept.select(column, F.col("est_n").cast("bigint"))
