"""Counts, rankings, shares, grids, histograms and densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], dropna: bool = False, n: str = "n") -> DataFrame:
    """Rows per combination of ``keys``; with ``dropna`` rows with a null key are skipped."""
    if dropna:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def top_k(counts: DataFrame, key: str, k: int, n: str = "n", rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``n``, ties by ``key`` ascending, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged in one task,
    so only ``k`` rows per partition move.
    """
    top = counts.orderBy(F.desc(n), F.asc(key)).limit(k)
    r = F.row_number().over(Window.orderBy(F.desc(n), F.asc(key))).cast("int")
    return top.select(r.alias(rank), key, n)


def top_values(counts: DataFrame, key: str, k: int, n: str = "n") -> DataFrame:
    """Just the key column of :func:`top_k` (input to a semi join)."""
    return counts.orderBy(F.desc(n), F.asc(key)).limit(k).select(key)


def keep_top_values(df: DataFrame, key: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among its ``k`` most frequent values.

    The top-k list has at most ``k`` rows, so it is broadcast into a semi join.
    """
    top = top_values(count_by(df, [key], dropna=True), key, k)
    return df.join(F.broadcast(top), key, "left_semi")


def pareto(counts: DataFrame, key: str, percent: int = 75, n: str = "n") -> DataFrame:
    """Most frequent values that together stay within the first ``percent``.

    The running sum is compared as integers (``100 * cum_n <= percent * total``),
    so the row that crosses the line is excluded. The window spans the distinct
    values of ``key`` (one row each), not the fact rows.
    """
    order = Window.orderBy(F.desc(n), F.asc(key))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        key,
        n,
        F.sum(n).over(running).alias("cum_n"),
        F.sum(n).over(Window.partitionBy()).alias("total"),
    )
    return ranked.where(F.col("cum_n") * 100 <= F.col("total") * percent).select(
        "rank",
        key,
        n,
        (F.lit(100.0) * F.col(n) / F.col("total")).alias("share"),
        (F.lit(100.0) * F.col("cum_n") / F.col("total")).alias("cum_share"),
    )


def share_of_total(counts: DataFrame, n: str = "n", out: str = "percent") -> DataFrame:
    """``100 * n / sum(n)`` over the whole (already aggregated) table.

    A window over the aggregated rows, so the input behind them is not
    computed a second time for the total.
    """
    return counts.withColumn(out, F.lit(100.0) * F.col(n) / F.sum(n).over(Window.partitionBy()))


def share_within(counts: DataFrame, group: Sequence[str], n: str = "n", out: str = "share") -> DataFrame:
    """Fraction of each row's ``n`` within its group."""
    w = Window.partitionBy(*group)
    return counts.withColumn(out, F.col(n) / F.sum(n).over(w))


def complete_grid(
    counts: DataFrame,
    row_keys: Sequence[str],
    col_key: str,
    col_values: Sequence,
    n: str = "n",
    fill=0,
) -> DataFrame:
    """Every ``(row, column)`` cell for the rows present, missing cells ``fill``.

    The column domain is a short literal list, so it is expanded with
    ``explode`` on each distinct row key rather than a cross join.
    """
    rows = counts.select(*row_keys).distinct()
    values = F.array(*[F.lit(v) for v in col_values])
    grid = rows.select(*row_keys, F.explode(values).alias(col_key))
    out = grid.join(counts, [*row_keys, col_key], "left")
    return out.withColumn(n, F.coalesce(F.col(n), F.lit(fill)))


def pivot_counts(counts: DataFrame, row_keys: Sequence[str], col_key: str, col_values: Sequence, names: Sequence[str], n: str = "n") -> DataFrame:
    """Long counts to a matrix with an explicit column list; empty cells are null."""
    wide = counts.groupBy(*row_keys).pivot(col_key, list(col_values)).agg(F.sum(n))
    return wide.select(*row_keys, *[F.col(str(v)).cast("bigint").alias(name) for v, name in zip(col_values, names)])


def unpivot_matrix(matrix: DataFrame, ids: Sequence[str], values: Sequence[str], var: str, value: str) -> DataFrame:
    """Matrix back to long form, one row per cell; empty cells are kept as null."""
    return matrix.unpivot(list(ids), list(values), var, value)


def histogram(df: DataFrame, value: str, group: Sequence[str], start: int, stop: int, width: int) -> DataFrame:
    """Counts in bins ``[start, start+width)`` .. with the last bin closed at ``stop``.

    Values outside ``[start, stop]`` fall in no bin.
    """
    x = F.col(value)
    last = stop - width
    b = F.least(F.floor((x - start) / width) * width + start, F.lit(last)).cast("int")
    inside = df.where((x >= start) & (x <= stop))
    return inside.groupBy(*group, b.alias("bin_start")).agg(F.count(F.lit(1)).alias("n"))


def kernel_density(
    df: DataFrame,
    value: str,
    group: Sequence[str],
    points: int = 200,
    scale: float = 1.0,
) -> DataFrame:
    """Gaussian kernel density per group on ``points`` even points from min to max.

    Bandwidth is Scott's rule ``s * n^(-1/5)`` with ``s`` the sample standard
    deviation; ``scale`` multiplies the density (a bin width turns it into
    counts per bin). The data are first reduced to ``(group, value, count)``,
    so the grid is joined to distinct values, not to rows.
    """
    x = F.col(value).cast("double")
    hist = df.groupBy(*group, x.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    stats = (
        hist.groupBy(*group)
        .agg(
            F.sum("_c").alias("_n"),
            F.min("_v").alias("_lo"),
            F.max("_v").alias("_hi"),
            (F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("_mean"),
            F.sum(F.col("_c") * F.col("_v") * F.col("_v")).alias("_ss"),
        )
        .withColumn("_var", (F.col("_ss") - F.col("_n") * F.col("_mean") * F.col("_mean")) / (F.col("_n") - 1))
        .where((F.col("_n") >= 2) & (F.col("_var") > 0))
        .withColumn("_h", F.sqrt("_var") * F.pow(F.col("_n"), F.lit(-0.2)))
    )
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    grid = stats.select(
        *group, "_h", "_lo", step.alias("_step"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("age", F.col("_lo") + F.col("point") * F.col("_step"))
    joined = grid.join(hist, list(group), "inner")
    u = (F.col("age") - F.col("_v")) / F.col("_h")
    kernel = F.col("_c") * F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    dens = joined.groupBy(*group, "point", "age", "_h").agg(F.sum(kernel).alias("_k"))
    return dens.select(*group, F.col("point").cast("int"), "age", (F.lit(float(scale)) * F.col("_k") / F.col("_h")).alias("density"))


def top_k_with_rest(counts: DataFrame, key: str, k: int, rest_label: str, n: str = "n") -> DataFrame:
    """Top ``k`` values plus one ``rest_label`` row with everything else (present even when 0)."""
    ranked = counts.withColumn("_r", F.row_number().over(Window.orderBy(F.desc(n), F.asc(key))))
    head = ranked.where(F.col("_r") <= k).select(F.col("_r").cast("int").alias("rank"), key, n)
    rest = ranked.agg(F.coalesce(F.sum(F.when(F.col("_r") > k, F.col(n))), F.lit(0)).cast("bigint").alias(n)).select(
        F.lit(k + 1).cast("int").alias("rank"), F.lit(rest_label).alias(key), n
    )
    return head.unionByName(rest)
