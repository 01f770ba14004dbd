"""Monthly series for many keys at once: build, decompose, forecast, score.

Every operator takes the key columns of the series (an empty list is one
city-wide series). Rows are monthly aggregates, so windows partitioned by the
keys see one short series each and the work spreads over the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import periods


def _key_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def monthly_counts(rows: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """``(keys..., period, n)`` from each key's first to last month, gaps filled with 0.

    Counts are grouped by month directly (a partial aggregate); the calendar of
    each key is generated with ``sequence`` on its min and max month.
    """
    dated = rows.where(F.col(date_col).isNotNull())
    for k in keys:
        dated = dated.where(F.col(k).isNotNull())
    counts = dated.groupBy(*keys, periods.month_period(date_col).alias("period")).agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.groupBy(*keys).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    calendar = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("period"))
    out = calendar.join(counts, [*keys, "period"], "left")
    return out.select(*keys, "period", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def monthly_series(rows: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """:func:`monthly_counts` with the count as a double ``value``."""
    counts = monthly_counts(rows, keys, date_col)
    return counts.select(*keys, "period", F.col("n").cast("double").alias("value"))


def drop_last_period(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each key's final (presumably partial) month."""
    last = F.max("period").over(_key_window(keys))
    return series.withColumn("_last", last).where(F.col("period") < F.col("_last")).drop("_last")


def sequence_number(series: DataFrame, keys: Sequence[str], out: str = "sl_no") -> DataFrame:
    """Zero-based position of each month within its key."""
    w = _key_window(keys).orderBy("period")
    return series.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def seasonal_decompose(series: DataFrame, keys: Sequence[str], value: str = "value", period: int = 12) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    For an even ``period`` the trend is the centred ``period + 1`` point mean
    with half weight at both ends, null for the first and last ``period / 2``
    points. The seasonal part is the mean detrended value per position in the
    season, centred to sum to zero; the residual is the rest. Keys with fewer
    than two full seasons give no rows.
    """
    half = period // 2
    w = _key_window(keys).orderBy("period")
    span = w.rowsBetween(-half, half)
    obs = F.col("observed")
    if period % 2 == 0:
        # Centred 2 x period moving average: both end points get half weight.
        total = F.sum(obs).over(span) - 0.5 * F.lag(obs, half).over(w) - 0.5 * F.lead(obs, half).over(w)
    else:
        total = F.sum(obs).over(span)
    trend = F.when(F.count(obs).over(span) == 2 * half + 1, total / period)
    base = series.select(
        *keys,
        "period",
        F.col(value).cast("double").alias("observed"),
        (F.row_number().over(w) - 1).alias("_t"),
        F.count(F.lit(1)).over(_key_window(keys)).alias("_n"),
    ).where(F.col("_n") >= 2 * period)
    with_trend = base.withColumn("trend", trend).withColumn("_k", F.col("_t") % period)
    means = with_trend.groupBy(*keys, "_k").agg(F.avg(F.col("observed") - F.col("trend")).alias("_m"))
    centred = means.withColumn("seasonal", F.col("_m") - F.avg("_m").over(_key_window(keys))).drop("_m")
    out = with_trend.join(centred, [*keys, "_k"], "left")
    return out.select(
        *keys,
        "period",
        "observed",
        "trend",
        "seasonal",
        (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("resid"),
    )
