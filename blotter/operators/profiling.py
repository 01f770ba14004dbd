"""Data-quality profiles: shape, schema, nulls, distinct values, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.schema import BUSINESS_COLUMNS, type_name


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def column_info(df: DataFrame) -> DataFrame:
    """Name, type and non-null count of every column, in table order (one scan)."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def null_percent(df: DataFrame) -> DataFrame:
    """``100 * nulls / rows`` per column, ranked most-null first (ties by name)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.lit(100.0) * F.col(f"z{i}") / F.nullif(F.col("rows"), F.lit(0))).alias("null_percent"),
        )
        for i, c in enumerate(df.columns)
    ]
    out = counts.select(F.inline(F.array(*rows)))
    # The ranked set has one row per column, so a global window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.desc("null_percent"), F.asc("column_name")))
    return out.withColumn("rank", rank.cast("int"))


def distinct_counts(df: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Exact number of distinct non-null values per column.

    Rows are unpivoted to ``(column_name, value)`` pairs and made distinct with
    a partial aggregate, so each executor ships only its distinct pairs.
    Duplicate rows cannot change the result, so no row dedup is needed first.
    """
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    ).distinct()
    return pairs.groupBy("column_name").agg(F.count("value").cast("bigint").alias("distinct_values"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    One aggregate over the table. ``percentile`` is exact and interpolates
    linearly at position ``p * (n - 1)``; its partial state is a value -> count
    map, so it is bounded by the number of distinct values, not rows.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    summary = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("q50"),
            F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return summary.select(F.inline(F.array(*rows)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value of each column; null is a group of its own."""
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    )
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def span_summary(df: DataFrame, date_col: str) -> DataFrame:
    """First and last date, days between (no +1), total and whole rows per day."""
    s = df.where(F.col(date_col).isNotNull()).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("total"),
    )
    days = F.datediff("last_date", "first_date")
    return s.select(
        "first_date",
        "last_date",
        days.cast("int").alias("days"),
        F.col("total").cast("bigint").alias("total"),
        F.when(days != 0, F.floor(F.col("total") / days)).cast("bigint").alias("per_day"),
    )


def non_empty_columns(df: DataFrame) -> DataFrame:
    """Columns with at least one non-null value, in table order: (position, column_name)."""
    info = column_info(df).where(F.col("non_null") > 0)
    pos = F.row_number().over(Window.orderBy("position"))
    return info.select(pos.cast("int").alias("position"), "column_name")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that are null in every row.

    The kept schema depends on the data, so one aggregate row (one count per
    column) is brought to the driver to decide it.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] > 0])


def conflicting_versions(incidents: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys with two or more distinct rows and the columns that differ among them.

    A column differs when its min and max differ or when it is null in some but
    not all versions. These are all partial aggregates, so a key with very many
    versions is reduced on the map side.
    """
    others = [c for c in columns if c != key]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"nn{i}")]
    g = incidents.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    index = {c: i for i, c in enumerate(others)}
    flags = [
        F.when(
            (F.col(f"lo{index[c]}") != F.col(f"hi{index[c]}"))
            | ((F.col(f"nn{index[c]}") > 0) & (F.col(f"nn{index[c]}") < F.col("versions"))),
            F.lit(c),
        )
        for c in sorted(others)
    ]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return g.select(key, F.col("versions").cast("int").alias("versions"), differing.alias("columns"))
