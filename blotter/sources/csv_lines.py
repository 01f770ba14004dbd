"""CSV extract files stored as lines: parse, type and infer.

Each line row carries its file name and 1-based line number. Line 1 of a file
is its header. Parsing is a pure column expression per line (no driver-side
reading), so files of any size parse in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.lookup_bounds import HEADER_BROADCAST_MAX_ROWS
from blotter.operators.lookup import bounded_broadcast
from blotter.schema import BUSINESS_COLUMNS, BUSINESS_TYPES
from blotter.sources.feed import NUMBER_TEXT, typed_value

# One field: a quoted value (doubled quotes inside) or text without quotes or commas.
# Possessive repeats never step back, so a field may be of any length.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
LINE_PATTERN = rf"\A(?:{FIELD})(?:,(?:{FIELD}))*+\z"


def split_fields(line: Column) -> Column:
    """Array of raw fields; each field is matched after a leading comma."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble inner quotes; empty is null."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def parse_lines(lines: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Classify every line and split data lines into string columns.

    ``_status`` is ``header`` (line 1 or a repeat of it), ``empty``,
    ``malformed`` (unterminated quote, stray quote or more fields than the
    header) or ``ok``. A short line gets nulls for its missing trailing fields.
    The header row of each file is joined back to its lines; headers are
    broadcast when their count is within a proven bound, else shuffled.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("_header_line"), split_fields(F.col("line")).alias("_header")
    )
    joined = lines.join(bounded_broadcast(headers, HEADER_BROADCAST_MAX_ROWS), "file_name", "left")
    fields = split_fields(F.col("line"))
    well_formed = F.col("line").rlike(LINE_PATTERN)
    status = (
        F.when((F.col("line_no") == 1) | (F.col("line") == F.col("_header_line")), "header")
        .when(F.col("line") == "", "empty")
        .when(F.col("_header").isNull(), "no_header")
        .when(~well_formed | (F.size(fields) > F.size("_header")), "malformed")
        .otherwise("ok")
    )
    out = joined.withColumn("_fields", fields).withColumn("_status", status)
    values = [
        unquote(F.try_element_at(F.col("_fields"), F.array_position(F.col("_header"), F.lit(c)).cast("int"))).alias(c)
        for c in columns
    ]
    return out.select("file_name", F.col("line_no").cast("bigint"), "line", "_status", *values)


def string_rows(lines: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Data rows: ``file_name``, ``line_no`` and one string column per header name."""
    return parse_lines(lines, columns).where(F.col("_status") == "ok").select("file_name", "line_no", *columns)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines skipped as malformed (or without a header), for inspection."""
    return parse_lines(lines).where(F.col("_status").isin("malformed", "no_header")).select(
        "file_name", "line_no", "line", F.col("_status").alias("reason")
    )


def typed_rows(rows: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Cast the string columns to the staging types; a failed cast is null."""
    return rows.select(*[typed_value(F.col(c), BUSINESS_TYPES[c]).alias(c) for c in columns])


DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def infer_types(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Narrowest type per column that every non-null value parses as.

    Tried in order: int, bigint, double, date (``YYYY-MM-DD``), else string.
    One aggregate row (five counts per column) comes back to the driver.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.count(x.try_cast("int")).alias(f"i{i}"),
            F.count(x.try_cast("bigint")).alias(f"l{i}"),
            F.count_if(x.rlike(NUMBER_TEXT) & x.try_cast("double").isNotNull()).alias(f"d{i}"),
            F.count_if(x.rlike(DATE_TEXT) & x.try_cast("date").isNotNull()).alias(f"t{i}"),
        ]
    r = rows.agg(*aggs).first()
    types = {}
    for i, c in enumerate(columns):
        n = r[f"n{i}"]
        if n == 0:
            types[c] = "string"
        elif r[f"i{i}"] == n:
            types[c] = "int"
        elif r[f"l{i}"] == n:
            types[c] = "bigint"
        elif r[f"d{i}"] == n:
            types[c] = "double"
        elif r[f"t{i}"] == n:
            types[c] = "date"
        else:
            types[c] = "string"
    return types


def inferred_rows(rows: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """String rows cast to the types inferred from their values."""
    types = infer_types(rows, columns)
    keep = [c for c in rows.columns if c not in columns]
    return rows.select(*keep, *[F.col(c).try_cast(types[c]).alias(c) for c in columns])
