"""Responses of the paged incident API: parse, validate, quarantine, plan pages.

A response row carries the request (kind, window, page, offset, limit), its
HTTP status and the body text. Bodies are parsed with a declared schema,
never inferred, so a bad page cannot change the types of good ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import BUSINESS_COLUMNS, BUSINESS_TYPES, RAW_TEXT_SCHEMA

RECORDS_SCHEMA = T.ArrayType(RAW_TEXT_SCHEMA)
COUNT_SCHEMA = T.ArrayType(T.StructType([T.StructField("count", T.StringType())]))
# Standard JSON only: no single-quoted strings, no NaN or Infinity tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Forms that casts alone would let through: `2024` and `2024-1-5` as dates, `1d` and `NaN` as numbers.
DATE_PREFIX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """Cast API text to a staging type; dates use the ``YYYY-MM-DD`` prefix; failures are null."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(DATE_PREFIX), F.substring(text, 1, 10).try_cast("date"))
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast(data_type))


def typed_columns(prefix: str = "") -> list[Column]:
    """The 28 business columns cast from the text fields ``prefix + name``."""
    return [typed_value(F.col(prefix + c), BUSINESS_TYPES[c]).alias(c) for c in BUSINESS_COLUMNS]


def _array_body(body: Column) -> Column:
    """Text that opens and closes as one JSON array (a cut-off body fails this)."""
    return F.ltrim(body).startswith("[") & F.rtrim(body).endswith("]")


def parse_records(body: Column) -> Column:
    return F.from_json(body, RECORDS_SCHEMA, JSON_OPTIONS)


def parse_count(body: Column) -> Column:
    return F.from_json(body, COUNT_SCHEMA, JSON_OPTIONS)


def with_records(pages: DataFrame) -> DataFrame:
    """Add ``_records`` (parsed body) and ``_good`` (a usable data page)."""
    parsed = parse_records(F.col("body"))
    good = (
        (F.col("kind") == "data")
        & (F.col("status_code") == 200)
        & _array_body(F.col("body"))
        & parsed.isNotNull()
        & F.forall(parsed, lambda r: r.isNotNull())
    )
    return pages.withColumn("_records", parsed).withColumn("_good", F.coalesce(good, F.lit(False)))


def raw_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every good data page, values as received (text).

    ``keep`` names page columns carried along (``request_id``, ``fetched_at``...);
    ``pos`` is the record's 0-based position in the body.
    """
    keep = keep or []
    good = with_records(pages).where("_good")
    exploded = good.select(*keep, F.posexplode("_records").alias("pos", "_r"))
    return exploded.select(*keep, F.col("pos").cast("int"), *[F.col(f"_r.{c}").alias(c) for c in BUSINESS_COLUMNS])


def feed_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed records of every good page: ``keep`` columns, ``pos`` and the 28 business columns."""
    keep = keep if keep is not None else ["request_id"]
    raw = raw_records(pages, keep)
    return raw.select(*keep, "pos", *typed_columns())


def _valid_count(body: Column) -> Column:
    parsed = parse_count(body)
    first = F.try_element_at(parsed, F.lit(1))
    return (
        _array_body(body)
        & parsed.isNotNull()
        & (F.size(parsed) == 1)
        & first.isNotNull()
        & F.coalesce(first["count"].rlike(r"\A[0-9]+\z"), F.lit(False))
    )


def with_status(pages: DataFrame) -> DataFrame:
    """Add ``reason``: ``http_status``, ``invalid_json`` or null for a usable response."""
    records = parse_records(F.col("body"))
    data_ok = _array_body(F.col("body")) & records.isNotNull() & F.forall(records, lambda r: r.isNotNull())
    shape_ok = F.when(F.col("kind") == "count", _valid_count(F.col("body"))).otherwise(data_ok)
    reason = F.when(F.col("status_code") != 200, "http_status").when(~F.coalesce(shape_ok, F.lit(False)), "invalid_json")
    return pages.withColumn("reason", reason)


def quarantine(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Responses that yield no usable records, with the reason."""
    bad = with_status(pages).where(F.col("reason").isNotNull())
    cols = [
        "request_id",
        "run_id",
        "kind",
        F.try_to_date("window_end", "yyyy-MM-dd").alias("window_end"),
        F.col("page_no").cast("int"),
        F.col("status_code").cast("int"),
        "reason",
    ]
    if keep_body:
        cols += ["fetched_at", "body"]
    return bad.select(*cols)


def good_counts(pages: DataFrame) -> DataFrame:
    """Usable count responses with their record count as ``announced``."""
    counts = pages.where((F.col("kind") == "count") & (F.col("status_code") == 200) & _valid_count(F.col("body")))
    return counts.withColumn("announced", F.try_element_at(parse_count(F.col("body")), F.lit(1))["count"].try_cast("bigint"))


def announced_counts(pages: DataFrame) -> DataFrame:
    """Per window_end: the record count of the latest valid status-200 count response."""
    latest = good_counts(pages).groupBy(F.try_to_date("window_end", "yyyy-MM-dd").alias("window_end")).agg(
        F.max_by("announced", F.struct("fetched_at", "request_id")).alias("announced")
    )
    return latest


def page_plan(pages: DataFrame, size: int = 50_000) -> DataFrame:
    """Overlapping pages that fetch each announced window.

    Pages ``b = 0 .. N // size``; with ``e = floor(0.1 * size)`` page ``b``
    starts at ``b * size - e`` (0 for the first) and asks for ``size + 2e`` rows.
    """
    e = int(0.1 * size)
    counts = pages.where((F.col("kind") == "count") & (F.col("status_code") == 200) & _valid_count(F.col("body")))
    n = F.try_element_at(parse_count(F.col("body")), F.lit(1))["count"].try_cast("bigint")
    planned = counts.select(
        "request_id",
        F.try_to_date("window_end", "yyyy-MM-dd").alias("window_end"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(n / size).cast("bigint"))).alias("b"),
    )
    offset = F.when(F.col("b") == 0, F.lit(0)).otherwise(F.col("b") * size - e)
    return planned.select(
        "request_id",
        "window_end",
        F.col("b").cast("int").alias("page_no"),
        offset.cast("bigint").alias("page_offset"),
        F.lit(size + 2 * e).cast("int").alias("page_limit"),
    )


def window_records(pages: DataFrame) -> DataFrame:
    """Distinct typed records per window_end over all good pages of all tries."""
    recs = feed_records(pages, keep=["window_end"]).drop("pos")
    recs = recs.withColumn("window_end", F.try_to_date("window_end", "yyyy-MM-dd"))
    return recs.dropDuplicates(["window_end", *BUSINESS_COLUMNS])


def completeness(pages: DataFrame) -> DataFrame:
    """Announced versus distinct received records per window_end."""
    windows = pages.select(F.try_to_date("window_end", "yyyy-MM-dd").alias("window_end")).distinct()
    raw = raw_records(pages, keep=["window_end"]).drop("pos")
    raw = raw.withColumn("window_end", F.try_to_date("window_end", "yyyy-MM-dd"))
    distinct = raw.dropDuplicates(["window_end", *BUSINESS_COLUMNS])
    received = distinct.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("received"), F.count_distinct("dr_no").alias("distinct_reports")
    )
    out = windows.join(announced_counts(pages), "window_end", "left").join(received, "window_end", "left")
    return out.select(
        "window_end",
        F.col("announced").cast("bigint"),
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("distinct_reports", F.lit(0)).cast("bigint").alias("distinct_reports"),
    ).withColumn("shortfall", (F.col("announced") - F.col("received")).cast("bigint")).withColumn(
        "complete", F.col("shortfall") <= 0
    )
