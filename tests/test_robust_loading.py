"""Long fields, malformed values, retried loads, folder tables and empty reports."""

import pytest
from pyspark.sql import functions as F

from blotter.jobs import loading, streams
from blotter.plans import reports
from blotter.schema import BUSINESS_COLUMNS
from blotter.sources import csv_lines, feed
from blotter.sources.tables import has_parquet, read_table


def test_long_quoted_fields(spark):
    long = "a," * 50_000
    lines = [("f", 1, "x,y"), ("f", 2, f'"{long}",1'), ("f", 3, '"' + '""' * 50_000 + '",2'), ("f", 4, f'"{long},3')]
    rows = csv_lines.parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), ["x", "y"]).orderBy("line_no").collect()
    assert [r._status for r in rows] == ["header", "ok", "ok", "malformed"]
    assert rows[1].x == long and rows[2].x == '"' * 50_000


def test_malformed_values_are_null(spark):
    from pyspark.sql import types as T

    rows = spark.createDataFrame([("2024", "1d"), ("2024-1-5", "NaN"), ("2024-01-05T00:00", "1.5")], "d string, n string")
    found = rows.select(feed.typed_value(F.col("d"), T.DateType()).cast("string"), feed.typed_value(F.col("n"), T.DoubleType())).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None), ("2024-01-05", 1.5)]
    codes = spark.createDataFrame([("1D",), ("2F",)], "code string")
    assert csv_lines.infer_types(codes, ["code"]) == {"code": "string"}


def test_unreadable_tables_are_errors(spark, scratch):
    assert not has_parquet(spark, f"{scratch}/absent")
    spark.range(1).write.parquet(f"{scratch}/t/a=1")
    spark.range(1).write.parquet(f"{scratch}/t/a=1/b=2")
    with pytest.raises(Exception, match="CONFLICTING|onflicting"):
        has_parquet(spark, f"{scratch}/t") and spark.read.parquet(f"{scratch}/t").count()


def test_streams_read_folder_tables(spark, sf001, scratch):
    for name in ("crime_staging", "feed_pages"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_daily_counts, streams.stream_feed_ingest):
        one, many = job(spark, sf001), job(spark, scratch)
        assert one.count() == many.count() > 0


def test_descent_shares_of_no_incidents(spark, sf001):
    incidents = read_table(spark, sf001, "crime_staging").where("id < 0")
    rows = reports.descent_shares(incidents, read_table(spark, sf001, "code_labels")).collect()
    assert all(r.percent == 0 for r in rows)
