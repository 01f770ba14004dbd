"""The paged API source, JDBC window reads, CSV files, unpivot and sampling."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from blotter.operators.frequency import unpivot_matrix
from blotter.operators.sampling import sample_rows
from blotter.plans import reports
from blotter.sources import files, sinks
from blotter.sources.feed import feed_records
from blotter.sources.tables import read_staging, read_table


def test_jdbc_window_read(spark, sf001, scratch):
    url = f"jdbc:derby:{scratch}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    staging = read_staging(spark, sf001).select("id", "dr_no", "date_rptd").where("date_rptd is not null")
    staging.write.jdbc(url, "staging", mode="overwrite", properties=props)
    got = files.read_jdbc_window(spark, url, "staging", "2021-01-01", "2021-01-31", partitions=4, properties=props)
    want = staging.where(F.col("date_rptd").between(F.lit("2021-01-01").cast("date"), F.lit("2021-01-31").cast("date")))
    assert got.count() == want.count() > 0
    assert got.select("id").exceptAll(want.select("id")).count() == 0


def test_csv_files_round_trip(spark, sf001, scratch):
    staging = read_staging(spark, sf001)
    sinks.write_csv_file(staging, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", schema=staging.schema)
    diff = back.exceptAll(staging)
    assert diff.count() == 0, diff.limit(3).collect()
    assert staging.exceptAll(back).count() == 0
    strings = files.read_csv(spark, f"{scratch}/csv")
    assert {t for _, t in strings.dtypes} == {"string"}


def test_csv_keeps_empty_text_and_null_apart(spark, scratch):
    rows = [(1, "", None), (2, None, ""), (3, ' a "b", c ', "x\ny")]
    sinks.write_csv_file(spark.createDataFrame(rows, "k int, a string, b string"), f"{scratch}/csv")
    assert sorted(map(tuple, files.read_csv(spark, f"{scratch}/csv", schema="k int, a string, b string").collect())) == rows


def test_matrix_unpivot_round_trip(spark, sf001):
    from blotter.operators.dedup import incidents

    rows = incidents(read_staging(spark, sf001))
    matrix = reports.year_month_matrix(rows)
    long = unpivot_matrix(matrix, ["year"], reports.MONTH_COLUMNS, "m", "n").where("n is not null")
    daily = rows.where("date_occ is not null").groupBy(F.year("date_occ").alias("year"), F.month("date_occ").alias("month")).count()
    want = {(r.year, r.month): r["count"] for r in daily.collect()}
    got = {(r.year, int(r.m[1:])): r.n for r in long.collect()}
    assert got == want


def test_sample_rows_key_mode_is_stable(spark):
    df = spark.range(20000).withColumn("k", F.col("id") * 7)
    a = sample_rows(df.repartition(3), 0.1, 123, key=["k"])
    b = sample_rows(df.repartition(11), 0.1, 123, key=["k"])
    n = a.count()
    assert abs(n - 2000) <= 4 * (0.09 * 20000) ** 0.5 + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
