"""One staging table for all loads: versions, failed writes, compaction and backfills."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.jobs import loading
from blotter.schema import BUSINESS_COLUMNS
from blotter.sources.versions import VersionedTable, replace_table

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("date_rptd", T.DateType())])
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def rows(spark, *found):
    return spark.createDataFrame(list(found), SCHEMA)


def values(df):
    return sorted(r.k for r in df.collect())


def test_versions(spark, scratch):
    table = VersionedTable(spark, scratch, SCHEMA, initial=rows(spark, (1, JAN), (2, None)))
    assert values(table.read()) == [1, 2]
    assert values(table.append(rows(spark, (3, FEB), (4, None)))) == [3, 4]
    table.append(rows(spark))
    before = table.read()
    assert {(r.k, r.report_month) for r in before.collect()} == {(1, JAN), (2, None), (3, FEB), (4, None)}
    assert values(table.replace(table.read().where("k > 1"))) == [2, 3, 4]
    assert values(before) == [1, 2, 3, 4]  # a running reader keeps its version
    assert values(VersionedTable(spark, scratch, SCHEMA).read()) == [2, 3, 4]


def test_failed_write_changes_nothing(spark, scratch):
    table = VersionedTable(spark, scratch, SCHEMA)
    assert values(table.read()) == []
    table.append(rows(spark, (1, JAN)))
    broken = rows(spark, (2, JAN)).withColumn("k", F.raise_error(F.lit("made to fail")).cast("long"))
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="made to fail"):
            write(broken)
    assert values(table.read()) == [1]


def test_published_table_survives_a_failed_replacement(spark, scratch):
    assert values(replace_table(rows(spark, (1, JAN)), scratch)) == [1]
    with pytest.raises(Exception, match="made to fail"):
        replace_table(rows(spark, (2, JAN)).withColumn("k", F.raise_error(F.lit("made to fail")).cast("long")), scratch)
    assert values(VersionedTable(spark, scratch, SCHEMA, None).read()) == [1]
    assert values(replace_table(rows(spark, (3, FEB)), scratch)) == [3]


def test_months_are_replaced_alone(spark, scratch):
    table = VersionedTable(spark, scratch, SCHEMA)
    table.replace_months(rows(spark, (1, JAN), (2, FEB)), [JAN, FEB])
    untouched = [f for f in table.version()[2] if f.endswith(str(JAN))]
    table.replace_months(rows(spark, (3, FEB)), [FEB])
    assert values(table.read()) == [1, 3] and untouched[0] in table.version()[2]
    table.replace_months(rows(spark), [FEB])
    assert values(table.read()) == [1]
    with pytest.raises(ValueError, match="other months"):
        table.replace_months(rows(spark, (4, JAN)), [FEB])
    assert values(table.read()) == [1]


def test_compaction_changes_what_loads_read(spark, sf001, scratch):
    table = loading.staging_table(spark, sf001, scratch)
    before = table.read().count()
    compacted = loading.staging_compact(spark, sf001, target=scratch).count()
    assert table.read().count() == compacted < before
    added = loading.api_load(spark, sf001, staging_dir=scratch).count()
    assert table.read().count() == compacted + added
    assert loading.staging_compact(spark, sf001, target=scratch).count() == compacted + added


def test_backfill(spark, sf001, scratch):
    done = sorted(loading.run_backfill(spark, sf001, target=scratch).collect())
    assert sum(r.added for r in done) == loading.api_load(spark, sf001).count() > 0
    staged, clean = loading.staging_table(spark, sf001, scratch).read(), loading.clean_table(spark, scratch).read()
    assert staged.count() == staged.select(*BUSINESS_COLUMNS).distinct().count() == done[-1].staging_rows
    last = done[-1]
    assert last.state == "success" and clean.where(F.col("report_month").isin([F.lit(m) for m in last.months])).count() == last.month_rows
    assert [(r.state, r.added, r.months, r.month_rows) for r in loading.run_backfill(spark, sf001, target=scratch).collect()] == [(r.state, 0, [], 0) for r in done]


def test_incomplete_window_changes_no_table(spark, scratch, sf001):
    """Two made-up windows: one lacks its second page, the other has no count."""
    from blotter.plans import monthly

    answers = [("count", "2024-02-01", None, 200, '[{"count": "300"}]'), ("data", "2024-02-01", 0, 200, '[{"dr_no": "a"}]'), ("data", "2024-03-01", 0, 200, '[{"dr_no": "b"}]')]
    pages = spark.createDataFrame(answers, "kind string, window_end string, page_no int, status_code int, body string")
    table, clean = loading.staging_table(spark, sf001, scratch), loading.clean_table(spark, scratch)
    done = monthly.backfill(pages, table, clean, loading.code_labels(spark, sf001), f"{scratch}/parsed")
    assert [r[1:4] for r in done] == [("failed", 0, [])] * 2
    assert table.version()[0] == clean.version()[0] == 0
