"""API pages, CSV lines and the staging table."""

import csv
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from blotter.schema import BUSINESS_COLUMNS, BUSINESS_TYPES, STAGING_COLUMNS
from blotter.sources import csv_lines, feed
from blotter.sources import staging as stg
from blotter.sources.tables import read_staging, read_table

PAGE_COLS = "request_id long, run_id long, kind string, window_start string, window_end string, page_no int, page_offset long, page_limit int, status_code int, fetched_at timestamp_ntz, body string"


def page(rid, kind, body, status=200, window_end="2024-04-01", page_no=0, fetched=None):
    fetched = fetched or dt.datetime(2024, 4, 1, 2, 45, rid)
    return (rid, 1, kind, "2024-03-01", window_end, None if kind == "count" else page_no, None, None, status, fetched, body)


def record(**kw):
    return kw


# The bodies below are made up for the test: one good page, a truncated one,
# an error object with status 200, a rate-limit response and count responses.
GOOD = json.dumps([record(dr_no="1", date_rptd="2024-03-01T00:00:00.000", vict_age="30", lat="34.1"), record(dr_no="2", vict_age="x")])
PAGES = [
    page(1, "count", '[{"count": "250"}]'),
    page(2, "data", GOOD),
    page(3, "data", GOOD[:40]),
    page(4, "data", '{"error": true}'),
    page(5, "data", '{"error": true, "message": "rate limit exceeded"}', status=429),
    page(6, "count", '[{"count": "many"}]'),
    page(7, "data", "[1, 2]"),
]


def pages_df(spark):
    return spark.createDataFrame(PAGES, PAGE_COLS)


def test_feed_records_typed_and_positioned(spark):
    rows = feed.feed_records(pages_df(spark)).orderBy("pos").collect()
    assert [(r.request_id, r.pos, r.dr_no) for r in rows] == [(2, 0, "1"), (2, 1, "2")]
    assert rows[0].date_rptd == dt.date(2024, 3, 1) and rows[0].vict_age == 30 and rows[0].lat == 34.1
    assert rows[1].vict_age is None and rows[1].date_rptd is None


def test_quarantine_reasons(spark):
    got = {r.request_id: r.reason for r in feed.quarantine(pages_df(spark)).collect()}
    assert got == {3: "invalid_json", 4: "invalid_json", 5: "http_status", 6: "invalid_json", 7: "invalid_json"}


def test_page_plan_example(spark):
    plan = feed.page_plan(pages_df(spark), size=100).orderBy("page_no").collect()
    assert [(r.page_offset, r.page_limit) for r in plan] == [(0, 120), (90, 120), (190, 120)]


def test_staging_window_clamps_month_end(spark):
    df = spark.createDataFrame(
        [(i, d) for i, d in enumerate([dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 1), None])],
        "id long, date_rptd date",
    )
    got = sorted(r.date_rptd for r in stg.run_window(df, "2024-03-31").collect())
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def python_csv_rows(lines):
    """Brute-force parse of extract lines with Python's csv module."""
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r)
    out = {}
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r.line_no)
        header_line = next((r.line for r in rows if r.line_no == 1), None)
        if header_line is None:
            continue
        header = next(csv.reader([header_line]))
        for r in rows:
            if r.line_no == 1 or r.line == header_line or r.line == "":
                continue
            try:
                fields = next(csv.reader(io.StringIO(r.line), strict=True))
            except csv.Error:
                continue
            if r.line.count('"') % 2 == 1 or len(fields) > len(header):
                continue
            values = dict(zip(header, fields))
            out[(name, r.line_no)] = tuple((values.get(c) or None) for c in BUSINESS_COLUMNS)
    return out


def test_csv_lines_match_python_csv(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    got = {(r.file_name, r.line_no): tuple(r[c] for c in BUSINESS_COLUMNS) for r in csv_lines.string_rows(lines).collect()}
    assert got == python_csv_rows(lines.collect())


def test_csv_odd_lines(spark):
    header = ",".join(BUSINESS_COLUMNS)
    # Made-up extract lines: quoted commas and quotes, a short line, an
    # unterminated quote, an extra field, a repeated header and an empty line.
    lines = [
        ("f.csv", 1, header),
        ("f.csv", 2, '1,2024-01-02,2024-01-01,5,01,"Area, One","say ""hi"""'),
        ("f.csv", 3, '2,2024-01-02'),
        ("f.csv", 4, '3,"unterminated'),
        ("f.csv", 5, ",".join(["x"] * 29)),
        ("f.csv", 6, header),
        ("f.csv", 7, ""),
        ("f.csv", 8, ',,,,,,,,,,,,,,,,,,,,,,,,,,,'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in csv_lines.parse_lines(df).collect()}
    assert {k: v._status for k, v in parsed.items()} == {
        1: "header", 2: "ok", 3: "ok", 4: "malformed", 5: "malformed", 6: "header", 7: "empty", 8: "ok"
    }
    assert parsed[2].area_name == "Area, One" and parsed[2].rpt_dist_no == 'say "hi"'
    assert parsed[3].date_rptd == "2024-01-02" and parsed[3].date_occ is None
    assert all(parsed[8][c] is None for c in BUSINESS_COLUMNS)
    typed = csv_lines.typed_rows(csv_lines.string_rows(df)).where("dr_no = '1'").first()
    assert typed.date_rptd == dt.date(2024, 1, 2) and typed.time_occ == "5" and typed.area == "01"


def test_new_records_are_null_safe_and_idempotent(spark, scratch):
    staging = spark.createDataFrame([(1, None, "a", None), (2, None, "b", dt.date(2024, 1, 1))], "id long, _c0 int, dr_no string, date_rptd date")
    for c in BUSINESS_COLUMNS:
        if c not in staging.columns:
            staging = staging.withColumn(c, F.lit(None).cast(BUSINESS_TYPES[c]))
    staging = staging.select(*STAGING_COLUMNS)
    records = staging.select(*BUSINESS_COLUMNS).unionByName(
        staging.select(*BUSINESS_COLUMNS).where("dr_no = 'a'").withColumn("dr_no", F.lit("c"))
    )
    fresh = stg.new_records(records.unionByName(records), staging)
    assert [r.dr_no for r in fresh.collect()] == ["c"]
    stg.append(stg.with_new_ids(fresh, staging), scratch)
    grown = staging.unionByName(spark.read.parquet(scratch).select(*STAGING_COLUMNS))
    assert grown.select("id").distinct().count() == 3
    assert stg.new_records(records, grown).count() == 0


def test_ingest_window_twice_appends_nothing(spark, sf001, scratch):
    from blotter.jobs import loading

    first = loading.ingest_window(spark, sf001, staging_dir=scratch)
    assert first.count() > 0
    second = loading.ingest_window(spark, sf001, staging_dir=scratch)
    assert second.count() == 0
    ids = loading.staging_table(spark, sf001, scratch).read().select("id")
    assert ids.distinct().count() == ids.count() == first.count() + read_staging(spark, sf001).count()


def test_staging_create_keeps_rows(spark, sf001, scratch):
    location = f"{scratch}/crime_staging"
    listing = stg.create_staging(spark, "staging_create_test", location)
    assert [(r.position, r.column_name, r.data_type) for r in listing.collect()][:3] == [(1, "id", "bigint"), (2, "_c0", "int"), (3, "dr_no", "string")]
    rows = read_staging(spark, sf001).limit(5)
    rows.write.mode("append").parquet(location)
    spark.catalog.refreshTable("staging_create_test")
    stg.create_staging(spark, "staging_create_test", location)
    assert spark.table("staging_create_test").count() == 5


def test_snapshot_round_trip(spark, sf001, scratch):
    staging = read_staging(spark, sf001)
    back = stg.snapshot(spark, staging, f"{scratch}/snap")
    assert back.schema == staging.schema
    assert back.exceptAll(staging).count() == 0 and staging.exceptAll(back).count() == 0


def test_sample_and_tag(spark, sf001):
    from blotter.jobs import loading

    rows = csv_lines.string_rows(read_table(spark, sf001, "export_lines"))
    n = rows.count()
    out = loading.sample_and_tag(spark, sf001)
    k = out.count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    tags = [r.tag for r in out.select("tag").collect()]
    assert len(set(tags)) == len(tags) and all(len(t) == 32 and int(t, 16) >= 0 and t == t.lower() for t in tags)
    assert out.drop("tag").exceptAll(rows).count() == 0
    again = loading.sample_and_tag(spark, sf001)
    assert sorted(tags) == sorted(r.tag for r in again.select("tag").collect())


def test_touched_months():
    from blotter.plans.monthly import month_before, touched_months

    assert month_before(dt.date(2024, 3, 31)) == dt.date(2024, 2, 29)
    assert month_before(dt.date(2024, 1, 15)) == dt.date(2023, 12, 15)
    assert touched_months("2024-04-01") == [dt.date(2024, 3, 1), dt.date(2024, 4, 1)]


def test_non_standard_json_is_quarantined(spark):
    # Made-up bodies: single quotes, trailing text and a bare NaN are not standard JSON.
    bad = [
        page(11, "data", "[{'dr_no': '1'}]"),
        page(12, "data", GOOD + " trailing"),
        page(13, "data", '[{"dr_no": "1", "lat": NaN}]'),
        page(14, "count", "[{'count': '3'}]"),
    ]
    df = spark.createDataFrame(bad, PAGE_COLS)
    assert {r.request_id: r.reason for r in feed.quarantine(df).collect()} == {
        11: "invalid_json", 12: "invalid_json", 13: "invalid_json", 14: "invalid_json"
    }
    assert feed.feed_records(df).count() == 0


def test_span_summary_of_empty_table_is_one_row(spark):
    from blotter.operators.profiling import span_summary

    empty = spark.createDataFrame([], "d date")
    rows = span_summary(empty, "d").collect()
    assert len(rows) == 1 and rows[0].total == 0 and rows[0].first_date is None


def test_run_window_prunes_report_month_partitions(spark, sf001, scratch):
    staging = stg.by_report_month(read_staging(spark, sf001))
    staging.write.partitionBy(stg.REPORT_MONTH).parquet(f"{scratch}/staging")
    stored = spark.read.parquet(f"{scratch}/staging")
    window = stg.run_window(stored, "2024-03-01")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_month" in plan
    want = stg.run_window(read_staging(spark, sf001), "2024-03-01")
    assert window.select(*STAGING_COLUMNS).exceptAll(want).count() == 0
    assert window.count() == want.count()


def test_new_records_same_on_partitioned_staging(spark, sf001, scratch):
    from blotter.plans import monthly

    pages = read_table(spark, sf001, "feed_pages")
    staging = read_staging(spark, sf001)
    stg.by_report_month(staging).write.partitionBy(stg.REPORT_MONTH).parquet(f"{scratch}/staging")
    stored = spark.read.parquet(f"{scratch}/staging")
    a = monthly.ingest_window(pages, staging, "2024-04-01")
    b = monthly.ingest_window(pages, stored, "2024-04-01")
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_monthly_publish_runs_compose(spark, sf001, scratch):
    from blotter.jobs import loading

    first = loading.monthly_publish(spark, sf001, ds="2024-05-01", target=scratch).count()
    again = loading.monthly_publish(spark, sf001, ds="2024-05-01", target=scratch).count()
    assert first == again > 0
    loading.monthly_publish(spark, sf001, ds="2024-06-01", target=scratch)
    stored = read_staging(spark, sf001).select(*BUSINESS_COLUMNS)
    staged = loading.staging_table(spark, sf001, scratch).read()
    # Windows share their boundary day; a record is staged once across runs.
    assert staged.count() - stored.count() == staged.select(*BUSINESS_COLUMNS).distinct().count() - stored.distinct().count() > 0
    assert staged.select("id").distinct().count() == staged.count()
    clean = loading.clean_table(spark, scratch).read()
    months = {r.report_month for r in clean.select("report_month").distinct().collect()}
    assert months == {dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)}


def test_range_count_ends(spark):
    rows = [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 5)), (3, dt.date(2024, 1, 5)), (4, None)]
    df = spark.createDataFrame(rows, "id long, date_rptd date").withColumn("_c0", F.lit(None).cast("int"))
    for c in BUSINESS_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(BUSINESS_TYPES[c]))
    df = df.select(*STAGING_COLUMNS)

    def counts(a, b):
        r = stg.range_count(df, a, b).first()
        return r.rows, r.incidents

    assert counts(None, None) == (4, 3)
    assert counts("2024-01-02", None) == (2, 1)
    assert counts(None, "2024-01-01") == (1, 1)
    assert counts("2024-01-01", "2024-01-05") == (3, 2)
