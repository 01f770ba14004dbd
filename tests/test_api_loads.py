"""Staging what the API answered, restarts of failed runs, and the comparison of extracts with staging."""

import json

import pytest

from blotter.jobs import loading
from blotter.plans import quality
from blotter.schema import STAGING_SCHEMA

PAGES = "kind string, window_end string, page_no int, status_code int, body string"


def count(window, n):
    return ("count", window, None, 200, json.dumps([{"count": str(n)}]))


def data(window, page, *reports, status=200, cut=0):
    body = json.dumps([{"dr_no": r, "date_rptd": f"{window}T00:00:00.000", "vict_age": "30"} for r in reports])
    return ("data", window, page, status, body[: len(body) - cut])


def test_second_runs_add_nothing(spark, sf001, scratch):
    assert loading.restart_runs(spark, sf001, scratch).where("state = 'success' AND staged_rows > 0").count() == 1
    assert loading.restart_runs(spark, sf001, scratch).count() == 0
    assert loading.api_load(spark, sf001, scratch).count() > 0
    assert loading.api_load(spark, sf001, scratch).count() == 0
    rows = loading.staging_table(spark, sf001, scratch).read()
    assert rows.count() == rows.select("id").distinct().count()


def test_staging_scan_is_bounded_by_report_dates(spark, sf001, capsys):
    pages = loading.pages(spark, sf001)
    loading.monthly.ingest_window(pages, loading.staging(spark, sf001), "2024-06-01").explain("formatted")
    assert "GreaterThanOrEqual(date_rptd," in capsys.readouterr().out


def test_extracts_against_staging(spark):
    def rows(*pairs):
        values = [tuple({"dr_no": d, "status": s}.get(f.name, 1 if f.name == "id" else None) for f in STAGING_SCHEMA) for d, s in pairs]
        return spark.createDataFrame(values, STAGING_SCHEMA)

    found = quality.reconcile(rows(("1", "AO"), ("1", "AO"), ("2", "AO"), ("2", "IC"), ("3", ""), (None, "AO")), rows(("1", "AO"), ("1", "IC"), ("2", "IC"), ("4", "AO")))
    assert sorted(map(tuple, found.collect())) == [("1", 1, 2, 1, "same"), ("2", 2, 1, 1, "differs"), ("3", 1, 0, 0, "missing")]
