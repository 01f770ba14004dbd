"""Map cells, modus operandi codes, the weekly rhythm, and forecasts of months held out."""

import datetime as dt

import pytest

from blotter.jobs import cleaning
from blotter.plans import forecasting


@pytest.fixture(scope="module")
def monthly_rows(spark):
    """Five years of made-up incidents in area 01, and three months in area 02."""
    months = [dt.date(2018 + k // 12, k % 12 + 1, 1) for k in range(60)]
    rows = [("01", m) for k, m in enumerate(months) for _ in range(10 + k % 12)] + [("02", m) for m in months[:3]]
    return spark.createDataFrame(rows, "area string, date_occ date")


def test_held_out_months_do_not_reach_the_model(spark, monthly_rows):
    found = {r.period: r for r in forecasting.holdout(monthly_rows).collect()}
    assert sorted(found) == [dt.date(2022, m, 1) for m in range(5, 12)]
    assert all(r.area == "01" and r.actual == r.naive == 9 + r.period.month for r in found.values())
    more = monthly_rows.unionByName(monthly_rows.where("date_occ >= '2022-05-01'"))
    assert {r.period: r.predictions for r in forecasting.holdout(more).collect()} == {p: r.predictions for p, r in found.items()}


def test_area_rates(spark, monthly_rows):
    people = spark.createDataFrame([("01", 2018, 50_000), ("01", 2019, 0)], "area string, year int, population long")
    rows = {r.period: r for r in forecasting.area_rates(monthly_rows, people).where("area = '01'").collect()}
    assert len(rows) == 59 + 7
    first = rows[dt.date(2018, 1, 1)]
    assert (first.month_year, first.sl_no, first.crime_count, first.crime_rate) == ("Jan-2018", 0, 10, 20.0)
    assert rows[dt.date(2019, 1, 1)].crime_rate is None and rows[dt.date(2020, 1, 1)].population is None


def test_warehouse_names(spark, sf001, scratch):
    found = cleaning.warehouse_publish(spark, sf001, scratch)
    assert found.columns[:7] == ["Dr_No", "Date_Reported", "Date_Occurred", "Time_Occurred", "Hour_Occurred", "Area_Code", "Area_Name"]
    assert {"Part_1_2", "Delay", "Time_Slot"} <= set(found.columns)
    assert found.count() == cleaning.clean_incidents(spark, sf001).count()
