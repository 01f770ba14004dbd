"""Property tests: column expressions against plain-Python versions of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.functions import bins, text, times
from blotter.operators import frequency
from blotter.operators import timeseries as ts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_time(raw):
    if raw is None or not (1 <= len(raw) <= 4 and raw.isascii() and raw.isdigit()):
        return None, None, None
    p = raw.zfill(4)
    h, m = int(p[:2]), int(p[2:])
    if h > 23 or m > 59:
        return None, None, None
    a = h - h % 2
    e = a + 2 if (h % 2 == 1 and h < 23 and m >= 36) else a
    return f"{p[:2]}:{p[2:]}", f"{a}-{a + 2}", f"{e}-{e + 2}"


def py_delay(d):
    if d is None or d < 0:
        return None
    for lo, hi, label in [(0, 0, "Same day"), (1, 1, "1 day"), (2, 2, "2 days"), (3, 7, "3-7 days"), (8, 30, "8-30 days"), (31, 365, "1 month-1 year")]:
        if lo <= d <= hi:
            return label
    return "More than 1 year"


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789a ", min_size=0, max_size=6)), min_size=1, max_size=40))
def test_times_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select("x", times.time_of_day("x").alias("t"), times.time_slot("x").alias("a"), times.time_slot("x", "etl").alias("e")).collect()
    for r in rows:
        assert (r.t, r.a, r.e) == py_time(r.x)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-1000, max_value=5000)), min_size=1, max_size=40))
def test_delay_categories_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    for r in df.select("x", bins.delay_category("x").alias("c")).collect():
        assert r.c == py_delay(r.x)


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZ -'(),*7é", min_size=0, max_size=20), min_size=1, max_size=30))
def test_title_case_matches_str_title(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    for r in df.select("x", text.title_case("x").alias("y")).collect():
        assert r.y == r.x.strip().title()


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=24, max_size=60))
def test_decomposition_adds_up(spark, values):
    start = dt.date(2018, 1, 1)
    rows = [("k", dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, period date, value double")
    out = ts.seasonal_decompose(df, ["key"]).collect()
    assert len(out) == len(values)
    seasonal = {}
    for r in out:
        if r.trend is not None:
            assert abs(r.trend + r.seasonal + r.resid - r.observed) < 1e-9
        seasonal.setdefault(r.period.month, set()).add(round(r.seasonal, 9))
    assert all(len(s) == 1 for s in seasonal.values())
    assert abs(sum(next(iter(s)) for s in seasonal.values())) < 1e-6


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from("xyz")), min_size=1, max_size=50))
def test_shares_sum_to_one(spark, pairs):
    df = spark.createDataFrame(pairs, "g string, c string")
    shares = frequency.share_within(frequency.count_by(df, ["g", "c"]), ["g"]).collect()
    totals = {}
    for r in shares:
        totals[r.g] = totals.get(r.g, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


FIELD_TEXT = st.text(alphabet='ab ,"é\'-', min_size=0, max_size=8)


@SETTINGS
@given(st.lists(st.lists(FIELD_TEXT, min_size=28, max_size=28), min_size=1, max_size=20))
def test_csv_lines_round_trip(spark, records):
    import csv
    import io

    from blotter.schema import BUSINESS_COLUMNS
    from blotter.sources import csv_lines

    def line(values):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(values)
        return buf.getvalue()

    rows = [("f.csv", 1, line(BUSINESS_COLUMNS))] + [("f.csv", i + 2, line(r)) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: tuple(r[c] for c in BUSINESS_COLUMNS) for r in csv_lines.string_rows(df).collect()}
    header = line(BUSINESS_COLUMNS)
    want = {
        i + 2: tuple(v if v != "" else None for v in r)
        for i, r in enumerate(records)
        if line(r) not in ("", header)
    }
    assert got == want
