"""Frequency, profiling and sketch operators on small rows the tests build."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import approx, frequency, profiling
from blotter.operators.dedup import dedup_counts, earliest_copies, incidents
from blotter.operators.upsert import latest_versions


def test_pareto_examples(spark):
    df = spark.createDataFrame([("a", 50), ("b", 25), ("c", 15), ("d", 10)], "k string, n long")
    assert [r.k for r in frequency.pareto(df, "k").collect()] == ["a", "b"]
    df2 = spark.createDataFrame([("a", 80), ("b", 20)], "k string, n long")
    assert frequency.pareto(df2, "k").count() == 0


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n long")
    assert [(r.rank, r.k) for r in frequency.top_k(df, "k", 3).collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_top_k_with_rest_present_when_zero(spark):
    df = spark.createDataFrame([("a", 3), ("b", 2)], "k string, n long")
    rows = frequency.top_k_with_rest(df, "k", 5, "Others").orderBy("rank").collect()
    assert [(r.rank, r.k, r.n) for r in rows] == [(1, "a", 3), (2, "b", 2), (6, "Others", 0)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 4, 5, 90, 95, 96]], "x int").withColumn("g", F.lit("g"))
    got = {r.bin_start: r.n for r in frequency.histogram(df, "x", ["g"], 0, 95, 5).collect()}
    assert got == {0: 2, 5: 1, 90: 2}


def test_kernel_density_matches_brute_force(spark):
    ages = [3, 7, 7, 20, 33, 33, 33, 41, 60, 88]
    df = spark.createDataFrame([("F", a) for a in ages], "g string, age int")
    out = frequency.kernel_density(df, "age", ["g"], points=200, scale=5.0).orderBy("point").collect()
    x = np.array(ages, dtype=float)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    want = 5 * np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (h * math.sqrt(2 * math.pi))
    assert len(out) == 200
    assert np.allclose([r.density for r in out], want, rtol=1e-9)
    assert np.allclose([r.age for r in out], grid)


def test_kernel_density_skips_degenerate_groups(spark):
    df = spark.createDataFrame([("A", 5), ("B", 7), ("B", 7)], "g string, age int")
    assert frequency.kernel_density(df, "age", ["g"]).count() == 0


def test_span_summary(spark):
    dates = [dt.date(2020, 1, 1)] * 4 + [dt.date(2020, 1, 2)] * 3 + [dt.date(2020, 1, 4)] * 3
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    r = profiling.span_summary(df, "d").first()
    assert (r.days, r.total, r.per_day) == (3, 10, 3)
    one_day = spark.createDataFrame([(dt.date(2020, 1, 1),)], "d date")
    assert profiling.span_summary(one_day, "d").first().per_day is None


def test_describe_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 5.0, 9.5, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = profiling.describe_columns(df, ["x"]).first()
    x = np.array([v for v in vals if v is not None])
    assert r.n == 5 and r.mean == pytest.approx(x.mean()) and r.std == pytest.approx(x.std(ddof=1))
    assert (r.q25, r.q50, r.q75) == pytest.approx(tuple(np.percentile(x, [25, 50, 75])))
    empty = spark.createDataFrame([(None,)], "x double")
    e = profiling.describe_columns(empty, ["x"]).first()
    assert e.n == 0 and e.mean is None and e.std is None


def test_conflicting_versions_null_counts_as_value(spark):
    df = spark.createDataFrame(
        [("1", "a", None), ("1", "a", "x"), ("2", "b", "y"), ("2", "c", "y"), ("3", "d", "z")],
        "dr_no string, s string, t string",
    )
    rows = {r.dr_no: (r.versions, r.columns) for r in profiling.conflicting_versions(df, "dr_no", ["dr_no", "s", "t"]).collect()}
    assert rows == {"1": (2, ["t"]), "2": (2, ["s"])}


def test_dedup_and_earliest_copies(spark, sf001):
    from blotter.sources.tables import read_staging

    staging = read_staging(spark, sf001)
    shape = dedup_counts(staging).first()
    assert shape.rows_before == staging.count()
    assert shape.rows_after == incidents(staging).count()
    compacted = earliest_copies(staging)
    assert compacted.count() == shape.rows_after
    again = earliest_copies(compacted)
    assert sorted(r.id for r in again.select("id").collect()) == sorted(r.id for r in compacted.select("id").collect())


def test_latest_versions(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 3, "new"), ("a", 2, "mid"), ("b", 1, "only"), (None, 9, "x")], "k string, o int, v string"
    )
    got = {r.k: r.v for r in latest_versions(df, "k", ["o"], ["k", "v"]).collect()}
    assert got == {"a": "new", "b": "only"}


def test_approx_distinct_within_bound(spark, sf001):
    from blotter.schema import BUSINESS_COLUMNS
    from blotter.sources.tables import read_staging

    staging = read_staging(spark, sf001)
    est = {r.column_name: r.approx_distinct for r in approx.approx_distinct(staging, BUSINESS_COLUMNS).collect()}
    exact = {r.column_name: r.distinct_values for r in profiling.distinct_counts(staging, BUSINESS_COLUMNS).collect()}
    for c in BUSINESS_COLUMNS:
        assert abs(est[c] - exact[c]) <= max(0.05 * exact[c], 2), c


def test_approx_quantiles_rank_bound(spark, sf001):
    from blotter.jobs import reports

    out = reports.approx_quantiles(spark, sf001).collect()
    inc = reports.incident_rows(spark, sf001).select("area", "vict_age", F.datediff("date_rptd", "date_occ").alias("d")).toPandas()
    for r in out:
        sub = inc[inc.area == r.area]
        vals = np.sort((sub.vict_age[sub.vict_age >= 1] if r.measure == "vict_age" else sub.d[sub.d >= 0]).to_numpy(dtype=float))
        assert r.n == len(vals)
        lo = np.searchsorted(vals, r.value, "left") + 1
        hi = np.searchsorted(vals, r.value, "right")
        assert lo <= hi, "value must occur in the data"
        target = r.p * r.n
        assert min(abs(k - target) for k in (lo, hi)) <= 0.01 * r.n + 1 or lo <= target <= hi


def test_frequent_values_bounds(spark, sf001):
    from blotter.jobs import reports

    out = {r.premis_desc: r.est_n for r in reports.approx_top_premises(spark, sf001).collect()}
    inc = reports.incident_rows(spark, sf001)
    n_total = inc.count()
    exact = {r.premis_desc: r["count"] for r in inc.where("premis_desc is not null").groupBy("premis_desc").count().collect()}
    for k, v in exact.items():
        if v >= 0.01 * n_total:
            assert k in out
    for k, v in out.items():
        assert exact[k] >= 0.005 * n_total
        assert abs(v - exact[k]) <= 0.001 * n_total
