"""Model choice against plain error sums, and report alerts from a stream that stops between files."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from blotter.operators import model_choice as mc
from blotter.sources.tables import read_table
from blotter.streaming import report_spikes


def test_chosen_models(spark):
    """Made-up series: a yearly pattern that repeats exactly, one that grows, and a constant one."""
    pick = random.Random(1)
    shapes = {"a": lambda t: 20 + 10 * (t % 12), "b": lambda t: 10 + 3 * t + pick.randint(0, 2), "c": lambda t: 5}
    rows = [(a, dt.date(2020 + t // 12, t % 12 + 1, 1), float(f(t))) for a, f in shapes.items() for t in range(48)]
    series = spark.createDataFrame(rows, "area string, period date, value double")
    errors = mc.model_errors(series, ["area"])
    best = {r.area: r for r in mc.best_models(errors, ["area"]).collect()}
    for area in shapes:
        y = np.array([r[2] for r in rows if r[0] == area])
        assert best[area].naive_error == np.abs(y[-12:] - y[-24:-12]).mean() >= best[area].error
    assert best["a"].model == best["c"].model == mc.NAIVE and best["b"].model != mc.NAIVE
    assert errors.count() == 3 * (1 + len(mc.MODELS))
    ahead = mc.forecast_with(series, mc.best_models(errors, ["area"]), ["area"]).orderBy("area", "period").collect()
    assert [r.prediction for r in ahead[:7]] == [20.0 + 10 * t for t in range(7)]
    assert [r.period for r in ahead[:2]] == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)] and len(ahead) == 21


def test_alerts_after_stops(spark, sf001, scratch):
    """Files that come one by one, one of them twice, give the alerts of the whole table."""
    rows = read_table(spark, sf001, "crime_staging").select("area", "date_rptd", "dr_no")
    rows.write.parquet(f"{scratch}/whole/t")
    report_spikes.start(spark, f"{scratch}/whole/t", f"{scratch}/a").awaitTermination()
    for part in (0, 1, 1):
        rows.where(F.crc32("dr_no") % 2 == part).write.mode("append").parquet(f"{scratch}/parts")
        report_spikes.start(spark, f"{scratch}/parts", f"{scratch}/b", files_per_batch=1).awaitTermination()
    want, found = (sorted(map(tuple, report_spikes.alerts(spark, f"{scratch}/{s}").collect())) for s in "ab")
    assert found == want and want
