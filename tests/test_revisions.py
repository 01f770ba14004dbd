"""Report versions, refreshed counts and samples per area, on the stored tables."""

from pyspark.sql import functions as F

from blotter.jobs import incident_rows, loading, reports
from blotter.plans import revisions
from blotter.schema import BUSINESS_COLUMNS


def test_newest_versions_are_the_current_reports(spark, sf001):
    found = loading.report_history(spark, sf001)
    current = loading.current_reports(spark, sf001).select(*BUSINESS_COLUMNS)
    newest = found.where("is_current").select(*BUSINESS_COLUMNS)
    assert newest.count() == current.count() and newest.exceptAll(current).isEmpty()
    first = found.where("version = 1")
    assert first.count() == newest.count() == found.select("dr_no").distinct().count() < found.count()
    assert first.where(F.size("changed") > 0).isEmpty() and found.where("version > 1 AND size(changed) = 0").isEmpty()


def test_refreshed_counts_equal_a_full_count(spark, sf001, scratch):
    changed = {tuple(r[:3]): r[3:] for r in loading.counts_refresh(spark, sf001, scratch).collect()}
    staged = loading.staging_table(spark, sf001, scratch).read()
    full = revisions.figures(staged.select(*BUSINESS_COLUMNS).distinct()).groupBy(*revisions.FIGURE).agg(F.sum("n")).collect()
    full = {tuple(r[:3]): r[3] for r in full}
    assert changed and all(full[k] == after > before for k, (before, after) in changed.items())
    stored = spark.read.parquet(f"{scratch}/counts/files").groupBy("load").count()
    assert stored.count() == 2
    assert loading.counts_refresh(spark, sf001, scratch).count() == 0


def test_audit_sample(spark, sf001):
    rows = reports.audit_sample(spark, sf001, k=7)
    found, every = rows.collect(), incident_rows(spark, sf001)
    sizes = {r.area: r["count"] for r in every.groupBy("area").count().collect()}
    assert rows.select(*BUSINESS_COLUMNS).exceptAll(every).isEmpty()
    for area, n in sizes.items():
        own = [r for r in found if r.area == area]
        assert len(own) == min(7, n) and {r.area_n for r in own} == {n} and abs(sum(r.weight for r in own) - n) < 1e-6
    again = reports.sample_per_group(every.repartition(5, "dr_no"), "area", 7, 123)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert sorted(map(str, reports.audit_sample(spark, sf001, 7, seed=4).collect())) != sorted(map(str, found))
