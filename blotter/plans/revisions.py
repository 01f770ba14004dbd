"""How incidents and their counts change as reports come in late or are updated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.dedup import incidents
from blotter.schema import BUSINESS_COLUMNS
from blotter.sources import feed
from blotter.sources.versions import VersionedTable

FIGURE = ["area", "crm_cd", "month_period"]
#: Stands for the report month of incidents without a report date.
UNDATED = "1900-01-01"


def report_history(staging: DataFrame, pages: DataFrame) -> DataFrame:
    """Every version of each report, staged records first, with the columns that changed from one to the next.

    A record equal to the one before it in all business columns starts no version.
    """
    staged = staging.select(F.lit(0).alias("_source"), F.lit(None).cast("timestamp_ntz").alias("_at"), F.col("id").alias("_id"), F.lit(0).alias("_pos"), *BUSINESS_COLUMNS)
    fetched = feed.feed_records(pages, keep=["fetched_at", "request_id"])
    fetched = fetched.select(F.lit(1), F.col("fetched_at").cast("timestamp_ntz"), "request_id", "pos", *BUSINESS_COLUMNS)
    records = staged.union(fetched).where("dr_no IS NOT NULL")
    order = Window.partitionBy("dr_no").orderBy("_source", "_at", "_id", "_pos")
    records = records.withColumns({"_nth": F.row_number().over(order), "_before": F.lag(F.struct(*BUSINESS_COLUMNS)).over(order)})
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(BUSINESS_COLUMNS)]), lambda c: c.isNotNull())
    records = records.withColumn("changed", F.when(F.col("_nth") == 1, F.array().cast("array<string>")).otherwise(changed))
    versions = records.where((F.col("_nth") == 1) | (F.size("changed") > 0)).withColumn("version", F.row_number().over(Window.partitionBy("dr_no").orderBy("_nth")))
    newest = F.max("version").over(Window.partitionBy("dr_no"))
    return versions.select("version", (F.col("version") == newest).alias("is_current"), "changed", *BUSINESS_COLUMNS)


def figures(incident_rows: DataFrame) -> DataFrame:
    """Incidents per area, crime code and occurrence month, apart for each report month (``reported``)."""
    reported = F.coalesce(F.trunc("date_rptd", "month"), F.lit(UNDATED).cast("date")).alias("reported")
    return incident_rows.groupBy("area", "crm_cd", F.trunc("date_occ", "month").alias("month_period"), reported).agg(F.count(F.lit(1)).alias("n"))


def refresh_counts(counts: VersionedTable, staging: VersionedTable, added: DataFrame) -> DataFrame:
    """Bring stored ``figures`` up to date after ``added`` incidents were staged; return the figures that changed.

    Only the report months of the added incidents are counted again.
    """
    new = figures(added)
    months = sorted(r.reported for r in new.select("reported").distinct().collect())
    if not counts.version()[0]:  # the first refresh counts everything but the new incidents
        before = figures(incidents(staging.read())).unionByName(new.withColumn("n", -F.col("n")))
        before = before.groupBy(*FIGURE, "reported").agg(F.sum("n").alias("n")).where("n > 0")
        counts.replace_months(before, sorted(r[0] for r in before.select("reported").distinct().collect()))
    stored = counts.read().select(*[F.col(c).alias(f"_{c}") for c in FIGURE], "n").groupBy(*[f"_{c}" for c in FIGURE]).agg(F.sum("n").alias("n_before"))
    changed = new.groupBy(*FIGURE).agg(F.sum("n").alias("n_new"))
    changed = changed.join(stored, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FIGURE], "left")
    before = F.coalesce("n_before", F.lit(0)).cast("long")
    changed = changed.select(*FIGURE, before.alias("n_before"), (before + F.col("n_new")).alias("n_after"))
    folder = f"{counts.root}/changes/{uuid.uuid4().hex}"
    changed.write.parquet(folder)
    if months:
        touched = figures(incidents(staging.read())).where(F.col("reported").isin([F.lit(m) for m in months]))
        counts.replace_months(touched, months)
    return changed.sparkSession.read.schema(changed.schema).parquet(folder)


def late_report_nowcast(incident_rows: DataFrame) -> DataFrame:
    """Incidents of each occurrence month known so far, and expected once late reports are in.

    Earlier months tell by how much a month's count grows from one report month
    to the next; the growth still to come is applied to what is known.
    """
    dated = incident_rows.where("date_rptd >= date_occ").select(F.trunc("date_occ", "month").alias("m"), F.trunc("date_rptd", "month").alias("r"))
    cells = dated.groupBy("m", "r").agg(F.count(F.lit(1)).alias("n"))  # a few thousand rows at most from here on
    ends = cells.agg(F.min("r").alias("first"), F.add_months(F.max("r"), -1).alias("last")).where("first <= last")
    size = F.expr("int(months_between(last, first))")
    grid = ends.select("first", size.alias("size"), F.explode(F.sequence(F.lit(0), size)).alias("i"))
    grid = grid.select("size", "i", F.expr("add_months(first, i)").alias("m"), F.explode(F.expr("sequence(0, size - i)")).alias("k"))
    grid = grid.join(cells.select("m", F.expr("int(months_between(r, m))").alias("k"), "n"), ["m", "k"], "left")
    by_delay = Window.partitionBy("i").orderBy("k")
    grid = grid.withColumn("c", F.coalesce(F.sum("n").over(by_delay), F.lit(0))).withColumn("c0", F.lag("c").over(by_delay))
    growth = grid.where("k > 0").groupBy("k").agg(F.when(F.sum("c0") == 0, 1.0).otherwise(F.sum("c") / F.sum("c0")).alias("f"))
    rest = F.aggregate(F.collect_list("f").over(Window.orderBy(F.desc("k"))), F.lit(1.0), lambda a, f: a * f)
    rest = growth.select(F.col("k").alias("next"), rest.alias("rest"))
    known = grid.where("k = size - i").join(rest, F.col("next") == F.col("k") + 1, "left")
    return known.select(F.col("m").alias("month_period"), F.col("c").alias("known"), (F.col("c") * F.coalesce("rest", F.lit(1.0))).alias("expected"))
