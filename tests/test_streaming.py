"""Streaming jobs: a stopped and restarted stream ends with the batch result."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.schema import BUSINESS_COLUMNS
from blotter.sources.tables import read_staging, read_table
from blotter.streaming import current_reports, daily_counts, feed_ingest


def split_files(df, folder, n, order):
    """Write ``df`` as ``n`` Parquet files in ``order``, returned as file folders."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(*order)))
    parts = []
    for i in range(1, n + 1):
        part = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(part)
        parts.append(part)
    return parts


def feed_in_parts(spark, sf001, scratch, n=3):
    pages = read_table(spark, sf001, "feed_pages")
    return split_files(pages, f"{scratch}/pages_parts", n, ["fetched_at", "request_id"])


def move_in(spark, part, folder, idx):
    """Publish one part into the stream's input folder as a new file."""
    spark.read.parquet(part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{idx}")
    src = [f for f in os.listdir(f"{folder}/_tmp{idx}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp{idx}/{src}", f"{folder}/input_{idx}.parquet")


def multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_feed_ingest_restart_equals_one_run(spark, sf001, scratch):
    parts = feed_in_parts(spark, sf001, scratch)
    staging = read_staging(spark, sf001)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    state = f"{scratch}/state"
    for i, part in enumerate(parts):
        move_in(spark, part, inbox, i)
        feed_ingest.start(spark, inbox, staging, state, pattern="input_*.parquet", files_per_batch=1).awaitTermination()
    restarted = feed_ingest.appended(spark, state)
    one = f"{scratch}/one"
    feed_ingest.start(spark, inbox, staging, one, pattern="input_*.parquet").awaitTermination()
    once = feed_ingest.appended(spark, one)
    assert restarted.count() == restarted.distinct().count() > 0
    assert multiset(restarted) == multiset(once)
    ids = spark.read.parquet(f"{state}/appended").select("id")
    assert ids.distinct().count() == ids.count()
    assert ids.agg(F.min("id")).first()[0] > staging.agg(F.max("id")).first()[0]


def test_daily_counts_restart_matches_batch(spark, sf001, scratch):
    staging = read_table(spark, sf001, "crime_staging")
    parts = split_files(staging, f"{scratch}/staging_parts", 3, ["id"])
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    state = f"{scratch}/state"
    for i, part in enumerate(parts):
        move_in(spark, part, inbox, i)
        daily_counts.start(spark, inbox, state, pattern="input_*.parquet").awaitTermination()
    got = {r.date_occurred: r.crime_count for r in daily_counts.result(spark, state).collect()}
    inc = read_staging(spark, sf001).select(*BUSINESS_COLUMNS).distinct().where("date_occ is not null")
    want = {r.date_occ: r["count"] for r in inc.groupBy("date_occ").count().collect()}
    assert got == want


def test_current_reports_stream_replay_is_noop(spark, sf001, scratch):
    parts = feed_in_parts(spark, sf001, scratch)
    staging = read_staging(spark, sf001)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    state = f"{scratch}/state"
    for i, part in enumerate(parts):
        move_in(spark, part, inbox, i)
        current_reports.start(spark, inbox, staging, state, pattern="input_*.parquet").awaitTermination()
    streamed = current_reports.read(spark, state)
    batch = current_reports.current_reports(staging, read_table(spark, sf001, "feed_pages"))
    assert multiset(streamed) == multiset(batch)
    # Replaying every page again as new files changes nothing.
    for i, part in enumerate(parts):
        move_in(spark, part, inbox, 10 + i)
    current_reports.start(spark, inbox, staging, state, pattern="input_*.parquet").awaitTermination()
    assert multiset(current_reports.read(spark, state)) == multiset(batch)
