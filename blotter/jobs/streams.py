"""Streaming jobs run to completion over the stored tables (``availableNow``).

Each call uses a fresh state folder unless ``state_dir`` is given; passing the
same ``state_dir`` again resumes from its checkpoint, which is how a stopped
stream is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs import staging
from blotter.session import run_folder
from blotter.sources.tables import table_path
from blotter.streaming import current_reports as current
from blotter.streaming import daily_counts as daily
from blotter.streaming import feed_ingest, report_spikes


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that matches one table, which streams accept for a single file and for a folder of files alike."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_feed_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``feed_pages`` into staging; return every record appended (28 business columns)."""
    state = state_dir or run_folder(spark, "stream_feed_ingest")
    q = feed_ingest.start(spark, stream_path(data_dir, "feed_pages"), staging(spark, data_dir), state)
    q.awaitTermination()
    return feed_ingest.appended(spark, state)


def stream_daily_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``crime_staging`` and maintain incidents per occurrence day."""
    state = state_dir or run_folder(spark, "stream_daily_counts")
    q = daily.start(spark, stream_path(data_dir, "crime_staging"), state)
    q.awaitTermination()
    return daily.result(spark, state)


def stream_current_reports(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Seed current report versions from staging, then upsert streamed API records."""
    state = state_dir or run_folder(spark, "stream_current_reports")
    q = current.start(spark, stream_path(data_dir, "feed_pages"), staging(spark, data_dir), state)
    q.awaitTermination()
    return current.read(spark, state)


def stream_report_spikes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Follow ``crime_staging`` as a stream; return an alert for each area and day with unusually many reports."""
    state = state_dir or run_folder(spark, "stream_report_spikes")
    report_spikes.start(spark, stream_path(data_dir, "crime_staging"), state).awaitTermination()
    return report_spikes.alerts(spark, state)
