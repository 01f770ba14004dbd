"""Tables whose versions name the files that belong to them.

Data files are written first, into a folder of their own. Then one row in a small
table of versions names all folders of the new version. Readers use the latest
version only, so a failed write changes nothing, and neither a replacement nor a
compaction takes away what a running job still reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.staging import REPORT_MONTH, by_report_month
from blotter.sources.tables import conform

VERSIONS = "version long, with_initial boolean, folders array<string>"


class VersionedTable:
    """A table below the folder ``root``, with the columns of ``schema``; one job writes it at a time.

    Files are kept apart by the month of ``date_column``, so that filters on
    ``report_month`` skip files and ``replace_months`` rewrites single months;
    without a date column there is neither.
    ``initial`` are rows kept elsewhere that belong to the table until it is
    replaced, so that a large existing table needs no copy.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, date_column: str | None = "date_rptd", initial: DataFrame | None = None) -> None:
        self.spark, self.root, self.schema, self.date_column, self.initial = spark, root, schema, date_column, initial

    def version(self) -> tuple[int, bool, list[str]]:
        """Number of the latest version, whether the initial rows belong to it, and its folders."""
        try:
            versions = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, self.initial is not None, []
        last = versions.agg(F.max_by(F.struct("*"), "version").alias("last")).first().last
        return (last.version, last.with_initial, last.folders) if last else (0, self.initial is not None, [])

    def _files(self, folders: list[str]) -> DataFrame:
        month = [T.StructField(REPORT_MONTH, T.DateType())] if self.date_column else []
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.StringType()), *month])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/files").parquet(*[f"{self.root}/files/{x}" for x in folders])

    def read(self) -> DataFrame:
        """All rows of the latest version, with their ``report_month`` if they are kept by month."""
        _, with_initial, folders = self.version()
        columns = [*self.schema.names, *([REPORT_MONTH] if self.date_column else [])]
        found = [self._files(folders).select(columns)] if folders else []
        if with_initial or not folders:
            rows = conform(self.initial, self.schema) if with_initial else self.spark.createDataFrame([], self.schema)
            found.append(by_report_month(rows, self.date_column) if self.date_column else rows)
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def _write(self, rows: DataFrame) -> str:
        load = f"load=n{uuid.uuid4().hex}"  # a letter first, so that it is never read as a number
        rows = conform(rows, self.schema)
        if not self.date_column:
            rows.write.parquet(f"{self.root}/files/{load}")
            return load
        dated = by_report_month(rows, self.date_column)
        # Rows of a month meet in few files, while a large month is split over several tasks.
        dated.hint("rebalance", F.col(REPORT_MONTH)).write.partitionBy(REPORT_MONTH).parquet(f"{self.root}/files/{load}")
        return load

    def _commit(self, number: int, with_initial: bool, folders: list[str]) -> None:
        row = self.spark.createDataFrame([(number, with_initial, folders)], VERSIONS)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows; returns them as written."""
        number, with_initial, folders = self.version()
        load = self._write(rows)
        self._commit(number + 1, with_initial, [*folders, load])
        return self._files([load]).select(self.schema.names)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may come from this table, all that it holds."""
        number, _, _ = self.version()
        load = self._write(rows)
        self._commit(number + 1, False, [load])
        return self._files([load]).select(self.schema.names)

    def replace_months(self, rows: DataFrame, months: list[dt.date]) -> DataFrame:
        """Make ``rows``, all from ``months``, what the table holds of these; files of other months stay as they are.

        The table must have been written month by month from the start.
        """
        number, with_initial, folders = self.version()
        if with_initial or any("/" not in x for x in folders):
            raise ValueError("months can be replaced only in a table that was written month by month")
        load = self._write(rows)
        written = [r[0] for r in self._files([load]).select(REPORT_MONTH).distinct().collect()]
        if not set(written) <= set(months):
            raise ValueError(f"rows of other months than {months}")
        gone = {f"{REPORT_MONTH}={m}" for m in months}
        kept = [x for x in folders if x.split("/")[1] not in gone]
        self._commit(number + 1, False, [*kept, *(f"{load}/{REPORT_MONTH}={m}" for m in written)])
        return self._files([load]).select(self.schema.names)


def replace_table(rows: DataFrame, location: str) -> DataFrame:
    """Make ``rows`` all that the published table at ``location`` holds; until that is done, readers get the old rows."""
    return VersionedTable(rows.sparkSession, location, rows.schema, None).replace(rows)
