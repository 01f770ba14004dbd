"""CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Text stays exact: quotes are doubled, spaces at both ends are kept, and null has a mark of its own beside empty text.
CSV_TEXT_OPTIONS = {"escape": '"', "nullValue": r"\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_file(df: DataFrame, folder: str) -> str:
    """Write ``df`` as header CSV (no index column) into ``folder``.

    Every task writes its own part file with a header, so the export scales
    with the cluster; readers load the folder as one table.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .options(**CSV_TEXT_OPTIONS)
        .csv(folder)
    )
    return folder
