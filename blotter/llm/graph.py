"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import run_folder


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link every node and its neighbours to the lowest of them."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(lowest, "b").where("a != low").select(F.col("a").alias("x"), "low")
    return moved.unionByName(lowest.select(F.col("b").alias("x"), "low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has two columns of node ids. Links are turned towards lower nodes,
    first those to higher neighbours and then those to lower ones, until every
    node hangs on the lowest of its component. Each turn is written to the
    shared folder, so that a lost executor costs only that turn.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    seen, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        seen, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("b").agg(F.min("a").alias("low")).select("b", F.least("low", "b").alias("low"))
        up = both.where("a > b").join(lowest, "b").select(F.col("low").alias("a"), F.col("a").alias("b")).distinct()
        links = _to_lowest(up).select(F.col("low").alias("a"), F.col("x").alias("b")).where("a < b").distinct()
