"""Row sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``key`` the draw is a hash of the key columns and the seed, so the
    same rows are kept whatever the partitioning and when a task is retried.
    Without it, Spark's Bernoulli sampler is used, whose choice depends on the
    partitioning.
    """
    if not key:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(u < fraction)


def sample_per_group(rows: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """``k`` random rows of each group, or all of a smaller one, with ``<group>_n`` rows in all and their ``weight``.

    ``rows`` must be distinct. Each is drawn by the hash of its values and the
    seed, whatever the order and files they come in. Spark keeps the lowest
    ``k`` of every task before it shuffles, so a large group meets nowhere.
    """
    drawn = F.xxhash64(F.lit(seed), F.to_json(F.struct(*rows.columns)))  # names keep nulls of different columns apart
    first = Window.partitionBy(group).orderBy("_draw")
    kept = rows.withColumn("_draw", drawn).withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= k)
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    kept = kept.join(sizes, F.col(group).eqNullSafe(F.col("_group")))
    return kept.select(*rows.columns, F.col("_n").alias(f"{group}_n"), (F.col("_n") / F.least(F.col("_n"), F.lit(k))).alias("weight"))
