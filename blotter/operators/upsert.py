"""Last-write-wins versions keyed by a business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(versions: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the ``columns`` of the version with the largest ``order``.

    ``max_by`` over a struct ordering key is a partial aggregate, so a key with
    very many versions is reduced on the map side before the shuffle.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    latest = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(payload, ordering).alias("_v"))
    return latest.select(*[F.col(f"_v.{c}").alias(c) for c in columns])
