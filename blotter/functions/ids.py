"""Row tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_tag() -> Column:
    """A random 32-hex-digit id (a UUID without dashes)."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def key_tag(*cols, seed: int = 0) -> Column:
    """A 32-hex-digit id derived from the row key.

    Unlike a random UUID it is the same when a lost task is recomputed, so a
    retried stage cannot hand one row two different tags.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))
