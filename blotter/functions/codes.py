"""Victim sex codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import check_profile
from blotter.functions.text import MISSING


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_sex(c, profile: str = "analysis") -> Column:
    """``M`` Male, ``F`` Female, ``X``/``H`` Unknown; other codes unchanged.

    analysis: ``-`` is Unknown and null is ``Data Missing``.
    etl: null is Unknown and ``-`` is kept.
    """
    check_profile(profile)
    x = _col(c)
    decoded = F.when(x == "M", "Male").when(x == "F", "Female").when(x.isin("X", "H"), "Unknown")
    if profile == "etl":
        return decoded.when(x.isNull(), "Unknown").otherwise(x)
    return decoded.when(x == "-", "Unknown").when(x.isNull(), MISSING).otherwise(x)
