"""Calendar periods of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_period(c) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(c), "week")


def month_period(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_label(c) -> Column:
    """``'Jan-2020'`` style label (English month abbreviation)."""
    return F.date_format(_col(c), "MMM-yyyy")


def per_capita_rate(count, population: float = 3_800_000, per: float = 100_000) -> Column:
    """Incidents per ``per`` residents."""
    return _col(count) / F.lit(float(population)) * F.lit(float(per))
