"""Labelled bins: age groups and report-delay categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import check_profile


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def labelled_bins(c, bins: Sequence[tuple[float | None, float | None, str]], otherwise=None) -> Column:
    """One CASE over closed ranges ``[low, high]``; ``None`` leaves an end open."""
    x = _col(c)
    expr = None
    for low, high, label in bins:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (x >= low)
        if high is not None:
            cond = cond & (x <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if otherwise is not None else expr


# Age groups: below 1 (and null) is Unknown.
AGE_BINS = [(1, 12, "Child"), (13, 17, "Teenager"), (18, 64, "Adult"), (65, None, "Old")]


def age_group(c) -> Column:
    """``Unknown`` (null or below 1), ``Child``, ``Teenager``, ``Adult``, ``Old``."""
    return labelled_bins(c, AGE_BINS, otherwise=F.lit("Unknown"))


# Report-delay categories in days, in display order.
DELAY_LABELS = ["Same day", "1 day", "2 days", "3-7 days", "8-30 days", "1 month-1 year", "More than 1 year"]
DELAY_BINS = [
    (0, 0, "Same day"),
    (1, 1, "1 day"),
    (2, 2, "2 days"),
    (3, 7, "3-7 days"),
    (8, 30, "8-30 days"),
    (31, 365, "1 month-1 year"),
    (366, None, "More than 1 year"),
]
# The production job's bins were left-closed, so every edge sits a day early
# and anything unmatched (null, below -1) falls into the last label.
DELAY_BINS_ETL = [
    (-1, -1, "Same day"),
    (0, 0, "1 day"),
    (1, 1, "2 days"),
    (2, 6, "3-7 days"),
    (7, 29, "8-30 days"),
    (30, 364, "1 month-1 year"),
]


def report_delay(reported, occurred) -> Column:
    """Whole days from occurrence to report; may be negative."""
    return F.datediff(_col(reported), _col(occurred))


def delay_category(c, profile: str = "analysis") -> Column:
    check_profile(profile)
    if profile == "etl":
        return labelled_bins(c, DELAY_BINS_ETL, otherwise=F.lit("More than 1 year"))
    return labelled_bins(c, DELAY_BINS)


def delay_rank(c) -> Column:
    """Ordinal of a delay label, for sorting."""
    x = _col(c)
    expr = None
    for i, label in enumerate(DELAY_LABELS):
        expr = F.when(x == label, i) if expr is None else expr.when(x == label, i)
    return expr
