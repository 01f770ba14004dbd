"""Military times (``HHMM`` without leading zeros) to clock time, hour and slot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import check_profile


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(c):
    raw = _col(c)
    padded = F.lpad(raw, 4, "0")
    hour = F.substring(padded, 1, 2).cast("int")
    minute = F.substring(padded, 3, 2).cast("int")
    # 1 to 4 ASCII digits; checked before padding because lpad truncates longer text.
    valid = raw.rlike(r"\A[0-9]{1,4}\z") & (hour <= 23) & (minute <= 59)
    return valid, padded, hour, minute


def valid_time(c) -> Column:
    """True when the value is 1-4 digits whose padded hour <= 23 and minute <= 59."""
    valid, _, _, _ = _parts(c)
    return F.coalesce(valid, F.lit(False))


def time_of_day(c) -> Column:
    """``'HH:MM'`` (``'5'`` gives ``'00:05'``); null when invalid."""
    valid, padded, _, _ = _parts(c)
    return F.when(valid, F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2)))


def hour_of_day(c) -> Column:
    """Hour 0-23; null when invalid."""
    valid, _, hour, _ = _parts(c)
    return F.when(valid, hour)


def minute_of_hour(c) -> Column:
    valid, _, _, minute = _parts(c)
    return F.when(valid, minute)


def slot_label(start: Column) -> Column:
    return F.concat(start.cast("string"), F.lit("-"), (start + 2).cast("string"))


SLOT_LABELS = [f"{a}-{a + 2}" for a in range(0, 24, 2)]


def time_slot(c, profile: str = "analysis") -> Column:
    """Two-hour slot label ``'0-2'`` .. ``'22-24'``; null when the time is invalid.

    etl keeps the production job's quirk: it measured slot edges in decimal
    hours, so minutes 36-59 of an odd hour below 23 fall in the next slot.
    """
    check_profile(profile)
    valid, _, hour, minute = _parts(c)
    start = hour - hour % 2
    if profile == "etl":
        start = F.when((hour % 2 == 1) & (hour < 23) & (minute >= 36), start + 2).otherwise(start)
    return F.when(valid, slot_label(start))
