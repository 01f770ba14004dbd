"""Text tidying for descriptions, premises and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import check_profile

MISSING = "Data Missing"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all_whitespace(c) -> Column:
    """Remove leading and trailing whitespace of any kind (Unicode aware)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def title_case(c, profile: str = "analysis") -> Column:
    """Capitalise words.

    analysis: trim all whitespace; a letter is upper case when it starts the
    text or follows a non-letter, lower case otherwise (``Strong-Arm``, ``7Th``).
    etl: trim spaces; the first character of each space-separated word is upper
    case, the rest lower case (``Strong-arm``, ``7th``).
    """
    check_profile(profile)
    if profile == "etl":
        return F.initcap(F.trim(_col(c)))
    trimmed = strip_all_whitespace(c)
    # initcap starts words only after a space, so a marker and a space go in
    # front of every letter that follows a non-letter, initcap capitalises
    # those letters, and the inserted pairs come out again. Every step is a
    # code-generated built-in; text that already holds the marker takes the
    # slower per-run path instead, so no input is ever misread.
    marked = F.regexp_replace(trimmed, r"(\P{L})(\p{L})", "$1" + _MARK + " $2")
    fast = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    return F.when(trimmed.contains(_MARK), _title_by_runs(trimmed)).otherwise(fast)


# A private-use character: it never occurs in ordinary text.
_MARK = "\ue000"


def _title_by_runs(trimmed: Column) -> Column:
    """Title case run by run: letter runs get an upper-case first letter."""
    runs = F.regexp_extract_all(trimmed, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def strip_parentheses(c) -> Column:
    """Remove every shortest ``( ... )`` group, then trim spaces.

    Inner double spaces stay and an unclosed ``(`` is kept.
    """
    return F.trim(F.regexp_replace(_col(c), r"\(.*?\)", ""))


def clean_description(c, profile: str = "analysis") -> Column:
    """Crime or weapon text: drop bracketed parts, commas to dashes, title case."""
    return title_case(F.replace(strip_parentheses(c), F.lit(","), F.lit("-")), profile)


def clean_location(c, profile: str = "analysis") -> Column:
    """Premises text: title case, then delete every ``*``."""
    return F.replace(title_case(c, profile), F.lit("*"), F.lit(""))


def clean_address(c, profile: str = "analysis") -> Column:
    """Street address: title case, then collapse runs of spaces."""
    return F.regexp_replace(title_case(c, profile), " +", " ")


def fill_missing(c, value: str = MISSING) -> Column:
    """Null becomes ``value`` (``Data Missing`` by default)."""
    return F.coalesce(_col(c), F.lit(value))
