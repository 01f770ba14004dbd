"""The clean table against a plain-Python version of every cleaning rule."""

import datetime as dt
import re

import pytest

from blotter.plans import cleaning
from blotter.schema import CLEAN_NAMES
from blotter.sources.tables import read_staging, read_table

MISSING = "Data Missing"


def title_analysis(s):
    s = s.strip()
    out, prev_letter = [], False
    for ch in s:
        out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def title_etl(s):
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.strip(" ").lower().split(" "))


def title(s, profile):
    if s is None:
        return None
    return title_analysis(s) if profile == "analysis" else title_etl(s)


def description(s, profile):
    if s is None:
        return None
    return title(re.sub(r"\(.*?\)", "", s).strip(" ").replace(",", "-"), profile)


def clock(raw):
    if raw is None or not re.fullmatch(r"[0-9]{1,4}", raw):
        return None
    p = raw.zfill(4)
    return (int(p[:2]), int(p[2:])) if int(p[:2]) <= 23 and int(p[2:]) <= 59 else None


def slot(raw, profile):
    c = clock(raw)
    if c is None:
        return None
    h, m = c
    a = h - h % 2
    if profile == "etl" and h % 2 == 1 and h < 23 and m >= 36:
        a += 2
    return f"{a}-{a + 2}"


def sex(x, profile):
    if x is None:
        return MISSING if profile == "analysis" else "Unknown"
    table = {"M": "Male", "F": "Female", "X": "Unknown", "H": "Unknown"}
    if profile == "analysis":
        table["-"] = "Unknown"
    return table.get(x, x)


def age_group(a):
    if a is None or a < 1:
        return "Unknown"
    return "Child" if a <= 12 else "Teenager" if a <= 17 else "Adult" if a <= 64 else "Old"


def delay_category(d, profile):
    edges = [(0, 0, "Same day"), (1, 1, "1 day"), (2, 2, "2 days"), (3, 7, "3-7 days"), (8, 30, "8-30 days"), (31, 365, "1 month-1 year")]
    if profile == "etl":
        if d is None:
            return "More than 1 year"
        d += 1
    elif d is None or d < 0:
        return None
    for lo, hi, label in edges:
        if lo <= d <= hi:
            return label
    return "More than 1 year"


def clean_row(r, descent, profile):
    delay = (r.date_rptd - r.date_occ).days if r.date_rptd and r.date_occ else None
    c = clock(r.time_occ)
    return (
        r.dr_no,
        r.date_rptd,
        r.date_occ,
        f"{c[0]:02d}:{c[1]:02d}" if c else None,
        c[0] if c else None,
        r.area,
        r.area_name,
        r.rpt_dist_no,
        r.part_1_2,
        r.crm_cd,
        description(r.crm_cd_desc, profile),
        r.mocodes if r.mocodes is not None else MISSING,
        r.vict_age,
        sex(r.vict_sex, profile),
        MISSING if r.vict_descent is None else descent.get(r.vict_descent, r.vict_descent),
        title(r.premis_desc if r.premis_desc is not None else MISSING, profile).replace("*", ""),
        r.status_desc,
        None if r.lat == 0.0 else r.lat,
        None if r.lon == 0.0 else r.lon,
        description(r.weapon_desc if r.weapon_desc is not None else MISSING, profile),
        r.cross_street if r.cross_street is not None else MISSING,
        None if r.location is None else re.sub(" +", " ", title(r.location, profile)),
        age_group(r.vict_age),
        delay,
        delay_category(delay, profile),
        r.date_occ - dt.timedelta(days=r.date_occ.weekday()) if r.date_occ else None,
        r.date_occ.replace(day=1) if r.date_occ else None,
        slot(r.time_occ, profile),
    )


def key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("profile", ["analysis", "etl"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_table_matches_python(spark, data_root, folder, profile):
    data_dir = f"{data_root}/{folder}"
    staging = read_staging(spark, data_dir)
    labels = read_table(spark, data_dir, "code_labels")
    descent = {r.code: r.label for r in labels.where("list_name = 'descent'").collect()}
    distinct_rows = staging.drop("id", "_c0").distinct().collect()
    want = sorted(key(clean_row(r, descent, profile)) for r in distinct_rows)
    got_df = cleaning.clean_incidents(staging, labels, profile)
    assert got_df.columns == CLEAN_NAMES
    got = sorted(key(r) for r in got_df.collect())
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:2]
