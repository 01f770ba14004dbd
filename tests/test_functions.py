"""Column expressions at their boundary cases, in both cleaning profiles."""

import datetime as dt

import pytest

from blotter.functions import bins, codes, periods, text, times
from blotter.functions.names import display_name, warehouse_name


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def apply(spark, values, expr, dtype="string"):
    rows = one_col(spark, values, dtype).select("x", expr.alias("y")).collect()
    return {r.x: r.y for r in rows}


def test_title_case_profiles(spark):
    vals = ["STRONG-ARM", "7TH ST", "  école  ", "a\tb", None, ""]
    analysis = apply(spark, vals, text.title_case("x", "analysis"))
    etl = apply(spark, vals, text.title_case("x", "etl"))
    assert analysis["STRONG-ARM"] == "Strong-Arm" and etl["STRONG-ARM"] == "Strong-arm"
    assert analysis["7TH ST"] == "7Th St" and etl["7TH ST"] == "7th St"
    assert analysis["  école  "] == "École"
    assert analysis["a\tb"] == "A\tB"
    assert analysis[None] is None and etl[None] is None
    assert analysis[""] == ""


def test_title_case_matches_python_str_title_on_letters(spark):
    vals = ["HELLO WORLD", "o'neil", "x-ray vision", "ÄRGER ÜBER", "abc123def"]
    got = apply(spark, vals, text.title_case("x"))
    for v in vals:
        assert got[v] == v.strip().title()


def test_clean_description_boundaries(spark):
    vals = ["STRONG-ARM (HANDS, FEET)", "ASSAULT, AGGRAVATED", "A (B) C (D"]
    analysis = apply(spark, vals, text.clean_description("x", "analysis"))
    etl = apply(spark, vals, text.clean_description("x", "etl"))
    assert analysis["STRONG-ARM (HANDS, FEET)"] == "Strong-Arm"
    assert etl["STRONG-ARM (HANDS, FEET)"] == "Strong-arm"
    assert analysis["ASSAULT, AGGRAVATED"] == etl["ASSAULT, AGGRAVATED"] == "Assault- Aggravated"
    assert analysis["A (B) C (D"] == "A  C (D"
    assert etl["A (B) C (D"] == "A  C (d"


def test_clean_location_and_address(spark):
    loc = apply(spark, ["*BUS STOP", "PARKING LOT"], text.clean_location("x", "analysis"))
    loc_etl = apply(spark, ["*BUS STOP"], text.clean_location("x", "etl"))
    assert loc == {"*BUS STOP": "Bus Stop", "PARKING LOT": "Parking Lot"}
    assert loc_etl["*BUS STOP"] == "bus Stop"
    addr = apply(spark, ["100  W  7TH   ST", None], text.clean_address("x", "analysis"))
    addr_etl = apply(spark, ["100  W  7TH   ST"], text.clean_address("x", "etl"))
    assert addr["100  W  7TH   ST"] == "100 W 7Th St" and addr[None] is None
    assert addr_etl["100  W  7TH   ST"] == "100 W 7th St"


@pytest.mark.parametrize(
    "raw,clock,analysis,etl",
    [
        ("5", "00:05", "0-2", "0-2"),
        ("135", "01:35", "0-2", "0-2"),
        ("136", "01:36", "0-2", "2-4"),
        ("200", "02:00", "2-4", "2-4"),
        ("2136", "21:36", "20-22", "22-24"),
        ("2359", "23:59", "22-24", "22-24"),
        ("0930", "09:30", "8-10", "8-10"),
        (None, None, None, None),
        ("2400", None, None, None),
        ("1260", None, None, None),
        ("12345", None, None, None),
        ("12a", None, None, None),
        ("5\n", None, None, None),
    ],
)
def test_times(spark, raw, clock, analysis, etl):
    row = (
        one_col(spark, [raw])
        .select(
            times.time_of_day("x").alias("t"),
            times.time_slot("x", "analysis").alias("a"),
            times.time_slot("x", "etl").alias("e"),
            times.hour_of_day("x").alias("h"),
        )
        .first()
    )
    assert (row.t, row.a, row.e) == (clock, analysis, etl)
    assert row.h == (int(clock[:2]) if clock else None)


def test_time_slot_independent_of_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    vals = [str(h * 100 + m) for h in range(24) for m in (0, 35, 36, 59)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = apply(spark, vals, times.time_slot("x", "etl"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ist = apply(spark, vals, times.time_slot("x", "etl"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert la == ist


@pytest.mark.parametrize(
    "delay,analysis,etl",
    [
        (None, None, "More than 1 year"),
        (-2, None, "More than 1 year"),
        (-1, None, "Same day"),
        (0, "Same day", "1 day"),
        (1, "1 day", "2 days"),
        (2, "2 days", "3-7 days"),
        (3, "3-7 days", "3-7 days"),
        (6, "3-7 days", "3-7 days"),
        (7, "3-7 days", "8-30 days"),
        (8, "8-30 days", "8-30 days"),
        (29, "8-30 days", "8-30 days"),
        (30, "8-30 days", "1 month-1 year"),
        (31, "1 month-1 year", "1 month-1 year"),
        (364, "1 month-1 year", "1 month-1 year"),
        (365, "1 month-1 year", "More than 1 year"),
        (366, "More than 1 year", "More than 1 year"),
    ],
)
def test_delay_category(spark, delay, analysis, etl):
    row = one_col(spark, [delay], "int").select(
        bins.delay_category("x", "analysis").alias("a"), bins.delay_category("x", "etl").alias("e")
    ).first()
    assert (row.a, row.e) == (analysis, etl)


def test_age_group(spark):
    got = apply(spark, [None, -1, 0, 1, 12, 13, 17, 18, 64, 65, 120], bins.age_group("x"), "int")
    assert got == {
        None: "Unknown", -1: "Unknown", 0: "Unknown", 1: "Child", 12: "Child", 13: "Teenager", 17: "Teenager",
        18: "Adult", 64: "Adult", 65: "Old", 120: "Old",
    }


def test_decode_sex(spark):
    vals = ["M", "F", "X", "H", "-", None, "m", "Q"]
    a = apply(spark, vals, codes.decode_sex("x", "analysis"))
    e = apply(spark, vals, codes.decode_sex("x", "etl"))
    assert a == {"M": "Male", "F": "Female", "X": "Unknown", "H": "Unknown", "-": "Unknown", None: "Data Missing", "m": "m", "Q": "Q"}
    assert e == {"M": "Male", "F": "Female", "X": "Unknown", "H": "Unknown", "-": "-", None: "Unknown", "m": "m", "Q": "Q"}


def test_periods(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2020, 2, 29),)], "d date")
    rows = {
        r.d: r
        for r in df.select("d", periods.week_period("d").alias("w"), periods.month_period("d").alias("m"), periods.month_label("d").alias("l")).collect()
    }
    assert rows[dt.date(2023, 1, 1)].w == dt.date(2022, 12, 26)
    assert rows[dt.date(2020, 2, 29)].m == dt.date(2020, 2, 1)
    assert rows[dt.date(2020, 2, 29)].l == "Feb-2020"


def test_names():
    assert display_name("dr_no") == "Dr No"
    assert display_name("part_1_2") == "Part 1-2"
    assert display_name("delay_time") == "Delay"
    assert warehouse_name("Part 1-2") == "Part_1_2"


def test_title_case_text_holding_the_marker(spark):
    # Made-up text that contains the private-use character the fast path uses.
    vals = ["ab\ue000 cd-ef", "x\ue000y"]
    got = apply(spark, vals, text.title_case("x"))
    assert got["ab\ue000 cd-ef"] == "Ab\ue000 Cd-Ef"
    assert got["x\ue000y"] == "X\ue000Y"
