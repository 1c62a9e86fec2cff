"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkwright.functions.numeric import parse_decimal, parse_whole, round_half_away, round_half_even, round_to_multiple, row_mean
from sparkwright.functions.text import count_fields, split_fields, strip_quotes, with_fields


def test_parse_decimal_accepts_plain_numbers_only(spark):
    values = ["5", "5.0", " 7.25 ", "-3", "+.5", "1e3", "?", "n/a", "", "1d", "NaN", "0x10", "Infinity", None, "4,5"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [5.0, 5.0, 7.25, -3.0, 0.5, 1000.0, None, None, None, None, None, None, None, None, None]


def test_parse_whole(spark):
    df = spark.createDataFrame([("12",), ("-4",), ("1.5",), ("?",), ("99999999999999999999",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_whole("t")).collect()] == [12, -4, None, None, None, None]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (0.5,), (25.0,), (35.0,)], "x double")
    rows = df.select(
        round_half_even("x"), round_half_away("x"), round_to_multiple(F.col("x"), 10, True),
        round_to_multiple(F.col("x"), 10, False),
    ).collect()
    assert [r[0] for r in rows] == [2.0, 4.0, -2.0, 0.0, 25.0, 35.0]
    assert [r[1] for r in rows] == [3.0, 4.0, -3.0, 1.0, 25.0, 35.0]
    assert [r[2] for r in rows][-2:] == [20.0, 40.0]
    assert [r[3] for r in rows][-2:] == [30.0, 40.0]


def test_multiples_round_like_bround(spark):
    values = [-0.3, -0.5, 0.49999999999999994, 4503599627370495.5, 1e300, float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    found = df.select(round_to_multiple("x", 1), round_half_even("x")).collect()
    assert [repr(r[0]) for r in found] == [repr(r[1]) for r in found]


def test_row_mean_and_fields(spark):
    df = spark.createDataFrame([(1.0, 2.0, 6.0, 'a,"b",,c,')], "a double, b double, c double, line string")
    r = df.select(
        row_mean(["a", "b", "c"]), F.size(split_fields("line", ",")), count_fields("line"), strip_quotes("line")
    ).collect()[0]
    assert r[0] == 3.0 and r[1] == 5 and r[2] == 5 and r[3] == "a,b,,c,"


def test_with_fields_splits_once_and_keeps_rows(spark):
    df = spark.createDataFrame([(1, "a;b"), (2, ""), (3, None)], "id int, line string")
    out = {r["id"]: r["f"] for r in with_fields(df, "line", ";").collect()}
    assert out[1] == ["a", "b"] and out[2] == [""]
    assert 3 not in out or out[3] is None
