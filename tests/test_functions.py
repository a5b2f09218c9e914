"""Lenient parsing and trimming on hand-picked text, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacebook.functions.text import implied_age_band, lenient_date, lenient_int, trim_blank

INT_CASES = [
    ("12", 12), ("  12 ", 12), ("\t12\n", 12), ("+7", 7), ("-3", -3), ("12.0", 12), ("12.9", 12),
    ("12.", 12), ("-12.9", -12), (".5", 0), (".", 0), ("+.", 0), ("0012", 12),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
    ("99999999999", None), ("1e3", None), ("3:05:00", None), ("abc", None), ("DNF", None),
    ("", None), ("   ", None), ("+", None), ("-", None), ("1 2", None), ("1.2.3", None), (None, None),
]

DATE_CASES = [
    ("2024-09-01", dt.date(2024, 9, 1)), ("2024-9-1", dt.date(2024, 9, 1)),
    ("2024-09", dt.date(2024, 9, 1)), ("2024", dt.date(2024, 1, 1)),
    ("2024-09-01 08:00:00", dt.date(2024, 9, 1)), ("2024-09-01T08:00:00", dt.date(2024, 9, 1)),
    (" 2025-04-17", dt.date(2025, 4, 17)), ("9/1/2024", None), ("8/30/2025", None),
    ("2024-02-30", None), ("2024-13-01", None), ("", None), (None, None), ("24-09-01", None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [v for _, v in INT_CASES]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_ignores_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
        assert [r[0] for r in df.select(lenient_int("t")).collect()] == [v for _, v in INT_CASES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_lenient_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    assert [r[0] for r in df.select(lenient_date("t")).collect()] == [v for _, v in DATE_CASES]


def test_trim_blank_keeps_inner_text(spark):
    df = spark.createDataFrame([(" M ",), ("\tTokyo \n",), ("   ",), ("",), ("a  b",), ("Rhône ",), (None,)], "t string")
    assert [r[0] for r in df.select(trim_blank("t")).collect()] == ["M", "Tokyo", None, None, "a  b", "Rhône", None]


def test_implied_band(spark):
    df = spark.createDataFrame([(1,), (19,), (20,), (24,), (25,), (79,), (80,), (95,), (None,)], "a int")
    assert [r[0] for r in df.select(implied_age_band(F.col("a"))).collect()] == [
        "Under 20", "Under 20", "20-24", "20-24", "25-29", "75-79", "80 and Over", "80 and Over", None]
