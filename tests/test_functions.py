"""Column functions: tokens, numbers, dates, ages, names, hashes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwise.functions import (
    age_years,
    clean_category,
    full_name,
    parse_iso_date,
    parse_number,
    split_tokens,
    strip_whitespace,
    uniform_int,
)


def _one(spark, value, fn, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("v")).alias("r")).first()["r"]


def test_tokens_keep_punctuation_and_lower_case(spark):
    assert _one(spark, "The  cat the cat.", split_tokens) == ["the", "cat", "the", "cat."]


@pytest.mark.parametrize("sep", [" ", "\u00a0", "\u3000", "\t", "\x1c", "\x1f", "\u2003",
                                 "\u2028", "\u202f", "\x85"])
def test_tokens_split_on_unicode_white_space(spark, sep):
    assert _one(spark, f"Ab{sep}{sep}cD", split_tokens) == ["ab", "cd"]


def test_tokens_of_blank_line_are_empty(spark):
    assert _one(spark, "  \t ", split_tokens) == []


def test_tokens_match_python_split_on_mixed_text(spark):
    text = "\u00a0Stra\u00dfe\u2003\u00c9COLE  na\u00efve.\u3000\u00dcber\t\tx\u200by "
    assert _one(spark, text, split_tokens) == text.lower().split()


@pytest.mark.parametrize("text,expected", [
    ("1_000", 1000.0), (" 5 ", 5.0), (" 7.5　", 7.5), (".5", 0.5), ("5.", 5.0),
    ("-1e3", -1000.0), ("+2.5E-1", 0.25), ("inf", float("inf")), ("-Infinity", float("-inf")),
    ("1__0", None), ("_1", None), ("1_", None), ("0x1p3", None), ("1d", None), ("abc", None),
    ("", None), ("1.2.3", None), ("1e", None), ("- 1", None), (None, None),
    ("1\x1c", None), ("\x1f2", None), ("\x852\xa0", 2.0),
    ("\u0663.5", 3.5), ("\uff11_\uff10", 10.0), ("\u00b2", None),
])
def test_parse_number_follows_python_float(spark, text, expected):
    got = _one(spark, text, parse_number)
    if expected is None:
        assert got is None
    else:
        assert got == expected
        try:
            assert float(text) == expected
        except ValueError:
            pytest.fail("the expected value disagrees with Python")


def test_parse_number_nan(spark):
    got = _one(spark, "NaN", parse_number)
    assert got != got


@pytest.mark.parametrize("text,expected", [
    ("1980-05-15", dt.date(1980, 5, 15)), ("1987-02-30", None), ("12/31/1979", None),
    ("unknown", None), ("", None), (None, None), (" 1980-05-15", None), ("1980-5-15", None),
])
def test_parse_iso_date(spark, text, expected):
    assert _one(spark, text, parse_iso_date) == expected


def test_age_is_days_over_365_truncated(spark):
    df = spark.createDataFrame([(dt.date(1980, 5, 15),), (dt.date(1990, 8, 25),), (None,)], "d date")
    ages = [r[0] for r in df.select(age_years("d", "2025-01-01")).collect()]
    assert ages == [44, 34, None]


def test_clean_category_only_replaces_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("GROCERY",), ("grocery ",)], "c string")
    assert [r[0] for r in df.select(clean_category("c")).collect()] == [
        "travel", "", "GROCERY", "grocery "]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), ("Ann", None)], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["Ann Lee", None, None]


def test_strip_whitespace_keeps_inner_spaces(spark):
    assert _one(spark, "　 a  b\t", strip_whitespace) == "a  b"


def test_uniform_int_is_in_range_and_stable(spark):
    df = spark.range(0, 5000).withColumn("s", uniform_int(F.col("id"), 30000, 100000, 42))
    stats = df.agg(F.min("s"), F.max("s"), F.avg("s")).first()
    assert 30000 <= stats[0] and stats[1] < 100000
    assert 60000 < stats[2] < 70000
    again = df.repartition(7).withColumn("t", uniform_int(F.col("id"), 30000, 100000, 42))
    assert again.filter("s <> t").count() == 0
