"""Typing rules for uploaded text: numbers, dates, timestamps and inferred types."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pizarra.functions import casts


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_numbers(spark):
    raw = ["037", "37,5", " -12,3 ", "38.2", "1.234,5", "s/d", "", None, "12-34", "-7"]
    got = _one(spark, casts.parse_number("t"), [(r,) for r in raw], "t string")
    assert got == [37.0, 37.5, -12.3, 38.2, None, None, None, None, None, -7.0]


def test_integers(spark):
    raw = ["07", "-3", "3.0", "99999999999999999999", None]
    got = _one(spark, casts.parse_integer("t"), [(r,) for r in raw], "t string")
    assert got == [7, -3, None, None, None]


@pytest.mark.parametrize("fmt,text,expected", [
    ("dd/MM/yyyy", "24/07/2026", datetime.date(2026, 7, 24)),
    ("dd/MM/yyyy", "31/02/2025", None),
    ("dd/MM/yyyy", "29/02/2024", datetime.date(2024, 2, 29)),
    ("dd/MM/yyyy", "2025-07-11", None),
    ("dd/MM/yyyy", "1/07/2026", None),
    ("dd/MM/yy", "24/07/97", datetime.date(2097, 7, 24)),
    ("MM-dd-yy", "02-27-25", datetime.date(2025, 2, 27)),
    ("yyyy-dd-MM", "2025-13-01", datetime.date(2025, 1, 13)),
    ("yy/MM/dd", "25/09/04", datetime.date(2025, 9, 4)),
    ("dd-MM-yyyy", "sin dato", None),
    ("dd-MM-yyyy", " 03-05-2026 ", datetime.date(2026, 5, 3)),
    ("not-a-format", "03-05-2026", None),
])
def test_dates_per_row_format(spark, fmt, text, expected):
    got = _one(spark, casts.parse_date("t", "f"), [(text, fmt)], "t string, f string")
    assert got == [expected]


def test_literal_format(spark):
    got = _one(spark, casts.parse_date("t", "yyyy/MM/dd"), [("2025/08/04",)], "t string")
    assert got == [datetime.date(2025, 8, 4)]


def test_timestamps_whole_seconds_and_fractions(spark):
    rows = [("24/07/2026 13:05:09", "dd/MM/yyyy"), ("24/07/2026 13:05:09.25", "dd/MM/yyyy"),
            ("24/07/2026 24:00:00", "dd/MM/yyyy"), ("31/02/2026 10:00:00", "dd/MM/yyyy"),
            ("24/07/2026", "dd/MM/yyyy")]
    got = _one(spark, casts.parse_timestamp("t", "f"), rows, "t string, f string")
    assert got == [datetime.datetime(2026, 7, 24, 13, 5, 9), datetime.datetime(2026, 7, 24, 13, 5, 9, 250000),
                   None, None, None]


def test_timestamp_type_has_no_zone(spark):
    df = spark.createDataFrame([("2026-07-24 01:00:00", "yyyy-MM-dd")], "t string, f string")
    assert df.select(casts.parse_timestamp("t", "f")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_trimmed_blank_is_null(spark):
    got = _one(spark, casts.trimmed("t"), [("  ",), (" a ",), (None,)], "t string")
    assert got == [None, "a", None]


def test_no_python_in_cast_plans(spark):
    df = spark.createDataFrame([("1,5", "01/02/2024", "dd/MM/yyyy")], "n string, d string, f string")
    out = df.select(casts.parse_number("n"), casts.parse_date("d", "f"), casts.parse_timestamp("d", F.col("f")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_timestamps_are_matched_once_and_cut_at_their_only_space(spark):
    texts = {"03/02/2024 10:20:30": "2024-02-03 10:20:30", " 03/02/2024 23:59:59.5 ": "2024-02-03 23:59:59.500000",
             "03/02/2024  10:20:30": None, "03/02/2024 10:20": None, "x 03/02/2024 10:20:30": None, "03/02/2024": None,
             "31/02/2024 10:20:30": None, "03/02/2024 10:20:30.1234567": None, "": None, "03/02/2024 24:00:00": None}
    stamp = casts.parse_timestamp("text", "dd/MM/yyyy")
    assert "regexp_extract" not in str(stamp)
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", stamp.alias("stamp")).collect()
    assert {row.text: None if row.stamp is None else str(row.stamp) for row in rows} == texts
