"""Column expressions on hand-written cases, including odd text.  Every
delay text, time and company name below is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delayscope.functions.delay import delay_minutes_by_unit, first_two_digits_minutes
from delayscope.functions.text import company_code, normalize_company
from delayscope.functions.time import parse_event_time


def apply(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_first_two_digits_ignore_units_and_ranges(spark):
    values = ["15 MIN", "16-30 Min", "61-90 Min", "-5", "0-15 Min", "5-10 min", "120 min",
              "1 hour", "1/2 hr", "1hr 30min", "1.5 hrs", "late", "", None, "16–30 Min"]
    assert apply(spark, first_two_digits_minutes, values) == [15, 16, 61, 5, 1, 51, 12, 1, 12, 13, 15, None, None, None, 16]


def test_delay_by_unit_reads_real_minutes(spark):
    cases = {
        "16-30 Min": 16, "0-15 Min": 0, "1 hour": 60, "2 hours": 120, "1/2 hr": 30, "1.5 hrs": 90,
        "45min-1hr": 45, "approx 20": 20, "nan": None, "1hr 30min": 90, "16–30 Min": 16, " 25 MIN ": 25,
        "1-2 hours": 60, "late": None, "": None, "2.5": 3, "1/0 hr": None, "3h": 180, "20 minutes": 20,
    }
    assert dict(zip(cases, apply(spark, delay_minutes_by_unit, list(cases)))) == cases


def test_event_time_is_strict(spark):
    values = ["03/04/2021 12:00:00 AM", "03/04/2021 12:30:00 PM", "03/04/2021 07:05:00 pm",
              "03/04/2021 07:05:00", "02/30/2021 07:05:00 AM", "03/04/2021 13:05:00 PM", "junk",
              "3/4/2021 7:05:00 AM", "03/04/2021 00:05:00 AM", " 03/04/2021 07:05:00 AM", None]
    got = apply(spark, parse_event_time, values)
    assert got[:3] == [dt.datetime(2021, 3, 4, 0, 0), dt.datetime(2021, 3, 4, 12, 30), dt.datetime(2021, 3, 4, 19, 5)]
    assert got[3:] == [None] * 8


@pytest.mark.parametrize(
    "name, norm, code",
    [
        ("ACME BUS, INC. (B2192)", "acme bus, inc.", "B2192"),
        ("O'Neil Transit", "oneil transit", None),
        ('"Star" Lines(X) East', "star lines", "X"),
        ("(none)", "", "NONE"),
        ("Harbor Coach ", "harbor coach ", None),
        ("Multi\nLine (c1)", "multi\nline", "C1"),
        ("Open (paren", "open", None),
        ("Blank ( )", "blank", None),
    ],
)
def test_company_name_and_code(spark, name, norm, code):
    assert apply(spark, normalize_company, [name]) == [norm]
    assert apply(spark, company_code, [name]) == [code]
