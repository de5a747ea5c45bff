"""Stored outputs of the jobs and their order, and exact statistics."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from delayscope.operators import profile
from delayscope.plans import outputs
from delayscope.plans.cleaning import incident_rows
from tests.conftest import data_dir

# Per output folder its sort key; a minus sign marks falling order.
ORDERS = {
    "monthly_trend": ["year", "month"],
    "daily_trend": ["year", "month", "day"],
    "hourly_trend": ["hour"],
    "worst_month_per_year": ["year"],
    "worst_day_per_month": ["year", "month"],
    "route_avg_delay": ["-average_delay"],
    "route_hour_delay": ["route", "-average_delay"],
    "route_borough_delay": ["borough", "-average_delay"],
    "route_incident_count": ["-count"],
    "borough_ranking": ["-avg_delay"],
    "route_hour_presence": ["route", "-count"],
    "busiest_hours": ["-total_delays"],
}


def test_reports_are_written_in_order(spark, work_dir):
    # The files hold texts without the spaces at their ends.
    cleaned = incident_rows(spark, data_dir("sf0.001")).withColumns({c: F.trim(c) for c in ("route", "borough")})
    for publish in (outputs.publish_trends, outputs.publish_trend_peaks, outputs.publish_route_reports, outputs.publish_route_summaries):
        publish(cleaned, work_dir)
    assert set(os.listdir(work_dir)) == set(ORDERS)
    for name, order in ORDERS.items():
        (path,) = glob.glob(f"{work_dir}/{name}/part-*.csv")
        with open(path, newline="") as file:
            rows = list(csv.DictReader(file))
        numbers = {"year", "month", "day", "hour", "count", "total_delays", "average_delay", "avg_delay"}

        def key(row):
            values = []
            for c in order:
                value = row[c.lstrip("-")]
                if c.lstrip("-") in numbers:
                    value = float(value) * (-1 if c[0] == "-" else 1) if value else float("-inf")
                values.append(value)
            return values

        assert rows and rows == sorted(rows, key=key), name


def test_numbers_are_plain_decimals(spark):
    numbers = spark.createDataFrame([(12_000_000.0,), (1234567890.25,), (0.00001,), (15.0,), (-3e9,), (None,)], "n double")
    text = [r["n"] for r in profile.as_profile_text(numbers, ["n"]).collect()]
    assert text == ["12000000.0", "1234567890.25", "0.00001", "15.0", "-3000000000.0", None]


@pytest.mark.parametrize("values", [[5.0], [1.0, 9.0], [3.0, 1.0, 2.0, 2000.0], [None, 7.0, 7.0, 1e7, 2e7], []])
def test_exact_median_is_observed(spark, values):
    table = spark.createDataFrame([(v, 1) for v in values], "a double, b int").withColumn("b", F.col("b") * 3)
    known = sorted(v for v in values if v is not None)
    wanted = known[(len(known) + 1) // 2 - 1] if known else None
    found = {r["column_name"]: r for r in profile.exact_summary(table, ["a", "b"]).collect()}
    assert found["a"]["median"] == wanted and found["b"]["median"] == (3 if values else None)
    assert (found["a"]["stddev"] is None) == (len(known) < 2)
    assert profile.profile_report(table, [("a", "_a"), ("b", "_b")], exact=True).first()["median_a"] == wanted
