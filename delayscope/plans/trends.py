"""Mean delay over calendar periods and the worst periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators.aggregate import peak_rows
from delayscope.operators.columns import with_time_parts
from delayscope.plans.cleaning import CLEANED_SQL, incident_rows
from delayscope.session import materialize

# Grouping sets of the three grains and the columns each leaves NULL.
_GRAINS = {
    "month": ("year", "month"),
    "day": ("year", "month", "day"),
    "hour": ("hour",),
}


def calendar_trend(cleaned: DataFrame, ts: str = "occurred_at", value: str = "delay_min") -> DataFrame:
    """Rows and mean ``value`` per month, per day and per hour of day.

    The three grains are one grouping-sets aggregate: a single scan whose rows
    Spark expands three ways and combines partially before the shuffle.  Rows
    without a time form one group per grain with all time columns NULL.
    """
    parts = with_time_parts(cleaned.select(ts, value), ts)
    grouped = parts.groupingSets(
        [[F.col(c) for c in cols] for cols in _GRAINS.values()], "year", "month", "day", "hour"
    ).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(value).alias("average_delay"),
        F.grouping_id("year", "month", "day", "hour").alias("_gid"),
    )
    # grouping_id bits, from the left: year, month, day, hour (1 = not grouped).
    grain = F.when(F.col("_gid") == 0b0011, "month").when(F.col("_gid") == 0b0001, "day").otherwise("hour")
    return grouped.select(
        grain.alias("grain"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("day").cast("int"),
        F.col("hour").cast("int"),
        "incidents",
        "average_delay",
    )


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per month, per day and per hour of day."""
    return calendar_trend(incident_rows(spark, data_dir))


def trend_grain(trend: DataFrame, grain: str) -> DataFrame:
    """One grain of a calendar trend, ordered by date or hour."""
    order = {"month": ["year", "month"], "day": ["year", "month", "day"], "hour": ["hour"]}[grain]
    cols = order + ["incidents", "average_delay"]
    return trend.where(F.col("grain") == grain).select(*cols).orderBy(*[F.asc_nulls_first(c) for c in order])


def trend_peak_rows(trend: DataFrame) -> DataFrame:
    """Worst month of each year and worst day of each month, ties kept."""
    month = peak_rows(trend.where(F.col("grain") == "month"), ["year"], "average_delay")
    day = peak_rows(trend.where(F.col("grain") == "day"), ["year", "month"], "average_delay")
    cols = ["grain", "year", "month", "day", "average_delay"]
    return month.select(*cols).unionByName(day.select(*cols))


def trend_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst month per year and worst day per month by mean delay.  The trend
    table (a few rows per day) is checkpointed once and read by both grains."""
    return trend_peak_rows(materialize(calendar_trends(spark, data_dir)))


def monthly_change(trend: DataFrame) -> DataFrame:
    """Each month beside the same month a year earlier.  The month table has
    one row per calendar month, so the self-join is small at any feed size."""
    months = trend.where((F.col("grain") == "month") & F.col("year").isNotNull()).select(
        "year", "month", "incidents", "average_delay"
    )
    prev = months.select(
        (F.col("year") + 1).alias("year"),
        "month",
        F.col("incidents").alias("prev_incidents"),
        F.col("average_delay").alias("prev_average_delay"),
    )
    joined = months.join(prev, ["year", "month"], "left")
    return joined.select(
        "year",
        "month",
        "incidents",
        "average_delay",
        "prev_incidents",
        "prev_average_delay",
        (F.col("incidents") / F.col("prev_incidents") - 1).alias("incidents_change"),
    )


def monthly_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and mean delay of each month against a year earlier."""
    return monthly_change(materialize(calendar_trends(spark, data_dir)))


# DuckDB statements of what the jobs above return (see plans.cleaning).

CALENDAR_TRENDS_SQL = f"""
WITH t AS (
  SELECT CAST(year(occurred_at) AS INTEGER) AS y, CAST(month(occurred_at) AS INTEGER) AS m,
         CAST(day(occurred_at) AS INTEGER) AS d, CAST(hour(occurred_at) AS INTEGER) AS h, delay_min
  FROM ({CLEANED_SQL}) AS cleaned
)
SELECT 'month' AS grain, y AS year, m AS month, CAST(NULL AS INTEGER) AS day, CAST(NULL AS INTEGER) AS hour,
       count(*) AS incidents, avg(delay_min) AS average_delay FROM t GROUP BY y, m
UNION ALL SELECT 'day', y, m, d, NULL, count(*), avg(delay_min) FROM t GROUP BY y, m, d
UNION ALL SELECT 'hour', NULL, NULL, NULL, h, count(*), avg(delay_min) FROM t GROUP BY h
"""

TREND_PEAKS_SQL = f"""
WITH trend AS ({CALENDAR_TRENDS_SQL})
SELECT grain, year, month, day, average_delay FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY average_delay DESC) AS r FROM trend
  WHERE grain = 'month' AND year IS NOT NULL AND average_delay IS NOT NULL
) WHERE r = 1
UNION ALL
SELECT grain, year, month, day, average_delay FROM (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY average_delay DESC) AS r FROM trend
  WHERE grain = 'day' AND year IS NOT NULL AND month IS NOT NULL AND average_delay IS NOT NULL
) WHERE r = 1
"""

MONTHLY_YOY_CHANGE_SQL = f"""
WITH months AS (SELECT year, month, incidents, average_delay FROM ({CALENDAR_TRENDS_SQL}) AS t
                WHERE grain = 'month' AND year IS NOT NULL)
SELECT a.year, a.month, a.incidents, a.average_delay, b.incidents AS prev_incidents,
       b.average_delay AS prev_average_delay, a.incidents / b.incidents - 1 AS incidents_change
FROM months a LEFT JOIN months b ON b.year = a.year - 1 AND b.month = a.month
"""
