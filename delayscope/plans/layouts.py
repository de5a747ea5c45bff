"""Delays against the registered route layouts: depots and route lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.plans.cleaning import PREPARED_SQL, incident_rows
from delayscope.session import load_table


def layout_days(incidents: DataFrame, register: DataFrame) -> DataFrame:
    """Incidents and delay minutes per route and day, with the depot and length
    of the layout in force on that day (NULL where there was none).

    Both tables shrink to at most one row per route and day before they meet, so
    a busy route's history stays as short as the calendar.  The layout in force
    is then the last one seen while walking a route's days in order.
    """
    per_day = (
        incidents.where(F.col("occurred_at").isNotNull())
        .groupBy(F.upper(F.trim("route")).alias("route"), F.to_date("occurred_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("incidents"), F.sum("delay_min").alias("minutes"))
    )
    layouts = register.groupBy(F.upper(F.trim("route")).alias("route"), F.col("effective_on").alias("day")).agg(
        F.max_by(F.struct("depot", "length_miles"), "register_id").alias("layout")
    )
    so_far = Window.partitionBy("route").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A layout counts from its own day on, so both sides of a day become one row.
    days = (
        per_day.unionByName(layouts, allowMissingColumns=True)
        .groupBy("route", "day")
        .agg(F.max("incidents").alias("incidents"), F.max("minutes").alias("minutes"), F.first("layout", ignorenulls=True).alias("layout"))
    )
    return (
        days.withColumn("layout", F.last("layout", ignorenulls=True).over(so_far))
        .where(F.col("incidents").isNotNull())
        .select("route", "day", "incidents", "minutes", "layout.depot", "layout.length_miles")
    )


def has_length() -> Column:
    """True for a positive, finite route length (NaN sorts above infinity)."""
    return (F.col("length_miles") > 0) & (F.col("length_miles") < float("inf"))


def depot_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depot: incidents, routes, mean delay and delay minutes per mile.
    Incidents without a known depot form the NULL row."""
    days = layout_days(incident_rows(spark, data_dir), load_table(spark, data_dir, "route_register"))
    measured = F.when(has_length(), F.col("minutes"))
    miles = F.when(has_length(), F.col("length_miles") * F.col("incidents"))
    return days.groupBy(F.nullif(F.upper(F.trim("depot")), F.lit("")).alias("depot")).agg(
        F.sum("incidents").alias("incidents"),
        F.count_distinct("route").alias("routes"),
        (F.sum("minutes") / F.sum("incidents")).alias("average_delay"),
        (F.sum(measured) / F.sum(miles)).alias("minutes_per_mile"),
    )


def route_delay_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, mean delay against mean length, over incidents whose layout
    has a usable length."""
    days = layout_days(incident_rows(spark, data_dir), load_table(spark, data_dir, "route_register"))
    per_route = days.where(has_length()).groupBy("route").agg(
        F.sum("incidents").alias("incidents"),
        (F.sum("minutes") / F.sum("incidents")).alias("average_delay"),
        (F.sum(F.col("length_miles") * F.col("incidents")) / F.sum("incidents")).alias("average_miles"),
    )
    return per_route.withColumn("minutes_per_mile", F.col("average_delay") / F.col("average_miles"))


# DuckDB statements of what the jobs above return (see plans.cleaning).

_INCIDENT_LAYOUTS_SQL = f"""
SELECT i.route, i.delay_min, l.depot,
       CASE WHEN l.length_miles > 0 AND isfinite(l.length_miles) THEN l.length_miles END AS miles
FROM (SELECT upper(trim(route)) AS route, delay_min, CAST(occurred_at AS DATE) AS day
      FROM ({PREPARED_SQL}) AS p WHERE occurred_at IS NOT NULL) AS i
ASOF LEFT JOIN (
  SELECT upper(trim(route)) AS route, effective_on,
         (arg_max({{'d': depot, 'm': length_miles}}, register_id)).d AS depot,
         (arg_max({{'d': depot, 'm': length_miles}}, register_id)).m AS length_miles
  FROM route_register GROUP BY ALL
) AS l ON i.route = l.route AND i.day >= l.effective_on
"""

DEPOT_DELAY_PROFILE_SQL = f"""
SELECT nullif(upper(trim(depot)), '') AS depot, count(*) AS incidents, count(DISTINCT route) AS routes,
       avg(delay_min) AS average_delay, sum(delay_min) FILTER (WHERE miles IS NOT NULL) / sum(miles) AS minutes_per_mile
FROM ({_INCIDENT_LAYOUTS_SQL}) AS i GROUP BY 1
"""

ROUTE_DELAY_PER_MILE_SQL = f"""
SELECT route, count(*) AS incidents, avg(delay_min) AS average_delay, avg(miles) AS average_miles,
       avg(delay_min) / avg(miles) AS minutes_per_mile
FROM ({_INCIDENT_LAYOUTS_SQL}) AS i WHERE miles IS NOT NULL GROUP BY route
"""
