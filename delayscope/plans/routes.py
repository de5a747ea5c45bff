"""Delay by route, hour and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators.aggregate import peak_rows, top_rows
from delayscope.plans.cleaning import CLEANED_SQL, incident_rows
from delayscope.session import materialize


def route_reports(cleaned: DataFrame) -> DataFrame:
    """Incidents and mean delay per route, per route and hour, and per route
    and borough, in one grouping-sets aggregate over a single scan.

    The per-route incident count is the per-route grouping under a second
    name.  Partial aggregation before the shuffle keeps a route that holds a
    large share of the rows from landing whole on one task.
    """
    rows = cleaned.select("route", "borough", F.hour("occurred_at").alias("hour"), "delay_min")
    grouped = rows.groupingSets(
        [[F.col("route")], [F.col("route"), F.col("hour")], [F.col("route"), F.col("borough")]],
        "route",
        "hour",
        "borough",
    ).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("delay_min").alias("average_delay"),
        F.grouping_id("route", "hour", "borough").alias("_gid"),
    )
    # grouping_id bits: route, hour, borough (1 = not grouped).
    report = (
        F.when(F.col("_gid") == 0b011, F.array(F.lit("route_avg"), F.lit("route_count")))
        .when(F.col("_gid") == 0b001, F.array(F.lit("route_hour")))
        .otherwise(F.array(F.lit("route_borough")))
    )
    return grouped.select(
        F.explode(report).alias("report"),
        "route",
        F.col("hour").cast("int"),
        "borough",
        "incidents",
        "average_delay",
    )


def route_delay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per route, route and hour, route and borough; incidents per route."""
    return route_reports(incident_rows(spark, data_dir))


def report_slice(reports: DataFrame, name: str) -> DataFrame:
    return reports.where(F.col("report") == name).drop("report")


def ordered_route_report(reports: DataFrame, name: str) -> DataFrame:
    """One route report in its published order."""
    part = report_slice(reports, name)
    if name == "route_avg":
        return part.select("route", "average_delay").orderBy(F.desc("average_delay"), "route")
    if name == "route_hour":
        return part.select("route", "hour", "average_delay").orderBy("route", F.desc("average_delay"), "hour")
    if name == "route_borough":
        return part.select("route", "borough", "average_delay").orderBy("borough", F.desc("average_delay"), "route")
    return part.select("route", F.col("incidents").alias("count")).orderBy(F.desc("count"), "route")


def route_summaries(reports: DataFrame) -> DataFrame:
    """Second-level summaries of the route reports.

    ``borough_ranking`` is the unweighted mean of route means per borough.
    ``route_hour_presence`` counts route-hour rows per route and hour (1, or 0
    for the NULL hour).  ``busiest_hours`` counts routes per hour.  Inputs are
    already aggregates, so these are small.
    """
    route_hour = report_slice(reports, "route_hour")
    route_borough = report_slice(reports, "route_borough")
    ranking = route_borough.groupBy("borough").agg(F.avg("average_delay").alias("avg_delay"))
    presence = route_hour.groupBy("route", "hour").agg(F.count("hour").alias("count"))
    busiest = route_hour.groupBy("hour").agg(F.count("hour").alias("count"))
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    null_dbl = F.lit(None).cast("double")
    null_long = F.lit(None).cast("bigint")
    return (
        ranking.select(
            F.lit("borough_ranking").alias("report"),
            "borough",
            null_str.alias("route"),
            null_int.alias("hour"),
            "avg_delay",
            null_long.alias("count"),
        )
        .unionByName(
            presence.select(
                F.lit("route_hour_presence").alias("report"),
                null_str.alias("borough"),
                "route",
                "hour",
                null_dbl.alias("avg_delay"),
                "count",
            )
        )
        .unionByName(
            busiest.select(
                F.lit("busiest_hours").alias("report"),
                null_str.alias("borough"),
                null_str.alias("route"),
                "hour",
                null_dbl.alias("avg_delay"),
                "count",
            )
        )
    )


def route_delay_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough ranking by mean of route means, route-hour presence, busiest
    hours.  The route reports (a few rows per route) are checkpointed once and
    read by all three summaries."""
    return route_summaries(materialize(route_delay_reports(spark, data_dir)))


def ordered_summary(summaries: DataFrame, name: str) -> DataFrame:
    """One summary in its published order."""
    part = summaries.where(F.col("report") == name)
    if name == "borough_ranking":
        return part.select("borough", "avg_delay").orderBy(F.desc("avg_delay"), "borough")
    if name == "route_hour_presence":
        return part.select("route", F.col("hour").alias("most_common_hour"), "count").orderBy(
            "route", F.desc("count"), "most_common_hour"
        )
    return part.select("hour", F.col("count").alias("total_delays")).orderBy(F.desc("total_delays"), "hour")


def worst_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` routes with the highest mean delay, ties by route."""
    avg = report_slice(route_delay_reports(spark, data_dir), "route_avg")
    order = [F.desc("average_delay"), F.asc("route")]
    top = top_rows(avg.select("route", "average_delay", "incidents"), order, n, rank_col="rank")
    return top.select(F.col("rank").cast("int"), "route", "average_delay", "incidents")


def route_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with each route's highest mean delay, ties kept."""
    route_hour = report_slice(route_delay_reports(spark, data_dir), "route_hour")
    peaks = peak_rows(route_hour.where(F.col("hour").isNotNull()), ["route"], "average_delay")
    return peaks.select("route", "hour", "average_delay", "incidents")


def route_modal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which each route has most incidents, ties kept."""
    cleaned = incident_rows(spark, data_dir).where(F.col("occurred_at").isNotNull())
    counts = cleaned.groupBy("route", F.hour("occurred_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return peak_rows(counts, ["route"], "incidents").select("route", "hour", "incidents")


def incidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of day, NULL hour for rows without a time."""
    cleaned = incident_rows(spark, data_dir)
    return cleaned.groupBy(F.hour("occurred_at").alias("hour")).agg(F.count(F.lit(1)).alias("incidents"))


def borough_weighted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per borough over incidents, each incident weighing the same."""
    cleaned = incident_rows(spark, data_dir)
    return cleaned.groupBy("borough").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("delay_min").alias("average_delay")
    )


def route_delay_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delay variance between routes (eta squared).

    Both sums of squares come from per-route count, sum and sum of squares:
    total = sum(x^2) - n m^2 and between = sum_r s_r^2 / n_r - n m^2.  One
    aggregate per route and one global combine; no second pass over the rows.
    """
    cleaned = incident_rows(spark, data_dir)
    per_route = cleaned.groupBy("route").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("delay_min").alias("s"),
        F.sum(F.col("delay_min") * F.col("delay_min")).alias("ss"),
    )
    totals = per_route.agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("n").alias("incidents"),
        F.sum("s").alias("s"),
        F.sum("ss").alias("ss"),
        F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between_raw"),
    )
    correction = F.col("s") * F.col("s") / F.col("incidents")
    total = F.col("ss") - correction
    between = F.col("between_raw") - correction
    return totals.select(
        F.when(total > 0, between / total).alias("eta_squared"),
        "routes",
        F.col("incidents").cast("bigint"),
    )


# DuckDB statements of what the jobs above return (see plans.cleaning).

ROUTE_DELAY_REPORTS_SQL = f"""
WITH c AS (SELECT route, borough, CAST(hour(occurred_at) AS INTEGER) AS hour, delay_min FROM ({CLEANED_SQL}) AS cleaned)
SELECT 'route_avg' AS report, route, CAST(NULL AS INTEGER) AS hour, CAST(NULL AS VARCHAR) AS borough,
       count(*) AS incidents, avg(delay_min) AS average_delay FROM c GROUP BY route
UNION ALL SELECT 'route_count', route, NULL, NULL, count(*), avg(delay_min) FROM c GROUP BY route
UNION ALL SELECT 'route_hour', route, hour, NULL, count(*), avg(delay_min) FROM c GROUP BY route, hour
UNION ALL SELECT 'route_borough', route, NULL, borough, count(*), avg(delay_min) FROM c GROUP BY route, borough
"""

ROUTE_DELAY_SUMMARIES_SQL = f"""
WITH r AS ({ROUTE_DELAY_REPORTS_SQL})
SELECT 'borough_ranking' AS report, borough, CAST(NULL AS VARCHAR) AS route, CAST(NULL AS INTEGER) AS hour,
       avg(average_delay) AS avg_delay, CAST(NULL AS BIGINT) AS count
FROM r WHERE report = 'route_borough' GROUP BY borough
UNION ALL SELECT 'route_hour_presence', NULL, route, hour, NULL, count(hour) FROM r WHERE report = 'route_hour' GROUP BY route, hour
UNION ALL SELECT 'busiest_hours', NULL, NULL, hour, NULL, count(hour) FROM r WHERE report = 'route_hour' GROUP BY hour
"""

WORST_ROUTES_TOP20_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, route, average_delay, incidents FROM (
  SELECT route, average_delay, incidents, row_number() OVER (ORDER BY average_delay DESC, route) AS rank
  FROM ({ROUTE_DELAY_REPORTS_SQL}) AS r WHERE report = 'route_avg'
) WHERE rank <= 20
"""

ROUTE_PEAK_HOUR_SQL = f"""
SELECT route, hour, average_delay, incidents FROM (
  SELECT *, rank() OVER (PARTITION BY route ORDER BY average_delay DESC) AS rk
  FROM ({ROUTE_DELAY_REPORTS_SQL}) AS r WHERE report = 'route_hour' AND hour IS NOT NULL
) WHERE rk = 1
"""

ROUTE_MODAL_HOUR_SQL = f"""
SELECT route, hour, incidents FROM (
  SELECT route, hour, incidents, rank() OVER (PARTITION BY route ORDER BY incidents DESC) AS rk FROM (
    SELECT route, CAST(hour(occurred_at) AS INTEGER) AS hour, count(*) AS incidents
    FROM ({CLEANED_SQL}) AS cleaned WHERE occurred_at IS NOT NULL GROUP BY route, hour(occurred_at)
  )
) WHERE rk = 1
"""

INCIDENTS_BY_HOUR_SQL = f"""
SELECT CAST(hour(occurred_at) AS INTEGER) AS hour, count(*) AS incidents FROM ({CLEANED_SQL}) AS cleaned
GROUP BY hour(occurred_at)
"""

BOROUGH_WEIGHTED_DELAY_SQL = f"""
SELECT borough, count(*) AS incidents, avg(delay_min) AS average_delay FROM ({CLEANED_SQL}) AS cleaned GROUP BY borough
"""

ROUTE_DELAY_ASSOCIATION_SQL = f"""
WITH c AS (SELECT route, delay_min FROM ({CLEANED_SQL}) AS cleaned),
g AS (SELECT avg(delay_min) AS m, count(*) AS n, count(DISTINCT route) AS routes FROM c),
per_route AS (SELECT route, count(*) AS nr, avg(delay_min) AS mr FROM c GROUP BY route),
sums AS (
  SELECT (SELECT sum(nr * (mr - g.m) * (mr - g.m)) FROM per_route) AS between_ss,
         (SELECT sum((delay_min - g.m) * (delay_min - g.m)) FROM c) AS total_ss
  FROM g
)
SELECT CASE WHEN total_ss > 0 THEN between_ss / total_ss END AS eta_squared, g.routes, g.n AS incidents
FROM sums, g
"""
