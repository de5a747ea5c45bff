"""Stored trends and route reports that grow with the weekly export files.

What is kept are sums: incidents and delay minutes per period, route, hour and
borough, and the names of the files they include, all in one table.  A run adds
the sums of the new files and writes the table's next version, which counts
once it is complete.  So a stop at any point leaves a whole table in which each
file is either counted or not, and earlier files are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans.cleaning import incident_rows, prepare_incidents
from delayscope.plans.routes import route_reports
from delayscope.plans.trends import calendar_trend
from delayscope.plans.versions import newest_version, read_stored, replace_table
from delayscope.session import load_table, new_work_dir
from delayscope.sources.feed import parse_feed

#: Keys of the sums.  ``kind`` is trend, route or file; ``part`` names the grain,
#: the route report or the file.
KEYS = {"kind": "string", "part": "string", "year": "int", "month": "int", "day": "int", "hour": "int", "route": "string", "borough": "string"}
TREND_COLUMNS = ("year", "month", "day", "hour")
ROUTE_COLUMNS = ("route", "hour", "borough")


def _sums(incidents: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The sums of cleaned incidents, and a row for each of ``files``."""
    # Delays are whole minutes, so a mean times its count gives the exact sum.
    minutes = F.round(F.col("average_delay") * F.col("incidents")).cast("long").alias("minutes")
    trend = calendar_trend(incidents).select(F.lit("trend").alias("kind"), F.col("grain").alias("part"), *TREND_COLUMNS, "incidents", minutes)
    routes = route_reports(incidents).select(F.lit("route").alias("kind"), F.col("report").alias("part"), *ROUTE_COLUMNS, "incidents", minutes)
    found = trend.unionByName(routes, allowMissingColumns=True)
    if files is not None:
        none = F.lit(0).cast("long")
        found = found.unionByName(files.select(F.lit("file").alias("kind"), F.col("file_name").alias("part"), none.alias("incidents"), none.alias("minutes")), allowMissingColumns=True)
    return found.select(*[F.col(c).cast(t) for c, t in KEYS.items()], "incidents", "minutes")


def _store_reports(spark: SparkSession, folder: str) -> None:
    """Bring the stored reports up to the version of the sums, unless they are."""
    wanted, sums = newest_version(spark, f"{folder}/sums"), read_stored(spark, f"{folder}/sums")
    average = (F.col("minutes") / F.col("incidents")).alias("average_delay")
    for name, part, columns in (("trend", "grain", TREND_COLUMNS), ("route", "report", ROUTE_COLUMNS)):
        done = newest_version(spark, f"{folder}/{name}_reports")
        if done is None or done < wanted:
            rows = sums.where(F.col("kind") == name).select(F.col("part").alias(part), *columns, "incidents", average)
            replace_table(spark, rows, f"{folder}/{name}_reports", version=wanted)


def start_reports(incidents: DataFrame, folder: str) -> None:
    """Begin the stored reports in ``folder`` with cleaned ``incidents``.  Does
    nothing but finish the reports if they were begun before."""
    spark = incidents.sparkSession
    if newest_version(spark, f"{folder}/sums") is None:
        replace_table(spark, _sums(incidents), f"{folder}/sums")
    _store_reports(spark, folder)


def add_files(lines: DataFrame, folder: str) -> int:
    """Add the export files among ``lines`` that the reports in ``folder`` don't
    include yet.  Returns their number.  Without new files nothing changes, but
    for reports that an earlier run left unfinished."""
    spark = lines.sparkSession
    sums = read_stored(spark, f"{folder}/sums")
    known = sums.where("kind = 'file'").select(F.col("part").alias("file_name"))
    names = f"{new_work_dir(spark, 'new_files')}/table"
    lines.select("file_name").distinct().join(known, "file_name", "left_anti").write.parquet(names)
    files = spark.read.parquet(names)
    added = files.count()
    if added:
        new = _sums(prepare_incidents(parse_feed(lines.join(files, "file_name", "left_semi"))), files)
        total = sums.unionByName(new).groupBy(*KEYS).agg(F.sum("incidents").alias("incidents"), F.sum("minutes").alias("minutes"))
        replace_table(spark, total, f"{folder}/sums")
    _store_reports(spark, folder)
    return added


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the reports with the report feed, add the export files in three
    arrivals and return the stored trends."""
    folder = new_work_dir(spark, "weekly_reports")
    start_reports(incident_rows(spark, data_dir), folder)
    lines = load_table(spark, data_dir, "feed_lines")
    arrival = F.pmod(F.xxhash64("file_name"), F.lit(3))
    for upto in range(3):
        add_files(lines.where(arrival <= upto), folder)
    return read_stored(spark, f"{folder}/trend_reports")


# DuckDB statement of what the job above returns, over the cleaned incidents of
# both sources as a table named incidents.
WEEKLY_REFRESH_SQL = """
WITH t AS (
  SELECT CAST(year(occurred_at) AS INTEGER) AS y, CAST(month(occurred_at) AS INTEGER) AS m,
         CAST(day(occurred_at) AS INTEGER) AS d, CAST(hour(occurred_at) AS INTEGER) AS h, delay_min FROM incidents
)
SELECT 'month' AS grain, y AS year, m AS month, CAST(NULL AS INTEGER) AS day, CAST(NULL AS INTEGER) AS hour,
       count(*) AS incidents, avg(delay_min) AS average_delay FROM t GROUP BY y, m
UNION ALL SELECT 'day', y, m, d, NULL, count(*), avg(delay_min) FROM t GROUP BY y, m, d
UNION ALL SELECT 'hour', NULL, NULL, NULL, h, count(*), avg(delay_min) FROM t GROUP BY h
"""
