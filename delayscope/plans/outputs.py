"""Jobs that store their results: the CSV sink, the partitioned cleaned table
and the daily refresh of every report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.time import parse_iso_time
from delayscope.plans import profiling, routes, trends
from delayscope.plans.cleaning import CLEANED_SQL, clean_incidents, cleaned_reports, incident_rows
from delayscope.plans.profiling import PROFILE_REPORTS_SQL
from delayscope.plans.routes import ROUTE_DELAY_REPORTS_SQL, ROUTE_DELAY_SUMMARIES_SQL
from delayscope.plans.trends import CALENDAR_TRENDS_SQL, TREND_PEAKS_SQL
from delayscope.session import load_table, materialize, new_work_dir
from delayscope.sources.csvfiles import read_csv, write_csv
from delayscope.sources.onefile import read_one_csv, write_one_csv


def csv_round_trip(spark: SparkSession, cleaned: DataFrame, folder: str) -> DataFrame:
    """Write ``cleaned`` to a new folder as one CSV file and read it back under
    the same column names and types.  Fails if the folder exists."""
    write_one_csv(cleaned, folder)
    return read_one_csv(spark, folder, cleaned.schema)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table through the single-file CSV sink and back."""
    folder = new_work_dir(spark, "cleaned_csv")
    return csv_round_trip(spark, cleaned_reports(spark, data_dir), folder)


def csv_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct incident time text of the cleaned CSV files with the time it
    names, its hour and its rows."""
    folder = new_work_dir(spark, "cleaned_csv")
    write_csv(cleaned_reports(spark, data_dir), folder, single_file=False)
    texts = read_csv(spark, folder, line_breaks=True).groupBy(F.col("occurred_at").alias("occurred_text"))
    times = texts.agg(F.count(F.lit(1)).alias("rows")).withColumn("occurred_at", parse_iso_time("occurred_text"))
    return times.select("occurred_text", "occurred_at", F.hour("occurred_at").alias("hour"), "rows")


def write_partitioned(df: DataFrame, path: str, ts: str = "occurred_at") -> None:
    """Store ``df`` partitioned by year and month of ``ts``.

    Dynamic partition overwrite replaces exactly the partitions the input
    touches, so a rerun, or a restart after a stop, rewrites those partitions
    whole and leaves the others as they were.  Rows without a time share the
    NULL partition.  Rows are clustered by partition first, so that each task
    writes few files, and a large month is split over several tasks.
    """
    parts = df.withColumns({"year": F.year(ts), "month": F.month(ts)})
    (
        parts.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def write_cleaned_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table stored by incident year and month, read back."""
    path = f"{new_work_dir(spark, 'cleaned_by_month')}/table"
    write_partitioned(cleaned_reports(spark, data_dir), path)
    return spark.read.parquet(path)


def refresh_outputs(cleaned: DataFrame, trend: DataFrame | None = None, reports: DataFrame | None = None) -> dict[str, DataFrame]:
    """The thirteen report outputs computed from a cleaned table, in their
    published column order and sort order.  ``trend`` and ``reports`` may be
    passed in already computed (for example persisted)."""
    trend = trends.calendar_trend(cleaned) if trend is None else trend
    reports = routes.route_reports(cleaned) if reports is None else reports
    summaries = routes.route_summaries(reports)
    peaks = trends.trend_peak_rows(trend)
    return {
        "profiling_stats": profiling.profile_stats_of(cleaned),
        "monthly_trend": trends.trend_grain(trend, "month"),
        "daily_trend": trends.trend_grain(trend, "day"),
        "hourly_trend": trends.trend_grain(trend, "hour"),
        **_ordered_peaks(peaks),
        "route_avg_delay": routes.ordered_route_report(reports, "route_avg"),
        "route_hour_delay": routes.ordered_route_report(reports, "route_hour"),
        "route_borough_delay": routes.ordered_route_report(reports, "route_borough"),
        "route_incident_count": routes.ordered_route_report(reports, "route_count"),
        "borough_ranking": routes.ordered_summary(summaries, "borough_ranking"),
        "route_hour_presence": routes.ordered_summary(summaries, "route_hour_presence"),
        "busiest_hours": routes.ordered_summary(summaries, "busiest_hours"),
    }


def write_reports(reports: dict[str, DataFrame], out_dir: str, parallel_writes: int = 4) -> None:
    """Write each report as one CSV file with a header, in its own order.

    The reports are small, independent jobs: submitting them from a few threads
    lets the scheduler run them side by side."""
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        for written in [pool.submit(write_csv, df, f"{out_dir}/{name}", True, "overwrite", True) for name, df in reports.items()]:
            written.result()


def publish_trends(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write the monthly, daily and hourly trend in date order; returns all."""
    trend = materialize(trends.calendar_trend(cleaned))
    write_reports({f"{name}_trend": trends.trend_grain(trend, grain) for name, grain in (("monthly", "month"), ("daily", "day"), ("hourly", "hour"))}, out_dir)
    return trend


def publish_trend_peaks(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write the worst month of each year and the worst day of each month, in
    date order; returns both."""
    peaks = materialize(trends.trend_peak_rows(materialize(trends.calendar_trend(cleaned))))
    write_reports(_ordered_peaks(peaks), out_dir)
    return peaks


def publish_route_reports(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write the four route reports in their published order; returns all."""
    reports = materialize(routes.route_reports(cleaned))
    names = {"route_avg_delay": "route_avg", "route_hour_delay": "route_hour", "route_borough_delay": "route_borough", "route_incident_count": "route_count"}
    write_reports({name: routes.ordered_route_report(reports, part) for name, part in names.items()}, out_dir)
    return reports


def publish_route_summaries(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write the borough ranking, the hours of each route and the busiest hours
    in their published order; returns all."""
    summaries = materialize(routes.route_summaries(materialize(routes.route_reports(cleaned))))
    write_reports({name: routes.ordered_summary(summaries, name) for name in ("borough_ranking", "route_hour_presence", "busiest_hours")}, out_dir)
    return summaries


def calendar_trend_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the calendar trends of the report feed into a fresh folder."""
    return publish_trends(incident_rows(spark, data_dir), new_work_dir(spark, "trends"))


def trend_peak_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the worst periods of the report feed into a fresh folder."""
    return publish_trend_peaks(incident_rows(spark, data_dir), new_work_dir(spark, "trend_peaks"))


def route_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the route reports of the report feed into a fresh folder."""
    return publish_route_reports(incident_rows(spark, data_dir), new_work_dir(spark, "routes"))


def route_summary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the route summaries of the report feed into a fresh folder."""
    return publish_route_summaries(incident_rows(spark, data_dir), new_work_dir(spark, "route_summaries"))


def _ordered_peaks(peaks: DataFrame) -> dict[str, DataFrame]:
    month, day = (peaks.where(F.col("grain") == grain) for grain in ("month", "day"))
    return {
        "worst_month_per_year": month.select("year", "month", "average_delay").orderBy("year", "month"),
        "worst_day_per_month": day.select("year", "month", "day", "average_delay").orderBy("year", "month", "day"),
    }


def refresh(spark: SparkSession, raw: DataFrame, out_dir: str, parallel_writes: int = 4) -> DataFrame:
    """Rebuild the cleaned table and every report under ``out_dir``.

    The cleaned table is written first (in parallel, as Parquet) and every
    report reads it back, so cleaning runs once and the reports' lineage
    starts at a stored table.  Each report is one CSV file with a header.
    Every output is replaced whole, so a rerun, or a restart after a stop at
    any point, ends with the same files.  Returns each output's row count,
    counted from what was written.
    """
    cleaned_path = f"{out_dir}/cleaned"
    cleaned, _ = clean_incidents(raw)
    cleaned.write.mode("overwrite").parquet(cleaned_path)
    stored = spark.read.parquet(cleaned_path)
    # Each of these aggregates feeds several outputs; they hold a few rows per
    # route, day or hour, so they are kept in memory rather than recomputed.
    trend = trends.calendar_trend(stored).persist()
    reports = routes.route_reports(stored).persist()
    try:
        outputs = refresh_outputs(stored, trend, reports)
        write_reports(outputs, out_dir, parallel_writes)
    finally:
        trend.unpersist()
        reports.unpersist()
    counts = [spark.read.parquet(cleaned_path).agg(F.lit("cleaned").alias("output_name"), F.count(F.lit(1)).alias("rows"))]
    for name in outputs:
        written = read_csv(spark, f"{out_dir}/{name}")
        counts.append(written.agg(F.lit(name).alias("output_name"), F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every cleaned and report output from ``delay_reports`` into a
    fresh folder and report the rows written per output."""
    out_dir = new_work_dir(spark, "daily_refresh")
    return refresh(spark, load_table(spark, data_dir, "delay_reports"), out_dir)


# DuckDB statements of what the jobs above return (see plans.cleaning).

WRITE_CLEANED_PARTITIONED_SQL = f"""
SELECT *, CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month
FROM ({CLEANED_SQL}) AS cleaned
"""

# Strings come back from CSV trimmed, and empty strings as NULL.
CSV_SINK_SQL = f"""
SELECT report_id,
       nullif(trim(school_year), '') AS school_year, nullif(trim(route), '') AS route,
       nullif(trim(reason), '') AS reason, nullif(trim(occurred_raw), '') AS occurred_raw,
       nullif(trim(borough), '') AS borough, nullif(trim(company), '') AS company,
       nullif(trim(delay_raw), '') AS delay_raw, students, delay_min, occurred_at,
       nullif(trim(company_norm), '') AS company_norm, borough_idx, reason_idx
FROM ({CLEANED_SQL}) AS cleaned
"""

CSV_EVENT_TIMES_SQL = f"""
SELECT strftime(occurred_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS occurred_text, occurred_at,
       CAST(hour(occurred_at) AS INTEGER) AS hour, count(*) AS rows
FROM ({CLEANED_SQL}) AS cleaned GROUP BY occurred_at
"""


def _daily_refresh_sql() -> str:
    parts = [
        ("cleaned", f"({CLEANED_SQL})", "true"),
        ("profiling_stats", f"({PROFILE_REPORTS_SQL})", "true"),
        ("monthly_trend", f"({CALENDAR_TRENDS_SQL})", "grain = 'month'"),
        ("daily_trend", f"({CALENDAR_TRENDS_SQL})", "grain = 'day'"),
        ("hourly_trend", f"({CALENDAR_TRENDS_SQL})", "grain = 'hour'"),
        ("worst_month_per_year", f"({TREND_PEAKS_SQL})", "grain = 'month'"),
        ("worst_day_per_month", f"({TREND_PEAKS_SQL})", "grain = 'day'"),
        ("route_avg_delay", f"({ROUTE_DELAY_REPORTS_SQL})", "report = 'route_avg'"),
        ("route_hour_delay", f"({ROUTE_DELAY_REPORTS_SQL})", "report = 'route_hour'"),
        ("route_borough_delay", f"({ROUTE_DELAY_REPORTS_SQL})", "report = 'route_borough'"),
        ("route_incident_count", f"({ROUTE_DELAY_REPORTS_SQL})", "report = 'route_count'"),
        ("borough_ranking", f"({ROUTE_DELAY_SUMMARIES_SQL})", "report = 'borough_ranking'"),
        ("route_hour_presence", f"({ROUTE_DELAY_SUMMARIES_SQL})", "report = 'route_hour_presence'"),
        ("busiest_hours", f"({ROUTE_DELAY_SUMMARIES_SQL})", "report = 'busiest_hours'"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output_name, count(*) AS rows FROM {source} AS t WHERE {cond}" for name, source, cond in parts
    )


# Rows written per output: the matching slice of each job's result.
DAILY_REFRESH_SQL = _daily_refresh_sql()
