"""Profiling of the cleaned incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import TimestampType

from delayscope.functions.text import profile_text
from delayscope.functions.time import time_text
from delayscope.operators import profile
from delayscope.plans.cleaning import CLEANED_SQL, incident_rows
from delayscope.schema import MEASURES, PROFILED_COLUMNS
from delayscope.session import materialize, new_work_dir
from delayscope.sources.csvfiles import read_csv, write_csv

# An empty normalised company name is what a CSV round trip turns into NULL.
_EMPTY_AS_NULL = ("company_norm",)


def profiled_text(cleaned: DataFrame) -> DataFrame:
    """The profiled columns as the text the profile compares."""
    return profile.as_profile_text(cleaned, PROFILED_COLUMNS, _EMPTY_AS_NULL)


def profiled_typed(cleaned: DataFrame) -> DataFrame:
    """The profiled columns in their own types, empty company names as NULL."""
    return cleaned.select(
        [F.nullif(F.col(c), F.lit("")).alias(c) if c in _EMPTY_AS_NULL else F.col(c) for c in PROFILED_COLUMNS]
    )


def profile_stats_of(cleaned: DataFrame) -> DataFrame:
    """The one-row statistics report of a cleaned table."""
    return profile.profile_report(cleaned, [("delay_min", "_delay"), ("students", "_students")])


def profiling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, sample deviation and mode of delay minutes and students."""
    return profile_stats_of(incident_rows(spark, data_dir))


def exact_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and sample deviation of delay minutes and students."""
    return profile.exact_summary(materialize(incident_rows(spark, data_dir).select(*MEASURES)), MEASURES)


def text_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes of each profiled column compared as text."""
    return profile.min_max(profiled_text(incident_rows(spark, data_dir)), PROFILED_COLUMNS)


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and shortest reason and normalised company name."""
    cleaned = profiled_typed(incident_rows(spark, data_dir))
    return profile.length_bounds(cleaned, ["reason", "company_norm"])


def text_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ranges with extremes chosen as text, so they can be negative."""
    bounds = profile.min_max(profiled_text(incident_rows(spark, data_dir)).select(*MEASURES), MEASURES)
    return bounds.select(
        "column_name",
        (F.col("max_text").try_cast("double") - F.col("min_text").try_cast("double")).alias("value_range"),
    )


def typed_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes of each profiled column in its own order, shown as text, with
    the range of the two measures."""
    typed = profiled_typed(incident_rows(spark, data_dir))
    bounds = profile.min_max(typed, PROFILED_COLUMNS, ("lo", "hi"), render=_typed_text)
    return _render_typed(bounds)


def _typed_text(column, data_type):
    if isinstance(data_type, TimestampType):
        return time_text(column, "yyyy-MM-dd HH:mm:ss")
    return profile_text(column, data_type)


def _render_typed(bounds: DataFrame) -> DataFrame:
    return bounds.select(
        "column_name",
        F.col("lo").alias("min_value"),
        F.col("hi").alias("max_value"),
        F.when(
            F.col("column_name").isin(*MEASURES),
            F.col("hi").try_cast("double") - F.col("lo").try_cast("double"),
        ).alias("value_range"),
    )


def frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent values of each profiled column."""
    return profile.value_frequencies(profiled_text(incident_rows(spark, data_dir)), PROFILED_COLUMNS, 20)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per profiled column, NULL counted once."""
    return profile.distinct_counts(profiled_text(incident_rows(spark, data_dir)), PROFILED_COLUMNS)


def school_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidents per school year."""
    return incident_rows(spark, data_dir).groupBy("school_year").agg(F.count(F.lit(1)).alias("count"))


def run_profiling(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """The profiling job: every profile of the cleaned table as one CSV file
    with a header under ``out_dir`` (text extremes, typed extremes, length
    bounds, top-20 frequencies, distinct counts and the one-row statistics
    report).  Outputs are replaced whole.  Returns the stored statistics."""
    text = profiled_text(cleaned)
    typed = profiled_typed(cleaned)
    outputs = {
        "column_min_max": profile.min_max(text, PROFILED_COLUMNS),
        "typed_min_max": _render_typed(profile.min_max(typed, PROFILED_COLUMNS, ("lo", "hi"), render=_typed_text)),
        "text_length_bounds": profile.length_bounds(typed, ["reason", "company_norm"]),
        "value_frequencies": profile.value_frequencies(text, PROFILED_COLUMNS, 20),
        "distinct_counts": profile.distinct_counts(text, PROFILED_COLUMNS),
        "profiling_stats": profile_stats_of(cleaned),
    }
    for name, df in outputs.items():
        write_csv(df, f"{out_dir}/{name}", mode="overwrite")
    return read_csv(cleaned.sparkSession, f"{out_dir}/profiling_stats", schema=outputs["profiling_stats"].schema)


def profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned table into a fresh folder and return the statistics."""
    cleaned = materialize(incident_rows(spark, data_dir).select(*PROFILED_COLUMNS))
    return run_profiling(cleaned, new_work_dir(spark, "profile"))


# DuckDB statements of what the jobs above return (see plans.cleaning).

# The profiled columns as the text the profile compares.
PROFILE_TEXT_SQL = f"""
SELECT school_year, route, reason,
       strftime(occurred_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS occurred_at,
       borough, nullif(company_norm, '') AS company_norm,
       CAST(delay_min AS VARCHAR) AS delay_min, CAST(students AS VARCHAR) AS students
FROM ({CLEANED_SQL}) AS cleaned
"""

_PROFILED = ("school_year", "route", "reason", "occurred_at", "borough", "company_norm", "delay_min", "students")

PROFILE_REPORTS_SQL = f"""
WITH cleaned AS ({CLEANED_SQL})
SELECT avg(delay_min) AS mean_delay,
       CAST(quantile_disc(delay_min, 0.5) AS INTEGER) AS median_delay,
       stddev_samp(delay_min) AS stddev_delay,
       (SELECT CAST(delay_min AS INTEGER) FROM cleaned GROUP BY delay_min ORDER BY count(*) DESC, delay_min LIMIT 1) AS mode_delay,
       avg(students) AS mean_students,
       CAST(quantile_disc(students, 0.5) AS INTEGER) AS median_students,
       stddev_samp(students) AS stddev_students,
       (SELECT CAST(students AS INTEGER) FROM cleaned GROUP BY students ORDER BY count(*) DESC, students LIMIT 1) AS mode_students
FROM cleaned
"""

SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, avg({c}) AS mean, CAST(quantile_disc({c}, 0.5) AS INTEGER) AS median,
    stddev_samp({c}) AS stddev FROM ({CLEANED_SQL}) AS cleaned"""
    for c in MEASURES
)

COLUMN_MIN_MAX_SQL = f"WITH t AS ({PROFILE_TEXT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c}) AS min_text, max({c}) AS max_text FROM t" for c in _PROFILED
)

TEXT_LENGTH_BOUNDS_SQL = f"""
WITH cleaned AS ({CLEANED_SQL})
SELECT 'reason' AS column_name, max(length(reason)) AS max_length, min(length(reason)) AS min_length FROM cleaned
UNION ALL
SELECT 'company_norm', max(length(nullif(company_norm, ''))), min(length(nullif(company_norm, ''))) FROM cleaned
"""

NUMERIC_RANGE_SQL = f"""
WITH t AS ({PROFILE_TEXT_SQL})
SELECT 'delay_min' AS column_name, CAST(max(delay_min) AS DOUBLE) - CAST(min(delay_min) AS DOUBLE) AS value_range FROM t
UNION ALL
SELECT 'students', CAST(max(students) AS DOUBLE) - CAST(min(students) AS DOUBLE) FROM t
"""

_VALUES_SQL = f"WITH t AS ({PROFILE_TEXT_SQL}),\nv AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM t" for c in _PROFILED
) + "\n)"

VALUE_FREQUENCIES_SQL = f"""
{_VALUES_SQL}
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT column_name, value, count(*) AS count,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC NULLS FIRST) AS rank
  FROM v GROUP BY column_name, value
) ranked WHERE rank <= 20
"""

DISTINCT_COUNTS_SQL = f"""
{_VALUES_SQL}
SELECT column_name, count(DISTINCT value) + CAST(count(*) > count(value) AS BIGINT) AS distinct_values
FROM v GROUP BY column_name
"""

COUNT_BY_SCHOOL_YEAR_SQL = f"""
SELECT school_year, count(*) AS count FROM ({CLEANED_SQL}) AS cleaned GROUP BY school_year
"""

TYPED_MIN_MAX_RANGE_SQL = f"""
WITH c AS (SELECT school_year, route, reason, occurred_at, borough, nullif(company_norm, '') AS company_norm,
                  delay_min, students FROM ({CLEANED_SQL}) AS cleaned)
SELECT 'school_year' AS column_name, min(school_year) AS min_value, max(school_year) AS max_value, CAST(NULL AS DOUBLE) AS value_range FROM c
UNION ALL SELECT 'route', min(route), max(route), NULL FROM c
UNION ALL SELECT 'reason', min(reason), max(reason), NULL FROM c
UNION ALL SELECT 'occurred_at', strftime(min(occurred_at), '%Y-%m-%d %H:%M:%S'), strftime(max(occurred_at), '%Y-%m-%d %H:%M:%S'), NULL FROM c
UNION ALL SELECT 'borough', min(borough), max(borough), NULL FROM c
UNION ALL SELECT 'company_norm', min(company_norm), max(company_norm), NULL FROM c
UNION ALL SELECT 'delay_min', CAST(min(delay_min) AS VARCHAR), CAST(max(delay_min) AS VARCHAR), max(delay_min) - min(delay_min) FROM c
UNION ALL SELECT 'students', CAST(min(students) AS VARCHAR), CAST(max(students) AS VARCHAR), max(students) - min(students) FROM c
"""
