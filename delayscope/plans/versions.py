"""Current report versions, duplicate audits and the correction feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.text import normalize_company
from delayscope.operators.versions import apply_corrections, duplicate_audit, latest_versions
from delayscope.session import load_table, new_work_dir


def current_reports_of(raw: DataFrame) -> DataFrame:
    """The latest version of every report."""
    return latest_versions(raw, "report_id", "updated_at")


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report number: the version with the latest update time."""
    return current_reports_of(load_table(spark, data_dir, "delay_reports"))


def stored_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current reports in a fresh folder and return the stored table."""
    table = f"{new_work_dir(spark, 'current_reports')}/table"
    return read_stored(spark, store_current_reports(spark, load_table(spark, data_dir, "delay_reports"), table))


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with more than one row: copies versus real revisions."""
    audit = duplicate_audit(load_table(spark, data_dir, "delay_reports"), "report_id", "updated_at")
    return audit.select("report_id", "rows", "versions", "exact_copies", "first_updated_at", "last_updated_at")


def store_current_reports(spark: SparkSession, raw: DataFrame, table_dir: str) -> str:
    """Store the current reports as the newest version of ``table_dir``."""
    replace_table(spark, current_reports_of(raw), table_dir)
    return table_dir


def merge_into_stored(spark: SparkSession, table_dir: str, corrections: DataFrame) -> DataFrame:
    """Merge ``corrections`` into the current-reports table stored at
    ``table_dir``.  Running the same merge again changes nothing, also after a
    stop at any point."""
    replace_table(spark, apply_corrections(read_stored(spark, table_dir), corrections), table_dir)
    return read_stored(spark, table_dir)


def newest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest version that was written to its end."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/version=*/_SUCCESS")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in files), default=None)


def read_stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a table kept by :func:`replace_table`."""
    return spark.read.parquet(f"{table_dir}/version={newest_version(spark, table_dir)}")


def replace_table(spark: SparkSession, rows: DataFrame, table_dir: str, version: int | None = None) -> None:
    """Make ``rows``, which may read the table itself, its new content.

    They are written beside the version in use and count once their folder is
    complete, so a stop at any point leaves the old version whole and the next
    write starts over.  Older versions stay until they are cleared away.  The
    new version takes the next number unless a higher ``version`` is given.
    """
    if version is None:
        newest = newest_version(spark, table_dir)
        version = 0 if newest is None else newest + 1
    rows.write.mode("overwrite").parquet(f"{table_dir}/version={version}")


def merge_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with the correction feed applied as upsert and delete.

    Builds the stored current-reports table in a fresh work folder, merges the
    corrections into it in place and returns the stored result.
    """
    table_dir = os.path.join(new_work_dir(spark, "current_reports"), "table")
    store_current_reports(spark, load_table(spark, data_dir, "delay_reports"), table_dir)
    corrections = load_table(spark, data_dir, "report_updates")
    return merge_into_stored(spark, table_dir, corrections)


def school_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per school named in the comma-separated school lists.

    Each report's list is split, trimmed and de-duplicated in the row itself,
    then exploded; a list of hundreds of schools only widens that row.
    """
    current = current_reports(spark, data_dir)
    schools = F.array_distinct(
        F.filter(F.transform(F.split("schools_serviced", ","), lambda s: F.trim(s)), lambda s: s != "")
    )
    exploded = current.select(F.explode(schools).alias("school"), "report_id", "route", "created_at")
    return exploded.groupBy("school").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("route").alias("routes"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def breakdown_share_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reason, current reports that were breakdowns rather than late runs."""
    current = current_reports(spark, data_dir)
    kind = F.col("breakdown_or_late")
    agg = current.groupBy("reason").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(kind == "Breakdown").alias("breakdowns"),
        F.count(kind).alias("_known"),
    )
    return agg.select(
        "reason",
        "reports",
        "breakdowns",
        F.when(F.col("_known") > 0, F.col("breakdowns") / F.col("_known")).alias("breakdown_share"),
    )


def notification_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised company, how often schools and parents were told."""
    current = current_reports(spark, data_dir)
    agg = current.groupBy(normalize_company("company").alias("company_norm")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("notified_schools") == "Yes").alias("_sy"),
        F.count("notified_schools").alias("_sk"),
        F.count_if(F.col("notified_parents") == "Yes").alias("_py"),
        F.count("notified_parents").alias("_pk"),
    )
    return agg.select(
        "company_norm",
        "reports",
        F.when(F.col("_sk") > 0, F.col("_sy") / F.col("_sk")).alias("schools_share"),
        F.when(F.col("_pk") > 0, F.col("_py") / F.col("_pk")).alias("parents_share"),
    )


# DuckDB statements of what the jobs above return (see plans.cleaning).

# Report times are instants; outputs show them as UTC wall-clock time, as a
# UTC Spark session does, whatever DuckDB's own time zone.
LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS rn FROM delay_reports
) WHERE rn = 1
"""

CURRENT_REPORTS_SQL = f"""
SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
FROM ({LATEST_VERSIONS_SQL}) AS latest
"""

DUPLICATE_REPORT_AUDIT_SQL = """
WITH whole AS (SELECT report_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM delay_reports) GROUP BY report_id)
SELECT r.report_id, count(*) AS rows, count(DISTINCT r.updated_at) AS versions,
       count(*) - max(w.distinct_rows) AS exact_copies,
       timezone('UTC', min(r.updated_at)) AS first_updated_at, timezone('UTC', max(r.updated_at)) AS last_updated_at
FROM delay_reports r JOIN whole w USING (report_id)
GROUP BY r.report_id HAVING count(*) > 1
"""

# Corrections that take effect: later than the stored row, the first at each
# time, and nothing after the report's first delete.
MERGE_REPORT_UPDATES_SQL = f"""
WITH cur AS ({LATEST_VERSIONS_SQL}),
cand AS (
  SELECT u.* FROM report_updates u JOIN cur c ON u.report_id = c.report_id WHERE u.updated_at > c.updated_at
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id, updated_at ORDER BY update_id) AS rn FROM cand)
  WHERE rn = 1
),
deleted AS (SELECT DISTINCT report_id FROM firsts WHERE action = 'delete'),
net AS (
  SELECT report_id,
         arg_max(delay_raw, (updated_at, update_id)) FILTER (WHERE delay_raw IS NOT NULL) AS n_delay_raw,
         arg_max(students, (updated_at, update_id)) FILTER (WHERE students IS NOT NULL) AS n_students,
         arg_max(reason, (updated_at, update_id)) FILTER (WHERE reason IS NOT NULL) AS n_reason,
         max(updated_at) AS n_updated_at
  FROM firsts GROUP BY report_id
)
SELECT c.report_id, c.school_year, c.run_type, c.bus_no, c.route, coalesce(n.n_reason, c.reason) AS reason,
       c.schools_serviced, c.occurred_raw, timezone('UTC', c.created_at) AS created_at, c.borough, c.company,
       coalesce(n.n_delay_raw, c.delay_raw) AS delay_raw, coalesce(n.n_students, c.students) AS students,
       c.notified_schools, c.notified_parents, c.breakdown_or_late,
       timezone('UTC', coalesce(n.n_updated_at, c.updated_at)) AS updated_at
FROM cur c LEFT JOIN net n USING (report_id)
WHERE c.report_id NOT IN (SELECT report_id FROM deleted)
"""

SCHOOL_INCIDENT_COUNTS_SQL = f"""
WITH s AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(schools_serviced, ','), lambda x: trim(x)), lambda x: x <> ''))) AS school,
         report_id, route, created_at
  FROM ({LATEST_VERSIONS_SQL}) AS cur
)
SELECT school, count(*) AS reports, count(DISTINCT route) AS routes, timezone('UTC', min(created_at)) AS first_created,
       timezone('UTC', max(created_at)) AS last_created
FROM s GROUP BY school
"""

BREAKDOWN_SHARE_BY_REASON_SQL = f"""
SELECT reason, count(*) AS reports, count(*) FILTER (WHERE breakdown_or_late = 'Breakdown') AS breakdowns,
       CASE WHEN count(breakdown_or_late) > 0
            THEN count(*) FILTER (WHERE breakdown_or_late = 'Breakdown') / count(breakdown_or_late) END AS breakdown_share
FROM ({CURRENT_REPORTS_SQL}) AS cur GROUP BY reason
"""

NOTIFICATION_COMPLIANCE_SQL = f"""
SELECT replace(replace(lower(regexp_replace(company, '(?s)\\s*\\(.*$', '')), '''', ''), '"', '') AS company_norm,
       count(*) AS reports,
       CASE WHEN count(notified_schools) > 0
            THEN count(*) FILTER (WHERE notified_schools = 'Yes') / count(notified_schools) END AS schools_share,
       CASE WHEN count(notified_parents) > 0
            THEN count(*) FILTER (WHERE notified_parents = 'Yes') / count(notified_parents) END AS parents_share
FROM ({CURRENT_REPORTS_SQL}) AS cur GROUP BY 1
"""
