"""Every state a report has had, and figures restated to the corrected state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.operators.aggregate import mean_by
from delayscope.operators.columns import with_time_parts
from delayscope.operators.versions import apply_corrections, distinct_versions
from delayscope.plans.cleaning import PREPARED_SQL, incident_rows, prepare_incidents
from delayscope.plans.versions import MERGE_REPORT_UPDATES_SQL, current_reports
from delayscope.session import load_table, new_work_dir

# The fields a correction can set.
CORRECTED_FIELDS = ("delay_raw", "students", "reason")


def report_states(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per version and per correction that took effect: the report as
    it then stood and ``valid_to``, the time it changed again or was deleted.

    Each feed version starts an epoch of its report and sets every column.
    Within an epoch the corrections that take effect are the first (lowest
    ``update_id``) at each time later than the version, up to the first delete.
    All windows share one shuffle by report, after copies and corrections of the
    same time have been reduced to one row each.
    """
    columns = reports.columns
    versions = distinct_versions(reports, ["report_id", "updated_at"]).select(
        "report_id", "updated_at", F.struct(*columns).alias("version"), F.lit(False).alias("deleted"), *CORRECTED_FIELDS
    )
    changes = (
        corrections.groupBy("report_id", "updated_at")
        .agg(F.min_by(F.struct("action", *CORRECTED_FIELDS), "update_id").alias("c"))
        .select("report_id", "updated_at", (F.col("c.action") == "delete").alias("deleted"), *[f"c.{f}" for f in CORRECTED_FIELDS])
    )
    events = versions.unionByName(changes, allowMissingColumns=True)

    by_time = Window.partitionBy("report_id").orderBy("updated_at", F.col("version").isNull())
    started = F.last(F.when(F.col("version").isNotNull(), F.col("updated_at")), ignorenulls=True).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timely = events.withColumn("epoch", started).where(F.col("version").isNotNull() | (F.col("updated_at") > F.col("epoch")))

    in_epoch = Window.partitionBy("report_id", "epoch").orderBy("updated_at")
    so_far = in_epoch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_epoch.rowsBetween(Window.unboundedPreceding, -1)
    effective = timely.withColumns(
        {
            "ended": F.coalesce(F.max("deleted").over(before), F.lit(False)),
            "version": F.first("version").over(so_far),
            **{f: F.last(f, ignorenulls=True).over(so_far) for f in CORRECTED_FIELDS},
        }
    ).where(~F.col("ended"))

    changed = F.lead("updated_at").over(Window.partitionBy("report_id").orderBy("updated_at"))
    states = effective.withColumn("valid_to", changed).where(~F.col("deleted"))
    own = {"updated_at", *CORRECTED_FIELDS}
    return states.select(*[F.col(c) if c in own else F.col(f"version.{c}") for c in columns], "valid_to")


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of all reports and return the stored table."""
    table = f"{new_work_dir(spark, 'report_history')}/table"
    reports, corrections = (load_table(spark, data_dir, t) for t in ("delay_reports", "report_updates"))
    report_states(reports, corrections).write.parquet(table)
    return spark.read.parquet(table)


def restated_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents and mean delay as published (every copy and revision
    counts) beside the same figures with each report counted once, corrected.
    Incidents without a readable time form the row without year and month."""
    corrected = apply_corrections(current_reports(spark, data_dir), load_table(spark, data_dir, "report_updates"))
    figures = None
    for kind, incidents in (("published", incident_rows(spark, data_dir)), ("restated", prepare_incidents(corrected))):
        monthly = mean_by(with_time_parts(incidents, "occurred_at"), ["year", "month"], "delay_min", f"{kind}_delay")
        monthly = monthly.withColumnRenamed("incidents", f"{kind}_incidents")
        figures = monthly if figures is None else figures.unionByName(monthly, allowMissingColumns=True)
    return figures.groupBy(F.col("year").cast("int"), F.col("month").cast("int")).agg(
        *[F.coalesce(F.max(f"{k}_incidents"), F.lit(0)).alias(f"{k}_incidents") for k in ("published", "restated")],
        *[F.max(f"{k}_delay").alias(f"{k}_delay") for k in ("published", "restated")],
    )


def figures_as_known(states: DataFrame) -> DataFrame:
    """Incidents and mean delay of each month of incidents as they stood at the
    start of every later month, from report ``states`` with their validity.

    A state adds to its month when it begins to hold and is taken off when it
    ends.  These changes are summed per month first, so no state is repeated for
    the months in which it holds."""

    def next_start(moment: str) -> Column:
        start = F.trunc(moment, "month")
        return F.when(F.col(moment) == start, start).otherwise(F.add_months(start, 1))

    span = states.agg(F.min("updated_at").alias("low"), F.greatest(F.max("updated_at"), F.max("valid_to")).alias("high"))
    span = span.select(*[F.add_months(F.trunc(c, "month"), 1).alias(c) for c in ("low", "high")]).first()
    incidents = prepare_incidents(states, keep=("updated_at", "valid_to")).where("occurred_at IS NOT NULL")
    month = [F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month"), F.col("delay_min").cast("long").alias("minutes")]
    begin = incidents.select(next_start("updated_at").alias("as_of"), F.lit(1).alias("n"), *month)
    end = incidents.where("valid_to IS NOT NULL").select(next_start("valid_to").alias("as_of"), F.lit(-1).alias("n"), *month)
    changes = begin.union(end).groupBy("year", "month", "as_of").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("minutes")).alias("minutes"))
    by_time = Window.partitionBy("year", "month").orderBy("as_of")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.select(
        "year", "month", "as_of", F.sum("n").over(upto).alias("incidents"), F.sum("minutes").over(upto).alias("minutes"), F.lead("as_of").over(by_time).alias("until")
    ).where("incidents > 0")
    last = F.coalesce(F.add_months("until", -1), F.lit(span["high"]))
    every = known.where(last >= F.col("as_of")).select(F.explode(F.sequence("as_of", last, F.expr("INTERVAL 1 MONTH"))).alias("as_of"), "year", "month", "incidents", "minutes")
    return every.where(F.col("as_of") >= F.lit(span["low"])).select("as_of", "year", "month", "incidents", (F.col("minutes") / F.col("incidents")).alias("average_delay"))


def monthly_delay_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's figures as known at the start of every later month."""
    return figures_as_known(report_history(spark, data_dir))


# DuckDB statements of what the jobs above return (see plans.cleaning).
# The first reads report_history's result as a table of that name.
MONTHLY_DELAY_AS_KNOWN_SQL = f"""
WITH span AS (
  SELECT date_trunc('month', min(updated_at)) + INTERVAL 1 MONTH AS low,
         date_trunc('month', greatest(max(updated_at), max(valid_to))) + INTERVAL 1 MONTH AS high FROM report_history
),
moments AS (SELECT unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS as_of FROM span),
held AS (
  SELECT as_of, r.* FROM moments JOIN report_history r ON r.updated_at <= as_of AND (r.valid_to IS NULL OR r.valid_to > as_of)
),
incidents AS (
  WITH delay_reports AS (SELECT * REPLACE (epoch(as_of)::BIGINT AS report_id) FROM held) {PREPARED_SQL}
)
SELECT CAST(make_timestamp(report_id * 1000000) AS DATE) AS as_of, CAST(year(occurred_at) AS INTEGER) AS year,
       CAST(month(occurred_at) AS INTEGER) AS month, count(*) AS incidents, avg(delay_min) AS average_delay
FROM incidents WHERE occurred_at IS NOT NULL GROUP BY ALL
"""

_MONTHLY_SQL = "SELECT year(occurred_at) AS year, month(occurred_at) AS month, count(*) AS n, avg(delay_min) AS delay FROM"
RESTATED_MONTHLY_DELAY_SQL = f"""
WITH published AS ({_MONTHLY_SQL} ({PREPARED_SQL}) AS p GROUP BY ALL),
restated AS ({_MONTHLY_SQL} (WITH delay_reports AS ({MERGE_REPORT_UPDATES_SQL}) {PREPARED_SQL}) AS p GROUP BY ALL)
SELECT CAST(coalesce(p.year, r.year) AS INTEGER) AS year, CAST(coalesce(p.month, r.month) AS INTEGER) AS month,
       coalesce(p.n, 0) AS published_incidents, coalesce(r.n, 0) AS restated_incidents,
       p.delay AS published_delay, r.delay AS restated_delay
FROM published p FULL JOIN restated r ON p.year IS NOT DISTINCT FROM r.year AND p.month IS NOT DISTINCT FROM r.month
"""
