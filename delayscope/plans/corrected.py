"""The incident table for reliable analyses, and comparisons made on it.

Every report counts once, as corrected, with its delay in real minutes and one
spelling per route, borough, reason and company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.delay import delay_minutes_by_unit
from delayscope.functions.time import first_school_year
from delayscope.operators.versions import apply_corrections
from delayscope.plans.analysis import alias_groups
from delayscope.plans.cleaning import prepare_incidents
from delayscope.plans.versions import current_reports_of
from delayscope.session import load_table, materialize, new_work_dir


def correct_incidents(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per report that cleaning keeps and whose delay can be read."""
    incidents = prepare_incidents(apply_corrections(current_reports_of(reports), corrections))
    minutes = delay_minutes_by_unit("delay_raw")
    tidy = incidents.withColumns({"minutes": minutes, "spelling": F.trim("company")}).where("minutes IS NOT NULL")
    companies = alias_groups(reports.withColumn("company", F.trim("company"))).select(F.col("company").alias("spelling"), F.col("group_id").alias("name"))
    return tidy.join(companies, "spelling").select(
        "report_id",
        F.trim("school_year").alias("school_year"),
        "occurred_at",
        *[F.upper(F.trim(c)).alias(c) for c in ("route", "borough", "reason")],
        F.col("name").alias("company"),
        F.col("students").cast("int"),
        "minutes",
    )


def corrected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corrected incidents in a fresh folder and return the table."""
    table = f"{new_work_dir(spark, 'corrected_incidents')}/table"
    correct_incidents(load_table(spark, data_dir, "delay_reports"), load_table(spark, data_dir, "report_updates")).write.parquet(table)
    return spark.read.parquet(table)


def compare_companies(incidents: DataFrame) -> DataFrame:
    """Mean delay of each company beside the delay usual for its incidents: the
    mean over all companies at the same borough, hour and reason.

    Incidents are summed per company and kind first, so neither a large company
    nor a frequent kind of incident is one task's work."""
    kind = ["borough", "reason", "hour"]
    timed = incidents.where("occurred_at IS NOT NULL").withColumn("hour", F.hour("occurred_at"))
    sums = timed.groupBy("company", *kind).agg(F.count("*").alias("n"), F.sum("minutes").alias("total"))
    alike = Window.partitionBy(*kind)
    usual = F.sum("total").over(alike) / F.sum("n").over(alike)
    companies = sums.withColumn("usual", usual).groupBy("company").agg(
        F.sum("n").alias("incidents"),
        (F.sum("total") / F.sum("n")).alias("average_delay"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("expected_delay"),
    )
    return companies.withColumn("delay_ratio", F.try_divide("average_delay", "expected_delay"))


def company_delay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bus companies by delays beyond what their incidents explain."""
    return compare_companies(corrected_incidents(spark, data_dir))


def split_delay_change(incidents: DataFrame) -> DataFrame:
    """Split the change of the mean delay between successive school years by
    reason: into the part of its changed share of incidents (``mix_effect``)
    and that of its changed length (``length_effect``)."""
    yearly = incidents.withColumn("year", first_school_year("school_year")).where("year IS NOT NULL")
    reasons = materialize(yearly.groupBy("year", "reason").agg(F.count("*").alias("n"), F.sum("minutes").alias("total")))
    years = reasons.groupBy("year").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    # Each year's rows count for the year itself and as the one before the next.
    sides = reasons.select("reason", "n", "total", F.inline(F.array(*[F.struct((F.col("year") + d).alias("school_year"), F.lit(d).alias("back")) for d in (0, 1)])))
    now, then = F.col("back") == 0, F.col("back") == 1
    pairs = sides.groupBy("school_year", "reason").agg(
        *[F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{c}{i}") for i, side in enumerate((now, then)) for c in ("n", "total")]
    )
    this = years.select(F.col("year").alias("school_year"), F.col("all_n").alias("all0"), (F.col("all_total") / F.col("all_n")).alias("mean0"))
    last = years.select((F.col("year") + 1).alias("school_year"), F.col("all_n").alias("all1"), (F.col("all_total") / F.col("all_n")).alias("mean1"))
    length = [F.try_divide(f"total{i}", f"n{i}") for i in (0, 1)]
    known = pairs.join(this.join(last, "school_year"), "school_year").withColumns(
        {"length0": F.coalesce(length[0], length[1]), "length1": F.coalesce(length[1], length[0]), "share0": F.col("n0") / F.col("all0"), "share1": F.col("n1") / F.col("all1")}
    )

    def change(name: str) -> Column:
        return F.col(f"{name}0") - F.col(f"{name}1")

    def middle(name: str) -> Column:
        return (F.col(f"{name}0") + F.col(f"{name}1")) / 2

    return known.select(
        "school_year",
        "reason",
        F.col("n0").alias("incidents"),
        F.col("n1").alias("previous_incidents"),
        (change("share") * (middle("length") - middle("mean"))).alias("mix_effect"),
        (change("length") * middle("share")).alias("length_effect"),
    )


def delay_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the mean delay changed from one school year to the next."""
    return split_delay_change(corrected_incidents(spark, data_dir))


def _expected(counts: DataFrame, first: int, cut: int, months: range) -> DataFrame:
    """Expected incidents per borough and month, learnt from the months from
    ``first`` up to ``cut``: the borough's level over the last year times the
    season that all boroughs share."""
    learnt = counts.where(F.col("at") < cut)
    passed = {m: len(range(first + (m - first) % 12, cut, 12)) for m in range(12)}
    season = {m: (learnt.where(F.col("at") % 12 == m).agg(F.sum("n")).first()[0] or 0) / max(passed[m], 1) for m in range(12)}
    mean = sum(season.values()) / max(sum(n > 0 for n in passed.values()), 1)
    # A calendar month that was never seen counts as an average one.
    season = {m: (season[m] / mean if passed[m] else 1.0) if mean else 1.0 for m in season}
    recent = range(max(first, cut - 12), cut)
    weight = sum(season[m % 12] for m in recent)
    level = F.coalesce(F.sum(F.when(F.col("at").between(recent.start, cut - 1), F.col("n"))), F.lit(0)) / (weight or 1.0)
    ahead = F.array(*[F.struct(F.lit(m).alias("at"), F.lit(season[m % 12]).alias("season")) for m in months])
    return counts.groupBy("borough").agg(level.alias("level")).select("borough", "level", F.inline(ahead)).select("borough", "at", (F.col("level") * F.col("season")).alias("forecast"))


def forecast_incidents(incidents: DataFrame) -> DataFrame:
    """Expected incidents of each borough for the month of the latest incident
    and the 11 after it, and for the 12 months before it as a check, learnt from
    the months before them only."""
    month = F.year("occurred_at") * 12 + F.month("occurred_at") - 1
    counts = materialize(incidents.where("occurred_at IS NOT NULL").groupBy("borough", month.alias("at")).agg(F.count("*").alias("n")))
    first, last = counts.agg(F.min("at"), F.max("at")).first()
    if last is None:
        first = last = 0
    expected = _expected(counts, first, last - 12, range(last - 12, last)).union(_expected(counts, first, last, range(last, last + 12)))
    known = F.when(F.col("at") < last, F.coalesce("n", F.lit(0)))
    return expected.join(counts, ["borough", "at"], "left").select(
        "borough", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).alias("month"), known.alias("incidents"), "forecast"
    )


def incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each borough's incidents per month for the coming year."""
    return forecast_incidents(corrected_incidents(spark, data_dir))


# DuckDB statements of what the jobs above return, over the corrected incidents
# as a table of that name.
COMPANY_DELAY_COMPARISON_SQL = """
WITH usual AS (
  SELECT company, minutes, avg(minutes) OVER (PARTITION BY borough, reason, hour(occurred_at)) AS usual
  FROM corrected_incidents WHERE occurred_at IS NOT NULL
)
SELECT company, count(*) AS incidents, avg(minutes) AS average_delay, avg(usual) AS expected_delay,
       CASE WHEN avg(usual) <> 0 THEN avg(minutes) / avg(usual) END AS delay_ratio
FROM usual GROUP BY company
"""

DELAY_CHANGE_CAUSES_SQL = """
WITH incidents AS (
  SELECT CAST(left(school_year, 4) AS INTEGER) AS y, reason, minutes FROM corrected_incidents
  WHERE regexp_full_match(school_year, '[0-9]{4}-[0-9]{4}')
),
years AS (SELECT y, count(*) AS n, avg(minutes) AS m FROM incidents GROUP BY y),
reasons AS (SELECT y, reason, count(*) AS n, avg(minutes) AS m FROM incidents GROUP BY y, reason),
pairs AS (
  SELECT a.y, r.reason, coalesce(c.n, 0) AS n1, coalesce(p.n, 0) AS n0, coalesce(c.n, 0) / a.n AS p1, coalesce(p.n, 0) / b.n AS p0,
         coalesce(c.m, p.m) AS m1, coalesce(p.m, c.m) AS m0, a.m AS all1, b.m AS all0
  FROM years a JOIN years b ON b.y = a.y - 1 CROSS JOIN (SELECT DISTINCT reason FROM reasons) r
  LEFT JOIN reasons c ON c.y = a.y AND c.reason = r.reason LEFT JOIN reasons p ON p.y = b.y AND p.reason = r.reason
  WHERE c.n IS NOT NULL OR p.n IS NOT NULL
)
SELECT y AS school_year, reason, n1 AS incidents, n0 AS previous_incidents,
       (p1 - p0) * ((m1 + m0) / 2 - (all1 + all0) / 2) AS mix_effect, (m1 - m0) * (p1 + p0) / 2 AS length_effect
FROM pairs
"""
