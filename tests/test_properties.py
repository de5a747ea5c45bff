"""Relations that must hold between jobs, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delayscope.plans import analysis, cleaning, model, profiling, routes, trends, versions
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def test_counts_sum_to_cleaned_rows(spark):
    total = cleaning.clean_reports(spark, FOLDER).count()
    reports = routes.route_delay_reports(spark, FOLDER)
    assert reports.where("report = 'route_count'").agg(F.sum("incidents")).first()[0] == total
    assert profiling.school_year_counts(spark, FOLDER).agg(F.sum("count")).first()[0] == total
    assert routes.incidents_by_hour(spark, FOLDER).agg(F.sum("incidents")).first()[0] == total


def test_peaks_are_trend_rows(spark):
    trend = trends.calendar_trends(spark, FOLDER).where("grain IN ('month', 'day')")
    peaks = trends.trend_peaks(spark, FOLDER)
    keys = ["grain", "year", "month", "day", "average_delay"]
    assert peaks.select(keys).exceptAll(trend.select(keys)).count() == 0


def test_busiest_hours_count_routes(spark):
    busy = routes.route_delay_summaries(spark, FOLDER).where("report = 'busiest_hours'")
    got = {r["hour"]: r["count"] for r in busy.collect()}
    cleaned = cleaning.clean_reports(spark, FOLDER).withColumn("hour", F.hour("occurred_at"))
    want = {r["hour"]: r["n"] for r in cleaned.groupBy("hour").agg(F.count_distinct("route").alias("n")).collect()}
    want[None] = 0
    assert got == want


def test_codes_match_fitted_labels(spark):
    raw = spark.read.parquet(f"{FOLDER}/delay_reports.parquet")
    cleaned, fitted = cleaning.clean_incidents(raw)
    mapping = {(r["column_name"], r["label"]): r["code"] for r in cleaning.category_codes(spark, FOLDER).collect()}
    for column, labels in zip(["borough", "reason"], fitted.labelsArray):
        assert [mapping[(column, label)] for label in labels] == [float(i) for i in range(len(labels))]


def test_split_is_disjoint_and_complete(spark):
    rows = model.assemble_features(spark, FOLDER)
    split = model.train_test_split(spark, FOLDER)
    assert split.select("report_id").distinct().count() == split.count()
    assert split.agg(F.sum("rows")).first()[0] == rows.count()


JOBS = {
    "route_delay_reports": routes.route_delay_reports,
    "current_reports": versions.current_reports,
    "route_incident_episodes": analysis.route_incident_episodes,
    "route_company_history": analysis.route_company_history,
    "route_delay_percentiles": analysis.route_delay_percentiles,
    "report_latency_stats": analysis.report_latency_stats,
    "value_frequencies": profiling.frequencies,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_results_do_not_depend_on_partitioning(spark, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, JOBS[name](spark, FOLDER).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
