"""Physical plans: no Python evaluation anywhere, at most one source scan per
job (jobs that branch over a shared aggregate read a checkpoint of it),
filters and column pruning pushed into the scan."""

from __future__ import annotations

import re

import pytest

from delayscope.plans import analysis, cleaning, feeds, profiling, routes, trends, versions
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")

ONE_SCAN = {
    "profiling_stats": profiling.profiling_stats,
    "text_min_max": profiling.text_min_max,
    "frequencies": profiling.frequencies,
    "distinct_values": profiling.distinct_values,
    "missing_audit": cleaning.missing_audit_report,
    "cleaning_funnel": cleaning.cleaning_funnel,
    "calendar_trends": trends.calendar_trends,
    "trend_peaks": trends.trend_peaks,
    "route_delay_reports": routes.route_delay_reports,
    "route_delay_summaries": routes.route_delay_summaries,
    "route_delay_association": routes.route_delay_association,
    "current_reports": versions.current_reports,
    "route_rolling_30d": analysis.route_rolling_30d,
    "monthly_yoy_change": trends.monthly_yoy_change,
    "route_delay_percentiles": analysis.route_delay_percentiles,
    "report_latency_stats": analysis.report_latency_stats,
    "daily_count_anomalies": analysis.daily_count_anomalies,
    "company_alias_groups": analysis.company_alias_groups,
    "route_incident_episodes": analysis.route_incident_episodes,
    "route_company_history": analysis.route_company_history,
    "school_incident_counts": versions.school_incident_counts,
    "duplicate_report_audit": versions.duplicate_report_audit,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ONE_SCAN))
def test_one_scan_without_python(spark, name):
    plan = plan_text(ONE_SCAN[name](spark, FOLDER))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert len(re.findall(r"FileScan parquet", plan)) <= 1, plan


@pytest.mark.parametrize("job", [feeds.ingest_snapshot, feeds.csv_inferred, feeds.csv_strings])
def test_export_lines_are_not_shuffled(spark, job):
    plan = plan_text(job(spark, FOLDER))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_header_check_moves_no_text(spark):
    plan = plan_text(feeds.feed_header_check(spark, FOLDER))
    moved = [line for line in plan.splitlines() if "SortMergeJoin" in line or "hashpartitioning(file_name" in line]
    assert moved and not any(re.search(r"\bline#", line) for line in moved)


def test_scan_reads_only_needed_columns_with_pushed_filters(spark):
    plan = plan_text(trends.calendar_trends(spark, FOLDER))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(school_year)" in scan
    for unused in ("run_type", "bus_no", "schools_serviced", "created_at", "updated_at", "notified_parents"):
        assert unused not in scan.split("ReadSchema:")[1]
