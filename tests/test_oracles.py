"""Each job against its DuckDB statement at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from delayscope.plans import analysis, cleaning, history, layouts, model, outputs, profiling, routes, trends, versions
from delayscope.streaming import jobs as streaming
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

CASES = {
    "clean_reports": (cleaning.clean_reports, cleaning.CLEAN_REPORTS_SQL),
    "category_mapping": (cleaning.category_codes, cleaning.CATEGORY_MAPPING_SQL),
    "extract_delay": (cleaning.delay_parsing, cleaning.EXTRACT_DELAY_SQL),
    "parse_event_time": (cleaning.time_parsing, cleaning.PARSE_EVENT_TIME_SQL),
    "normalize_company": (cleaning.company_normalization, cleaning.NORMALIZE_COMPANY_SQL),
    "cleaning_funnel": (cleaning.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    "quarantine_bad_reports": (cleaning.quarantine_issues, cleaning.QUARANTINE_SQL),
    "missing_audit": (cleaning.missing_audit_report, cleaning.MISSING_AUDIT_SQL),
    "profile_reports": (profiling.profiling_stats, profiling.PROFILE_REPORTS_SQL),
    "published_profile": (profiling.profile_reports, profiling.PROFILE_REPORTS_SQL),
    "summary_stats": (profiling.exact_statistics, profiling.SUMMARY_STATS_SQL),
    "published_trends": (outputs.calendar_trend_reports, trends.CALENDAR_TRENDS_SQL),
    "published_trend_peaks": (outputs.trend_peak_reports, trends.TREND_PEAKS_SQL),
    "published_route_reports": (outputs.route_reports, routes.ROUTE_DELAY_REPORTS_SQL),
    "published_route_summaries": (outputs.route_summary_reports, routes.ROUTE_DELAY_SUMMARIES_SQL),
    "stored_current_reports": (versions.stored_current_reports, versions.CURRENT_REPORTS_SQL),
    "column_min_max": (profiling.text_min_max, profiling.COLUMN_MIN_MAX_SQL),
    "text_length_bounds": (profiling.text_lengths, profiling.TEXT_LENGTH_BOUNDS_SQL),
    "numeric_range": (profiling.text_range, profiling.NUMERIC_RANGE_SQL),
    "value_frequencies": (profiling.frequencies, profiling.VALUE_FREQUENCIES_SQL),
    "distinct_counts": (profiling.distinct_values, profiling.DISTINCT_COUNTS_SQL),
    "count_by_school_year": (profiling.school_year_counts, profiling.COUNT_BY_SCHOOL_YEAR_SQL),
    "typed_min_max_range": (profiling.typed_min_max, profiling.TYPED_MIN_MAX_RANGE_SQL),
    "calendar_trends": (trends.calendar_trends, trends.CALENDAR_TRENDS_SQL),
    "trend_peaks": (trends.trend_peaks, trends.TREND_PEAKS_SQL),
    "monthly_yoy_change": (trends.monthly_yoy_change, trends.MONTHLY_YOY_CHANGE_SQL),
    "route_delay_reports": (routes.route_delay_reports, routes.ROUTE_DELAY_REPORTS_SQL),
    "route_delay_summaries": (routes.route_delay_summaries, routes.ROUTE_DELAY_SUMMARIES_SQL),
    "worst_routes_top20": (routes.worst_routes, routes.WORST_ROUTES_TOP20_SQL),
    "route_peak_hour": (routes.route_peak_hours, routes.ROUTE_PEAK_HOUR_SQL),
    "route_modal_hour": (routes.route_modal_hours, routes.ROUTE_MODAL_HOUR_SQL),
    "incidents_by_hour": (routes.incidents_by_hour, routes.INCIDENTS_BY_HOUR_SQL),
    "borough_weighted_delay": (routes.borough_weighted_delay, routes.BOROUGH_WEIGHTED_DELAY_SQL),
    "route_delay_association": (routes.route_delay_association, routes.ROUTE_DELAY_ASSOCIATION_SQL),
    "current_reports": (versions.current_reports, versions.CURRENT_REPORTS_SQL),
    "duplicate_report_audit": (versions.duplicate_report_audit, versions.DUPLICATE_REPORT_AUDIT_SQL),
    "merge_report_updates": (versions.merge_report_updates, versions.MERGE_REPORT_UPDATES_SQL),
    "school_incident_counts": (versions.school_incident_counts, versions.SCHOOL_INCIDENT_COUNTS_SQL),
    "breakdown_share_by_reason": (versions.breakdown_share_by_reason, versions.BREAKDOWN_SHARE_BY_REASON_SQL),
    "notification_compliance": (versions.notification_compliance, versions.NOTIFICATION_COMPLIANCE_SQL),
    "assemble_features": (model.assemble_features, model.ASSEMBLE_FEATURES_SQL),
    "train_test_split": (model.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    "group_mean_baseline_rmse": (model.group_mean_baseline_rmse, model.GROUP_MEAN_BASELINE_RMSE_SQL),
    "company_delay_profile": (analysis.company_delay_profile, analysis.COMPANY_DELAY_PROFILE_SQL),
    "borough_month_rollup": (analysis.borough_month_rollup, analysis.BOROUGH_MONTH_ROLLUP_SQL),
    "reason_share_by_school_year": (analysis.reason_share_by_school_year, analysis.REASON_SHARE_BY_SCHOOL_YEAR_SQL),
    "weekday_hour_heatmap": (analysis.weekday_hour_heatmap, analysis.WEEKDAY_HOUR_HEATMAP_SQL),
    "delay_bucket_histogram": (analysis.delay_bucket_histogram, analysis.DELAY_BUCKET_HISTOGRAM_SQL),
    "route_delay_percentiles": (analysis.route_delay_percentiles, analysis.ROUTE_DELAY_PERCENTILES_SQL),
    "route_rolling_30d": (analysis.route_rolling_30d, analysis.ROUTE_ROLLING_30D_SQL),
    "route_incident_gaps": (analysis.route_incident_gaps, analysis.ROUTE_INCIDENT_GAPS_SQL),
    "route_incident_episodes": (analysis.route_incident_episodes, analysis.ROUTE_INCIDENT_EPISODES_SQL),
    "route_company_history": (analysis.route_company_history, analysis.ROUTE_COMPANY_HISTORY_SQL),
    "repeat_breakdown_buses": (analysis.repeat_breakdown_buses, analysis.REPEAT_BREAKDOWN_BUSES_SQL),
    "daily_count_anomalies": (analysis.daily_count_anomalies, analysis.DAILY_COUNT_ANOMALIES_SQL),
    "report_latency_stats": (analysis.report_latency_stats, analysis.REPORT_LATENCY_STATS_SQL),
    "delay_text_patterns": (analysis.delay_text_patterns, analysis.DELAY_TEXT_PATTERNS_SQL),
    "route_borough_conflicts": (analysis.route_borough_conflicts, analysis.ROUTE_BOROUGH_CONFLICTS_SQL),
    "write_cleaned_partitioned": (outputs.write_cleaned_partitioned, outputs.WRITE_CLEANED_PARTITIONED_SQL),
    "csv_sink": (outputs.csv_sink, outputs.CSV_SINK_SQL),
    "daily_refresh": (outputs.daily_refresh, outputs.DAILY_REFRESH_SQL),
    "stream_report_dedup": (streaming.stream_report_dedup, streaming.STREAM_REPORT_DEDUP_SQL),
    "stream_late_arrivals": (streaming.stream_late_arrivals, streaming.STREAM_LATE_ARRIVALS_SQL),
    "stream_daily_borough_windows": (streaming.stream_daily_borough_windows, streaming.STREAM_DAILY_BOROUGH_WINDOWS_SQL),
    "stream_route_hour_alerts": (streaming.stream_route_hour_alerts, streaming.STREAM_ROUTE_HOUR_ALERTS_SQL),
    "stream_merge_updates": (streaming.stream_merge_updates, streaming.STREAM_MERGE_UPDATES_SQL),
    "bus_breakdown_intervals": (analysis.bus_breakdown_intervals, analysis.BUS_BREAKDOWN_INTERVALS_SQL),
    "route_delay_trend": (analysis.route_delay_trend, analysis.ROUTE_DELAY_TREND_SQL),
    "company_route_share_by_year": (analysis.company_route_share_by_year, analysis.COMPANY_ROUTE_SHARE_BY_YEAR_SQL),
    "stream_company_daily_counts": (streaming.stream_company_daily_counts, streaming.STREAM_COMPANY_DAILY_COUNTS_SQL),
    "reason_delay_trend": (analysis.reason_delay_trend, analysis.REASON_DELAY_TREND_SQL),
    "simultaneous_delays": (analysis.simultaneous_delays, analysis.SIMULTANEOUS_DELAYS_SQL),
    "depot_delay_profile": (layouts.depot_delay_profile, layouts.DEPOT_DELAY_PROFILE_SQL),
    "route_delay_per_mile": (layouts.route_delay_per_mile, layouts.ROUTE_DELAY_PER_MILE_SQL),
    "restated_monthly_delay": (history.restated_monthly_delay, history.RESTATED_MONTHLY_DELAY_SQL),
    "csv_event_times": (outputs.csv_event_times, outputs.CSV_EVENT_TIMES_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duckdb_over(folder), sql)
