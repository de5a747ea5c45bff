"""Column names of the incident feed and of the cleaned incident table."""

from __future__ import annotations

# The eight columns the cleaning job requires to be present, in feed order.
REQUIRED_COLUMNS = (
    "school_year",
    "route",
    "reason",
    "occurred_raw",
    "borough",
    "company",
    "delay_raw",
    "students",
)

# Row key carried through cleaning so that later jobs can split and join.
REPORT_KEY = "report_id"

# Columns of the cleaned incident table, in order.
CLEANED_COLUMNS = (
    "report_id",
    "school_year",
    "route",
    "reason",
    "occurred_raw",
    "borough",
    "company",
    "delay_raw",
    "students",
    "delay_min",
    "occurred_at",
    "company_norm",
    "borough_idx",
    "reason_idx",
)

# Columns the profiling jobs describe, and the two measures among them.
PROFILED_COLUMNS = (
    "school_year",
    "route",
    "reason",
    "occurred_at",
    "borough",
    "company_norm",
    "delay_min",
    "students",
)
MEASURES = ("delay_min", "students")

# Categorical columns coded as numbers for the model.
CATEGORY_COLUMNS = ("borough", "reason")

# Columns of the raw report table (delay_reports and current reports).
REPORT_COLUMNS = (
    "report_id",
    "school_year",
    "run_type",
    "bus_no",
    "route",
    "reason",
    "schools_serviced",
    "occurred_raw",
    "created_at",
    "borough",
    "company",
    "delay_raw",
    "students",
    "notified_schools",
    "notified_parents",
    "breakdown_or_late",
    "updated_at",
)
