"""Column expressions used by the jobs.  All are built from Spark SQL functions,
so they compile into whole-stage generated code and never leave the JVM."""

from delayscope.functions.delay import delay_minutes_by_unit, first_two_digits_minutes
from delayscope.functions.text import company_code, normalize_company, profile_text
from delayscope.functions.time import parse_event_time, time_text

__all__ = [
    "company_code",
    "delay_minutes_by_unit",
    "normalize_company",
    "parse_event_time",
    "profile_text",
    "first_two_digits_minutes",
    "time_text",
]
