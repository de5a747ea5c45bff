"""Company names and the text form of profiled values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampType

from delayscope.functions.time import time_text


def normalize_company(name: Column | str) -> Column:
    """Company name without its code: cut at the first ``(`` together with the
    white space before it, lower-cased, single and double quotes deleted.

    ``ACME BUS, INC. (B2192)`` gives ``acme bus, inc.``; a name that starts with
    ``(`` gives the empty string; NULL stays NULL.
    """
    name = F.col(name) if isinstance(name, str) else name
    cut = F.regexp_replace(name, r"(?s)\s*\(.*$", "")
    return F.translate(F.lower(cut), "'\"", "")


def company_code(name: Column | str) -> Column:
    """The code between the first ``(`` and the next ``)``, trimmed and
    upper-cased; NULL when there is none or it is empty."""
    name = F.col(name) if isinstance(name, str) else name
    code = F.upper(F.trim(F.regexp_extract(name, r"^[^(]*\(([^)]*)\)", 1)))
    return F.when(name.contains("(") & (code != ""), code)


def plain_number(number: Column) -> Column:
    """A floating number as plain decimal text, never in powers of ten:
    ``12000000.0``, not ``1.2E7``.  Numbers from 1e20 up keep the power."""
    text = number.cast("string")
    decimal = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(decimal, text)).otherwise(text)


def profile_text(column: Column, data_type: DataType) -> Column:
    """A value as the text the profiling reports compare.

    Strings stay as stored, doubles print as plain decimals with at least one
    fractional digit (``15.0``) and timestamps in ISO-8601 with milliseconds, the forms a CSV
    hand-off would carry.
    """
    if isinstance(data_type, TimestampType):
        return time_text(column)
    if isinstance(data_type, (DoubleType, FloatType)):
        return plain_number(column)
    return column.cast("string")
