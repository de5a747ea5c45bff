"""Incident time text to timestamps and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of incident times in the feed: 03/04/2021 07:05:00 AM.
EVENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# The same layout as a strict shape: two-digit fields, clock hour 01-12,
# one space before AM or PM in either case, nothing before or after.
_EVENT_TIME_SHAPE = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} [AaPp][Mm]$"


def parse_event_time(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Incident time text as a timestamp of the same wall-clock time.

    Text of another shape, impossible dates (30 February) and hours outside
    01-12 give NULL rather than an error, so a bad row stays in the table.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    if fmt != EVENT_TIME_FORMAT:
        return parsed
    return F.when(text.rlike(_EVENT_TIME_SHAPE), parsed)


def time_text(ts: Column | str, fmt: str = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'") -> Column:
    """A timestamp as text; the default is the ISO-8601 form CSV files carry."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, fmt)


def parse_iso_time(text: Column | str) -> Column:
    """ISO-8601 text, as the CSV sink writes it, back to a timestamp."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(text)


def first_school_year(school_year: Column | str) -> Column:
    """The year in which a school year such as ``2021-2022`` begins; NULL for
    other text.  Spaces at either end don't count."""
    school_year = F.col(school_year) if isinstance(school_year, str) else school_year
    return F.when(school_year.rlike(r"\A *[0-9]{4}-[0-9]{4} *\z"), F.substring(F.trim(school_year), 1, 4).cast("int"))
