"""Delay length read from the free-text delay field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_two_digits_minutes(text: Column | str, digits: int = 2) -> Column:
    """Delay minutes by the feed's standard cleaning rule.

    Every character that is not an ASCII digit is deleted and the first
    ``digits`` remaining characters are read as an integer; no digit gives
    NULL.  Units and ranges are ignored, which keeps the published delay
    figures comparable over the years: ``16-30 Min`` gives 16, ``0-15 Min``
    gives 1 and ``1 hour`` gives 1.  :func:`delay_minutes_by_unit` reads the
    text as real minutes instead.
    """
    text = F.col(text) if isinstance(text, str) else text
    kept = F.substring(F.regexp_replace(text, "[^0-9]", ""), 1, digits)
    return kept.try_cast("int")


# Building blocks of the unit-aware reading.  A number is digits with an
# optional decimal part, or a fraction digits/digits.
_NUMBER = r"(\d+/\d+|\d+(?:\.\d+)?)"
_DECIMAL = r"(\d+(?:\.\d+)?)"
# Everything before the first number holds no digit.
_BEFORE_FIRST_NUMBER = r"^[^0-9]*"
# Unit words, longest spelling first so that "mins" is not read as "m".
_HOUR_UNIT = r"(?:hours|hour|hrs|hr|h)"
_MINUTE_UNIT = r"(?:minutes|minute|mins|min|m)"
_UNIT = rf"(hours|hour|hrs|hr|h|minutes|minute|mins|min|m)(?![a-z])"


def _number_value(text: Column) -> Column:
    """A number token as a double; ``a/b`` is divided, ``x/0`` gives NULL."""
    fraction = F.split(text, "/")
    return F.when(
        text.contains("/"),
        F.try_divide(F.get(fraction, 0).try_cast("double"), F.get(fraction, 1).try_cast("double")),
    ).otherwise(text.try_cast("double"))


def _unit_factor(unit: Column) -> Column:
    return (
        F.when(unit.rlike(rf"^{_HOUR_UNIT}$"), F.lit(60.0))
        .when(unit.rlike(rf"^{_MINUTE_UNIT}$"), F.lit(1.0))
    )


def delay_minutes_by_unit(text: Column | str) -> Column:
    """Delay text read as whole minutes, honouring units.

    The text is lower-cased and trimmed and an en dash reads as ``-``.  Only the
    first number counts.  A unit directly after it (``h``, ``hr``, ``hrs``,
    ``hour``, ``hours`` = 60; ``m``, ``min``, ``mins``, ``minute``, ``minutes``
    = 1) multiplies it, and a minutes figure right after an hours unit is added
    (``1hr 30min`` = 90).  A number without a unit that starts a range whose
    upper end has a unit takes that unit (``16-30 min`` = 16, the lower bound).
    Otherwise the number is minutes.  The result is rounded half up; text
    without a number gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.regexp_replace(F.trim(F.lower(text)), "–", "-")
    head = _BEFORE_FIRST_NUMBER + _NUMBER
    number = F.regexp_extract(t, head, 1)
    own_unit = F.regexp_extract(t, head + r"\s*" + _UNIT, 2)
    range_unit = F.regexp_extract(t, head + r"\s*-\s*" + _NUMBER + r"\s*" + _UNIT, 3)
    extra_minutes = F.regexp_extract(
        t, head + r"\s*" + _HOUR_UNIT + r"\s*" + _DECIMAL + r"\s*" + _MINUTE_UNIT + r"(?![a-z])", 2
    )
    factor = F.coalesce(_unit_factor(own_unit), _unit_factor(range_unit), F.lit(1.0))
    extra = F.when(
        _unit_factor(own_unit) == 60.0, F.coalesce(extra_minutes.try_cast("double"), F.lit(0.0))
    ).otherwise(F.lit(0.0))
    minutes = _number_value(number) * factor + extra
    return F.when(number != "", F.round(minutes, 0).try_cast("int"))
