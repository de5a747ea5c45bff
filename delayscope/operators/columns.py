"""Row and column cleaning steps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def keep_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep only the listed columns, in the frame's own order.

    Names match case-sensitively and unknown names are ignored, so the same
    list serves feeds that lack some columns.
    """
    wanted = set(columns)
    return df.select([c for c in df.columns if c in wanted])


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows holding NULL, or a floating-point NaN, in any listed column."""
    condition = F.lit(True)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in columns:
        present = F.col(c).isNotNull()
        if isinstance(types.get(c), (DoubleType, FloatType)):
            present = present & ~F.isnan(F.col(c))
        condition = condition & present
    return df.where(condition)


def drop_sentinel(df: DataFrame, column: str, values: Iterable[str] = ("nan",)) -> DataFrame:
    """Drop rows whose text, lower-cased but not trimmed, is one of ``values``."""
    return df.where(~F.lower(F.col(column)).isin(*[v.lower() for v in values]))


def as_int(column: Column) -> Column:
    """Text or number as int by truncation; ``'15.0'`` reads as 15."""
    return column.try_cast("double").try_cast("int")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype columns in place.  Text that does not parse becomes NULL instead
    of failing the job, and ints are read through double so that ``'15.0'``
    still counts."""
    converted = {}
    for name, type_name in types.items():
        column = F.col(name)
        converted[name] = as_int(column) if type_name == "int" else column.try_cast(type_name)
    return df.withColumns(converted)


def with_time_parts(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add hour (0-23), day of month, month and year of a timestamp."""
    t = F.col(ts)
    return df.withColumns(
        {
            f"{prefix}hour": F.hour(t),
            f"{prefix}day": F.dayofmonth(t),
            f"{prefix}month": F.month(t),
            f"{prefix}year": F.year(t),
        }
    )
