"""Keep a caller's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame, needed: Sequence[str], work: Callable[[DataFrame], DataFrame], added: Sequence[str] = ()) -> DataFrame:
    """The columns of ``rows`` and those ``added`` by ``work``, which sees only
    the ``needed`` columns.  The others travel in one column of their own, so
    their names can't clash with any that ``work`` uses."""
    others = [c for c in rows.columns if c not in needed]
    packed = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("set_aside")] if others else []
    done = work(rows.select(*[c for c in rows.columns if c in needed], *packed))
    return done.select(*[F.col("set_aside").getField(c).alias(c) if c in others else F.col(c) for c in rows.columns], *added)
