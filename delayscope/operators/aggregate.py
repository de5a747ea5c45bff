"""Grouped means and counts, peak rows and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "average_delay") -> DataFrame:
    """Rows and mean of ``value`` per group.  Partial aggregation runs before
    the shuffle, so a group holding a large share of the rows costs no more
    than any other."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("incidents"), F.avg(value).alias(out))


def peak_rows(df: DataFrame, within: Sequence[str], value: str, highest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the extreme of their group, ties all kept.

    Rows with a NULL group key or value take no part.  The rank filter replaces
    an aggregate joined back to its table: one scan, and Spark limits each
    group before the shuffle.
    """
    clean = df.where(F.col(value).isNotNull())
    for k in within:
        clean = clean.where(F.col(k).isNotNull())
    order = F.col(value).desc() if highest else F.col(value).asc()
    ranked = clean.withColumn("_rank", F.rank().over(Window.partitionBy(*within).orderBy(order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def top_rows(df: DataFrame, order: Sequence[Column], n: int = 20, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``; with ``rank_col`` numbered from 1.

    End ``order`` with a key so that ties at the cut are decided the same way
    on every run.
    """
    top = df.orderBy(*order).limit(n)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top
