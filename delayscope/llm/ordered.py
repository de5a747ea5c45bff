"""Places and running totals of rows in order, when a group may hold a large
share of all rows: groups are cut into parts, and each part starts from the
totals of the parts before it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.links import stored


def totals_before(
    rows: DataFrame, group: str, part: str, order: list[str], values: dict[str, Column], total: Callable[[Column], Column], add: Callable[[Column, Column], Column]
) -> DataFrame:
    """``rows`` with the ``total`` of each of ``values`` over the earlier rows
    of the same ``group``, and as ``<name>_all`` over the whole group.

    ``part`` cuts a group into ordered runs of bounded size; a run is the most
    that one task sorts.  ``add`` joins two totals.  ``group`` and ``part``
    must not be NULL.  ``rows`` is read twice.
    """
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, part).agg(*[total(value).alias(name) for name, value in values.items()])
    parts = parts.select(
        group, part, *[total(F.col(n)).over(ahead).alias(f"{n}_ahead") for n in values], *[total(F.col(n)).over(Window.partitionBy(group)).alias(f"{n}_all") for n in values]
    )
    found = rows.withColumns({name: total(value).over(inside) for name, value in values.items()}).join(parts, [group, part])
    none = F.lit(0).cast("long")
    return found.withColumns({n: add(F.coalesce(F.col(n), none), F.coalesce(F.col(f"{n}_ahead"), none)) for n in values}).drop(*[f"{n}_ahead" for n in values])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, their place in ``group`` from 0 by ``order``
    (NULL first), and ``n``, the group's size.  Rows equal in ``order`` take
    any of their places.  ``group`` must not be NULL."""
    ranged = stored(rows).repartitionByRange(group, *order).withColumn("part", F.spark_partition_id())
    placed = totals_before(stored(ranged), group, "part", order, {"position": F.lit(1).cast("long")}, F.sum, lambda a, b: a + b)
    return placed.withColumnRenamed("position_all", "n").drop("part")
