"""Operators over rows ordered in time within a group (route, bus, borough).

A window partitioned by the group alone sends a whole group to one task; a
route holding a third of all rows would then be a third of the job on one
core.  These operators partition windows by the group *and* a bucket of the
ordering (the calendar day by default), and repair each bucket's first row
from a small per-bucket summary: one row per group and bucket, whose own
window is short (a route has at most a few thousand days).  Rows sharing a
time are combined first and that narrow table is checkpointed, so the
branches of the repair read it instead of rescanning the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.session import materialize


def previous_row(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
    out: str = "_prev",
) -> DataFrame:
    """Add ``out``: a struct of ``carry`` from the previous row of the group in
    ``order`` order, NULL for the group's first row.

    ``bucket`` must not decrease along ``order`` (for example the day of the
    first ordering column).  Rows are compared within a bucket by a window,
    and a bucket's first row takes the last row of the group's previous
    non-empty bucket.
    """
    keys = [*group, bucket]
    within = Window.partitionBy(*keys).orderBy(*order)
    local = df.withColumn(out, F.lag(F.struct(*carry)).over(within))
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*group).orderBy(bucket)
    boundary = last.select(*keys, F.lag("_last").over(across).alias("_prev_bucket"))
    joined = local.join(boundary, keys, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_prev_bucket"))).drop("_prev_bucket")


def running_count(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    flag: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true from the start of the
    group up to and including this row, in ``order`` order.

    Counts run within each bucket; each bucket adds the totals of the group's
    earlier buckets, summed over the small per-bucket table.
    """
    keys = [*group, bucket]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_int = F.col(flag).cast("long")
    local = df.withColumn(out, F.sum(as_int).over(within))
    totals = df.groupBy(*keys).agg(F.sum(as_int).alias("_bucket_total"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, keys, "left")
    return joined.withColumn(out, F.col(out) + F.col("_offset")).drop("_offset")


def minutes_between(later: Column, earlier: Column) -> Column:
    """Minutes from ``earlier`` to ``later`` as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def incident_gaps(df: DataFrame, group: str, ts: str) -> DataFrame:
    """One row per distinct (group, time): rows at that time and minutes since
    the group's previous distinct time (NULL for the first)."""
    times = materialize(
        df.groupBy(group, ts).agg(F.count(F.lit(1)).alias("incidents")).withColumn("_day", F.to_date(ts))
    )
    prev = previous_row(times, [group], "_day", [ts], [ts])
    return prev.select(group, ts, "incidents", minutes_between(F.col(ts), F.col(f"_prev.{ts}")).alias("gap_minutes"))


def episodes(df: DataFrame, group: str, ts: str, value: str, gap_minutes: float) -> DataFrame:
    """Split each group's rows into episodes separated by more than
    ``gap_minutes`` without a row; rows, first and last time and mean
    ``value`` per episode.  Rows sharing a time are summed first."""
    times = materialize(
        df.groupBy(group, ts)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
        .withColumn("_day", F.to_date(ts))
    )
    prev = previous_row(times, [group], "_day", [ts], [ts])
    flagged = prev.withColumn(
        "_starts", F.col("_prev").isNull() | (minutes_between(F.col(ts), F.col(f"_prev.{ts}")) > gap_minutes)
    )
    numbered = running_count(flagged, [group], "_day", [ts], "_starts", "_episode")
    return numbered.groupBy(group, "_episode").agg(
        F.min(ts).alias("episode_start"),
        F.max(ts).alias("episode_end"),
        F.sum("_n").alias("incidents"),
        (F.sum("_s") / F.sum("_n")).alias("average_delay"),
    ).drop("_episode")


def value_runs(df: DataFrame, group: str, ts: str, value: str) -> DataFrame:
    """Maximal runs of consecutive rows with the same ``value`` within each
    group, rows ordered by time then value: first and last time and rows per
    run."""
    slots = materialize(
        df.groupBy(group, ts, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", F.to_date(ts))
    )
    prev = previous_row(slots, [group], "_day", [ts, value], [value])
    flagged = prev.withColumn(
        "_starts", F.col("_prev").isNull() | ~F.col(f"_prev.{value}").eqNullSafe(F.col(value))
    )
    numbered = running_count(flagged, [group], "_day", [ts, value], "_starts", "_run")
    return numbered.groupBy(group, "_run").agg(
        F.min(value).alias(value),
        F.min(ts).alias("first_at"),
        F.max(ts).alias("last_at"),
        F.sum("_n").alias("incidents"),
    ).drop("_run")


def trailing_days(df: DataFrame, group: str, ts: str, value: str, days: int) -> DataFrame:
    """Per group and calendar day with rows: rows that day, and rows and mean
    ``value`` over the ``days`` days ending that day.  Rows are summed per day
    first, so each window sees one row per day."""
    daily = df.groupBy(group, F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("incidents_day"), F.sum(value).alias("_s")
    )
    frame = (
        Window.partitionBy(group).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        group,
        "day",
        "incidents_day",
        F.sum("incidents_day").over(frame).alias(f"incidents_{days}d"),
        (F.sum("_s").over(frame) / F.sum("incidents_day").over(frame)).alias(f"average_delay_{days}d"),
    )


def max_in_span(df: DataFrame, group: str, ts: str, seconds: int) -> DataFrame:
    """Per group: the largest number of rows with time in ``[t, t + seconds)``
    over the group's row times ``t``, with rows and first and last time.

    Times are cut into buckets ``seconds`` long.  A span starting in bucket
    ``b`` can only reach rows of buckets ``b`` and ``b + 1``, so each bucket's
    window sees its own rows plus a copy of the next bucket's, and a group's
    history is spread over many tasks.  Spans are counted for own rows only.
    """
    secs = F.unix_seconds(ts)
    times = df.groupBy(group, ts).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_b", F.floor(secs / F.lit(seconds))
    )
    own = times.withColumn("_own", F.lit(True))
    ahead = times.withColumn("_b", F.col("_b") - 1).withColumn("_own", F.lit(False))
    frame = Window.partitionBy(group, "_b").orderBy(secs).rangeBetween(0, seconds - 1)
    spans = own.unionByName(ahead).withColumn("_in_span", F.sum("_n").over(frame)).where("_own")
    return spans.groupBy(group).agg(
        F.sum("_n").alias("rows"),
        F.max("_in_span").alias("max_in_span"),
        F.min(ts).alias("first_at"),
        F.max(ts).alias("last_at"),
    )


def daily_spikes(df: DataFrame, group: str, ts: str, lookback: int, min_count: int, sigmas: float) -> DataFrame:
    """Days whose row count is at least ``min_count`` and exceeds the mean of the
    previous ``lookback`` days by more than ``sigmas`` sample deviations.

    Each group's days run from its first to its last day with rows, empty days
    counting 0; a day is judged only when all ``lookback`` days before it lie
    in that span.  The day series is built from per-day counts, so it is small.
    """
    daily = materialize(df.groupBy(group, F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("incidents")))
    spans = daily.groupBy(group).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = spans.select(group, F.explode(F.sequence("_first", "_last")).alias("day"))
    series = calendar.join(daily, [group, "day"], "left").withColumn(
        "incidents", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint")
    )
    frame = Window.partitionBy(group).orderBy("day").rowsBetween(-lookback, -1)
    judged = series.select(
        group,
        "day",
        "incidents",
        F.count(F.lit(1)).over(frame).alias("_n"),
        F.avg("incidents").over(frame).alias("baseline_mean"),
        F.stddev_samp("incidents").over(frame).alias("baseline_stddev"),
    )
    spike = (
        (F.col("_n") == lookback)
        & (F.col("incidents") >= min_count)
        & (F.col("incidents") > F.col("baseline_mean") + sigmas * F.col("baseline_stddev"))
    )
    return judged.where(spike).drop("_n")
