"""Exact and approximate percentiles per group without gathering a group's
values in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.session import materialize


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a NULL group is a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in keys])


def _targets(counts: DataFrame, group: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Per group and probability, the rank ``k = ceil(p * n)`` of the answer."""
    per_p = F.array(*[F.lit(float(p)) for p in probs])
    with_p = counts.select(*group, "_total", F.explode(per_p).alias("_p"))
    # A tiny slack keeps p * n from rounding up past a whole number.
    k = F.greatest(F.ceil(F.col("_p") * F.col("_total") - F.lit(1e-9)), F.lit(1))
    return with_p.withColumn("_k", k.cast("long"))


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    bucket_width: float | None = None,
) -> DataFrame:
    """Per group and probability ``p``: the smallest observed value ``v`` such
    that at least ``p`` of the group's rows are ``<= v`` (no interpolation).

    Values are first counted per group and bucket (the value itself when
    ``bucket_width`` is None, else ``floor(value / bucket_width)``), so a
    large group costs one row per distinct bucket.  Cumulative bucket counts
    locate the bucket holding each target rank; only rows of those buckets
    are then counted by exact value.  Returns ``group, _p, percentile,
    _total`` (the group's non-NULL rows).
    """
    rows = df.where(F.col(value).isNotNull()).select(*group, value)
    bucket = F.col(value) if bucket_width is None else F.floor(F.col(value) / F.lit(bucket_width))
    # One row per group and bucket, read by three branches: checkpointed once.
    hist = materialize(rows.groupBy(*group, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_before", F.col("_cum") - F.col("_c"))
    totals = hist.groupBy(*group).agg(F.sum("_c").alias("_total"))
    targets = _targets(totals, group, probs)
    located = _join_on(cumulative, targets, list(group), "inner").where(
        (F.col("_before") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))
    )
    if bucket_width is None:
        return located.select(*group, "_p", F.col("_b").alias("percentile"), "_total")
    # Rank within the located bucket, counted over that bucket's rows only.
    wanted = located.select(*group, "_b", "_p", (F.col("_k") - F.col("_before")).alias("_k_in"), "_total")
    in_bucket = _join_on(rows.withColumn("_b", bucket), wanted.select(*group, "_b").distinct(), [*group, "_b"], "left_semi")
    values = in_bucket.groupBy(*group, "_b", value).agg(F.count(F.lit(1)).alias("_c"))
    within = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("_cum", F.sum("_c").over(within)).withColumn("_before", F.col("_cum") - F.col("_c"))
    picked = _join_on(ranked, wanted, [*group, "_b"], "inner").where(
        (F.col("_before") < F.col("_k_in")) & (F.col("_cum") >= F.col("_k_in"))
    )
    return picked.select(*group, "_p", F.col(value).alias("percentile"), "_total")


def percentile_columns(
    per_p: DataFrame, group: Sequence[str], probs: Sequence[float], names: Sequence[str], count: str | None = None
) -> DataFrame:
    """Turn ``group, _p, percentile`` rows into one column per probability,
    with the group's row count as ``count`` if given."""
    aggs = [F.max(F.when(F.col("_p") == float(p), F.col("percentile"))).alias(n) for p, n in zip(probs, names)]
    if count:
        aggs = [F.max("_total").alias(count)] + aggs
    return per_p.groupBy(*group).agg(*aggs)


def approx_percentiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Observed values with rank error at most ``1/accuracy`` of each group's
    rows, from a mergeable sketch that is combined before the shuffle."""
    sketch = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("incidents"), sketch.alias("_q"))
    return agg.select(*group, "incidents", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
