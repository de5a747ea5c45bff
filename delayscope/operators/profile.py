"""Column profiling.  Each operator is one aggregate over the table, whatever
the number of columns, with results in long form (one row per column)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from delayscope.functions.text import profile_text
from delayscope.operators.quantiles import exact_percentiles
from delayscope.session import materialize


def _long_form(row: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row frame with ``<field>_<i>`` columns into one row per
    column; ``fields`` maps output names to the per-column prefixes."""
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{prefix}_{i}").alias(name) for name, prefix in fields.items()],
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def missing_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows with NULL, or NaN in a floating column, and whether any."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        missing = F.col(c).isNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"missing_{i}"))
    long = _long_form(df.agg(*aggs), columns, {"missing": "missing"})
    return long.withColumn("any_missing", F.col("missing") > 0)


def as_profile_text(df: DataFrame, columns: Sequence[str], empty_as_null: Sequence[str] = ()) -> DataFrame:
    """The columns rendered as profile text; empty strings of ``empty_as_null``
    count as NULL, as they would after a CSV round trip."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in columns:
        text = profile_text(F.col(c), types[c])
        if c in empty_as_null:
            text = F.nullif(text, F.lit(""))
        out.append(text.alias(c))
    return df.select(out)


def min_max(
    df: DataFrame,
    columns: Sequence[str],
    names: tuple[str, str] = ("min_text", "max_text"),
    render=None,
) -> DataFrame:
    """Smallest and largest value of each column in its own order; NULLs are
    ignored.  Render columns as text first to compare them as text; to compare
    in each column's own type and show text, pass ``render(column, type)``,
    which is applied to the two extremes after the aggregate."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"lo_{i}"), F.max(c).alias(f"hi_{i}")]
    row = df.agg(*aggs)
    if render is not None:
        row = row.select(
            *[
                render(F.col(f"{side}_{i}"), types[c]).alias(f"{side}_{i}")
                for i, c in enumerate(columns)
                for side in ("lo", "hi")
            ]
        )
    return _long_form(row, columns, {names[0]: "lo", names[1]: "hi"})


def length_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Longest and shortest text length (code points) of non-NULL values."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.max(F.char_length(c)).alias(f"hi_{i}"), F.min(F.char_length(c)).alias(f"lo_{i}")]
    return _long_form(df.agg(*aggs), columns, {"max_length": "hi", "min_length": "lo"})


def stacked_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``(column_name, value)`` row per cell of the given text columns."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value of each column, NULL being one value.  Partial counts are
    combined before the shuffle, so the shuffle carries distinct values only."""
    return stacked_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def value_frequencies(df: DataFrame, columns: Sequence[str], top: int = 20) -> DataFrame:
    """The ``top`` most frequent values of each column, ranked by count, ties by
    value with NULL first.  The rank filter is applied per partition before the
    final exchange, so only ``top`` rows per column and partition move."""
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_first("value"))
    ranked = value_counts(df, columns).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("column_name", "rank", "value", "count")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, NULL counted as one value."""
    return value_counts(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def summary_stats(df: DataFrame, column: str, suffix: str, accuracy: int = 10000) -> list[Column]:
    """Mean, median, sample standard deviation and mode of one measure.

    The median is an observed value with rank error at most ``1/accuracy`` of
    the rows (a mergeable sketch, so no value list is gathered); the mode is
    the most frequent value, the lowest winning ties.  Median and mode are
    returned as int.
    """
    c = F.col(column)
    return [
        F.avg(c).alias(f"mean{suffix}"),
        F.percentile_approx(c, 0.5, accuracy).cast("int").alias(f"median{suffix}"),
        F.stddev_samp(c).alias(f"stddev{suffix}"),
        F.mode(c, deterministic=True).cast("int").alias(f"mode{suffix}"),
    ]


def exact_medians(df: DataFrame, columns: Sequence[str], bucket_width: float = 1000.0) -> DataFrame:
    """``column_name, median`` of numeric columns: of the ``n`` values in rising
    order the one at ``n / 2``, rounded up.  Values are counted per bucket first
    and only the middle bucket is looked at closely, so none are gathered."""
    values = stacked_values(df.select(*[F.col(c).cast("double").alias(c) for c in columns]), columns)
    middle = exact_percentiles(values, ["column_name"], "value", [0.5], bucket_width)
    return middle.select("column_name", F.col("percentile").alias("median"))


def exact_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per numeric column: mean, exact median (as int) and sample
    standard deviation, NULL where there are too few values."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"mean_{i}"), F.stddev_samp(c).alias(f"dev_{i}")]
    moments = _long_form(df.agg(*aggs), columns, {"mean": "mean", "stddev": "dev"})
    return moments.join(exact_medians(df, columns), "column_name", "left").select("column_name", "mean", F.col("median").cast("int"), "stddev")


def profile_report(df: DataFrame, measures: Sequence[tuple[str, str]], exact: bool = False) -> DataFrame:
    """One row with the four summary statistics of each ``(column, suffix)``.
    ``exact`` replaces the sketched medians by exact ones, for two more passes."""
    aggs: list[Column] = []
    for column, suffix in measures:
        aggs += summary_stats(df, column, suffix)
    report = df.agg(*aggs)
    if not exact:
        return report
    medians = materialize(exact_medians(df, [c for c, _ in measures]))
    found = {f"median{suffix}": medians.where(F.col("column_name") == c).select(F.col("median").cast("int")).scalar() for c, suffix in measures}
    return report.withColumns(found)
