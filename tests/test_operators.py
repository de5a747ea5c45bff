"""Operators on small hand-built frames, odd rows included.  All rows are made
up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delayscope.operators import profile, sequence
from delayscope.operators.aggregate import mean_by, peak_rows
from delayscope.operators.columns import drop_incomplete, drop_sentinel, keep_columns
from delayscope.operators.quantiles import exact_percentiles, percentile_columns
from delayscope.plans.routes import route_summaries


def test_keep_columns_keeps_input_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c int, a int, b int")
    assert keep_columns(df, ["a", "c", "z"]).columns == ["c", "a"]


def test_drop_incomplete_and_sentinel(spark):
    df = spark.createDataFrame(
        [("NaN", 1.0), (None, 1.0), (" ", float("nan")), ("nan 5", 2.0), ("nan", 3.0), ("x", None)],
        "t string, v double",
    )
    kept = drop_sentinel(drop_incomplete(df, ["t", "v"]), "t")
    assert sorted(r["t"] for r in kept.collect()) == ["nan 5"]


def test_text_extremes_and_negative_range(spark):
    df = spark.createDataFrame([(9.0,), (15.0,), (120.0,)], "x double")
    text = profile.as_profile_text(df, ["x"])
    row = profile.min_max(text, ["x"]).first()
    assert (row["min_text"], row["max_text"]) == ("120.0", "9.0")
    assert float(row["max_text"]) - float(row["min_text"]) == -111.0


def test_median_is_lower_observed_value_and_mode_lowest(spark):
    df = spark.createDataFrame([(10.0,), (10.0,), (20.0,), (20.0,)], "x double")
    row = profile.profile_report(df, [("x", "_x")]).first()
    assert row["median_x"] == 10 and row["mode_x"] == 10
    assert row["stddev_x"] == pytest.approx(5.7735, abs=1e-4)


def test_frequencies_count_null_as_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "v string")
    freq = profile.value_frequencies(df, ["v"], top=2).orderBy("rank").collect()
    assert [(r["value"], r["count"]) for r in freq] == [("a", 2), (None, 1)]
    assert profile.distinct_counts(df, ["v"]).first()["distinct_values"] == 3


def test_peak_rows_keep_ties_and_drop_null_keys(spark):
    df = spark.createDataFrame(
        [(2020, 1, 30.0), (2020, 2, 30.0), (2020, 3, 10.0), (None, 4, 99.0)], "year int, month int, avg double"
    )
    got = sorted((r["year"], r["month"]) for r in peak_rows(df, ["year"], "avg").collect())
    assert got == [(2020, 1), (2020, 2)]


def test_borough_ranking_is_mean_of_route_means(spark):
    rows = [("A", "X", 7, 10.0)] * 3 + [("B", "X", 8, 50.0)] + [("A", "X", None, 10.0)]
    cleaned = spark.createDataFrame(rows, "route string, borough string, hour int, delay_min double")
    hour = cleaned.select(F.lit("route_hour").alias("report"), "route", "hour", F.lit(None).cast("string").alias("borough"), "delay_min")
    boro = cleaned.select(F.lit("route_borough").alias("report"), "route", F.lit(None).cast("int").alias("hour"), "borough", "delay_min")
    reports = (
        hour.unionByName(boro)
        .groupBy("report", "route", "hour", "borough")
        .agg(F.count(F.lit(1)).alias("incidents"), F.avg("delay_min").alias("average_delay"))
    )
    out = {(r["report"], r["borough"], r["route"], r["hour"]): r for r in route_summaries(reports).collect()}
    assert out[("borough_ranking", "X", None, None)]["avg_delay"] == 30.0
    assert out[("route_hour_presence", None, "A", 7)]["count"] == 1
    assert out[("route_hour_presence", None, "A", None)]["count"] == 0
    assert out[("busiest_hours", None, None, 8)]["count"] == 1
    assert out[("busiest_hours", None, None, None)]["count"] == 0
    incident_mean = mean_by(cleaned, ["borough"], "delay_min").first()["average_delay"]
    assert incident_mean == pytest.approx(18.0)


def test_exact_percentiles_with_buckets(spark):
    rng = random.Random(5)
    values = [("g", rng.choice([rng.uniform(-5, 5), round(rng.uniform(0, 3), 1)])) for _ in range(500)]
    values += [("h", 1.0)] + [(None, 2.5), (None, 0.5), (None, 7.0)]
    df = spark.createDataFrame(values, "k string, v double")
    for width in (None, 1.0, 0.25):
        got = percentile_columns(exact_percentiles(df, ["k"], "v", [0.5, 0.9], width), ["k"], [0.5, 0.9], ["p50", "p90"])
        got = {r["k"]: (r["p50"], r["p90"]) for r in got.collect()}
        for key in ("g", "h", None):
            vs = sorted(v for k, v in values if k == key)
            n = len(vs)
            want = tuple(vs[max(1, -(-int(round(p * n * 1e6)) // 1_000_000)) - 1] for p in (0.5, 0.9))
            assert got[key] == want, (width, key)


def _naive_sequence(pdf: pd.DataFrame):
    gaps, episodes = {}, []
    for route, g in pdf.sort_values("t").groupby("route"):
        times = sorted(set(g.t))
        for i, t in enumerate(times):
            gaps[(route, t)] = None if i == 0 else (t - times[i - 1]).total_seconds() / 60
        start = prev = None
        count = 0
        for t in sorted(g.t):
            if prev is not None and (t - prev).total_seconds() / 60 > 120:
                episodes.append((route, start, prev, count))
                start, count = None, 0
            start = t if start is None else start
            count += 1
            prev = t
        episodes.append((route, start, prev, count))
    return gaps, sorted(episodes)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_day_split_sequences_match_whole_route_windows(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2021, 3, 1, 20, 0)
    rows = []
    for route in ["hot", "a", "b"]:
        n = 300 if route == "hot" else 20
        t = base
        for _ in range(n):
            t = t + dt.timedelta(minutes=rng.choice([0, 0, 5, 60, 119, 120, 121, 600, 1440, 3000]))
            rows.append((route, t, float(rng.randint(0, 60))))
            if rng.random() < 0.1:
                rows.append((route, t, float(rng.randint(0, 60))))
    df = spark.createDataFrame(rows, "route string, t timestamp, delay_min double")
    gaps, episodes = _naive_sequence(pd.DataFrame(rows, columns=["route", "t", "delay_min"]))
    got_gaps = {(r["route"], r["t"]): r["gap_minutes"] for r in sequence.incident_gaps(df, "route", "t").collect()}
    assert got_gaps == gaps
    got_eps = sorted(
        (r["route"], r["episode_start"], r["episode_end"], r["incidents"])
        for r in sequence.episodes(df, "route", "t", "delay_min", 120.0).collect()
    )
    assert got_eps == episodes
    naive_runs = (
        df.withColumn("c", (F.col("delay_min") > 30).cast("string"))
        .withColumn("prev", F.lag("c").over(Window.partitionBy("route").orderBy("t", "c")))
        .withColumn("s", F.when(F.col("prev").isNull() | (F.col("prev") != F.col("c")), 1).otherwise(0))
        .withColumn("run", F.sum("s").over(Window.partitionBy("route").orderBy("t", "c").rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("route", "run")
        .agg(F.min("c").alias("c"), F.min("t").alias("first_at"), F.max("t").alias("last_at"), F.count(F.lit(1)).alias("n"))
        .drop("run")
    )
    runs = sequence.value_runs(df.withColumn("c", (F.col("delay_min") > 30).cast("string")), "route", "t", "c")
    assert sorted(map(tuple, runs.select("route", "c", "first_at", "last_at", "incidents").collect())) == sorted(
        map(tuple, naive_runs.select("route", "c", "first_at", "last_at", "n").collect())
    )


def test_span_counts_across_buckets(spark):
    rng = random.Random(1)
    rows, t = [], dt.datetime(2020, 1, 1)
    for _ in range(2000):
        t += dt.timedelta(seconds=rng.choice([0, 1, 3600, 86400, 86400 * 29, 86400 * 30 - 1, 86400 * 30, 86400 * 5]))
        rows.append((rng.choice(["a", "b"]), t))
    df = spark.createDataFrame(rows, "g string, t timestamp")
    got = {r["g"]: (r["max_in_span"], r["rows"]) for r in sequence.max_in_span(df, "g", "t", 30 * 86400).collect()}
    for g in ("a", "b"):
        ts = sorted(x for k, x in rows if k == g)
        best = max(sum(1 for u in ts if s <= u < s + dt.timedelta(days=30)) for s in ts)
        assert got[g] == (best, len(ts))
