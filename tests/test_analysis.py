"""Jobs whose results SQL cannot state exactly: checked against brute force
or their error bounds."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from delayscope.plans import analysis, cleaning
from tests.conftest import data_dir


def test_alias_groups_are_connected_components(spark):
    folder = data_dir("odd")
    got = analysis.company_alias_groups(spark, folder).toPandas().set_index("company")
    raw = pd.read_parquet(f"{folder}/delay_reports.parquet")
    names = sorted(raw.company.dropna().unique())
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict[str, str] = {}
    for n in names:
        norm = got.loc[n, "company_norm"]
        m = re.match(r"^[^(]*\(([^)]*)\)", n)
        code = m.group(1).strip().upper() if m else ""
        keys = ([f"n:{norm}"] if norm else []) + ([f"c:{code}"] if code else [])
        assert (got.loc[n, "code"] or "") == code
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = n
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    for members in groups.values():
        for n in members:
            assert got.loc[n, "group_id"] == min(members)
            assert got.loc[n, "group_size"] == len(members)
    assert got["rows"].sum() == raw.company.notna().sum()


def test_approx_percentiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = analysis.route_delay_percentiles_approx(spark, folder).toPandas().set_index("route")
    cleaned = cleaning.cleaned_reports(spark, folder).select("route", "delay_min").toPandas()
    for route, values in cleaned.groupby("route").delay_min:
        v = values.to_numpy()
        n = len(v)
        assert got.loc[route, "incidents"] == n
        for p, col in ((0.5, "p50_delay"), (0.9, "p90_delay")):
            x = got.loc[route, col]
            assert x in set(v)
            assert (v < x).sum() <= p * n + 0.01 * n and (v <= x).sum() >= p * n - 0.01 * n


def test_approx_distinct_routes_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = analysis.distinct_routes_approx(spark, folder).toPandas()
    cleaned = cleaning.cleaned_reports(spark, folder).select("borough", "school_year", "route").toPandas()
    exact = cleaned.groupby(["borough", "school_year"]).route.nunique()
    for r in got.itertuples():
        assert abs(r.approx_routes - exact.loc[(r.borough, r.school_year)]) <= 0.05 * exact.loc[(r.borough, r.school_year)]


def test_stratified_sample_size_and_repeatability(spark):
    folder = data_dir("sf0.01")
    first = analysis.stratified_sample_reports(spark, folder)
    again = analysis.stratified_sample_reports(spark, folder)
    assert sorted(first.collect()) == sorted(again.collect())
    sizes = cleaning.cleaned_reports(spark, folder).groupBy("borough").count().toPandas().set_index("borough")["count"]
    kept = first.groupBy("borough").count().toPandas().set_index("borough")["count"]
    for borough, n in sizes.items():
        k = kept.get(borough, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def _minutes(text):
    """The unit-aware delay rule, written out step by step."""
    if text is None:
        return None
    t = text.strip().lower().replace("–", "-")
    m = re.search(r"\d", t)
    if not m:
        return None
    rest = t[m.start():]
    num = re.match(r"\d+/\d+|\d+(?:\.\d+)?", rest).group(0)
    if "/" in num:
        a, b = num.split("/")
        if float(b) == 0:
            return None
        value = float(a) / float(b)
    else:
        value = float(num)
    rest = rest[len(num):]
    units = {"hours": 60, "hour": 60, "hrs": 60, "hr": 60, "h": 60, "minutes": 1, "minute": 1, "mins": 1, "min": 1, "m": 1}

    def unit_at(s):
        s2 = s.lstrip()
        for u in units:
            if s2.startswith(u) and not (len(s2) > len(u) and s2[len(u)].isalpha() and "a" <= s2[len(u)] <= "z"):
                return u, s2[len(u):]
        return None, s

    unit, after = unit_at(rest)
    extra = 0.0
    if unit is not None:
        factor = units[unit]
        if factor == 60:
            m2 = re.match(r"\s*(\d+(?:\.\d+)?)\s*(minutes|minute|mins|min|m)(?![a-z])", after)
            if m2:
                extra = float(m2.group(1))
    else:
        factor = 1
        m3 = re.match(r"\s*-\s*(\d+/\d+|\d+(?:\.\d+)?)", rest)
        if m3:
            u2, _ = unit_at(rest[m3.end():])
            if u2 is not None:
                factor = units[u2]
    return int(math.floor(value * factor + extra + 0.5))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_minutes_by_unit_matches_rule(spark, scale):
    for r in analysis.delay_minutes_table(spark, data_dir(scale)).collect():
        assert r["minutes"] == _minutes(r["delay_raw"]), r["delay_raw"]


def test_delay_minutes_by_unit_on_random_texts(spark):
    import random

    from pyspark.sql import functions as F

    from delayscope.functions.delay import delay_minutes_by_unit

    rng = random.Random(23)
    pieces = ["1", "2", "15", "30", "0", "1.5", "1/2", "3/4", "45", " ", "  ", "-", "–", " - ", "min", "mins", "m",
              "minutes", "h", "hr", "hrs", "hour", "hours", "late", "approx ", "MIN", "Hr", "x", "(", ")", "/", "."]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(1500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["m"] for r in df.select("i", delay_minutes_by_unit(F.col("t")).alias("m")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _minutes(t), repr(t)
