"""Corrected incidents, comparisons on them, and figures as once known."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayscope.plans import analysis, corrected, history, model, versions, weekly
from delayscope.plans.cleaning import incident_rows, prepare_incidents
from delayscope.plans.feeds import ingest_snapshot
from delayscope.session import load_table
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def incidents(spark, request):
    return request.param, corrected.corrected_incidents(spark, data_dir(request.param))


def over(table, name, folder):
    """DuckDB with a Spark table, whose times are instants shown in UTC."""
    con = duckdb_over(folder)
    con.execute("SET TimeZone = 'UTC'")
    con.register(name, table.toArrow())
    return con


def test_corrected_incidents(spark, incidents):
    scale, table = incidents
    folder = data_dir(scale)
    merged = {r["report_id"]: r for r in prepare_incidents(versions.merge_report_updates(spark, folder)).collect()}
    minutes = {r["delay_raw"]: r for r in analysis.delay_minutes_table(spark, folder).collect()}
    corrections = load_table(spark, folder, "report_updates").select("delay_raw").distinct()
    minutes = {k: r[1] for k, r in minutes.items()} | {r[0]: r[1] for r in corrections.select("delay_raw", analysis.delay_minutes_by_unit("delay_raw")).collect()}
    found = {r["report_id"]: r for r in table.collect()}
    assert set(found) == {i for i, r in merged.items() if minutes[r["delay_raw"]] is not None} and table.count() == len(found)
    names = {}
    for i, row in found.items():
        old = merged[i]
        assert (row["minutes"], row["students"], row["occurred_at"]) == (minutes[old["delay_raw"]], old["students"], old["occurred_at"])
        assert all(row[c] == old[c].strip(" ").upper() for c in ("route", "borough", "reason"))
        names.setdefault(old["company_norm"].strip(" "), set()).add(row["company"])
    assert all(len(v) == 1 for k, v in names.items() if k)


def test_comparisons_match_sql(incidents):
    scale, table = incidents
    con = over(table, "corrected_incidents", data_dir(scale))
    assert_same_rows(corrected.compare_companies(table), con, corrected.COMPANY_DELAY_COMPARISON_SQL, rel=1e-7)
    assert_same_rows(corrected.split_delay_change(table), con, corrected.DELAY_CHANGE_CAUSES_SQL, rel=1e-6)


def test_forecast_beats_the_mean(incidents):
    table = incidents[1]
    found = corrected.forecast_incidents(table).toPandas()
    rows = table.where("occurred_at IS NOT NULL").select("borough", (F.year("occurred_at") * 12 + F.month("occurred_at") - 1).alias("at")).toPandas()
    first, last = rows["at"].min(), rows["at"].max()
    found["at"] = found.year * 12 + found.month - 1
    assert len(found) == 24 * rows.borough.nunique() and set(found["at"]) == set(range(last - 12, last + 12))
    assert np.isfinite(found.forecast).all() and (found.forecast >= 0).all() and found[found["at"] >= last].incidents.isna().all()
    held = found[found["at"] < last]
    counts = rows.value_counts(["borough", "at"])
    assert all(n == counts.get((b, at), 0) for b, at, n in zip(held.borough, held["at"], held.incidents))
    means = rows[rows["at"] < last - 12].borough.value_counts() / (last - 12 - first)
    baseline = ((held.incidents - held.borough.map(means).fillna(0)) ** 2).sum()
    assert ((held.incidents - held.forecast) ** 2).sum() < baseline


def test_forecast_of_short_or_empty_tables(spark):
    one = spark.createDataFrame([("B", "2020-05-03")], "borough string, day string").withColumn("occurred_at", F.to_timestamp("day"))
    assert corrected.forecast_incidents(one).where("forecast >= 0").count() == 24
    assert corrected.forecast_incidents(one.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_figures_as_known(spark, scale):
    states = history.report_history(spark, data_dir(scale))
    found = history.figures_as_known(states)
    assert_same_rows(found, over(states, "report_history", data_dir(scale)), history.MONTHLY_DELAY_AS_KNOWN_SQL)
    last = found.where(F.col("as_of") == found.agg(F.max("as_of")).first()[0]).select("year", "month", "incidents")
    restated = history.restated_monthly_delay(spark, data_dir(scale)).where("year IS NOT NULL AND restated_incidents > 0")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, restated.select("year", "month", "restated_incidents").collect()))


def test_backtest(spark):
    found = model.delay_model_backtest(spark, data_dir("sf0.01")).toPandas()
    rows = incident_rows(spark, data_dir("sf0.01")).where("occurred_at IS NOT NULL").toPandas()
    years = rows.school_year.str.strip().str.extract(r"^(\d{4})-\d{4}$")[0].dropna().astype(int)
    assert list(found.school_year) == sorted(years.unique())[1:]
    for r in found.itertuples():
        earlier, tested = rows.loc[years[years < r.school_year].index].delay_min, rows.loc[years[years == r.school_year].index].delay_min
        assert (r.train_rows, r.test_rows) == (len(earlier), len(tested)) and abs(r.bias) <= r.rmse
        assert r.baseline_rmse == pytest.approx(np.sqrt(((tested - earlier.mean()) ** 2).mean()))
    assert (found.test_rows * found.rmse**2).sum() < (found.test_rows * found.baseline_rmse**2).sum()


@pytest.mark.parametrize("scale", SCALES)
def test_weekly_refresh(spark, scale):
    folder = data_dir(scale)
    both = incident_rows(spark, folder).select("occurred_at", "delay_min").union(prepare_incidents(ingest_snapshot(spark, folder)).select("occurred_at", "delay_min"))
    assert_same_rows(weekly.weekly_refresh(spark, folder), over(both, "incidents", folder), weekly.WEEKLY_REFRESH_SQL)


def test_weekly_refresh_survives_stops(spark, work_dir, monkeypatch):
    folder, files = data_dir("sf0.001"), load_table(spark, data_dir("sf0.001"), "feed_lines")
    first = files.where("file_name < 'bus_delays_2019'")
    weekly.start_reports(incident_rows(spark, folder), work_dir)
    assert weekly.add_files(first, work_dir) > 0 and weekly.add_files(first, work_dir) == 0
    kept = versions.newest_version(spark, f"{work_dir}/sums")

    def stop(*args, **kwargs):
        raise InterruptedError

    # Stopped before the sums are written, then before the reports are.
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(weekly, "replace_table", stop)
        weekly.add_files(files, work_dir)
    assert versions.newest_version(spark, f"{work_dir}/sums") == kept
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(weekly, "_store_reports", stop)
        weekly.add_files(files, work_dir)
    assert weekly.add_files(files, work_dir) == 0
    everything = incident_rows(spark, folder).unionByName(prepare_incidents(ingest_snapshot(spark, folder)))
    for name, wanted in (("trend", weekly.calendar_trend(everything)), ("route", weekly.route_reports(everything))):
        stored = versions.read_stored(spark, f"{work_dir}/{name}_reports")
        assert stored.columns == wanted.columns
        assert stored.withColumn("average_delay", F.round("average_delay", 6)).exceptAll(wanted.withColumn("average_delay", F.round("average_delay", 6))).count() == 0
        assert stored.count() == wanted.count()
