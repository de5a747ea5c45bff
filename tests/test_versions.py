"""Report versions and the correction merge against a row-by-row replay."""

from __future__ import annotations

import pandas as pd
import pytest

from delayscope.plans import versions
from delayscope.streaming import jobs as streaming
from tests.conftest import data_dir


def replay_merge(folder: str) -> pd.DataFrame:
    """Apply corrections one at a time in (updated_at, update_id) order."""
    raw = pd.read_parquet(f"{folder}/delay_reports.parquet")
    cur = raw.sort_values("updated_at").groupby("report_id").tail(1).set_index("report_id")
    rows = {k: v.to_dict() for k, v in cur.iterrows()}
    ups = pd.read_parquet(f"{folder}/report_updates.parquet").sort_values(["updated_at", "update_id"])
    for u in ups.itertuples():
        row = rows.get(u.report_id)
        if row is None or not (u.updated_at > row["updated_at"]):
            continue
        if u.action == "delete":
            del rows[u.report_id]
            continue
        for field in ("delay_raw", "students", "reason"):
            value = getattr(u, field)
            if value is not None and not (isinstance(value, float) and pd.isna(value)):
                row[field] = value
        row["updated_at"] = u.updated_at
    out = pd.DataFrame.from_dict(rows, orient="index")
    out.index.name = "report_id"
    return out


def _compare(df, expected: pd.DataFrame):
    got = df.toPandas().set_index("report_id").sort_index()
    expected = expected.sort_index()
    assert list(got.index) == list(expected.index)
    for field in ("delay_raw", "reason"):
        assert got[field].fillna("<null>").tolist() == expected[field].fillna("<null>").tolist()
    assert got["students"].fillna(-1).astype(int).tolist() == expected["students"].fillna(-1).astype(int).tolist()
    exp_times = pd.to_datetime(expected["updated_at"], utc=True).dt.tz_localize(None)
    assert (pd.to_datetime(got["updated_at"]).values == exp_times.values).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_matches_replay(spark, scale):
    _compare(versions.merge_report_updates(spark, data_dir(scale)), replay_merge(data_dir(scale)))


def test_merge_again_changes_nothing(spark, work_dir):
    folder = data_dir("sf0.001")
    table = f"{work_dir}/current"
    versions.store_current_reports(spark, spark.read.parquet(f"{folder}/delay_reports.parquet"), table)
    corrections = spark.read.parquet(f"{folder}/report_updates.parquet")
    first = versions.merge_into_stored(spark, table, corrections).collect()
    second = versions.merge_into_stored(spark, table, corrections).collect()
    assert sorted(first) == sorted(second)


def test_stream_merge_equals_batch_merge(spark):
    folder = data_dir("sf0.01")
    _compare(streaming.stream_merge_updates(spark, folder), replay_merge(folder))


def test_current_reports_one_row_per_report(spark):
    df = versions.current_reports(spark, data_dir("odd"))
    raw = pd.read_parquet(f"{data_dir('odd')}/delay_reports.parquet")
    assert df.count() == raw.report_id.nunique() == df.select("report_id").distinct().count()


def test_stream_merge_is_independent_of_arrival_order(spark, work_dir):
    folder = data_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/delay_reports.parquet")
    updates = spark.read.parquet(f"{folder}/report_updates.parquet")
    # The corrections arrive as four files in an order unrelated to their times.
    parts = updates.randomSplit([1.0, 1.0, 1.0, 1.0], seed=11)
    for i, part in enumerate(reversed(parts)):
        part.coalesce(1).write.parquet(f"{work_dir}/arrivals/{i}")
    stream = (
        spark.readStream.schema(updates.schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{work_dir}/arrivals")
    )
    table, base = f"{work_dir}/current", f"{work_dir}/base"
    versions.store_current_reports(spark, raw, base)
    versions.store_current_reports(spark, raw, table)
    streaming.run_until_caught_up(
        streaming.start_merge_updates(spark, stream, table, base, f"{work_dir}/log", f"{work_dir}/ckpt", True)
    )
    _compare(versions.read_stored(spark, table), replay_merge(folder))


def test_unfinished_version_is_ignored(spark, work_dir):
    table = f"{work_dir}/table"
    versions.replace_table(spark, spark.range(3), table)
    # A write that stopped half-way leaves files without the success marker.
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=1")
    assert versions.read_stored(spark, table).count() == 3
    versions.replace_table(spark, versions.read_stored(spark, table).union(spark.range(1)), table)
    assert versions.read_stored(spark, table).count() == 4
