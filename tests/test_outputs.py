"""Stored outputs: the CSV sink refuses existing folders, partition rewrites
and refreshes are repeatable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from delayscope.plans import outputs
from delayscope.plans.cleaning import cleaned_reports
from tests.conftest import data_dir


def test_csv_sink_refuses_existing_folder(spark, work_dir):
    cleaned = cleaned_reports(spark, data_dir("sf0.001"))
    folder = f"{work_dir}/cleaned_csv"
    back = outputs.csv_round_trip(spark, cleaned, folder)
    assert back.count() == cleaned.count()
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    before = sorted(os.listdir(folder))
    with pytest.raises(Exception):
        outputs.csv_round_trip(spark, cleaned, folder)
    assert sorted(os.listdir(folder)) == before


def test_one_csv_file_is_written_and_read_by_many_tasks(spark, work_dir):
    from delayscope.sources.csvfiles import read_csv
    from delayscope.sources.onefile import read_one_csv, write_one_csv

    # Made-up texts of quotes, commas and line breaks, the last longer than a range.
    bits = ['"', ",", "\n", "\r\n", "é", '""', "\n\n", "x" * 150]
    texts = [(i, bits[i % 8] + bits[i // 8 % 8] + "-" + bits[i // 64], None if i % 5 else "a\nb") for i in range(512)]
    texts.append((512, "y\n" * 1500 + "y", None))
    rows = spark.createDataFrame(texts, "id long, text string, note string").repartition(3)
    write_one_csv(rows, f"{work_dir}/one", range_bytes=1000)
    assert len([f for f in os.listdir(f"{work_dir}/one") if f.endswith(".csv")]) == 1
    back = read_one_csv(spark, f"{work_dir}/one", rows.schema, range_bytes=1000)
    assert sorted(back.collect()) == sorted(read_csv(spark, f"{work_dir}/one", schema=rows.schema, line_breaks=True).collect())
    assert {r["id"]: r["text"] for r in back.collect()} == {i: text.strip() for i, text, _ in texts}
    assert max(r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()) < 200


def test_partitioned_rewrite_replaces_touched_partitions(spark, work_dir):
    cleaned = cleaned_reports(spark, data_dir("sf0.001"))
    path = f"{work_dir}/by_month"
    outputs.write_partitioned(cleaned, path)
    first = sorted(spark.read.parquet(path).collect())
    outputs.write_partitioned(cleaned, path)
    assert sorted(spark.read.parquet(path).collect()) == first
    # Rewriting one month leaves the others as they were.
    one = cleaned.where("year(occurred_at) = 2019 AND month(occurred_at) = 3")
    outputs.write_partitioned(one, path)
    assert sorted(spark.read.parquet(path).collect()) == first


def test_refresh_rerun_ends_the_same(spark, work_dir):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/delay_reports.parquet")
    first = sorted(outputs.refresh(spark, raw, work_dir).collect())
    assert len(first) == 14
    second = sorted(outputs.refresh(spark, raw, work_dir).collect())
    assert first == second
    for name, _ in first:
        if name != "cleaned":
            parts = [f for f in os.listdir(f"{work_dir}/{name}") if f.endswith(".csv")]
            assert len(parts) == 1, name


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_reader_drops_malformed_lines_consistently(spark, work_dir):
    from delayscope.sources.csvfiles import read_csv

    # Made-up three-column file: two good lines, one short, one long.
    _write(f"{work_dir}/a.csv", 'x,y,z\n1,"a,b",2.5\n2,c,3\n3,d\n4,e,5,6\n')
    dropped = read_csv(spark, work_dir, infer=True, malformed="drop")
    assert dropped.count() == 2
    assert sorted(r["x"] for r in dropped.collect()) == [1, 2]
    assert dropped.select("x").count() == 2
    kept = read_csv(spark, work_dir)
    assert kept.count() == 4 and kept.where("x = '3'").first()["z"] is None
    assert dict(kept.dtypes)["x"] == "string"


def test_cleaning_and_profiling_jobs_write_their_outputs(spark, work_dir):
    from delayscope.plans import cleaning, profiling
    from delayscope.sources.csvfiles import read_csv

    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/delay_reports.parquet")
    stored = cleaning.run_cleaning(spark, raw, work_dir)
    assert stored.count() == cleaning.clean_reports(spark, folder).count()
    assert read_csv(spark, f"{work_dir}/missing_audit").count() == 11
    codes = read_csv(spark, f"{work_dir}/category_codes")
    assert codes.count() == cleaning.category_codes(spark, folder).count()
    profiling.run_profiling(stored, f"{work_dir}/profile")
    for name, rows in [("column_min_max", 8), ("typed_min_max", 8), ("text_length_bounds", 2), ("distinct_counts", 8), ("profiling_stats", 1)]:
        assert read_csv(spark, f"{work_dir}/profile/{name}").count() == rows, name
    # Rerunning replaces every output whole.
    cleaning.run_cleaning(spark, raw, work_dir)
    assert read_csv(spark, f"{work_dir}/missing_audit").count() == 11


def test_quarantine_job_splits_rows(spark, work_dir):
    from delayscope.plans import cleaning

    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/delay_reports.parquet")
    quarantined = cleaning.run_quarantine(spark, raw, work_dir)
    cleaned = spark.read.parquet(f"{work_dir}/cleaned")
    assert cleaned.count() == cleaning.clean_reports(spark, folder).count()
    assert quarantined.count() + cleaned.count() == raw.count()
    assert quarantined.where("issue IS NULL OR issue = 'unparsed_time'").count() == 0


def test_model_job_stores_all_outputs(spark, work_dir):
    from delayscope.plans import cleaning, model

    folder = data_dir("sf0.001")
    row = model.run_model(spark, cleaning.cleaned_reports(spark, folder), work_dir).first()
    assert row["rmse"] < row["baseline_rmse"]
    assert spark.read.parquet(f"{work_dir}/grid").count() == 4
    assert spark.read.parquet(f"{work_dir}/importance").count() == 4
    assert spark.read.parquet(f"{work_dir}/predictions").count() == row["test_rows"]


def test_command_line_runs_a_job(spark, work_dir):
    from delayscope.__main__ import main
    from delayscope.sources.csvfiles import read_csv

    main(["profile", data_dir("sf0.001"), f"{work_dir}/profile"])
    assert read_csv(spark, f"{work_dir}/profile/profiling_stats").count() == 1


def test_event_times_are_written_by_many_tasks(spark, work_dir, monkeypatch):
    rows = outputs.cleaned_reports(spark, data_dir("sf0.001")).repartition(3)
    monkeypatch.setattr(outputs, "cleaned_reports", lambda *_: rows)
    monkeypatch.setattr(outputs, "new_work_dir", lambda *_: f"{work_dir}/times")
    assert outputs.csv_event_times(spark, "").agg({"rows": "sum"}).first()[0] == rows.count()
    assert len([f for f in os.listdir(f"{work_dir}/times") if f.endswith(".csv")]) == 3
