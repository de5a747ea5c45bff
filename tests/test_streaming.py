"""Streaming jobs restart from their checkpoints without loss or repetition."""

from __future__ import annotations


from delayscope.streaming import jobs
from tests.conftest import data_dir


def test_dedup_restart_and_late_copies(spark, work_dir):
    source = f"{work_dir}/feed"
    # The first half of the feed arrives, the stream stops, the rest arrives.
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/delay_reports.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{source}/part1")
    reader = spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true")
    sink, ckpt = f"{work_dir}/sink", f"{work_dir}/ckpt"
    jobs.run_until_caught_up(jobs.start_report_dedup(reader.parquet(source), sink, ckpt, available_now=True))
    # Re-sent copies of already-seen versions arrive with the second half.
    second.unionByName(first).write.parquet(f"{source}/part2")
    jobs.run_until_caught_up(jobs.start_report_dedup(reader.parquet(source), sink, ckpt, available_now=True))
    out = spark.read.parquet(sink)
    assert out.count() == raw.dropDuplicates(["report_id", "updated_at"]).count()
    assert out.select("report_id", "updated_at").distinct().count() == out.count()


def test_window_counts_survive_restart(spark, work_dir):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/delay_reports.parquet")
    source = f"{work_dir}/feed"
    a, b = raw.randomSplit([0.6, 0.4], seed=3)
    a.write.parquet(f"{source}/a")
    reader = spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true")
    sink, ckpt = f"{work_dir}/sink", f"{work_dir}/ckpt"
    jobs.run_until_caught_up(jobs.start_daily_borough_windows(reader.parquet(source), sink, ckpt, available_now=True))
    b.write.parquet(f"{source}/b")
    jobs.run_until_caught_up(jobs.start_daily_borough_windows(reader.parquet(source), sink, ckpt, available_now=True))
    streamed = jobs.read_changelog(spark, sink, ["borough", "window_start"])
    whole = jobs.stream_daily_borough_windows(spark, folder)
    assert sorted(streamed.collect()) == sorted(whole.collect())


def test_clean_stream_rows(spark):
    folder = data_dir("sf0.001")
    from delayscope.plans.cleaning import cleaned_reports

    streamed = jobs.stream_clean_reports(spark, folder)
    assert sorted(streamed.collect()) == sorted(cleaned_reports(spark, folder).collect())


def test_folder_tables_give_the_same_rows(spark, work_dir):
    folder = data_dir("sf0.001")
    for name in ("delay_reports", "report_updates"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{work_dir}/{name}.parquet")
    # A neighbour whose name begins alike is another table.
    spark.read.parquet(f"{folder}/delay_reports.parquet").write.parquet(f"{work_dir}/delay_reports_old.parquet")
    for job in (jobs.stream_report_dedup, jobs.stream_daily_borough_windows, jobs.stream_merge_updates, jobs.stream_late_arrivals):
        single, split = job(spark, folder), job(spark, work_dir)
        assert single.exceptAll(split).count() == 0 and split.exceptAll(single).count() == 0, job.__name__
