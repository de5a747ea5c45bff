"""Streaming jobs over the report feed and the correction feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delayscope.functions.time import parse_event_time
from delayscope.operators.versions import apply_corrections, latest_versions
from delayscope.plans.cleaning import PREPARED_SQL, clean_incidents, prepare_incidents
from delayscope.plans.versions import MERGE_REPORT_UPDATES_SQL, read_stored, replace_table, store_current_reports
from delayscope.session import is_folder, load_table, new_work_dir, use_feed_time_zone

VERSION_KEY = ["report_id", "updated_at"]


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` read as a stream.

    A table stored as a folder is streamed file by file, and files added to it
    arrive as new batches; a table stored as one file is that file alone.  The
    schema is read once from what is stored.
    """
    use_feed_time_zone(spark)
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _append(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def start_report_dedup(reports: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Emit each report version ``(report_id, updated_at)`` once.

    Seen versions live in the state store, so a copy is dropped however late
    it arrives; the file sink's log and the checkpoint make output exactly
    once across restarts.  The state holds one key per version; on a large
    cluster use the RocksDB state store provider.
    """
    return _append(reports.dropDuplicates(VERSION_KEY), sink, checkpoint, available_now)


def start_late_arrivals(
    reports: DataFrame, sink: str, checkpoint: str, hours: float = 48.0, available_now: bool = False
) -> StreamingQuery:
    """Emit report versions filed more than ``hours`` after the incident,
    each version once, with the lag in hours."""
    timed = reports.select(
        "report_id", "updated_at", parse_event_time("occurred_raw").alias("occurred_at"), "created_at"
    ).where(F.col("occurred_at").isNotNull())
    lag = (F.unix_micros("created_at") - F.unix_micros("occurred_at")) / F.lit(3_600_000_000.0)
    late = timed.withColumn("lag_hours", lag).where(F.col("lag_hours") > hours)
    return _append(late.dropDuplicates(VERSION_KEY), sink, checkpoint, available_now)


def _changelog(sink: str):
    """A foreachBatch writer that stores each batch's changed rows in its own
    folder, replacing it if the batch is replayed after a restart."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def read_changelog(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest emitted row of every key in a changelog sink.  The log keeps
    every batch's changed rows; a long-running stream's readers can keep the
    result of this function as a table and read only newer batches."""
    log = spark.read.parquet(sink)
    return latest_versions(log, keys, "batch").drop("batch")


def _update(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(_changelog(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def cleaned_stream(reports: DataFrame) -> DataFrame:
    """Reports cleaned by the batch rules, row by row (no category codes)."""
    return prepare_incidents(reports)


def start_daily_windows(
    reports: DataFrame,
    key: str,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Per value of ``key`` (a column of the cleaned rows) and calendar day of
    the incident: incidents and mean delay.

    There is no watermark: a report filed months late still updates its own
    day.  The state holds one entry per key and day.
    """
    timed = cleaned_stream(reports).where(F.col("occurred_at").isNotNull())
    daily = timed.groupBy(key, F.window("occurred_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("delay_min").alias("average_delay")
    )
    out = daily.select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "incidents", "average_delay"
    )
    return _update(out, sink, checkpoint, available_now)


def start_daily_borough_windows(reports: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per borough and calendar day of the incident: incidents and mean delay
    (see :func:`start_daily_windows`)."""
    return start_daily_windows(reports, "borough", sink, checkpoint, available_now)


def start_route_hour_alerts(
    reports: DataFrame,
    sink: str,
    checkpoint: str,
    threshold: int = 5,
    available_now: bool = False,
) -> StreamingQuery:
    """Alert per route and clock hour once it has ``threshold`` incidents;
    later rows update the alert.  There is no watermark, so late reports count
    and the state keeps every route-hour seen."""
    timed = cleaned_stream(reports).where(F.col("occurred_at").isNotNull())
    hourly = timed.groupBy("route", F.window("occurred_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("incidents"), F.max("delay_min").alias("max_delay")
    )
    alerts = hourly.where(F.col("incidents") >= threshold).select(
        "route", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "incidents", "max_delay"
    )
    return _update(alerts, sink, checkpoint, available_now)


def start_clean_reports(
    reports: DataFrame, codes, sink: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Clean reports as they arrive and add borough and reason codes from a
    fitted dictionary ``codes``; labels it has not seen get the next code."""
    coded = codes.copy().setHandleInvalid("keep").transform(cleaned_stream(reports))
    return _append(coded, sink, checkpoint, available_now)


def start_merge_updates(
    spark: SparkSession,
    corrections: DataFrame,
    table_dir: str,
    base_dir: str,
    log_dir: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Merge each batch of corrections into the current-reports table stored
    at ``table_dir``.

    ``base_dir`` holds the current reports before any correction and is never
    changed.  Each batch is first appended to a correction log under
    ``log_dir`` (one folder per batch, replaced if the batch is replayed).
    The reports the batch touches are then rebuilt from the base rows and all
    of their logged corrections, and replace their rows in the table.  The
    table therefore equals a batch merge of every correction seen so far,
    whatever the batching or the order of arrival, and a replay after a
    restart changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
        touched = batch.select("report_id").distinct()
        logged = spark.read.parquet(log_dir).drop("batch").join(touched, "report_id", "left_semi")
        base = read_stored(spark, base_dir).join(touched, "report_id", "left_semi")
        rebuilt = apply_corrections(base, logged)
        stored = read_stored(spark, table_dir)
        merged = stored.join(touched, "report_id", "left_anti").unionByName(rebuilt)
        replace_table(spark, merged, table_dir)

    writer = corrections.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Jobs over the stored tables: run the stream to completion, return the result.


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report version once, from the report feed read as a stream."""
    work = new_work_dir(spark, "stream_dedup")
    run_until_caught_up(
        start_report_dedup(table_stream(spark, data_dir, "delay_reports"), f"{work}/sink", f"{work}/checkpoint", True)
    )
    return spark.read.parquet(f"{work}/sink")


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report versions filed more than 48 hours after the incident."""
    work = new_work_dir(spark, "stream_late")
    run_until_caught_up(
        start_late_arrivals(table_stream(spark, data_dir, "delay_reports"), f"{work}/sink", f"{work}/checkpoint", available_now=True)
    )
    return spark.read.parquet(f"{work}/sink")


def stream_daily_borough_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incidents and mean delay per borough, maintained from the stream."""
    work = new_work_dir(spark, "stream_borough_days")
    run_until_caught_up(
        start_daily_borough_windows(table_stream(spark, data_dir, "delay_reports"), f"{work}/sink", f"{work}/checkpoint", True)
    )
    return read_changelog(spark, f"{work}/sink", ["borough", "window_start"])


def stream_company_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incidents and mean delay per normalised company, from the stream."""
    work = new_work_dir(spark, "stream_company_days")
    run_until_caught_up(
        start_daily_windows(
            table_stream(spark, data_dir, "delay_reports"), "company_norm", f"{work}/sink", f"{work}/checkpoint", True
        )
    )
    return read_changelog(spark, f"{work}/sink", ["company_norm", "window_start"])


def stream_route_hour_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes and clock hours with five or more incidents, from the stream."""
    work = new_work_dir(spark, "stream_route_alerts")
    run_until_caught_up(
        start_route_hour_alerts(table_stream(spark, data_dir, "delay_reports"), f"{work}/sink", f"{work}/checkpoint", available_now=True)
    )
    return read_changelog(spark, f"{work}/sink", ["route", "window_start"])


def stream_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, coded reports written as the feed streams in.  Codes come from
    the dictionary fitted on the stored feed."""
    work = new_work_dir(spark, "stream_clean")
    _, codes = clean_incidents(load_table(spark, data_dir, "delay_reports"))
    run_until_caught_up(
        start_clean_reports(
            table_stream(spark, data_dir, "delay_reports"), codes, f"{work}/sink", f"{work}/checkpoint", True
        )
    )
    return spark.read.parquet(f"{work}/sink")


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction feed merged as a stream into stored current reports."""
    work = new_work_dir(spark, "stream_merge")
    table_dir, base_dir = f"{work}/current_reports", f"{work}/base_reports"
    raw = load_table(spark, data_dir, "delay_reports")
    store_current_reports(spark, raw, base_dir)
    store_current_reports(spark, raw, table_dir)
    run_until_caught_up(
        start_merge_updates(
            spark,
            table_stream(spark, data_dir, "report_updates"),
            table_dir,
            base_dir,
            f"{work}/corrections",
            f"{work}/checkpoint",
            True,
        )
    )
    return read_stored(spark, table_dir)


# DuckDB statements of what the jobs return once the stream has caught up
# (see plans.cleaning).

STREAM_REPORT_DEDUP_SQL = """
SELECT DISTINCT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
FROM delay_reports
"""

STREAM_LATE_ARRIVALS_SQL = r"""
SELECT DISTINCT report_id, timezone('UTC', updated_at) AS updated_at, occurred_at, timezone('UTC', created_at) AS created_at,
       (epoch_us(created_at) - epoch_us(occurred_at)) / 3600000000.0 AS lag_hours
FROM (
  SELECT report_id, updated_at, created_at,
         CASE WHEN regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} [AaPp][Mm]')
              THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at
  FROM delay_reports
) WHERE occurred_at IS NOT NULL AND (epoch_us(created_at) - epoch_us(occurred_at)) / 3600000000.0 > 48
"""

STREAM_DAILY_BOROUGH_WINDOWS_SQL = f"""
SELECT borough, date_trunc('day', occurred_at) AS window_start, date_trunc('day', occurred_at) + INTERVAL 1 DAY AS window_end,
       count(*) AS incidents, avg(delay_min) AS average_delay
FROM ({PREPARED_SQL}) AS p WHERE occurred_at IS NOT NULL GROUP BY borough, date_trunc('day', occurred_at)
"""

STREAM_ROUTE_HOUR_ALERTS_SQL = f"""
SELECT route, date_trunc('hour', occurred_at) AS window_start, date_trunc('hour', occurred_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS incidents, max(delay_min) AS max_delay
FROM ({PREPARED_SQL}) AS p WHERE occurred_at IS NOT NULL GROUP BY route, date_trunc('hour', occurred_at)
HAVING count(*) >= 5
"""

STREAM_MERGE_UPDATES_SQL = MERGE_REPORT_UPDATES_SQL

STREAM_COMPANY_DAILY_COUNTS_SQL = f"""
SELECT company_norm, date_trunc('day', occurred_at) AS window_start,
       date_trunc('day', occurred_at) + INTERVAL 1 DAY AS window_end,
       count(*) AS incidents, avg(delay_min) AS average_delay
FROM ({PREPARED_SQL}) AS p WHERE occurred_at IS NOT NULL GROUP BY company_norm, date_trunc('day', occurred_at)
"""
