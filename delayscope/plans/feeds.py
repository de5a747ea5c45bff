"""Jobs over the weekly CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.session import load_table, new_work_dir
from delayscope.sources import feed
from delayscope.sources.incremental import load_new_files, loaded_table

# Declared schema of the whole export, bound by position: identifiers as
# bigint, the student count as double, everything else text.
TYPED_SCHEMA = tuple(
    (name, {"report_id": "bigint", "students": "double"}.get(name, "string")) for name in feed.FEED_COLUMNS
)

# A declared schema covering only the first twelve export columns, with both
# times declared as timestamps in Spark's default (ISO-8601) format.
PARTIAL_SCHEMA = (
    ("report_id", "bigint"),
    ("run_type", "string"),
    ("bus_no", "string"),
    ("route", "string"),
    ("reason", "string"),
    ("schools_serviced", "string"),
    ("occurred_at", "timestamp"),
    ("created_at", "timestamp"),
    ("borough", "string"),
    ("company", "string"),
    ("delay_raw", "string"),
    ("students", "double"),
)


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export files parsed into the raw report table; malformed lines are
    dropped, report numbers and student counts are numbers."""
    return feed.parse_feed(load_table(spark, data_dir, "feed_lines"))


def csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the snapshot, but malformed lines are kept, padded or cut."""
    return feed.parse_feed(load_table(spark, data_dir, "feed_lines"), keep_malformed=True)


def csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files with every column as text, malformed lines kept."""
    lines = load_table(spark, data_dir, "feed_lines")
    return feed.parse_feed(lines, keep_malformed=True, types={c: "string" for c in feed.FEED_COLUMNS})


def csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files under the declared positional schema."""
    return feed.parse_feed_positional(load_table(spark, data_dir, "feed_lines"), TYPED_SCHEMA)


def csv_partial_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files under a twelve-column positional schema whose time
    fields expect ISO-8601 text."""
    return feed.parse_feed_positional(load_table(spark, data_dir, "feed_lines"), PARTIAL_SCHEMA)


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and line checks of each export file."""
    return feed.header_check(load_table(spark, data_dir, "feed_lines"))


def incremental_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files in three arrivals into a fresh raw report table
    and return the loaded table.

    The years the files cover are cut into three runs of whole years; each
    run of the loader takes the files up to its last year that are not loaded
    yet, and a final run takes whatever is left.  Files already loaded are
    skipped, so the result equals the snapshot whatever the batching.
    """
    lines = load_table(spark, data_dir, "feed_lines")
    table_dir = new_work_dir(spark, "raw_reports")
    year = F.substring(F.regexp_extract("file_name", r"(\d{8})", 1), 1, 4).try_cast("int")
    span = lines.agg(F.min(year).alias("lo"), F.max(year).alias("hi")).first()
    if span["lo"] is not None:
        lo, hi = span["lo"], span["hi"]
        cuts = sorted({lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3})
        for last_year in cuts:
            load_new_files(spark, lines, table_dir, types=feed.RAW_TABLE_TYPES, upto_file=f"bus_delays_{last_year}1231_999")
    # A final run picks up the remaining files, whatever their names.
    load_new_files(spark, lines, table_dir, types=feed.RAW_TABLE_TYPES)
    return loaded_table(spark, table_dir)
