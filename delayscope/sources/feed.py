"""The weekly CSV exports, stored line by line (``file_name, line_no, line``),
parsed into the raw report table.

Every line is tokenised by a Spark SQL expression, so parsing runs in the
executors' generated code.  Each file carries its own header on line 1.  The
headers, one row per file, are stored before data lines join them, so the
planner knows their size and large files are not gathered by name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.csv import csv_fields
from delayscope.session import new_work_dir

# Header names of the export, in order; files before September 2019 lack the
# last one.
FEED_HEADER = (
    "Busbreakdown_ID",
    "Run_Type",
    "Bus_No",
    "Route_Number",
    "Reason",
    "Schools_Serviced",
    "Occurred_On",
    "Created_On",
    "Boro",
    "Bus_Company_Name",
    "How_Long_Delayed",
    "Number_Of_Students_On_The_Bus",
    "Has_Contractor_Notified_Schools",
    "Has_Contractor_Notified_Parents",
    "School_Year",
    "Breakdown_or_Running_Late",
)

# Our column name for each header name, in the same order.
FEED_COLUMNS = (
    "report_id",
    "run_type",
    "bus_no",
    "route",
    "reason",
    "schools_serviced",
    "occurred_raw",
    "created_raw",
    "borough",
    "company",
    "delay_raw",
    "students",
    "notified_schools",
    "notified_parents",
    "school_year",
    "breakdown_or_late",
)

SOURCE_COLUMNS = ("file_name", "line_no")

# Columns whose type is inferred from the data: the report number and the
# student count.  Descriptive fields (bus numbers, school codes, names) stay
# text even when every value looks numeric, so codes keep their spelling.
NUMBER_TYPES = {"report_id": "bigint", "students": "int"}

# Column types of the stored raw report table: the report number and the
# student count are whole numbers, everything else text as typed.
RAW_TABLE_TYPES = {c: {"report_id": "bigint", "students": "int"}.get(c, "string") for c in FEED_COLUMNS}


def stored_headers(lines: DataFrame) -> DataFrame:
    """``file_name, _header`` (the fields of line 1) of each file that has one,
    as a stored table.  A copy of line 1 doesn't count twice."""
    first = lines.where((F.col("line_no") == 1) & (F.col("line") != "")).groupBy("file_name").agg(F.min("line").alias("line"))
    table = f"{new_work_dir(lines.sparkSession, 'export_headers')}/table"
    first.select("file_name", csv_fields("line").alias("_header")).write.parquet(table)
    return lines.sparkSession.read.parquet(table)


def tokenized_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their fields and their file's header fields."""
    headers = stored_headers(lines)
    present = lines.where(F.col("line") != "")
    data = present.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", csv_fields("line").alias("_fields")
    )
    return data.join(headers, "file_name", "inner")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data lines of all CSV files under ``folder`` with their fields and
    their file's header fields, as :func:`tokenized_lines` gives them.

    A file's header is its first line: the first row that Spark reads from the
    split at offset 0.  The headers, one row per file, are stored, so the
    planner knows their size when it joins them to the lines.  A line equal to
    its file's header is not data.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.col("value").alias("line"),
    )
    first = lines.where(F.col("_offset") == 0).withColumn("_place", F.monotonically_increasing_id())
    headers = first.groupBy("file_name").agg(F.min_by("line", "_place").alias("_header_line"))
    stored = f"{new_work_dir(spark, 'export_headers')}/table"
    headers.where(F.col("_header_line") != "").write.parquet(stored)
    data = lines.join(spark.read.parquet(stored), "file_name").where((F.col("line") != "") & (F.col("line") != F.col("_header_line")))
    return data.select(
        "file_name",
        F.lit(None).cast("bigint").alias("line_no"),
        "line",
        csv_fields("line").alias("_fields"),
        csv_fields("_header_line").alias("_header"),
    )


def well_formed(tokens: DataFrame) -> Column:
    """True when a line has as many fields as its file's header."""
    return F.size("_fields") == F.size("_header")


def bind_by_name(tokens: DataFrame, header: Sequence[str] = FEED_HEADER, names: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Text columns bound by header name; a name the file lacks gives NULL, and
    a short line gives NULL for the fields it lacks."""
    cols = []
    for head, name in zip(header, names):
        position = F.array_position("_header", F.lit(head))
        cols.append(F.when(position > 0, F.get("_fields", (position - 1).cast("int"))).alias(name))
    return tokens.select(*SOURCE_COLUMNS, *cols)


def bind_by_position(tokens: DataFrame, names: Sequence[str]) -> DataFrame:
    """Text columns bound by field position; missing fields are NULL and
    fields past the last name are ignored."""
    return tokens.select(*SOURCE_COLUMNS, *[F.get("_fields", i).alias(n) for i, n in enumerate(names)])


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype text columns; values that do not fit become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if t != "string"})


def parse_feed(lines: DataFrame, keep_malformed: bool = False, types: Mapping[str, str] | None = None) -> DataFrame:
    """Export lines to raw report rows, bound by header name.

    Malformed lines (field count unlike the header's) are dropped unless
    ``keep_malformed``; kept ones are padded with NULL or cut.  Unless
    ``types`` is given, columns get :data:`NUMBER_TYPES` and the others stay
    text, so the table's types never depend on one week's values.
    """
    tokens = tokenized_lines(lines)
    good = tokens.where(well_formed(tokens))
    bound = bind_by_name(tokens if keep_malformed else good)
    if types is None:
        types = NUMBER_TYPES
    return apply_types(bound, types)


def parse_feed_positional(lines: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Export lines under a declared schema bound by position; line 1 of each
    file is the header and is skipped; malformed lines are kept.  A field that
    does not parse as its declared type is NULL and the row stays."""
    present = lines.where((F.col("line") != "") & (F.col("line_no") > 1))
    tokens = present.select("file_name", "line_no", csv_fields("line").alias("_fields"))
    bound = bind_by_position(tokens, [n for n, _ in schema])
    return apply_types(bound, {n: t for n, t in schema})


def header_check(lines: DataFrame, expected: Sequence[str] = FEED_HEADER) -> DataFrame:
    """Per export file: header width, whether it is the current header, the
    current header's names it lacks, and counts of data, malformed and
    repeated lines (equal to the line just before them).

    Repeats are found by joining each line to its predecessor on
    ``(file_name, line_no)``, which spreads one large file over many tasks.
    Lines are told apart by their length and two hashes, so no text moves.
    """
    digest = F.struct(F.octet_length("line"), F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))
    expected_arr = F.array(*[F.lit(h) for h in expected])
    header_rows = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.size(csv_fields("line")).alias("header_fields"),
        (F.col("line") == ",".join(expected)).alias("current_header"),
        F.filter(expected_arr, lambda name: ~F.array_contains(csv_fields("line"), name)).alias("missing_columns"),
    )
    prior = lines.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), digest.alias("_prior")
    )
    widths = stored_headers(lines).select("file_name", F.size("_header").alias("header_fields"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).join(widths, "file_name")
    data = data.select("file_name", "line_no", digest.alias("_own"), (F.size(csv_fields("line")) != F.col("header_fields")).alias("_malformed"))
    with_prior = data.join(prior, ["file_name", "line_no"], "left")
    per_line = with_prior.select("file_name", "_malformed", (F.col("_own") == F.col("_prior")).alias("_repeat"))
    counts = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("_malformed").alias("malformed_lines"),
        F.count_if(F.coalesce(F.col("_repeat"), F.lit(False))).alias("repeated_lines"),
    )
    out = header_rows.join(counts, "file_name", "left")
    return out.select(
        "file_name",
        "header_fields",
        "current_header",
        "missing_columns",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "malformed_lines", "repeated_lines")],
    )
