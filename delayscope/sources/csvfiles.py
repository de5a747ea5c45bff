"""CSV files on shared storage: readers for inferred, text-only and declared
schemas, and the report sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT = "_malformed_line"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer: bool = False,
    malformed: str = "permissive",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with a header line.

    Without ``schema`` every column is text unless ``infer``; with ``schema``
    columns bind by position and fields that do not parse become NULL.
    ``malformed='drop'`` drops lines whose field count differs from the
    header's.  Doubled quotes inside quoted fields are read as one quote.
    ``line_breaks`` allows them inside quoted fields; a file is then read by
    one task.

    Spark's own drop mode judges a line only by the columns a query reads, so
    ``count()`` and ``collect()`` could disagree.  Here every line is read
    in full width with a column that keeps malformed lines, and those lines
    are filtered out, so the result does not depend on the projection.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", line_breaks)
    if schema is None:
        base = reader.option("inferSchema", infer).csv(path)
        if malformed != "drop":
            return base
        schema = base.schema
    if malformed != "drop":
        return reader.schema(schema).csv(path)
    full = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType(), True)])
    lines = reader.schema(full).option("columnNameOfCorruptRecord", _CORRUPT).csv(path)
    # The second condition always holds; it makes every column a reference of
    # the filter, so no projection can narrow the parse.
    every_column = F.length(F.concat_ws("\u0001", *[F.col(f.name).cast("string") for f in schema.fields])) >= 0
    return lines.where(F.col(_CORRUPT).isNull() & every_column).drop(_CORRUPT)


def write_csv(
    df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists", ordered: bool = False
) -> None:
    """Write ``df`` as CSV with a header into the folder ``path``.

    By default the folder must not exist, so a report is never silently
    replaced.  ``single_file`` gathers the rows into one file after the
    upstream work has run in parallel (a repartition, not a coalesce, so only
    the final write is single-task); use it for reports, and
    ``single_file=False``, or ``onefile.write_one_csv``, for large tables.
    ``ordered`` keeps the order of a sorted ``df`` by concatenating its sorted
    partitions in order instead.
    """
    if single_file:
        out = df.coalesce(1) if ordered else df.repartition(1)
    else:
        out = df
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)
