"""Load export files into the raw report table as they arrive, each exactly
once, surviving a stop at any point.

Layout under the table folder:

* ``data/batch=<n>/`` -- the parsed rows of load ``n``;
* ``manifest/`` -- one row per loaded file with the load that holds it.

A load writes its rows first (replacing ``data/batch=<n>`` whole), then
appends its files to the manifest.  A load whose manifest rows were never
written is invisible, and the next run reuses its number and replaces its
rows, so a stop between the two steps neither loses nor repeats lines.
Readers see only loads recorded in the manifest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.sources.feed import FEED_COLUMNS, RAW_TABLE_TYPES, SOURCE_COLUMNS, apply_types, parse_feed


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = f"{table_dir}/manifest"
    if not _exists(spark, path):
        return None
    # Declared, because a first load that stopped early leaves no file to infer from.
    loaded = spark.read.schema("file_name string, batch int").parquet(path)
    return loaded if loaded.limit(1).count() else None


def load_new_files(
    spark: SparkSession,
    lines: DataFrame,
    table_dir: str,
    types: Mapping[str, str] | None = None,
    upto_file: str | None = None,
) -> int:
    """Load every file of ``lines`` (up to ``upto_file`` in name order) that is
    not loaded yet.  Returns the number of files loaded by this call.

    The first load has the feed's standard types unless ``types`` is given;
    later loads take the types of the stored table.
    """
    manifest = _manifest(spark, table_dir)
    candidates = lines if upto_file is None else lines.where(F.col("file_name") <= upto_file)
    if manifest is not None:
        candidates = candidates.join(manifest.select("file_name"), "file_name", "left_anti")
        batch = manifest.agg(F.max("batch")).first()[0] + 1
        stored = spark.read.parquet(f"{table_dir}/data")
        types = {f.name: f.dataType.simpleString() for f in stored.schema.fields if f.name in FEED_COLUMNS}
    else:
        batch = 0
    # One name per new file: small, and used twice (count, then manifest).
    new_files = candidates.select("file_name").distinct().persist()
    try:
        file_count = new_files.count()
        if file_count == 0:
            return 0
        rows = parse_feed(candidates, types=types)
        if types is not None:
            rows = apply_types(rows, types)
        rows.write.mode("overwrite").parquet(f"{table_dir}/data/batch={batch}")
        new_files.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{table_dir}/manifest")
        return file_count
    finally:
        new_files.unpersist()


def loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of every recorded load, in the raw report table's columns;
    empty, with the stored table's types, before the first load."""
    manifest = _manifest(spark, table_dir)
    if manifest is None:
        columns = [("file_name", "string"), ("line_no", "bigint")] + list(RAW_TABLE_TYPES.items())
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns))
    data = spark.read.parquet(f"{table_dir}/data")
    committed = data.join(manifest, ["batch", "file_name"], "left_semi")
    return committed.select(*SOURCE_COLUMNS, *FEED_COLUMNS)
