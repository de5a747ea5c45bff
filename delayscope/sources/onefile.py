"""One large CSV file, written and read back by many tasks.

Spark writes a file with one task, and reads a file whose quoted fields may hold
line breaks with one.  Where all executors mount the folder, every task can
fill, or read, its own range of bytes instead.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from glob import escape, glob

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delayscope.session import mounted_path
from delayscope.sources.csvfiles import read_csv, write_csv

#: Most bytes that one task copies or reads, but for a longer record.
RANGE_BYTES = 32 << 20


def write_one_csv(df: DataFrame, path: str, range_bytes: int = RANGE_BYTES) -> None:
    """Write ``df`` as one CSV file with a header into the new folder ``path``;
    fails if the folder exists.

    Spark writes the rows as many files, which tasks then copy to their places
    in one.  On storage that isn't mounted, such as an object store, one task
    writes the file.
    """
    spark = df.sparkSession
    folder = mounted_path(spark, path)
    if folder is None:
        write_csv(df, path)
        return
    os.makedirs(folder)
    with tempfile.TemporaryDirectory(prefix="_parts-", dir=folder) as work:
        write_csv(df.limit(0), f"file://{work}/header")
        df.write.option("escape", '"').csv(f"file://{work}/rows")
        parts, size = [], 0
        for name in [*glob(f"{escape(work)}/header/*.csv"), *sorted(glob(f"{escape(work)}/rows/*.csv"))]:
            parts.append((name, size, size + os.path.getsize(name)))
            size = parts[-1][2]
        whole = f"{work}/whole.csv"
        with open(whole, "xb") as file:
            file.truncate(size)

        def fill(row) -> None:
            with open(whole, "r+b") as file:
                file.seek(row.id)
                for name, start, end in parts:
                    first, last = max(start, row.id), min(end, row.id + range_bytes)
                    if first < last:
                        with open(name, "rb") as part:
                            part.seek(first - start)
                            file.write(part.read(last - first))

        _ranges(spark, size, range_bytes).foreach(fill)
        os.rename(whole, f"{folder}/part-00000.csv")
    with open(f"{folder}/_SUCCESS", "xb"):
        pass


def read_one_csv(spark: SparkSession, path: str, schema: StructType, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the file of ``write_one_csv``; columns bind by position.

    A line break ends a record if an even number of quotes comes before it.
    One pass finds the last record that ends in each range, so that the tasks
    of the next begin and end between records.
    """
    folder = mounted_path(spark, path)
    if folder is None:
        return read_csv(spark, path, schema=schema, line_breaks=True)
    (name,) = glob(f"{escape(folder)}/*.csv")
    size = os.path.getsize(name)

    def read(begin: int, end: int) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The bytes, the ends of their lines, and whether each is inside quotes
        if the first byte is not."""
        with open(name, "rb") as file:
            file.seek(begin)
            data = file.read(end - begin)
        found = np.frombuffer(data, dtype=np.uint8)
        breaks = np.flatnonzero(found == ord("\n"))
        quoted = np.logical_xor.accumulate(found == ord('"'))
        return data, breaks + 1, quoted[breaks]

    def last_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in batch.column("id").to_pylist():
                data, ends, quoted = read(begin, begin + range_bytes)
                last = [begin + int(e[-1]) if len(e) else None for e in (ends[~quoted], ends[quoted])]
                yield pa.RecordBatch.from_pylist([{"begin": begin, "odd": data.count(b'"') % 2 == 1, "unquoted": last[0], "quoted": last[1]}], schema=found_schema)

    found_schema = pa.schema([("begin", pa.int64()), ("odd", pa.bool_()), ("unquoted", pa.int64()), ("quoted", pa.int64())])
    cuts, inside = [0], False
    for row in _ranges(spark, size, range_bytes).mapInArrow(last_ends, "begin long, odd boolean, unquoted long, quoted long").orderBy("begin").collect():
        end = row["quoted"] if inside else row["unquoted"]
        cuts += [end] if end is not None else []
        inside ^= row["odd"]
    cuts += [size] if cuts[-1] < size else []

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                data, ends, quoted = read(cuts[i], cuts[i + 1])
                bounds = np.unique(np.r_[0, ends[~quoted], len(data)]).astype(np.int32)
                bounds = bounds[1:] if i == 0 else bounds  # the header
                texts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([texts], names=["record"])

    rows = _ranges(spark, len(cuts) - 1, 1).mapInArrow(records, "record string")
    fields = F.from_csv(F.rtrim("record", F.lit("\n")), schema.toDDL(), {"escape": '"', "multiLine": "true", "lineSep": "\n"})
    return rows.select(fields.alias("fields")).select("fields.*")


def _ranges(spark: SparkSession, size: int, step: int) -> DataFrame:
    """``id``: the beginning of each range, one for each task."""
    return spark.range(0, size, step, max(1, -(-size // step)))
