"""Near-duplicate vectors: Euclidean locality-sensitive hashing, then exact
cosines.

Unit vectors are projected on random Gaussian directions and the projections
cut into steps; a table's bucket is the steps of several projections together.
Close vectors share a bucket in at least one of many tables with near
certainty, and only vectors that share a bucket are compared.  The more vectors
there are, the more projections make a bucket, so buckets stay small; more
tables make up for the close pairs that this would part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.links import link_components, whole_groups
from delayscope.llm.spans import mix
from delayscope.session import load_table, materialize


#: Unrelated vectors that share a bucket with a vector, on average.
STRANGERS = 32


def _same_step(distance: float, step: float) -> float:
    """Chance that two points so far apart fall in the same step of a random
    projection."""
    if distance == 0:
        return 1.0
    ratio = step / distance
    return 1 - math.erfc(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))


def hashing_plan(vectors: int, least: float, step: float = 2.0, missed: float = 5e-4) -> tuple[int, int]:
    """Number of tables, and of projections for each, with which a pair at
    cosine ``least`` shares no bucket with probability ``missed`` at most, and
    about ``STRANGERS`` of so many vectors at right angles share one."""
    near, far = (_same_step(math.sqrt(max(0.0, 2 - 2 * cosine)), step) for cosine in (least, 0.0))
    projections = max(1, math.ceil(math.log(max(1, vectors) / STRANGERS) / -math.log(far)))
    found = near**projections
    return (1 if found == 1 else math.ceil(math.log(missed) / math.log1p(-found))), projections


def bucket_codes(unit: np.ndarray, tables: int, projections: int, step: float, seed: int) -> np.ndarray:
    """Bucket number of each unit vector in each table."""
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((unit.shape[1], tables * projections))
    shifts = rng.uniform(0, step, tables * projections)
    result = np.zeros((len(unit), tables), dtype=np.int32)
    rows = max(1, (1 << 21) // (tables * projections))  # bounds the memory for projections
    for at in range(0, len(unit), rows):
        steps = np.floor((unit[at : at + rows] @ directions + shifts) / step).astype(np.int64)
        codes = np.zeros((len(steps), tables), dtype=np.uint64)
        for i in range(projections):
            codes = mix(codes * np.uint64(31) + steps[:, i::projections].astype(np.uint64) + np.uint64(1))
        result[at : at + rows] = codes.astype(np.uint32).view(np.int32)
    return result


def _block_roots(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable by links, for a square block."""
    roots = ids.copy()
    while True:
        lower = np.minimum(roots, np.where(links, roots[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (lower == roots).all():
            return roots
        roots = lower


def near_vectors(
    vectors: DataFrame, least: float = 0.93, missed: float = 5e-4, step: float = 2.0, seed: int = 7, block: int = 1024
) -> DataFrame:
    """Links between vectors ``vec_id, embedding, label`` of equal label whose
    cosine, in double precision, is ``least`` or more.

    Returns for every row ``vec_id, n_links`` (other vectors it links with
    directly) ``, component_id`` (smallest id reachable by links).  A vector
    that is NULL, zero or holds NULL or non-finite numbers, or that has no
    label, links with nothing; vectors of different length never link.

    A pair at cosine ``least`` is overlooked with probability ``missed`` at most,
    a closer one more rarely.  Equal vectors are compared once and counted by their number.  A bucket with more than ``block``
    vectors is cut into blocks, and pairs of blocks are separate pieces of
    work, so no task holds a whole bucket.  A pair met in several tables
    counts in the first of them only.
    """
    rows = vectors.where("label IS NOT NULL").groupBy("label").count().agg(F.max("count")).first()[0]
    tables, projections = hashing_plan(rows or 0, least, step, missed)
    dimensions = F.size("embedding")
    valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(valid)
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    spaces = distinct.withColumn("space", F.xxhash64("label", dimensions))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.r_[0, np.cumsum(sizes)]
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = flat[starts[rows][:, None] + np.arange(size)]
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # keeps squares in range
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = bucket_codes(unit, tables, projections, step, seed)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(taken.column(c) for c in ("first", "copies", "space")), pa.array([x.tobytes() for x in unit], type=pa.binary()), pa.array(list(codes), type=pa.list_(pa.int32()))],
                    names=["first", "copies", "space", "unit", "codes"],
                )

    coded = materialize(spaces.mapInArrow(encode, "first long, copies long, space long, unit binary, codes array<int>"))
    # Buckets are sized with slim rows; the vectors themselves travel only once.
    coded = coded.withColumn("mark", F.xxhash64("unit"))  # tells vectors with the same id apart
    members = coded.select("first", "mark", "space", F.posexplode("codes").alias("table", "code")).select("first", "mark", "table", F.xxhash64("space", "table", "code").alias("bucket"))
    sizes = members.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")
    placed = members.join(sizes, "bucket").select("first", "mark", "table", "bucket", "parts", own.alias("own"))
    cells = (
        coded.join(placed, ["first", "mark"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
        .select("cell", "space", "own", "table", "first", "copies", "unit", "codes")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ["cell", "space"]):
            first, copies, side, table = (rows.column(c).to_numpy() for c in ("first", "copies", "own", "table"))
            unit = rows.column("unit").combine_chunks()
            codes = np.stack(rows.column("codes").to_numpy()) if len(rows) else None
            found: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a < 2:
                    continue
                x = np.frombuffer(b"".join(unit.slice(a, b - a).to_pylist())).reshape(b - a, -1)
                links = x @ x.T >= least
                if side[a] != side[a:b].max() or side[a] != side[a:b].min():
                    links &= side[a:b, None] != side[None, a:b]
                np.fill_diagonal(links, False)
                if not links.any():
                    continue
                roots = _block_roots(links, first[a:b])
                new = links.copy()
                for earlier in range(table[a]):
                    new &= codes[a:b, earlier, None] != codes[None, a:b, earlier]
                some = links.any(axis=1)
                found.append((first[a:b][some], roots[some], (new @ copies[a:b])[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b", "links"])

    links = materialize(cells.repartition("cell").sortWithinPartitions("cell", "space").mapInArrow(compare, "a long, b long, links long").groupBy("a", "b").agg(F.sum("links").alias("links")))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, F.col("first") == F.col("a"), "left")
        .drop("a")
        .join(link_components(links), F.col("first") == F.col("node"), "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = usable.join(classes, ["label", "embedding"]).select(F.col("vec_id").alias("_id"), "n_links", "component_id")
    return vectors.join(linked, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``embeddings`` table; the smallest
    id of each class is kept."""
    return near_vectors(load_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
