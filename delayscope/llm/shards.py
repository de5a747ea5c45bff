"""Uniform shuffle of a table into shards of exact size.

The rows lie in blocks.  How many rows each block sends to each cell of a
shard is drawn first, as one communication matrix with the law that a uniform
shuffle of all rows would give; then every block deals its rows out in random
order, the cells receive them and order them at random again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delayscope.llm.columns import set_aside
from delayscope.session import load_table

_LOG_FACTORIALS = np.r_[0.0, np.cumsum(np.log(np.arange(1, 16)))]


def _log_poisson(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Log probability of ``x`` under a Poisson law, from the relative distance
    to the mean, so that it stays accurate for very large numbers."""
    with np.errstate(divide="ignore", invalid="ignore"):
        off, large = (x - mean) / mean, np.maximum(x, 1.0)
        far = -mean * ((1 + off) * np.log1p(off) - off) - 0.5 * np.log(2 * np.pi * large) - 1 / (12 * large) + 1 / (360 * large**3)
        near = np.where(x > 0, x * np.log(mean), 0.0) - mean - _LOG_FACTORIALS[np.clip(x, 0, 15).astype(np.int64)]
    return np.where(x > 15, far, near)


def hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Number of good items among ``n`` drawn without replacement, for
    populations of any size.

    Two independent binomial counts of equal chance, given that they add up to
    ``n``, have this law: the smaller side's count is drawn and accepted with
    the chance, relative to its largest, that the other side's makes up the rest.
    """
    small, large = np.minimum(good, bad), np.maximum(good, bad)
    chance = n / np.maximum(good + bad, 1)
    found, open_ = np.zeros_like(small), np.flatnonzero((small > 0) & (n > 0))
    everything = n == good + bad
    found[everything] = small[everything]
    open_ = open_[~everything[open_]]
    while len(open_):
        p, b = chance[open_], large[open_]
        drawn = rng.binomial(small[open_], p)
        rest, mode = n[open_] - drawn, np.clip(np.floor((b + 1) * p), 0, b)
        ratio = _log_poisson(rest, b * p) + _log_poisson(b - rest, b * (1 - p)) - _log_poisson(mode, b * p) - _log_poisson(b - mode, b * (1 - p))
        taken = (rest >= 0) & (rest <= b) & (np.log1p(-rng.random(len(b))) <= ratio)
        found[open_[taken]] = drawn[taken]
        open_ = open_[~taken]
    return np.where(good <= bad, found, n - found)


def _halves(sizes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the left and right halves when the last axis, of length
    ``2**k``, is cut into ``2**level`` runs."""
    sums = sizes.reshape(*sizes.shape[:-1], 2 << level, -1).sum(axis=-1)
    return sums[..., ::2], sums[..., 1::2]


def _padded(sizes: np.ndarray) -> tuple[np.ndarray, int]:
    levels = max(len(sizes) - 1, 0).bit_length()
    return np.pad(np.asarray(sizes, dtype=np.int64), (0, (1 << levels) - len(sizes))), levels


def communication_matrix(sent: np.ndarray, received: np.ndarray, seed: int) -> np.ndarray:
    """Rows that each block (``sent`` holds their sizes) sends to each cell of
    size ``received``: row and column sums are exact, and the counts have the
    joint law of a uniform shuffle.

    The cells are halved again and again.  At each step the left half's rows
    are drawn from what the blocks send to both, by halving the blocks too."""
    rng = np.random.default_rng(seed)
    (blocks, block_levels), (cells, cell_levels) = _padded(sent), _padded(received)
    matrix = blocks[None, :]  # one row for each run of cells
    for level in range(cell_levels):
        drawn = _halves(cells, level)[0][:, None]
        for step in range(block_levels):
            left, right = _halves(matrix, step)
            upper = hypergeometric(rng, left.ravel(), right.ravel(), drawn.ravel()).reshape(drawn.shape)
            drawn = np.stack([upper, drawn - upper], axis=-1).reshape(len(drawn), -1)
        matrix = np.stack([drawn, matrix - drawn], axis=1).reshape(-1, len(blocks))
    return matrix.T[: len(sent), : len(received)]


def _ranks(bounds: np.ndarray) -> np.ndarray:
    sizes = np.diff(bounds)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def _running_ranks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with its keys and the rank of every row within its key, for
    a partition sorted by key.  Keeps a counter, never a group."""
    last, seen = None, 0
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy()
        bounds = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ranks = _ranks(bounds)
        if keys[0] == last:
            ranks[: bounds[1]] += seen
        last, seen = keys[-1], int(ranks[-1]) + 1
        yield batch, keys, ranks


def shuffle_into_shards(rows: DataFrame, shards: int = 16, key: str = "doc_id", seed: int = 0, rows_per_block: int = 20_000, most_blocks: int = 4096) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in it.

    Shard sizes differ by at most one row, and every assignment of rows to
    shards and slots is equally likely over seeds.  The order is random by
    hashes of ``key`` and ``seed``, so a rerun or a recomputed task gives the
    same places as long as keys are distinct; rows that repeat a key, or have
    none, get distinct slots too.  An empty table gives an empty result.
    Columns named ``shard`` or ``slot`` are replaced.

    A block or cell is one task's work; there are at most ``most_blocks`` of
    each, which bounds the matrix.
    """
    rows = rows.drop("shard", "slot")
    return set_aside(rows, [key], lambda r: _shuffled(r, shards, key, seed, rows_per_block, most_blocks), ["shard", "slot"])


def _shuffled(rows: DataFrame, shards: int, key: str, seed: int, rows_per_block: int, most_blocks: int) -> DataFrame:
    total = rows.count()
    blocks = min(max(1, -(-total // rows_per_block)), most_blocks)
    per_shard = max(1, min(-(-total // (shards * rows_per_block)), most_blocks // shards))
    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    cells = np.concatenate([[n // per_shard + (c < n % per_shard) for c in range(per_shard)] for n in sizes]).astype(np.int64)
    first_slot = np.concatenate([np.cumsum(np.r_[0, x[:-1]]) for x in cells.reshape(shards, per_shard)])

    order = F.xxhash64(F.col(key), F.lit(seed))
    placed = rows.withColumns({"_order": order, "_block": F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit("block")), F.lit(blocks)).cast("int")})
    sent = np.zeros(blocks, dtype=np.int64)
    for block, n in placed.groupBy("_block").count().collect():
        sent[block] = n
    upto = rows.sparkSession.sparkContext.broadcast(np.cumsum(communication_matrix(sent, cells, seed), axis=1))

    schema = StructType(rows.schema.fields + StructType.fromDDL("shard int, slot long").fields)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, rank in _running_ranks(batches, "_block"):
            cell = np.empty(len(batch), dtype=np.int32)
            for b in np.unique(block):
                cell[block == b] = np.searchsorted(upto.value[b], rank[block == b], side="right")
            yield batch.set_column(batch.schema.get_field_index("_block"), "_block", pa.array(cell))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cell, rank in _running_ranks(batches, "_block"):
            kept = [c for c, name in zip(batch.columns, batch.schema.names) if name not in ("_block", "_order")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array((cell // per_shard).astype(np.int32)), pa.array(first_slot[cell] + rank)], names=schema.names)

    dealt = placed.repartition("_block").sortWithinPartitions("_block", "_order").mapInArrow(deal, placed.schema)
    again = dealt.withColumn("_order", F.xxhash64("_order", F.lit(seed + 1))).repartition("_block").sortWithinPartitions("_block", "_order")
    return again.mapInArrow(settle, schema)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 shards whose row counts differ by at most
    one: place of each document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = load_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
