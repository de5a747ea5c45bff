"""Quality selection by importance resampling.

Two generative models of hashed n-grams, one of texts known to be good and
one of all texts, give each document the log ratio of its probabilities.  The
documents with the largest are kept.  Gumbel noise on the log weights can turn
that cut into a draw without replacement; at the standard temperature it
decides only between nearly equal documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.spans import add_text_columns, byte_sums, shingles, span_hashes, text_blocks, word_spans
from delayscope.session import load_table, materialize

#: Hash buckets of the n-gram models: the first half holds single words, the
#: second pairs of words.
BUCKETS = 1 << 19


#: A feature has to depart from its expected count by so many standard
#: deviations to weigh at all; the rest is noise of rare words.
SIGNIFICANT = 3.0

#: The same for pairs, of which so many are rare that more depart by chance.
SIGNIFICANT_PAIR = 5.0

_MARKS = np.zeros(256, dtype=bool)
_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of the features of each run of texts, and the bounds of every
    text's.  Features are words, runs of punctuation and pairs of neighbours
    among them; pairs that repeat one word are one feature whatever the word."""
    half = np.uint64(BUCKETS // 2)
    for first, data, offsets in text_blocks(texts):
        marks = _MARKS[data]
        own = np.r_[False, marks[1:] != marks[:-1]] if len(data) else marks
        starts, ends, bounds = word_spans(data, offsets, own=own)
        words = span_hashes(byte_sums(data), starts, ends)
        pairs, paired = np.zeros_like(words), np.ones(len(words), dtype=bool)
        pairs[1:] = np.where(words[1:] == words[:-1], np.uint64(1), shingles(words, 2))
        paired[bounds[:-1][bounds[:-1] < len(words)]] = False
        both = np.stack([words % half, pairs % half + half], axis=1).reshape(-1)
        used = np.stack([np.ones_like(paired), paired], axis=1).reshape(-1)
        yield first, both[used].astype(np.int64), np.r_[0, np.cumsum(used)][bounds * 2]


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of the good texts' n-gram probabilities to all texts', by
    bucket, and the share of good texts among those judged."""

    log_ratio: np.ndarray
    good_share: float

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        """Mean log ratio over each text's n-grams, so that length does not
        decide; a text without words has 0."""
        found = np.zeros(len(texts))
        for first, buckets, bounds in _ngram_buckets(texts):
            sums = np.r_[0.0, np.cumsum(self.log_ratio[buckets])]
            found[first : first + len(bounds) - 1] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return found


def _ngram_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of all rows of ``texts (text, good)`` and of the good ones.
    Each task sends one vector, cut into pieces that are summed in parallel."""
    pieces = 32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for first, buckets, bounds in _ngram_buckets(batch.column("text")):
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                marked = np.repeat(good[first : first + len(bounds) - 1], np.diff(bounds))
                counts[1] += np.bincount(buckets[marked], minlength=BUCKETS)
        yield from _pieces(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, dtype=np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({"piece": pa.array(list(sums), pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    def _pieces(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        cut = counts.reshape(pieces, -1)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(range(pieces), pa.int32()), "counts": pa.array([x.tobytes() for x in cut], pa.binary())})

    schema = "piece int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).orderBy("piece").collect()
    if not rows:
        return np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    counts = np.concatenate([np.frombuffer(r["counts"], dtype=np.int64) for r in rows])
    return tuple(counts.reshape(2, BUCKETS))


def fit_importance(documents: DataFrame, labels: DataFrame, examples: int = 20_000, seed: int = 0) -> ImportanceModel:
    """Fit the two n-gram models on ``documents (doc_id, text)``.

    The model of all texts counts every document.  The model of good texts
    counts at most ``examples`` documents that ``labels (doc_id, quality,
    toxic)`` calls good and not toxic, chosen by a hash of their id; that
    bound is what allows their ids to be broadcast.  Without labels every
    document weighs the same.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    judged = labels.where(F.col("quality").isNotNull())
    share = judged.agg(F.avg(good.cast("double"))).first()[0]
    chosen = judged.where(good).select(F.col("doc_id").alias("_good_id")).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(examples).distinct()
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_good_id"), "left")
    every, target = _ngram_counts(marked.select("text", F.col("_good_id").isNotNull().alias("good")))
    if not target.sum():
        return ImportanceModel(np.zeros(BUCKETS), 1.0)
    expected = target.sum() * (every / every.sum())
    ratio = np.log((target + 2.0) / (expected + 2.0))
    limits = np.repeat([SIGNIFICANT, SIGNIFICANT_PAIR], BUCKETS // 2)
    ratio[np.abs(target - expected) < limits * np.sqrt(expected + 1)] = 0.0
    return ImportanceModel(ratio, 1.0 if share is None else float(share))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, enough: int = 50_000) -> float:
    """The exact ``k``-th largest number of the one column of ``values``.

    Approximate percentiles bracket the rank again and again until few rows
    are left between them, so nothing large is sorted or gathered."""
    name = values.columns[0]
    inside = values
    while (n := inside.count()) > enough:
        share = 1 - k / n
        low, high = inside.agg(F.percentile_approx(name, [max(share - 0.001, 0.0), min(share + 0.001, 1.0)], 10_000)).first()[0]
        above = inside.where(F.col(name) > high).count()
        within = inside.where(F.col(name).between(low, high))
        if low == high or (m := within.count()) == n or not above < k <= above + m:
            break
        inside, k = within, k - above
    if n > enough:  # many equal numbers: count them instead
        counted = inside.groupBy(name).count().orderBy(F.desc(name)).toLocalIterator()
        for value, rows in counted:
            k -= rows
            if k <= 0:
                return float(value)
    return float(inside.orderBy(F.desc(name)).limit(k).agg(F.min(name)).first()[0])


def _priorities(documents: DataFrame, model: ImportanceModel, temperature: float, seed: int) -> DataFrame:
    """``documents`` with ``log_weight`` and ``priority``, its noisy version."""
    held = documents.sparkSession.sparkContext.broadcast(model)
    scored = add_text_columns(documents, "text", lambda texts: [held.value.log_weights(texts)], "log_weight double")
    return scored.withColumn("priority", F.col("log_weight") + temperature * gumbel_noise(F.col("doc_id"), seed))


def select_documents(documents: DataFrame, model: ImportanceModel, share: float | None = None, temperature: float = 1e-4, seed: int = 0) -> DataFrame:
    """Every document with ``log_weight``, ``priority`` and ``kept``.

    The ``share`` of documents with the highest priority is kept (by default
    as many as the share of good texts among those judged).  Priority is log
    importance plus ``temperature`` times Gumbel noise, so keeping the largest
    draws documents without replacement in proportion to importance to the
    power ``1 / temperature``.  The default is so low that the selection is in
    effect a cut at one importance.  NULL and empty texts have importance 1 and
    compete like any other; documents tied at the border are all kept.  Columns of these names are replaced.
    """
    scored = _priorities(documents, model, temperature, seed)
    priorities = materialize(_priorities(documents.select("doc_id", "text"), model, temperature, seed).select("priority"))
    total = priorities.count()
    keep = round(total * (model.good_share if share is None else share))
    least = kth_largest(priorities, keep) if keep else float("inf")
    return scored.withColumn("kept", F.col("priority") >= F.lit(least))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and selection of the whole ``documents`` table, learnt from
    its ``labels``."""
    documents = load_table(spark, data_dir, "documents")
    model = fit_importance(documents, load_table(spark, data_dir, "labels"))
    return select_documents(documents.select("doc_id", "text"), model).drop("text")
