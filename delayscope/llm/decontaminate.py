"""Benchmark decontamination by winnowing.

A text's fingerprints are the hashes of its k-word grams, of which only the
smallest in every window of consecutive grams is kept.  Two texts that share a
span of ``k + window - 1`` words keep the same smallest gram in it, so the
fingerprints find every such span; each hit is then extended to all shared
words by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.session import load_table, materialize

#: Shared words that make a match; grams of 4 words in windows of 7 find them.
SPAN_WORDS = 10
GRAM_WORDS = 4

#: Everything but letters, digits and non-ASCII characters, after lower-casing.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Benchmark rows up to which their fingerprints are sent to every task.
MOST_BROADCAST = 1_000_000


def words_of(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, with
    A-Z in lower case.  NULL has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, _BETWEEN_WORDS), lambda w: w != "")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(values: Column, length: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of every run of ``length`` consecutive array elements."""
    starts = F.when(F.size(values) >= length, F.sequence(F.lit(0), F.size(values) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: combine(*[F.get(values, i + n) for n in range(length)]))


def _short_prints(hashes: Column, length: int) -> Column:
    return _runs(hashes, length, lambda *run: F.xxhash64(F.lit(length), *run))


def _fingerprints(hashes: Column, short: Sequence[int]) -> Column:
    """Winnowed grams of word hashes, and for each length in ``short`` the
    hashes of all runs of that many words."""
    winnowed = _bound(_runs(hashes, GRAM_WORDS, F.xxhash64), lambda grams: _runs(grams, SPAN_WORDS - GRAM_WORDS + 1, F.least))
    return F.array_distinct(F.concat(winnowed, *[_short_prints(hashes, n) for n in short]))


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(words: Column, lengths: Sequence[int]) -> Column:
    """Every run of words of the given lengths: ``at`` (from 0), ``length`` and
    ``run``, the words joined."""

    def each(n: int) -> Callable[[Column], Column]:
        return lambda w: F.when(
            F.size(w) >= n,
            F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.struct(i.alias("at"), F.lit(n).alias("length"), F.array_join(F.slice(w, i + 1, F.lit(n)), " ").alias("run"))),
        ).otherwise(F.array().cast("array<struct<at:int,length:int,run:string>>"))

    return _bound(words, lambda w: F.concat(*[each(n)(w) for n in lengths]))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each of ``documents (doc_id, text)`` shares with ``benchmark
    (item_id, text)``.

    A window is a run of ten words of an item; an item with fewer words is one
    window.  Returns one row for each ``doc_id``: ``n_words``, ``n_hit``
    (words inside any window that occurs in the document), ``items`` (sorted
    ids, as strings, of the items with such windows).  NULL and empty texts
    have no words and share nothing; rows that repeat a ``doc_id`` are judged
    together.
    """
    items = materialize(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(SPAN_WORDS)))
    )
    short = [r[0] for r in items.where(F.col("length") < SPAN_WORDS).select("length").distinct().orderBy("length").collect()]
    wanted = items.where(F.col("length") == SPAN_WORDS).select(F.explode(_bound(_word_hashes(F.col("words")), lambda h: _fingerprints(h, []))).alias("print"))
    for n in short:
        wanted = wanted.union(items.where(F.col("length") == n).select(F.explode(_bound(_word_hashes(F.col("words")), lambda h: _short_prints(h, n)))))
    wanted = _sendable(wanted.distinct())

    # Every text has one more print, NULL, that keeps its word count.
    prints = _bound(
        _word_hashes(words_of(F.col("text"))),
        lambda h: F.transform(F.concat(_fingerprints(h, short), F.array(F.lit(None).cast("long"))), lambda p: F.struct(F.size(h).cast("long").alias("n_words"), p.alias("own"))),
    )
    judged = materialize(
        documents.select("doc_id", F.inline(prints))
        .join(wanted, F.col("own") == F.col("print"), "left")
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.max(F.col("print").isNotNull()).alias("near"))
    )

    lengths = [*short, SPAN_WORDS]
    windows = items.select("item_id", "length", F.explode(_windows(F.col("words"), lengths)).alias("w")).where("w.length = length")
    near = documents.select("doc_id", "text").join(judged.where("near").select("doc_id"), "doc_id")
    hits = (
        near.select("doc_id", F.inline(_windows(words_of(F.col("text")), lengths)))
        .join(_sendable(windows.select("item_id", "length", "w.run").distinct()), ["run", "length"])
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("at", "length"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["at"] + s["length"] - F.greatest(seen["end"], s["at"]), F.lit(0))).alias("n"), F.greatest(seen["end"], s["at"] + s["length"]).alias("end")
        ),
        lambda seen: seen["n"].cast("long"),
    )
    return judged.join(hits.select("doc_id", covered.alias("hit"), "items"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def _sendable(rows: DataFrame) -> DataFrame:
    """``rows``, computed once, and marked for broadcast if they are few."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the whole ``documents`` table with the ``benchmark`` items."""
    shared = benchmark_overlap(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return shared.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
