"""Removal of long repeated strings from a corpus, with suffix arrays.

A string of 100 bytes that occurs twice is cut out wherever it isn't the first
occurrence.  To bring equal strings together without sorting every suffix of
the corpus in one place, each string is filed under an anchor: the 32 bytes
within it that have the smallest hash, which are the same bytes at the same
place in every copy.  Neighbouring strings share their anchor and form one
segment.  Equal segments are settled by their first occurrence; where one
anchor has different segments, a suffix array over them finds which of their
strings are equal.  Where an anchor has very many segments, the first
occurrence of each of their strings is a grouped minimum instead, so a string
that half the corpus repeats needs no task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.links import whole_groups
from delayscope.llm.spans import byte_sums, span_hashes, text_blocks
from delayscope.llm.suffixes import repeated_starts
from delayscope.session import load_table, materialize

ANCHOR_BYTES = 32

#: Bytes of segments that one suffix array covers at least.
ARRAY_BYTES = 1 << 21


def anchored_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all ``length``-byte strings of a run of texts into
    segments that share an anchor.

    Returns the first start and number of starts of every segment, its text,
    and two independent hashes, of the anchor and of all bytes it covers.
    """
    lengths = np.diff(offsets) - length + 1
    texts = np.flatnonzero(lengths > 0)
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none
    sums = byte_sums(data)
    grams = np.arange(len(data) - ANCHOR_BYTES + 1)
    # The smallest hash wins, among equals the first place, which fills the low bits.
    bits = np.uint64(max(24, len(data).bit_length()))
    least = span_hashes(sums, grams, grams + ANCHOR_BYTES) >> bits << bits | grams.astype(np.uint64)
    reach, width = length - ANCHOR_BYTES + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: len(least) - reach + width], least[reach - width :])
    text = np.repeat(texts, lengths[texts])
    starts = np.arange(len(text)) - np.repeat(np.cumsum(lengths[texts]) - lengths[texts], lengths[texts]) + offsets[text]
    anchor = (least[starts] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    first = np.r_[0, np.flatnonzero((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])) + 1]
    size = np.diff(np.r_[first, len(starts)])
    at, anchor = starts[first], anchor[first]
    whole = span_hashes(byte_sums(data, 1), at, at + size + length - 1)
    return at, size, text[first], span_hashes(sums, anchor, anchor + ANCHOR_BYTES), whole


def earliest_of_equals(keys: np.ndarray, doc_id: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each segment is the first with its key by document and place."""
    place = np.arange(len(keys))
    if (np.diff(doc_id) < 0).any():
        place[np.lexsort((at, doc_id))] = np.arange(len(keys))
    order = np.argsort(keys)
    runs = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]])
    first = np.zeros(len(keys), dtype=bool)
    first[place.argsort()[np.minimum.reduceat(place[order], runs)]] = True
    return first


_SEGMENT = "anchor long, whole long, doc_id long, at int, size int"


def _segments(documents: DataFrame, length: int) -> DataFrame:
    """All segments of the texts.  ``group`` is what has to meet in one task:
    the anchor, or anything at all for a segment that an equal one precedes
    within the same few texts (``again``) and that is therefore a repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for first, data, offsets in text_blocks(batch.column("text")):
                at, size, text, anchor, whole = anchored_segments(data, offsets, length)
                if not len(at):
                    continue
                doc_id, at = doc_ids[first + text], at - offsets[text]
                again = ~earliest_of_equals(anchor * np.uint64(31) + whole, doc_id, at)
                group = np.where(again, whole + (doc_id * 31 + at).astype(np.uint64), anchor)
                columns = [anchor.view(np.int64), whole.view(np.int64), doc_id, at.astype(np.int32), size.astype(np.int32), again, group.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "whole", "doc_id", "at", "size", "again", "group"])

    return documents.select("doc_id", "text").mapInArrow(run, f"{_SEGMENT}, again boolean, group long")


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments sorted by anchor, whole and place, known repeats before
    the others: all but the first of equal segments are repeats; first ones are
    open if their anchor has others.
    Keeps one row, not a group: a first one is passed on as open once another
    segment with its anchor follows."""
    last: tuple | None = None  # anchor, whole and row of the latest first occurrence, and whether it went out
    for batch in batches:
        known = int(np.count_nonzero(batch.column("again").to_numpy(zero_copy_only=False)))
        batch = batch.select(["anchor", "whole", "doc_id", "at", "size"])
        if known:
            repeats = batch.slice(0, known)
            yield pa.RecordBatch.from_arrays([*repeats.columns, pa.array(np.zeros(known, dtype=bool))], names=[*repeats.schema.names, "open"])
            batch = batch.slice(known)
        if not len(batch):
            continue
        anchor, whole = batch.column("anchor").to_numpy(), batch.column("whole").to_numpy()
        same_anchor = np.r_[last is not None and last[0] == anchor[0], anchor[1:] == anchor[:-1]]
        first = ~(same_anchor & np.r_[last is not None and last[1] == whole[0], whole[1:] == whole[:-1]])
        heads = np.flatnonzero(first)
        follows = same_anchor[heads]  # shares its anchor with the first occurrence before it
        open_ = follows | np.r_[follows[1:], False]
        if last is not None and len(heads) and follows[0] and not last[3]:
            yield pa.RecordBatch.from_arrays([*last[2].columns, pa.array([True])], names=[*last[2].schema.names, "open"])
        kept = np.r_[np.flatnonzero(~first), heads[open_]]
        taken = batch.take(pa.array(np.sort(kept)))
        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(first[np.sort(kept)])], names=[*taken.schema.names, "open"])
        if len(heads):
            last = (anchor[-1], whole[-1], batch.slice(int(heads[-1]), 1), bool(open_[-1]))


def _segment_bytes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Bytes of the given segments of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, segments in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "segments"))):
            raw = (text or "").encode()
            rows += [(s["anchor"], doc_id, s["at"], s["size"], raw[s["at"] : s["at"] + s["size"] + length - 1]) for s in segments]
        for i in range(0, len(rows), 20_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 20_000]), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], names=["key", "doc_id", "at", "size", "bytes"])


def _string_digests(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Digest of every single string of the given segments of each text."""
    for batch in batches:
        for doc_id, text, segments in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "segments"))):
            raw = (text or "").encode()
            starts = [i for s in segments for i in range(s["at"], s["at"] + s["size"])]
            for i in range(0, len(starts), 20_000):
                some = starts[i : i + 20_000]
                digests = [hashlib.blake2b(raw[at : at + length], digest_size=16).digest() for at in some]
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array([doc_id] * len(some), pa.int64()), pa.array(some, pa.int32())], names=["digest", "doc_id", "at"])


def _repeats_in(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Starts in these segments whose string also starts earlier in them."""
    doc_id, at, size = (rows.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "at", "size"))
    # A byte that UTF-8 never has ends every segment.
    text = np.frombuffer(b"\xff".join([*rows.column("bytes").to_pylist(), b""]), dtype=np.uint8)
    begin = np.r_[0, np.cumsum(size + length)[:-1]]
    segment = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(segment)) - np.repeat(np.cumsum(size) - size, size)
    place = np.empty(len(segment), dtype=np.int64)
    place[np.lexsort((at[segment] + step, doc_id[segment]))] = np.arange(len(segment))
    number = np.zeros(len(text), dtype=np.int64)
    number[begin[segment] + step] = np.arange(len(segment))
    order, same = repeated_starts(text, begin[segment] + step, length)
    order = number[order]
    runs = np.flatnonzero(~same)
    earliest = np.repeat(np.minimum.reduceat(place[order], runs), np.diff(np.r_[runs, len(order)]))
    repeat = np.sort(order[place[order] != earliest])
    if not len(repeat):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], names=["doc_id", "at", "size"])
    new = np.r_[0, np.flatnonzero((np.diff(repeat) != 1) | (np.diff(segment[repeat]) != 0)) + 1]
    head = repeat[new]
    columns = doc_id[segment[head]], (at[segment[head]] + step[head]).astype(np.int32), np.diff(np.r_[new, len(repeat)]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "at", "size"])


def _suffix_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for rows, _ in whole_groups(batches, ["key"]):
        held.append(rows)
        if sum(t.nbytes for t in held) >= ARRAY_BYTES:
            yield _repeats_in(pa.concat_tables(held), length)
            held = []
    if held:
        yield _repeats_in(pa.concat_tables(held), length)


def repeated_strings(documents: DataFrame, length: int = 100, crowd: int = 20_000) -> DataFrame:
    """Where strings of ``length`` bytes start in ``documents (doc_id, text)``
    that also start earlier, in a document with a smaller id or before in the
    same one: ``doc_id, at, size`` for runs of ``size`` such starts from byte
    ``at``.  Strings never reach over two documents; texts shorter than
    ``length``, empty and NULL ones have none.

    Suffix arrays cover anchors with up to ``crowd`` different segments.  The
    strings of others are told apart by their digests: Spark combines the
    minimum for each digest before the shuffle, and repeats are what is left
    without these first places, so no group of equal strings ever meets.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"strings must have {ANCHOR_BYTES} bytes or more")
    sorted_segments = _segments(documents, length).repartition("group").sortWithinPartitions(F.desc("again"), "anchor", "whole", "doc_id", "at").drop("group")
    settled = materialize(sorted_segments.mapInArrow(_settle, f"{_SEGMENT}, open boolean"))
    undecided = settled.where("open").select("anchor", "doc_id", "at", "size")
    crowded = undecided.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor")

    def in_texts(segments: DataFrame, read: Callable, schema: str) -> DataFrame:
        by_text = segments.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "size")).alias("segments"))
        return documents.select("doc_id", "text").join(by_text, "doc_id").mapInArrow(lambda b: read(b, length), schema)

    texts = in_texts(undecided.join(crowded, "anchor", "left_anti"), _segment_bytes, "key long, doc_id long, at int, size int, bytes binary")
    found = texts.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _suffix_repeats(b, length), "doc_id long, at int, size int")
    strings = in_texts(undecided.join(crowded, "anchor", "left_semi"), _string_digests, "digest binary, doc_id long, at int")
    firsts = strings.groupBy("digest").agg(F.min(F.struct("doc_id", "at")).alias("place")).select("place.*")
    again = strings.join(firsts, ["doc_id", "at"], "left_anti").select("doc_id", "at", F.lit(1).alias("size"))
    return settled.where(~F.col("open")).select("doc_id", "at", "size").union(found).union(again)


def _merged(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the repeated strings, in order, without overlap."""
    found: list[tuple[int, int]] = []
    for begin, end in sorted((s["at"], s["at"] + s["size"] + length - 1) for s in spans):
        if found and begin <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((begin, end))
    return found


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``documents (doc_id, text)`` with ``kept``, the text's bytes outside all
    repeated strings, and ``removed``, the byte ranges taken out.  What is left
    may break a character; NULL texts count as empty.  Ids must be distinct."""
    spans = repeated_strings(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("at", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                removed = [_merged(s or [], length) for s in part.column("spans").to_pylist()]
                kept = []
                for text, gone in zip(part.column("text").to_pylist(), removed):
                    raw = (text or "").encode()
                    edges = [0, *(e for g in gone for e in g), len(raw)]
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                ranges = pa.array([[{"begin": a, "end": b} for a, b in gone] for gone in removed], pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(kept, pa.binary()), ranges], names=["doc_id", "kept", "removed"])

    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, kept binary, removed array<struct<begin:int,end:int>>")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated text, over the whole
    ``documents`` table, and a digest of what is left of it."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return without_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
