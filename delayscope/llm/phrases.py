"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into longer ones, and so on until
one is left.  Where a phrase ends depends on a few neighbouring symbols only:
deterministic coin tossing gives neighbours different small labels, and phrases
begin at the labels' peaks.  So equal substrings are parsed alike, but for their
edges, wherever they stand, and share the names of their inner phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from delayscope.llm.spans import mix, text_blocks

#: Names kept of a text's phrases: the smallest under as many hash functions.
SLOTS = 128

#: Phrases are compared from this level up; they span some ten bytes there.
FROM_LEVEL = 2

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_PLACES = np.cumprod(np.full(16, 0xD1342543DE82EF95, dtype=np.uint64))
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
_HASHES = np.random.default_rng(7).integers(1 << 31, size=(SLOTS, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _toss(names: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The lowest bit in which a name differs from the one before it, as twice
    its place plus its value.  Neighbours whose names differ get different
    labels, out of few."""
    differ = names ^ before
    lowest = differ & (~differ + names.dtype.type(1))
    return np.bitwise_count(lowest - names.dtype.type(1)) * np.uint8(2) + ((names & lowest) != 0)


#: Labels of every byte after every other.
_TOSSED = _toss(*(a.astype(np.uint8).ravel() for a in np.indices((256, 256))))


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6, different for neighbours; ``first`` tells the names that
    have none before them."""
    labels = names
    if names.dtype != np.uint8:
        before = np.r_[names[:1], names[:-1]]
        before[first] = ~names[first]
        labels = _toss(names, before)
    for _ in range(3):
        pairs = labels.astype(np.uint16) << np.uint16(8)
        pairs[1:] |= labels[:-1]
        pairs[first] = labels[first] * np.uint16(256) + (labels[first] ^ np.uint8(1))
        labels = _TOSSED[pairs]
    return labels


def parse(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of the phrases of each text, and their text.

    ``names`` are bytes or the names of phrases.  A run of one repeated name
    counts as one symbol.  Phrases hold 2 to 11 symbols, but for texts of one.
    """
    new = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])])
    times = np.diff(np.r_[new, len(names)])
    names, text = names[new], text[new]
    first = np.r_[True, text[1:] != text[:-1]]
    label = _labels(names, np.flatnonzero(first))
    begin = first.copy()
    # Neither the second nor the last symbol of a text begins a phrase.
    begin[2:-1] |= (label[2:-1] > label[1:-2]) & (label[2:-1] > label[3:]) & ~first[1:-2] & ~first[3:]
    begin = np.flatnonzero(begin)
    if names.dtype == np.uint8:
        names = _BYTES[names]
    repeated = np.flatnonzero(times > 1)
    names[repeated] = mix(names[repeated] + times[repeated].astype(np.uint64) * _STEP)
    sizes = np.diff(np.r_[begin, len(names)])
    names *= _PLACES[np.arange(len(names)) - np.repeat(begin, sizes)]
    return mix(np.add.reduceat(names, begin) + sizes.astype(np.uint64)), text[begin]


def _smallest(names: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """A hex digit of the smallest name of each text under each hash function."""
    found = np.full((count, SLOTS), _DIGITS[0])
    order = np.argsort(text, kind="stable")
    names, text = (names[order] >> np.uint64(32)).astype(np.uint32), text[order]
    begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else text
    hashed = np.empty_like(names)
    for slot, (a, b) in enumerate(_HASHES if len(text) else []):
        np.bitwise_xor(names, b, out=hashed)
        np.multiply(hashed, a, out=hashed)
        found[text[begin], slot] = _DIGITS[mix(np.minimum.reduceat(hashed, begin).astype(np.uint64)) >> np.uint64(60)]
    return found


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text in hex: the name of its whole, then one digit for
    each of the smallest phrase names."""
    found: list[str] = []
    for _, names, offsets in text_blocks(texts):
        count, level = len(offsets) - 1, 0
        text = np.repeat(np.arange(count, dtype=np.int32), np.diff(offsets))
        whole = np.zeros(count, dtype=np.uint64)
        kept = [(whole[:0], text[:0])]
        while len(names):
            border = np.r_[True, text[1:] != text[:-1], True]
            alone = border[:-1] & border[1:]
            ended = _BYTES[names[alone]] if level == 0 else names[alone]
            whole[text[alone]] = mix(ended + np.uint64(level))
            kept.append((ended, text[alone]) if level < FROM_LEVEL else (names, text))
            names, text = names[~alone], text[~alone]
            if len(names):
                names, text = parse(names, text)
            level += 1
        smallest = _smallest(np.concatenate([n for n, _ in kept]), np.concatenate([t for _, t in kept]), count)
        found += [f"{w:016x}{s.tobytes().decode()}" for w, s in zip(whole.tolist(), smallest)]
    return found


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint in place of each text: ``columns`` maps the
    name of a text column to that of its fingerprint.

    Equal texts have equal fingerprints.  NULL and empty texts have one that no
    other text shares.  A column that already has a fingerprint's name is
    replaced.
    """
    rows = rows.drop(*[new for old, new in columns.items() if new != old and new not in columns])
    names = [columns.get(c, c) for c in rows.columns]
    schema = StructType([StructField(columns[f.name], StringType()) if f.name in columns else f for f in rows.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [pa.array(fingerprints(c), pa.string()) if n in columns else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return rows.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """How much two texts have in common by their fingerprints, from 0 to 1:
    an estimate of their shared phrases' part of all their phrases.  Texts that
    are not equal are never quite alike."""
    slots = F.sequence(F.lit(17), F.lit(16 + SLOTS))
    same = F.aggregate(slots, F.lit(0), lambda n, i: n + (F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1))).cast("int"))
    # Digits of different names agree once in 16 times.
    share = F.greatest((same / SLOTS - 1 / 16) / (1 - 1 / 16), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.least(share, F.lit(1 - 1 / (2 * SLOTS))))
