"""Whole texts of an Arrow column as bytes: blocks, words and span hashes.

Everything here is vectorised over a block of a few megabytes, so memory does
not follow the size of an Arrow batch; only a single longer text makes a
larger block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 21

#: Lower case for the letters A-Z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that belong to a word when words are split at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Sums of byte values times powers of an odd base, modulo 2^64.  A base that
#: is 5 modulo 8 has the longest period, so swapped bytes change the sum.
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLES = [np.random.default_rng(seed).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for seed in (11, 12)]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """``base^i`` and ``base^-i`` for ``i`` up to ``n``, kept between blocks."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size, b, dtype=np.uint64)]) for b in (_BASE, _INVERSE)]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the run's first row, its UTF-8 bytes and the byte offset of each
    text in them (one more than there are texts).  A NULL text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, positions, data = texts.buffers()
    offsets = np.frombuffer(positions, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE, own: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word
    (one more than there are texts).  No word reaches over two texts.  Bytes
    marked in ``own`` begin a word even inside another."""
    inside = is_word[data]
    before = np.r_[False, inside[:-1]] if len(data) else inside
    after = np.r_[inside[1:], False] if len(data) else inside
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders] = False
    after[borders - 1] = False
    if own is not None:
        before &= ~own
        after[:-1] &= ~own[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def byte_sums(data: np.ndarray, table: int = 0) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    power = _power_tables(len(data))[0]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_TABLES[table][data] * power[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever
    they stand and in whichever block."""
    inverse = _power_tables(len(sums) - 1)[1]
    found = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    count = len(words) - length + 1
    found = np.zeros(max(count, 0), dtype=np.uint64)
    if count > 0:
        for i in range(length):
            found = mix(found * np.uint64(_BASE) + words[i : i + count])
    return found


def add_text_columns(df: DataFrame, text: str, compute: Callable[[pa.Array], Sequence[np.ndarray]], added: str) -> DataFrame:
    """``df`` with columns computed from whole texts, ``added`` naming and
    typing them (``"words long, topic int"``).  ``compute`` maps one Arrow
    batch's texts to an array for each.  A column of the same name that
    ``df`` already has is replaced."""
    new = StructType.fromDDL(added)
    kept = df.drop(*new.names)
    schema = StructType(kept.schema.fields + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(x, type=t) for x, t in zip(compute(batch.column(at)), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=schema.names)

    return kept.mapInArrow(run, schema)
