"""Token-id files compressed with a static range asymmetric numeral system.

All documents are tokenised and their ids counted once; that one frequency
table then codes every block.  A block holds whole documents, and many lanes
code its ids side by side into one stream of 32-bit words.  Blocks are
independent; inside a block, checkpoints let decoding begin at several places,
and a checksum guards the ids.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.spans import LOWER, byte_sums, span_hashes, text_blocks, word_spans
from delayscope.session import load_table, new_work_dir

#: Frequencies add up to 2^SCALE; lane states stay in [2^31, 2^63).
SCALE = 20
LANES = 4096
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 128


@dataclass(frozen=True)
class FrequencyTable:
    """Scaled frequency and running start of every id, and the id of each slot."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to ``2^SCALE``; every id that occurs keeps a slot."""
        size, used = 1 << SCALE, counts > 0
        scaled = np.where(used, np.maximum(1, np.floor(counts / max(counts.sum(), 1) * (size - used.sum()))), 0).astype(np.int64)
        if used.any():
            scaled[np.argmax(scaled)] += size - scaled.sum()
        start = np.r_[0, np.cumsum(scaled)[:-1]]
        return cls(scaled.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), scaled))


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = LANES) -> tuple[bytes, bytes]:
    """Code ids into a word stream.  Returns the words and the checkpoints:
    for every few steps the place in the stream and all lane states, the first
    being where decoding begins."""
    lanes = max(1, min(lanes, len(ids) // 16))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, 1 << 31, dtype=np.uint64)
    written, words, checkpoints = 0, [], []
    for step in range(steps - 1, -1, -1):
        symbols = ids[step * lanes : (step + 1) * lanes]
        frequency, start = table.frequency[symbols], table.start[symbols]
        x = state[: len(symbols)]
        full = x >= frequency << np.uint64(63 - SCALE)
        words.append(x[full].astype(np.uint32))
        written += len(words[-1])
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // frequency
        state[: len(symbols)] = (whole << np.uint64(SCALE)) + (x - whole * frequency) + start
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((written, state.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, dtype=np.uint32)
    marks = [np.r_[np.uint64(written - at), states] for at, states in reversed(checkpoints)]
    return stream.tobytes(), np.concatenate(marks).tobytes() if marks else b""


def decode_segment(stream: bytes, checkpoints: bytes, n_ids: int, segment: int, table: FrequencyTable, lanes: int = LANES) -> np.ndarray:
    """Ids between one checkpoint and the next."""
    lanes = max(1, min(lanes, n_ids // 16))
    marks = np.frombuffer(checkpoints, dtype=np.uint64).reshape(-1, lanes + 1)
    words, at, state = np.frombuffer(stream, dtype=np.uint32), int(marks[segment, 0]), marks[segment, 1:].copy()
    first = segment * CHECKPOINT_STEPS * lanes
    ids = np.empty(min(n_ids - first, CHECKPOINT_STEPS * lanes), dtype=np.uint32)
    for begin in range(0, len(ids), lanes):
        x = state[: min(lanes, len(ids) - begin)]
        slot = x & np.uint64((1 << SCALE) - 1)
        symbols = table.symbol[slot]
        x = table.frequency[symbols] * (x >> np.uint64(SCALE)) + slot - table.start[symbols]
        low = np.flatnonzero(x < 1 << 31)
        x[low] = x[low] << np.uint64(32) | words[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
        ids[begin : begin + len(x)] = symbols
    return ids


def decode_block(stream: bytes, checkpoints: bytes, n_ids: int, crc32: int, table: FrequencyTable) -> np.ndarray:
    """All ids of a block; raises if they don't match the checksum."""
    lanes = max(1, min(LANES, n_ids // 16))
    segments = len(checkpoints) // (8 * (lanes + 1))
    ids = np.concatenate([np.zeros(0, np.uint32), *(decode_segment(stream, checkpoints, n_ids, i, table) for i in range(segments))])
    if zlib.crc32(ids.tobytes()) != crc32:
        raise ValueError("token block is damaged: its checksum does not match")
    return ids


class WordTokenizer:
    """Token ids of whole texts, each distinct word encoded once.

    The tokenizer never joins text over white space, so a text's ids are its
    words' ids in order.  A full stop or comma at the end of a word of letters
    is a piece of its own to the tokenizer as well; splitting it off leaves
    fewer distinct words.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        cased, lower = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("Cased WORDS", "cased words"))
        if cased != lower:
            raise ValueError(f"{path} tells capital letters apart; only tokenizers that lower-case can be used")
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        #: Ids that end a word; empty if the vocabulary doesn't mark them.
        self.word_ends = np.zeros(self.tokenizer.get_vocab_size() if suffix else 0, dtype=bool)
        if suffix:
            self.word_ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[int, bytes] = {}
        self.most_words = most_words

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each run of texts: its first row, the ids (as ``self.type``),
        and the bounds of every text's ids."""
        for first, ids, bounds, _ in self.encode_words(texts):
            yield first, ids, bounds[0]

    def encode_words(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]]:
        """As ``encode``, with the bounds of texts in ids and in words, and of
        every white-space word in ids."""
        for first, data, offsets in text_blocks(texts):
            if b"<|" not in data.tobytes():  # special tokens are written in lower case only
                data = LOWER[data]
            marks = _closing_marks(data, offsets)
            starts, ends, bounds = word_spans(data, offsets, own=marks)
            hashes, at, word = np.unique(span_hashes(byte_sums(data), starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > self.most_words:
                self.known.clear()
            pieces = [self.known.get(h) for h in hashes.tolist()]
            missing = [i for i, piece in enumerate(pieces) if piece is None]
            raw = data.tobytes()
            strings = [raw[starts[at[i]] : ends[at[i]]].decode() for i in missing]
            for i, piece in zip(missing, self._encode_words(strings)):
                pieces[i] = self.known[int(hashes[i])] = piece
            sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // self.type.itemsize
            ids = np.frombuffer(b"".join(map(pieces.__getitem__, word.tolist())), dtype=self.type)
            upto = np.r_[0, np.cumsum(sizes[word])]
            begins = np.r_[~marks[starts], True]
            yield first, ids, (upto[bounds], np.r_[0, np.cumsum(begins)][bounds]), upto[begins]


    def _encode_words(self, words: list[str], together: int = 500) -> list[bytes]:
        """Ids of each word.  Words of plain letters are one piece each, so many
        are encoded as one text and cut where a word ends."""
        pieces: list[bytes] = [b""] * len(words)
        plain = [i for i, w in enumerate(words) if w.isascii() and w.isalpha() and w.islower()] if len(self.word_ends) else []
        runs = [plain[i : i + together] for i in range(0, len(plain), together)]
        for run, encoding in zip(runs, self._encode([" ".join(map(words.__getitem__, run)) for run in runs])):
            ids = np.array(encoding.ids, dtype=self.type)
            cuts = (np.flatnonzero(self.word_ends[ids]) + 1) * self.type.itemsize
            raw = ids.tobytes()
            for i, a, b in zip(run, [0, *cuts[:-1].tolist()], cuts.tolist(), strict=True):
                pieces[i] = raw[a:b]
        done = set(plain)
        others = [i for i in range(len(words)) if i not in done]
        for i, encoding in zip(others, self._encode([words[i] for i in others])):
            pieces[i] = array(self.type.char, encoding.ids).tobytes()
        return pieces

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _closing_marks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Full stops and commas between an ASCII letter and white space or the end."""
    lower = data | 32
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    found = (data == ord(".")) | (data == ord(","))
    if not len(data):
        return found
    found[0] = False
    found[1:] &= letter[:-1]
    closed = np.r_[(data[1:] == 32) | (data[1:] - 9 < 5), True]
    closed[offsets[1:][offsets[1:] > 0] - 1] = True
    return found & closed


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with the words it knows."""
    return WordTokenizer(path)


def id_type(tokenizer_path: str) -> np.dtype:
    """16-bit integers if the vocabulary fits them, else 32-bit ones."""
    return tokenizer_at(tokenizer_path).type


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text and the end id, as
    little-endian integers of ``id_type(tokenizer_path)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, ids, bounds in tokenizer_at(tokenizer_path).encode(batch.column("text")):
                raw, size = ids.tobytes(), ids.itemsize
                end = np.array(end_id, dtype=ids.dtype).tobytes()
                rows = [raw[size * a : size * b] + end for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids.slice(first, len(rows)), pa.array(rows, pa.binary())], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def id_counts(tokens: DataFrame, kind: np.dtype) -> np.ndarray:
    """How often every id occurs in ``tokens (ids)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=kind))
            if len(found) > len(counts):
                counts, found = found, counts
            counts[: len(found)] += found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["id"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


_BLOCK = "part int, first_token long, doc_ids binary, lengths binary, n_ids long, stream binary, checkpoints binary, crc32 long"


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Write the ids of all texts in ascending ``doc_id`` order below ``folder``:
    ``blocks`` (one row a block) and ``counts``, the shared frequency table.

    A NULL or empty text has the end id alone.  Rows that repeat an id stay
    separate documents.
    """
    spark = documents.sparkSession
    tokenize(documents, tokenizer_path, end_id).write.option("compression", "zstd").parquet(f"{folder}/ids")
    tokens = spark.read.parquet(f"{folder}/ids")
    kind = id_type(tokenizer_path)
    counts = id_counts(tokens, kind)
    spark.createDataFrame(pa.table({"n": counts})).coalesce(1).write.parquet(f"{folder}/counts")
    table = spark.sparkContext.broadcast(FrequencyTable.from_counts(counts))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype=kind).astype(np.uint32)
            stream, checkpoints = encode_block(ids, table.value)
            lengths = np.array([len(t) // kind.itemsize for t in texts], dtype=np.int64)
            row = [part, done, np.array(doc_ids, dtype=np.int64).tobytes(), lengths.tobytes(), len(ids), stream, checkpoints, zlib.crc32(ids.tobytes())]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _BLOCK_TYPES)], names=_BLOCK_NAMES)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // kind.itemsize
                if held >= BLOCK_TOKENS:
                    yield block()
                    done, held = done + held, 0
                    doc_ids, texts = [], []
        if texts:
            yield block()

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, _BLOCK).write.option("compression", "none").parquet(f"{folder}/blocks")


_BLOCK_NAMES = [c.split()[0] for c in _BLOCK.split(", ")]
_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files: the ids before it
    over all files, and its own as little-endian 32-bit integers."""
    counts = spark.read.parquet(f"{folder}/counts").toPandas()["n"].to_numpy(dtype=np.int64)
    table = spark.sparkContext.broadcast(FrequencyTable.from_counts(counts))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each file part, of which there are as many as tasks wrote.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["n"] for r in sizes)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, first, doc_ids, lengths, n_ids, stream, checkpoints, crc32 = (c[row].as_py() for c in batch.columns)
                raw = decode_block(stream, checkpoints, n_ids, crc32, table.value).tobytes()
                bounds = np.r_[0, np.cumsum(np.frombuffer(lengths, dtype=np.int64))]
                texts = [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(doc_ids, dtype=np.int64)), pa.array(bounds[:-1] + first + before[part]), pa.array(texts, pa.binary())], names=["doc_id", "start", "ids"])

    return blocks.select(*_BLOCK_NAMES).mapInArrow(run, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of the whole ``documents`` table into the shared
    work folder and describe every document as read back from them.  The
    tokenizer file defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    folder = new_work_dir(spark, "tokens")
    write_token_files(load_table(spark, data_dir, "documents"), folder, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = read_token_files(spark, folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
