"""Phrase parsing and fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from delayscope.llm import phrases


def levels(data: bytes) -> list[list[int]]:
    names, text, found = np.frombuffer(data, dtype=np.uint8), np.zeros(len(data), dtype=np.int32), []
    while len(names) > 1:
        names, text = phrases.parse(names, text)
        found.append(names.tolist())
    return found


def test_equal_substrings_share_their_inner_phrases():
    rng = np.random.default_rng(1)
    for letters in (2, 4, 26):
        shared = rng.integers(97, 97 + letters, 3000).astype(np.uint8).tobytes()
        one, other = levels(b"some words before" + shared), levels(rng.integers(65, 90, 501).astype(np.uint8).tobytes() + shared + b"!")
        for a, b in zip(one[:4], other[:4]):
            assert len(a) > 30 and repr(a[12:-12])[1:-1] in repr(b)


def test_every_level_is_shorter():
    rng = np.random.default_rng(2)
    texts = [b"a" * 5000, b"ab" * 2500, b"aab" * 999, bytes(range(97, 123)) * 50, rng.integers(0, 256, 5000).astype(np.uint8).tobytes(), b"ab", b"aa"]
    for text in texts:
        sizes = [len(text), *map(len, levels(text))]
        assert sizes[-1] == 1 and all(2 * b <= a for a, b in zip(sizes, sizes[1:]))


def test_fingerprints_do_not_depend_on_neighbours():
    texts = ["", "a", "aa", "ab", "ba", "Étude " * 40, "x" * 70_000, "word " * 9 + "end", "a"]
    together = phrases.fingerprints(pa.array([*texts, None]))
    assert together == [phrases.fingerprints(pa.array([t]))[0] for t in [*texts, ""]]
    assert together[0] == together[-1] and len(set(together)) == len(set(texts))


def test_likeness_follows_the_shared_text(spark):
    rng = np.random.default_rng(3)
    words = ["".join(map(chr, rng.integers(97, 123, 6))) for _ in range(900)]
    text = " ".join(words[:400])
    made = [(text, text, 1.0), (text, "intro " + text, 0.97), (text, " ".join(words[100:500]), 0.6), (text, " ".join(words[450:]), 0.0), ("", None, 1.0), ("", "a", 0.0)]
    table = spark.createDataFrame([(*m, 5) for m in made], "a string, b string, wanted double, fa int")
    found = phrases.with_fingerprints(table, {"a": "fa", "b": "fb"}).select("wanted", phrases.likeness(F.col("fa"), F.col("fb")).alias("found")).collect()
    assert len(found) == len(made) and all(abs(r["wanted"] - r["found"]) < 0.2 for r in found)
    assert [r["found"] == 1 for r in found] == [r["wanted"] == 1 for r in found]
    assert phrases.with_fingerprints(table.limit(0), {"a": "fa"}).count() == 0
