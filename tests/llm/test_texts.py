"""Operators on texts against brute-force versions."""

from __future__ import annotations

import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from delayscope.llm import decontaminate, mixing, quality, repeats, shards, similar, suffixes, token_files
from tests.llm.tables import documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(0)
    for _ in range(100):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(0, 80)).astype(np.uint8)
        raw = text.tobytes()
        assert suffixes.suffix_array(text, 100).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_strings_are_cut(table, rows, crowd):
    seen, starts = set(), set()
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                starts.add((doc_id, i))
            seen.add(raw[i : i + 100])
    found = repeats.repeated_strings(table, crowd=crowd).collect()
    assert {(r["doc_id"], r["at"] + i) for r in found for i in range(r["size"])} == starts


def test_text_without_repeats(table, rows, empty):
    found = {r["doc_id"]: r for r in repeats.without_repeats(table).collect()}
    for doc_id, text in rows:
        raw, row = (text or "").encode(), found[doc_id]
        edges = [0, *(e for r in row["removed"] for e in (r["begin"], r["end"])), len(raw)]
        assert bytes(row["kept"]) == b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
    assert repeats.without_repeats(empty).count() == 0


@pytest.mark.parametrize(("percent", "length"), [(85, 4), (80, 5)])
def test_similar_documents(table, rows, empty, percent, length):
    sets, root = {}, {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(length, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
        root[doc_id] = doc_id
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(table, percent, length).collect()}
    assert found == {d: (len(sets[d]), root[d]) for d in sets}
    assert similar.similar_documents(empty).count() == 0


def test_meetings_are_counted_alike(monkeypatch):
    rng = np.random.default_rng(6)
    cell, part, node = (rng.integers(0, n, 900) for n in (4, 12, 15))
    cell, part, node = np.unique(np.stack([cell, part, node]), axis=1)
    order = np.lexsort((rng.random(len(cell)), cell))
    cell, part, node = cell[order], part[order], node[order]
    cuts, found = np.searchsorted(cell, np.arange(5)), []
    for small in (0, 10_000):
        monkeypatch.setattr(similar, "SMALL_CELL", small)
        counts = {}
        for rows in similar._meetings(part, node, cuts):
            for i, j, n in zip(*rows):
                key = (cell[i], *sorted((node[i], node[j])))
                counts[key] = counts.get(key, 0) + n
        found.append(counts)
    members = {}
    for c, p, n in zip(cell, part, node):
        members.setdefault((c, n), set()).add(p)
    wanted = {(c, n, m): len(a & b) for (c, n), a in members.items() for (d, m), b in members.items() if c == d and n < m and a & b}
    assert found[0] == found[1] == wanted


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_linked_sets_meet_often_enough(percent):
    rng = np.random.default_rng(percent)
    common = np.sort(rng.integers(0, 500, 60).astype(np.uint64))
    rank = rng.permutation(len(common))
    linked = 0
    for _ in range(4000):
        both, one, other = (rng.integers(0, n) for n in (200, 30, 30))
        values = rng.choice(1000, both + one + other, replace=False).astype(np.uint64)
        sets = np.sort(values[: both + one]), np.sort(np.r_[values[:both], values[both + one :]])
        if not both or 100 * both < percent * len(values):
            continue
        linked += 1
        bounds = np.r_[0, np.cumsum([len(s) for s in sets])]
        first, owner = similar.rarest(np.concatenate(sets), bounds, percent, common, rank)
        met = len(np.intersect1d(first[owner == 0], first[owner == 1]))
        assert met >= similar.shared_at_least(np.array(len(sets[0])), np.array(len(sets[1])), percent) >= 1
    assert linked


def test_common_template_brings_no_documents_together(spark):
    """Documents that share two thirds of their words but never link."""
    template, made = [f"t{i}" for i in range(200)], []
    for i in range(1200):
        own = iter(range(100))
        made.append((i, " ".join(w if n % 40 < 27 else f"d{i}x{next(own, 0)}" for n, w in enumerate(template + template[:100]))))
    documents = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    common = similar._common_shingles(similar._described(documents, 4))
    members = similar._shingle_members(documents, 4, 85, common)
    assert members.groupBy("part").count().where("count > 1").count() == 0
    assert members.select("node").distinct().count() == 1200


def test_benchmark_overlap(spark, table, rows, empty):
    items = [(1, rows[30][1]), (2, "a b"), (3, "a b"), (4, None), (5, ""), (6, "zz " * 12)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item, text in items:
        n = min(10, len(words(text)))
        for i in range(len(words(text)) - n + 1 if n else 0):
            windows.setdefault(tuple(words(text)[i : i + n]), set()).add(str(item))
    wanted = {}
    for doc_id, text in rows:
        own, hit, ids = words(text), set(), set()
        for run, owners in windows.items():
            for i in range(len(own) - len(run) + 1):
                if tuple(own[i : i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    ids |= owners
        wanted[doc_id] = (len(own), len(hit), sorted(ids))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_overlap(table, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == wanted
    assert decontaminate.benchmark_overlap(empty, benchmark).count() == 0
    assert decontaminate.benchmark_overlap(table, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_ids_survive_coding():
    rng = np.random.default_rng(3)
    for n in (1, 15, 40_000, 600_000):
        ids = (rng.pareto(0.7, n) * 3).clip(0, 4_000).astype(np.uint32)
        table = token_files.FrequencyTable.from_counts(np.bincount(ids))
        stream, checkpoints = token_files.encode_block(ids, table)
        crc32 = zlib.crc32(ids.tobytes())
        assert (token_files.decode_block(stream, checkpoints, n, crc32, table) == ids).all()
        with pytest.raises(ValueError):
            token_files.decode_block(stream, checkpoints, n, crc32 ^ 1, table)


@needs_tokenizer
def test_token_files_hold_the_tokenizers_ids(spark, table, rows, work_dir):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    token_files.write_token_files(table, f"{work_dir}/tokens", TOKENIZER)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{work_dir}/tokens").collect()}
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[doc_id]["ids"], dtype="<u4").tolist() == ids and found[doc_id]["start"] == start
        start += len(ids)


def test_shards_are_exact_and_repeatable(table, rows, empty):
    found = shards.shuffle_into_shards(table, shards=7, rows_per_block=20).toPandas()
    assert sorted(found.doc_id) == sorted(d for d, _ in rows)
    sizes = found.groupby("shard").slot.agg(["count", "nunique", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["nunique"] == sizes["max"] + 1).all()
    again = shards.shuffle_into_shards(table.repartition(5), shards=7, rows_per_block=20).toPandas()
    assert found.sort_values("doc_id")[["shard", "slot"]].to_numpy().tolist() == again.sort_values("doc_id")[["shard", "slot"]].to_numpy().tolist()
    assert shards.shuffle_into_shards(empty).count() == 0


def test_communication_matrix_sums():
    matrix = shards.communication_matrix(np.array([5, 0, 9]), np.array([4, 4, 6]), 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 9] and matrix.sum(axis=0).tolist() == [4, 4, 6]


@pytest.mark.parametrize("good, bad, n", [(3, 4, 5), (40, 7, 20), (9, 300, 150), (5, 5, 10), (0, 6, 3)])
def test_draws_follow_the_hypergeometric_law(good, bad, n):
    counts = [np.full(40_000, x) for x in (good, bad, n)]
    found = np.bincount(shards.hypergeometric(np.random.default_rng(3), *counts), minlength=good + 1) / 40_000
    law = [math.comb(good, k) * math.comb(bad, n - k) / math.comb(good + bad, n) if k <= n else 0 for k in range(good + 1)]
    assert np.allclose(found, law, atol=0.012)


@pytest.mark.parametrize("unit", [10**6, 10**9, 10**11])
def test_draws_keep_their_spread_in_any_population(unit):
    good, bad, n = 3 * unit, 5 * unit, 2 * unit
    found = shards.hypergeometric(np.random.default_rng(4), *[np.full(40_000, x) for x in (good, bad, n)])
    z = (found - n * 3 / 8) / math.sqrt(n * 3 / 8 * 5 / 8 * (1 - n / (good + bad)))
    assert abs(z.mean()) < 0.02 and abs(z.std() - 1) < 0.02 and abs(np.mean(z < -1) - 0.1587) < 0.01


def test_every_shuffle_is_equally_likely():
    # Blocks of 2 and 1 rows, cells of 1, 1 and 1: the single row goes anywhere.
    found = [shards.communication_matrix(np.array([2, 1]), np.array([1, 1, 1]), seed)[1].argmax() for seed in range(3000)]
    assert np.allclose(np.bincount(found) / 3000, 1 / 3, atol=0.04)


def test_raking_meets_the_targets():
    rng = np.random.default_rng(0)
    members = [np.repeat([0, 1, 2], 4), np.tile([0, 1, 2, 3], 3)]
    targets = [np.array([0.2, 0.3, 0.5]), np.array([0.1, 0.2, 0.3, 0.4])]
    fitted = mixing.rake(rng.random(12) + 0.1, members, targets)
    for value, target in zip(members, targets):
        assert np.allclose(np.bincount(value, weights=fitted), target)


def test_mix_keeps_clashing_columns_and_nulls(spark, empty):
    made = [(i, "some words here", "en" if i % 3 else None, "s1" if i % 5 else "s2", 5) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, tokens long")
    counted = mixing.with_topics(docs)
    mixed = mixing.sample_mix(counted, mixing.tempered_targets(counted, ["source", "lang", "topic"], 0.0)).toPandas()
    share = mixed[mixed.source == "s2"].tokens.sum() / mixed.tokens.sum()
    assert 0.35 < share < 0.65 and set(mixed.tokens) == {3}


def test_tiny_source_does_not_thin_out_the_mix(spark):
    made = [(i, f"s{i % 10}", 100) for i in range(2000)] + [(2000, "tiny", 1)]
    docs = spark.createDataFrame(made, "doc_id long, source string, tokens long")
    targets = mixing.tempered_targets(docs, ["source"], 0.8)
    mixed = mixing.sample_mix(docs, targets).toPandas()
    assert len(mixed) > 1900 and "tiny" in set(mixed.source)
    gaps = mixing.target_gaps(mixing.mixing_weights(docs, targets), targets).toPandas().set_index("value")
    assert gaps.expected["tiny"] < gaps.target["tiny"] and np.allclose(gaps.expected.drop("tiny"), 0.1, atol=1e-3)


def test_every_source_has_its_own_target(spark):
    made = [(i, f"s{i % 300}", "en" if i % 7 else None, 10 + i % 300) for i in range(6000)]
    docs = spark.createDataFrame(made, "doc_id long, source string, lang string, tokens long")
    targets = mixing.tempered_targets(docs, ["source", "lang"], 0.8)
    assert targets["source"].count() == 300
    few, many = (mixing.mixing_weights(docs, targets, few=n).toPandas().fillna("").sort_values(["_0", "_1"]) for n in (10_000, 0))
    assert len(few) == len(many) and np.allclose(few.keep, many.keep, atol=1e-7)
    gaps = mixing.target_gaps(mixing.mixing_weights(docs, targets), targets).toPandas()
    assert np.abs(gaps.expected - gaps.target).max() < 1e-3


def test_quality_keeps_texts_like_the_good_ones(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["tree", "river", "stone", "cloud"] if i % 4 else ["buy", "now", "tree", "win"], 60)) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 800, 3)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.select_documents(docs, quality.fit_importance(docs, labels)).where("kept").collect()}
    good = {i for i in range(800) if i % 4}
    assert len(good & kept) > 0.97 * len(good) and len(kept - good) < 20


def test_quality_tells_phrases_of_the_same_words_apart(spark):
    rng = np.random.default_rng(2)
    good, bad = ["act now", "free tree", "buy river"], ["now act", "tree buy", "river free"]
    texts = [" ".join(rng.choice(good if i % 2 else bad, 40)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 600, 3)], "doc_id long, quality int, toxic int")
    kept = [r["doc_id"] for r in quality.select_documents(docs, quality.fit_importance(docs, labels)).where("kept").collect()]
    assert len(kept) > 250 and np.mean(np.array(kept) % 2) > 0.95
