"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

from delayscope.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def grown(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        children = sum(len(n) == len(node) + 1 for n in below)
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, len(leaves), saved, digest))
    return found


def test_trie_of_short_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "RUN", 2)
    monkeypatch.setattr(prefixes, "IDS_TOGETHER", 8)
    rng = random.Random(4)
    # Made-up turns over few texts, so that conversations share openings.
    texts = [("user", "a b"), ("user", " x  y\tz"), ("assistant", ""), ("a", "ssistant")]
    made = {c: [texts[min(rng.randrange(9), 3)] for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 45]))] for c in range(60)}
    made |= {100 + i: made[5] for i in range(12)} | {200: [], 201: []}
    rows = [(c, i if i else None, r or None, t or None) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prefixes.trie_with_digests(table, spark.createDataFrame([(200,), (201,), (3,)], "conv_id long")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == grown(made)


def test_trie_without_ids_or_rows(spark):
    table = spark.createDataFrame([(None, 0, "user", "a"), (None, None, "user", "b"), (7, 0, "user", "b"), (7, 0, "user", "b")], SCHEMA)
    found = {(r["conv_id"], r["depth"]): (r["n_convs"], r["n_leaves"]) for r in prefixes.trie_with_digests(table).collect()}
    assert found == {(7, 0): (2, 2), (7, 1): (2, 2), (7, 2): (1, 1), (None, 2): (1, 1)}
    assert prefixes.trie_with_digests(table.limit(0)).count() == 0
