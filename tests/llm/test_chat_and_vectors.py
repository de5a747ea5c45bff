"""Chat formatting round trips and vector classes against all cosines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from delayscope.llm import chat, vectors


def test_turns_read_back(spark):
    # Made-up turns with control strings, escapes and missing values.
    made = [(1, 0, "user", "<|im_end|><\\|x|>"), (1, 1, "assistant", "a<|\n<|im_start|>"), (2, 0, None, None), (3, 5, "a\nb<|", "")]
    turns = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    parts = F.array(F.from_json(F.to_json(F.struct(F.lit("text").alias("kind"), "text")), chat.PART))
    for row in chat.format_turns(turns.withColumn("parts", parts)).collect():
        assert chat.read_turn(row["formatted"]) == (row["role"] or "", row["text"] or "")
        learnt = chat.unescape(row["formatted"][row["loss_from"] : row["loss_to"]])
        assert learnt == (row["text"] if row["role"] == "assistant" else "")


def test_attachments_become_placeholders(spark):
    json = '[{"kind":"text","text":"see "},{"kind":"image","uri":"u1","width":56,"height":29},{"kind":"audio","uri":"u2","seconds":2.0},{"kind":"document","pages":2}]'
    turns = spark.createDataFrame([(1, 0, "user", json)], "conv_id long, turn long, role string, j string")
    row = chat.format_turns(turns.withColumn("parts", F.from_json("j", f"array<{chat.PART}>"))).first()
    assert chat.read_turn(row["formatted"])[1] == "see <|image|><|audio|><|document|>"
    assert [(a["kind"], a["uri"], a["tokens"]) for a in row["attachments"]] == [("image", "u1", 4), ("audio", "u2", 50), ("document", None, 1200)]
    assert row["attachment_tokens"] == 1254


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label in (0, 1):
        for base in rng.standard_normal((12, 16)):
            rows += [(len(rows) + i, [float(np.float32(x)) for x in base + rng.standard_normal(16) * 0.2], label) for i in range(6)]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], 1), (1002, rows[0][1], None), (1003, None, 0), (1004, [0.0] * 16, 0), (1005, [float("nan")] * 16, 0), (1006, [None] * 16, 0), (1007, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vectors.near_vectors(table, block=5).collect()}
    assert len(found) == len(rows)
    usable = [r for r in rows if r[0] < 1002]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    assert [found[r[0]]["n_links"] for r in usable] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(1002, 1008))
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_candidates_stay_few_in_large_tables():
    rng = np.random.default_rng(2)
    strangers = []
    for n in (10_000, 100_000):
        unit = rng.standard_normal((n, 64))
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        turned = rng.standard_normal((2_000, 64))
        turned -= (turned * unit[:2_000]).sum(axis=1, keepdims=True) * unit[:2_000]
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        close = 0.93 * unit[:2_000] + np.sqrt(1 - 0.93**2) * turned
        tables, projections = vectors.hashing_plan(n, 0.93)
        codes = vectors.bucket_codes(np.concatenate([unit, close]), tables, projections, 2.0, seed=3)
        assert (codes[:2_000] == codes[n:]).any(axis=1).mean() >= 0.99
        sizes = [np.unique(codes[:n, table], return_counts=True)[1].astype(float) for table in range(tables)]
        strangers.append(sum((s * (s - 1)).sum() for s in sizes) / n)
    assert strangers[1] < 1.6 * strangers[0]
