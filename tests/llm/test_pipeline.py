"""The whole way from raw documents to shards, on made-up texts."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    good, bad = ([f"{kind}{i}" for i in range(60)] for kind in ("calm", "spam"))
    passage = " ".join(f"question{i}" for i in range(12))
    texts = [" ".join(rng.choices(bad if i % 5 == 0 else good, k=80)) for i in range(600)]
    copies = {i for i in range(600) if i % 5 == 1 and i < 200}
    quoting = {i for i in range(600) if i % 5 == 2 and i < 100}
    for i in copies:
        texts[i] = texts[1]
    for i in quoting:
        texts[i] += " " + passage
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(0, 600, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(found.doc_id)
    clean = {i for i in range(600) if i % 5} - copies - quoting
    assert len(kept) == len(found) and not kept & quoting and len(kept & copies) <= 1
    assert sum(i % 5 == 0 for i in kept) <= 6 and len(kept & clean) > len(clean) / 2
    assert all(texts[i] == text for i, text in zip(found.doc_id, found.text))
    sizes = found.groupby("shard").slot.agg(["count", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["count"] == sizes["max"] + 1).all()
