"""Extra columns, missing ids and unsuitable tokenizers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from delayscope.llm import chat, shards, token_files

corpus_pipeline = pytest.importorskip("corpus_pipeline")
CLASHING = ("keep", "_0", "tokens", "topic", "kept", "log_weight", "_order", "_block", "a.b")


@pytest.fixture(scope="module")
def documents(spark):
    made = [(i, f"plain words number {i} " * (1 + i % 30), "en" if i % 3 else None, f"s{i % 4}", 5) for i in range(300)] + [(300, None, None, None, None), (301, "", "en", "s1", 0)]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long").select(
        "*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")).alias(c) for c in CLASHING]
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "plain words number 7 plain words number 7 plain words number 7"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_keep_extra_columns(spark, documents, tables, name, stage):
    found = stage(spark, documents, tables)
    assert found.columns[: len(documents.columns)] == documents.columns
    rows = found.select(*[F.col(f"`{c}`") for c in documents.columns]).collect()
    wanted = {r["doc_id"]: r for r in documents.collect()}
    assert rows and len({r["doc_id"] for r in rows}) == len(rows) and all(r == wanted[r["doc_id"]] for r in rows)
    assert stage(spark, documents.limit(0), tables).count() == 0


def test_shards_keep_extra_columns(documents):
    found = shards.shuffle_into_shards(documents.withColumn("slot", F.lit("old")), shards=3)
    assert found.columns == [*documents.columns, "shard", "slot"] and found.where("_order = concat('_order of ', doc_id)").count() == 302


def test_turns_without_a_conversation_id(spark):
    turns = spark.createDataFrame([(None, 0, "user", "a"), (1, 0, "user", "b"), (None, 1, None, None)], "conv_id long, turn long, role string, text string").coalesce(1)
    assert {r["conv_id"]: r["n_turns"] for r in chat.conversation_digests(turns).collect()} == {None: 2, 1: 1}


def test_tokenizers_that_keep_capitals_are_refused(tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    made = tokenizers.Tokenizer(tokenizers.models.WordLevel({"cased": 0, "words": 1, "?": 2}, "?"))
    made.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    made.save(os.path.join(tmp_path, "cased.json"))
    with pytest.raises(ValueError, match="capital"):
        token_files.WordTokenizer(os.path.join(tmp_path, "cased.json"))
