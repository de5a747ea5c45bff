"""From raw documents to a shuffled training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept.  ``run`` stores every stage's result as Parquet in
the shared work folder, so a lost executor never sets the run back further than
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.llm.columns import set_aside
from delayscope.llm.decontaminate import benchmark_overlap
from delayscope.llm.mixing import STANDARD_POWER, sample_mix, tempered_targets, with_topics
from delayscope.llm.quality import fit_importance, select_documents
from delayscope.llm.shards import shuffle_into_shards
from delayscope.llm.similar import similar_documents
from delayscope.session import load_table, new_work_dir


#: Columns that the stages work with.  Others only travel along.
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble the corpus at large more than its good part."""
    model = fit_importance(docs, load_table(spark, data_dir, "labels"))
    return set_aside(docs, KNOWN, lambda d: select_documents(d, model).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates:
    80 % of five-word shingles in common."""
    classes = similar_documents(docs, percent=80, length=5)
    first = classes.where("doc_id = component_id").select("doc_id")
    return set_aside(docs, KNOWN, lambda d: d.join(first, "doc_id", "left_semi"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    overlap = benchmark_overlap(docs, load_table(spark, data_dir, "benchmark"))
    hit = overlap.where("n_hit > 0").select("doc_id")
    return set_aside(docs, KNOWN, lambda d: d.join(hit, "doc_id", "left_anti"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics gain weight."""

    def mix(known: DataFrame) -> DataFrame:
        counted = with_topics(known)
        return sample_mix(counted, tempered_targets(counted, ["source", "lang", "topic"], STANDARD_POWER))

    return set_aside(docs, KNOWN, mix)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents uniformly into 16 shards of equal length."""
    return shuffle_into_shards(docs, shards=16)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = new_work_dir(spark, "corpus")
    docs = load_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage{number}")
        docs = spark.read.parquet(f"{folder}/stage{number}")
    return docs
