"""The manifest against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from delayscope.llm import manifest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def grown(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the siblings before and after it on every level."""
    paths, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), arity):
            run = nodes[i : i + arity]
            for k in range(len(run)):
                for leaf in members[i + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            joined.append(sum(members[i : i + arity], []))
        nodes, members = above, joined
    return nodes[0], paths


@pytest.mark.parametrize(("arity", "levels"), [(2, 10), (2, 2), (3, 1)])
def test_manifest_is_the_tree_of_all_rows(spark, arity, levels):
    made = [(i * 7 % 101, "a", f"text {i}") for i in range(29)] + [(i, None, None) for i in range(5)] + [(3, "", "lone"), (None, "b", "x"), (1, "b", "x"), (1, "b", "x"), (1, "b", "y")]
    rows = spark.createDataFrame(made, "id long, lang string, extra string").repartition(4)
    found = manifest.dataset_manifest(rows.withColumn("leaf", manifest.row_digest("id", "lang", "extra")), "lang", "id", arity, levels)
    found = found.withColumn("again", manifest.fold(F.col("leaf"), F.col("path"))).withColumn("proof", manifest.path_digest(F.col("path"))).collect()

    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in made:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(written, row))))
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: grown([leaf for *_, leaf in sorted(groups[g])], arity) for g in order}
    root, above = grown([trees[g][0] for g in order], arity)
    wanted = [
        (leaf, trees[g][0], root, digest(*[a + b for a, b in path + above[i]]))
        for i, g in enumerate(order)
        for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1])
    ]
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == sorted(wanted)
    assert all(r["again"] == root for r in found) and {r["extra"] for r in found} == {m[2] for m in made}


def test_manifest_of_nothing(spark):
    rows = spark.createDataFrame([], "id long, lang string, leaf string")
    assert manifest.dataset_manifest(rows, "lang", "id").count() == 0


def test_changed_leaf_leads_elsewhere(spark):
    rows = spark.range(20).withColumn("lang", F.lit("x")).withColumn("leaf", manifest.row_digest("id"))
    found = manifest.dataset_manifest(rows, "lang", "id")
    assert found.where(manifest.fold(manifest.row_digest(F.col("id") + 1), F.col("path")) == F.col("root")).count() == 0
