"""Connected components of a link table, and row groups read from a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.session import materialize, new_work_dir


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``: the smallest
    node reachable by links.

    Every round a node takes the smallest label among its neighbours, then the
    label of its label, which halves long chains.  Both steps are joins and
    grouped minima, combined before the shuffle, so a node with very many
    links is no single task's work.  Labels are checkpointed each round.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where(F.col("a") != F.col("b")).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("beyond"))
        labels = materialize(
            lowered.join(roots, lowered["new"] == roots["root"], "left").select("node", "old", F.least("new", F.coalesce("beyond", "new")).alias("component"))
        )
        if not labels.where(F.col("old") != F.col("component")).limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared work folder and read back.  Large
    tables take less room this way than as a checkpoint, which isn't compressed,
    and later steps read only the columns they use."""
    table = f"{new_work_dir(rows.sparkSession, 'rows')}/table"
    rows.write.parquet(table)
    return rows.sparkSession.read.parquet(table)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup a partition that is sorted by ``keys`` (integers, never NULL):
    yields tables holding only complete groups, with the bounds of the groups.
    Holds one batch and one group at a time."""

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), dtype=bool)
        for key in keys:
            column = table.column(key).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        if held:
            joint = pa.concat_tables([held[-1].slice(len(held[-1]) - 1), table.slice(0, 1)])
            if not len(bounds(joint)):
                cuts = bounds(table)
                if not len(cuts):
                    held.append(table)
                    continue
                held.append(table.slice(0, cuts[-1]))
                table = table.slice(cuts[-1])
            ready = pa.concat_tables(held)
            yield ready, np.r_[0, bounds(ready), len(ready)]
            held = []
        cuts = bounds(table)
        if len(cuts):
            ready = table.slice(0, cuts[-1])
            yield ready, np.r_[0, bounds(ready), len(ready)]
            table = table.slice(cuts[-1])
        held = [table]
    if held:
        ready = pa.concat_tables(held)
        yield ready, np.r_[0, bounds(ready), len(ready)]
