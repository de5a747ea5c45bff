"""Connected components of items linked by shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_components(memberships: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """Connected components of items, two items being linked when they share a
    key.  Returns ``item, component`` with the smallest item of each component
    as its label.

    Minimum-label propagation over the item-key graph: each round every key
    takes the smallest label among its items and every item the smallest label
    among its keys, until no label changes.  Rounds grow with the chain length
    of the links, not the data.  Both steps are grouped aggregates, so a key
    shared by many items is combined before the shuffle.  Each round's labels
    are checkpointed to the shared checkpoint folder to cut the lineage.
    """
    edges = memberships.select(F.col(item).alias("item"), F.col(key).alias("key")).where(
        F.col("key").isNotNull()
    ).distinct()
    labels = memberships.select(F.col(item).alias("item")).distinct().withColumn("label", F.col("item"))
    labels = labels.checkpoint(eager=True)
    while True:
        key_label = edges.join(labels, "item").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_label, "key").groupBy("item").agg(F.min("key_label").alias("best"))
        updated = (
            labels.join(via_keys, "item", "left")
            .select("item", F.least(F.col("label"), F.coalesce(F.col("best"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "item").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels.select(F.col("item").alias(item), F.col("label").alias("component"))
