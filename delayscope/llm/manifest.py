"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a last tree.  The leaves lie in order, so the nodes of a level stand
at fixed distances: lag and lead columns bring each node its siblings, and the
row of a node's first child holds its digest.  Several levels are built in one
sorted pass over blocks of leaves; the blocks' tops are the next pass's leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.links import stored
from delayscope.llm.ordered import numbered

#: Digests beside a node on its way up, in order: those before and after it.
STEP = "struct<before:string,after:string>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256, in hex, of a row's values.  Each is written as its UTF-8 length,
    a colon and its text, or as ``-`` if NULL, so no two rows read alike."""

    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's ``digest`` leads to along its ``path``."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings along a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def tree_paths(leaves: DataFrame, arity: int = 2, levels: int = 10) -> DataFrame:
    """``leaves`` with the ``path`` to the ``root`` of their tree.

    ``leaves`` hold ``tree`` (never NULL), ``position`` (gapless from 0), ``n``
    (leaves of the tree) and ``digest``.  While a level has several nodes, each
    ``arity`` consecutive ones, and what is left at the end, become the digest
    of their joined digests.  A lone leaf is its own root.  One pass builds
    ``levels`` levels over blocks of ``arity ** levels`` leaves.
    """
    width = arity**levels
    block = Window.partitionBy("tree", "block").orderBy("position")
    nodes = leaves.withColumns({"block": F.floor(F.col("position") / width), "node": F.col("digest")})
    for level in range(levels):
        apart = arity**level
        slot = F.floor(F.col("position") / apart) % arity
        # Beyond the end of a run there is no row and so no sibling.
        before = [F.when(slot >= d, F.lag("node", d * apart).over(block)) for d in range(arity - 1, 0, -1)]
        after = [F.when(slot + d < arity, F.lead("node", d * apart).over(block)) for d in range(1, arity)]
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        nodes = nodes.withColumn(f"step{level}", F.when((F.col("n") > apart) & (F.col("position") % apart == 0), siblings))
        parent = F.when(F.col("position") % (apart * arity) == 0, F.sha2(F.concat("node", f"step{level}.after"), 256))
        nodes = nodes.withColumn("node", F.when(F.col("n") > apart, parent).otherwise(F.col("node")))
    upto = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumns({name: F.last(name, ignorenulls=True).over(upto) for name in ["node", *[f"step{level}" for level in range(levels)]]})
    path = F.filter(F.array(*[f"step{level}" for level in range(levels)]), lambda step: step.isNotNull())
    climbed = stored(nodes.select(*leaves.columns, "block", F.col("node").alias("root"), path.alias("path")))
    if climbed.where(F.col("n") > width).isEmpty():
        return climbed.drop("block")
    tops = climbed.where(F.col("position") % width == 0).select("tree", F.col("block").alias("position"), F.ceil(F.col("n") / width).alias("n"), F.col("root").alias("digest"))
    above = tree_paths(tops, arity, levels).select("tree", F.col("position").alias("block"), F.col("path").alias("above"), "root")
    return climbed.drop("root").join(above, ["tree", "block"]).withColumn("path", F.concat("path", "above")).drop("block", "above")


def dataset_manifest(leaves: DataFrame, group: str, order: str, arity: int = 2, levels: int = 10) -> DataFrame:
    """Vouch for rows given as ``leaf`` digests: the ``subroot`` of each
    ``group``, the ``root`` of all, and each row's ``path`` to it.

    Leaves stand by ``order``, groups by value, NULL first; rows equal in
    ``order`` stand by digest, so the roots depend on the rows alone.  Other
    columns are kept, but for ``tree``, ``position``, ``n``, ``digest``,
    ``block``, ``node``, ``part`` and ``step0`` to ``step9``, which must not
    occur.  An empty table has no root and gives no rows.
    """
    # A mark before each value keeps their order and leaves the empty text to NULL.
    marked = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))).withColumn("digest", F.col("leaf"))
    own = tree_paths(numbered(marked, "tree", [order, "digest"]), arity, levels).withColumnRenamed("root", "subroot").drop("position", "n", "digest")
    own = stored(own)
    tops = own.groupBy("tree").agg(F.first("subroot").alias("digest")).select(F.col("tree").alias("member"), F.lit("").alias("tree"), "digest")
    above = tree_paths(numbered(tops, "tree", ["member"]), arity, levels).select(F.col("member").alias("tree"), F.col("path").alias("above"), "root")
    return own.join(above, "tree").withColumn("path", F.concat("path", "above")).drop("tree", "above")
