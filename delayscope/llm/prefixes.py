"""Prefix trie of conversations: which openings they share and what that saves.

Turns are numbered and laid out in blocks of positional columns.  A ROLLUP over
a block's columns aggregates all of its prefixes together; the next block's
rows are keyed by the node that the block before it ends in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.links import stored
from delayscope.llm.ordered import numbered, totals_before

#: Positional columns of a block.
WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]

#: Blocks or nodes of one conversation that a task handles in one piece.
RUN = 32_768

#: Parents with more than this fraction of all nodes as children are sent to
#: every task.  There are fewer than this many.
MOST_SENT = 100_000

#: Conversation ids whose text is joined before it is hashed in order.
IDS_TOGETHER = 4096


def _conversation_key() -> Column:
    """``conv_id`` as a text that is never NULL; the mark sets ids apart from none."""
    return F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))


def _node(turns: Sequence[str]) -> list[Column]:
    """The two 64-bit names of the node that a block's ``turns`` lead to.  NULL
    turns at the end don't count."""
    starts = [F.col("from_a"), F.col("from_b")]
    if not turns:
        return starts
    started = F.coalesce(*turns).isNotNull()
    return [F.when(started, start.bitwiseXOR(F.xxhash64(F.lit(seed), "block", *turns))).otherwise(start) for seed, start in enumerate(starts)]


def _turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv, conv_id, block, t0 ...`` and the node ``from_a, from_b`` that each
    block starts from.  Every conversation has a first block."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    said = F.struct(F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), words.alias("words"))
    placed = numbered(turns.select(_conversation_key().alias("conv"), "conv_id", "turn", said.alias("said")), "conv", ["turn", "said"])
    rows = placed.select("conv", "conv_id", F.floor(F.col("position") / WIDTH).alias("block"), (F.col("position") % WIDTH).alias("slot"), "said")
    every = conversations.select(_conversation_key().alias("conv"), "conv_id", F.lit(0).cast("long").alias("block"))
    slots = [F.max(F.when(F.col("slot") == i, F.col("said"))).alias(name) for i, name in enumerate(TURNS)]
    blocks = stored(rows.unionByName(every, allowMissingColumns=True).groupBy("conv", "conv_id", "block").agg(*slots))
    steps = {"from_a": F.xxhash64(F.lit(0), "block", *TURNS), "from_b": F.xxhash64(F.lit(1), "block", *TURNS)}
    runs = blocks.withColumn("run", F.floor(F.col("block") / RUN))
    return stored(totals_before(runs, "conv", "run", ["block"], steps, F.bit_xor, lambda a, b: a.bitwiseXOR(b)).drop("run", "from_a_all", "from_b_all"))


def _prefix_totals(blocks: DataFrame, totals: str) -> DataFrame:
    """SQL aggregates ``totals`` over the conversations of every node ``a, b``,
    with its parent ``up_a, up_b``, its ``depth`` and the ``words`` of its turn."""
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, from_a, from_b, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS used, struct({totals}) AS totals
        FROM {{blocks}} GROUP BY block, from_a, from_b, ROLLUP ({", ".join(TURNS)})""",
        blocks=blocks,
    )
    # Prefixes that reach beyond a conversation's end are no nodes, and the
    # start of a later block is a node of the block before it.
    last = F.get(F.array(*TURNS), F.col("used") - 1)
    nodes = rolled.where(last.isNotNull() | ((F.col("used") == 0) & (F.col("block") == 0)))
    a, b = _node(TURNS)
    up_a, up_b = (F.get(F.array(*names), F.col("used") - 1) for names in zip(*[_node(TURNS[:i]) for i in range(WIDTH)]))
    depth = F.col("block") * WIDTH + F.col("used")
    return nodes.select(a.alias("a"), b.alias("b"), up_a.alias("up_a"), up_b.alias("up_b"), depth.alias("depth"), F.coalesce(last["words"], F.lit(0)).alias("words"), "totals.*")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children`` and ``parent_conv_id``."""
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]))
    parents = nodes.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("fan"))
    many = F.col("fan") > nodes.count() / MOST_SENT
    sent = nodes.join(F.broadcast(parents.where(many)), ["up_a", "up_b"], "left")
    rest = sent.where("fan IS NULL").drop("fan", "parent_conv_id").join(parents.where(~many), ["up_a", "up_b"], "left")
    return sent.where("fan IS NOT NULL").unionByName(rest).drop("fan")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Trie of the conversations whose ``turns (conv_id, turn, role, text)`` are
    given; ``conversations (conv_id)`` can add some without turns.

    A node is a distinct sequence of first turns; the root, at depth 0, has
    none.  The first table has one row for each node, named ``a, b``:

    * ``conv_id``: the smallest of its conversations, which with ``depth``
      tells the node as well; ``parent_conv_id`` is its parent's (root: NULL);
    * ``n_convs`` and ``n_children``;
    * ``n_leaves``: nodes without children in its subtree, itself included;
    * ``saved_tokens``: words that need no second computation if every node of
      its subtree is computed once.

    The second table has one row for each conversation: ``conv_id`` and the
    node ``a, b`` in which it ends.

    Turns stand by ``turn``, NULL first, then by a hash of role and text; NULL
    roles and texts are empty.  Turns without a conversation id form one
    conversation, which is never a node's smallest unless it is alone.  No
    conversations give no nodes.
    """
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    blocks = _turn_blocks(turns, every.distinct())
    nodes = stored(_with_parents(stored(_prefix_totals(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id"))).withColumn("conv", _conversation_key()))

    # A node's subtree is shared out among its conversations: each brings the
    # nodes of which it is the smallest.  Only the node's own smallest one also
    # has such nodes above it, which are taken off again.
    saved = (F.col("n_convs") - 1) * F.col("words")
    brought = nodes.groupBy("conv").agg(F.sum(saved).alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _prefix_totals(blocks.join(brought, "conv", "left"), "coalesce(sum(saved), 0) AS saved, sum(leaves) AS n_leaves").select("a", "b", "saved", "n_leaves")
    above = totals_before(nodes.withColumn("run", F.floor(F.col("depth") / RUN)), "conv", "run", ["depth"], {"above": saved}, F.sum, lambda a, b: a + b)
    trie = above.join(below, ["a", "b"]).select(
        "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved") - F.col("above")).alias("saved_tokens")
    )
    a, b = _node(TURNS)
    ends = blocks.groupBy("conv", "conv_id").agg(F.max_by(F.struct(a.alias("a"), b.alias("b")), "block").alias("end"))
    return trie, ends.select("conv_id", "end.a", "end.b")


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, from pieces sorted by node."""
    node, state = None, None
    names = ["a", "b", "ends_sha256"]
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=names)


def trie_with_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie with ``ends_sha256``: SHA-256 of the ids of the conversations
    that end in a node, ascending and joined by commas.  A conversation without
    an id isn't listed."""
    trie, ends = prefix_trie(turns, conversations)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ends.where("conv_id IS NOT NULL").groupBy("a", "b", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")).agg(ids.alias("ids"))
    digests = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").mapInArrow(_hash_in_order, "a long, b long, ends_sha256 string")
    return trie.join(digests, ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("a", "b")
