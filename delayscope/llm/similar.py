"""N-gram Jaccard join: classes of documents with nearly equal word shingles.

Overlap counts come from products of blocks of the sparse document by shingle
matrix.  Which documents have to share a block follows from bounds on the sizes
of their sets: sets this similar share one of their few rarest shingles, so
documents meet only there, and text that many documents have in common brings
none of them together.  How often a pair meets there tells whether it can be
linked, before any text is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.links import link_components, stored, whole_groups
from delayscope.llm.spans import LOWER, byte_sums, mix, shingles, span_hashes, text_blocks, word_spans
from delayscope.session import load_table, materialize

#: Documents whose overlaps one matrix product counts.
BLOCK = 256

#: The most common shingles that are known to every task.  They only order the
#: shingles, so that missing ones cost time, never links.
MOST_COMMON = 1 << 19

#: Buckets of document ids.  Those with texts to compare are sent to every task.
BUCKETS = 1 << 20

#: Nodes whose meetings are counted in one piece, and rows up to which cells are
#: counted together instead of by a matrix product each.
CROWD = 1024
SMALL_CELL = 256


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each run of texts, ascending within a text,
    and the bounds of every text's.  Words are lower-cased (A-Z) and split at
    ASCII white space; a text with fewer words is one shingle."""
    for first, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, bounds = word_spans(data, offsets)
        words = span_hashes(byte_sums(data), starts, ends)
        runs = shingles(words, length)
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= length:
                found = np.sort(runs[a : b - length + 1])
                sets.append(found[np.r_[True, found[1:] != found[:-1]]])
            else:
                sets.append(shingles(words[a:b], b - a) + np.uint64(b - a) if b > a else words[:0])
        yield first, np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])]


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set; equal sets have equal keys."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(values ^ np.uint64(0x5BF03635)))]
    sizes = np.diff(bounds).astype(np.uint64)
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes * np.uint64(0x9E3779B97F4A7C15))


def rarest(values: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set, from rare to common, and their sets.

    Two sets whose intersection is ``percent`` of their union or more share at
    least that part of either, so leaving out one shingle less than that from
    the end of both leaves one in common.  Any order does that if it is the same
    for all sets: shingles that aren't ``common`` (sorted) by hash, then the
    common ones by ``rank``.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.zeros(len(values), dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        place = np.where(common[at] == values, rank[at] + 1, 0)
    order = np.argsort(owner * (len(common) + 1) + place, kind="stable")
    first = sizes + 1 + (-percent * sizes) // 100
    chosen = np.arange(len(values)) - np.repeat(bounds[:-1], sizes) < np.repeat(first, sizes)
    return values[order[chosen]], owner[chosen]


def _described(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, n_shingles, node``: equal sets are one node.  The first row of
    each block of texts also lists the shingles that several of them have, as
    ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in shingle_sets(batch.column("text"), length):
                columns = [
                    batch.column("doc_id").slice(first, len(bounds) - 1),
                    pa.array(np.diff(bounds)),
                    pa.array(_set_keys(values, bounds).view(np.int64)),
                ]
                found, times = np.unique(values, return_counts=True)
                common = [found[times > 1].view(np.int64)] + [None] * (len(bounds) - 2)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(common, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "common"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long, common array<long>")


def _common_shingles(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and the rank of each, common ones last."""
    counts = described.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    rows = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).select("shingle").toArrow()
    found = rows.column("shingle").to_numpy().view(np.uint64)[::-1]
    order = np.argsort(found)
    return found[order], order


def _shingle_members(documents: DataFrame, length: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``part, node``: the rarest shingles of every set, sent once for equal
    sets among a few texts."""
    known = documents.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, bounds in shingle_sets(batch.column("text"), length):
                nodes = _set_keys(values, bounds)
                parts, owner = rarest(values, bounds, percent, *known.value)
                once = np.zeros(len(nodes), dtype=bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                sent = once[owner]
                columns = parts[sent].view(np.int64), nodes[owner[sent]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "node"])

    return documents.select("text").mapInArrow(run, "part long, node long")


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of the shingles that several nodes have, with the smallest of
    these nodes, from rows sorted by part and node.  Keeps one row, not a group."""
    part = pivot = before = None
    shown = False
    for batch in batches:
        if not len(batch):
            continue
        parts, nodes = (batch.column(c).to_numpy() for c in ("part", "node"))
        new = np.r_[parts[0] != part, parts[1:] != parts[:-1]]
        fresh = new | np.r_[nodes[0] != before, nodes[1:] != nodes[:-1]]
        heads = np.flatnonzero(new)
        pivots = np.r_[pivot if pivot is not None else nodes[0], nodes[heads]][np.cumsum(new)]
        member = np.flatnonzero(fresh & ~new)
        # The smallest node is a member too, told once for its part.
        group = np.cumsum(new)[member]
        first = np.r_[True, group[1:] != group[:-1]] if len(member) else np.zeros(0, dtype=bool)
        if len(member) and group[0] == 0 and shown:
            first[0] = False
        told = member[first]
        rows = np.r_[member, told]
        columns = parts[rows], pivots[rows], np.r_[nodes[member], pivots[told]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "pivot", "node"])
        last = int(np.cumsum(new)[-1])
        shown = bool((group == last).any()) or (last == 0 and shown)
        part, pivot, before = parts[-1], pivots[-1], nodes[-1]


def _overlaps(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Intersection sizes of all pairs of sets: the product of their incidence
    matrix, over the shingles that several sets have, with its transpose."""
    order = np.argsort(values, kind="stable")
    new = np.r_[True, values[order[1:]] != values[order[:-1]]]
    column = np.empty(len(values), dtype=np.int64)
    column[order] = np.cumsum(new) - 1
    often = np.flatnonzero(np.bincount(column) > 1)
    number = np.full(int(new.sum()), -1)
    number[often] = np.arange(len(often))
    column, row = number[column], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = np.zeros((len(bounds) - 1,) * 2)
    for begin in range(0, len(often), 4096):
        inside = (column >= begin) & (column < begin + 4096)
        incidence = np.zeros((len(bounds) - 1, 4096), dtype=np.float32)
        incidence[row[inside], column[inside] - begin] = 1
        found += incidence @ incidence.T
    sizes = np.diff(bounds)
    np.fill_diagonal(found, sizes)
    return found


def _block_links(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within blocks of texts, enough of them to connect what is linked."""
    for rows, cuts in whole_groups(batches, ["block"]):
        a, b = [], []
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if end - begin < 2:
                continue
            sets = [(v, np.diff(s)) for _, v, s in shingle_sets(rows.column("text").slice(begin, end - begin), length)]
            values, sizes = np.concatenate([v for v, _ in sets]), np.concatenate([s for _, s in sets])
            bounds = np.r_[0, np.cumsum(sizes)]
            nodes, overlap = _set_keys(values, bounds).view(np.int64), _overlaps(values, bounds)
            linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
            roots = nodes.copy()
            while True:
                lower = np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
                if (lower == roots).all():
                    break
                roots = lower
            other = roots != nodes
            a.append(nodes[other])
            b.append(roots[other])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _pairs_within(bounds: np.ndarray, together: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within each group, some at a time."""
    later = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1]) - 1
    upto = np.r_[0, np.cumsum(later)]
    row = 0
    while row < len(later):
        end = max(row + 1, int(np.searchsorted(upto, upto[row] + together, side="right")) - 1)
        first = np.repeat(np.arange(row, end), later[row:end])
        yield first, first + 1 + np.arange(len(first)) - (upto[first] - upto[row])
        row = end


def shared_at_least(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """How many of their rarest shingles linked sets of these sizes share.

    Linked sets have ``most`` shingles in common.  The first of these, so many as
    are returned, have the others behind them in either set, and so stand among
    the shingles that :func:`rarest` gives."""
    most = -(-percent * (one + other) // (100 + percent))
    return most + (-percent * np.maximum(one, other)) // 100 + 1


def _meetings(part: np.ndarray, node: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of every two nodes that meet at a shingle within the same cell, one
    for each node, and at how many they meet.  ``cuts`` are the cells' bounds."""
    small = np.diff(cuts) <= SMALL_CELL
    rows = np.flatnonzero(np.repeat(small, np.diff(cuts)))
    if len(rows):
        cell = np.repeat(np.arange(len(small)), np.diff(cuts))[rows]
        rows = rows[np.lexsort((part[rows], cell))]
        cell = np.repeat(np.arange(len(small)), np.diff(cuts))[rows]
        new = np.flatnonzero(np.r_[True, (part[rows[1:]] != part[rows[:-1]]) | (cell[1:] != cell[:-1]), True])
        # A node's first row in its cell stands for it.
        order = np.lexsort((rows, node[rows], cell))
        fresh = np.r_[True, (node[rows[order[1:]]] != node[rows[order[:-1]]]) | (cell[order[1:]] != cell[order[:-1]])]
        stands = np.empty(len(rows), dtype=np.int64)
        stands[order] = rows[order[np.flatnonzero(fresh)]][np.cumsum(fresh) - 1]
        # All at once: a pair's count must not be split.  Cells this small have
        # few pairs for their rows.
        for i, j in _pairs_within(new, together=1 << 40):
            i, j = np.minimum(stands[i], stands[j]), np.maximum(stands[i], stands[j])
            pairs, times = np.unique(i * len(part) + j, return_counts=True)
            yield pairs // len(part), pairs % len(part), times
    for k in np.flatnonzero(~small):
        begin, end = cuts[k], cuts[k + 1]
        order = begin + np.argsort(node[begin:end], kind="stable")
        bounds = np.r_[np.flatnonzero(np.r_[True, node[order[1:]] != node[order[:-1]]]), len(order)]
        found = np.triu(_overlaps(part[order], bounds), 1)
        i, j = np.nonzero(found)
        yield order[bounds[i]], order[bounds[j]], found[i, j].astype(np.int64)


def _close_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Unconnected pairs whose sizes allow a link, the smaller name first: at how
    many shingles of a cell they ``met``, and at how many in all they ``need``
    to.  Left out are pairs that can't reach that number even if they meet at
    every shingle that either has in other cells."""
    for rows, cuts in whole_groups(batches, ["cell"]):
        part, own, across, node, component, size = (rows.column(c).to_numpy() for c in ("part", "own", "across", "node", "component", "n_shingles"))
        cell = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
        _, which, here = np.unique(mix(cell + np.uint64(1)) ^ node.view(np.uint64), return_inverse=True, return_counts=True)
        elsewhere = rows.column("shared").to_numpy() - here[which]
        for i, j, met in _meetings(part, node, cuts):
            near = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
            near &= met + np.minimum(elsewhere[i], elsewhere[j]) >= shared_at_least(size[i], size[j], percent)
            near &= (component[i] != component[j]) & (~across[i] | (own[i] != own[j]))
            i, j = i[near], j[near]
            if len(i):
                columns = np.minimum(node[i], node[j]), np.maximum(node[i], node[j]), met[near], shared_at_least(size[i], size[j], percent)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pivot", "node", "met", "need"])


def _links(pairs: DataFrame, owners: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Links among ``pairs (pivot, node)``, found by comparing each pivot's
    nodes with it and each other in blocks.  ``owners`` names a document for
    each node."""
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("cuts"))
    cut = pairs.join(sizes, "pivot").select(F.xxhash64("pivot", F.pmod(F.xxhash64("node"), F.col("cuts"))).alias("block"), "node", "pivot")
    blocks = cut.select("block", "node").union(cut.select("block", F.col("pivot").alias("node"))).distinct()
    # Stored, so that Spark knows its size: where few texts take part it is
    # broadcast and the others are never shuffled.
    by_text = stored(blocks.join(owners, "node").groupBy("doc_id", "node").agg(F.collect_list("block").alias("blocks")))
    # Leaves most other texts out of the shuffle, with a table of bounded size.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    some = documents.select("doc_id", "text", bucket.alias("bucket")).join(F.broadcast(by_text.select(bucket.alias("bucket")).distinct()), "bucket", "left_semi")
    texts = some.drop("bucket").join(by_text, "doc_id").select(F.explode("blocks").alias("block"), "text")
    return texts.repartition("block").sortWithinPartitions("block").mapInArrow(lambda b: _block_links(b, length, percent), "a long, b long")


def similar_documents(documents: DataFrame, percent: int = 85, length: int = 4) -> DataFrame:
    """Classes of ``documents (doc_id, text)`` linked by shingle overlap.

    Two documents link when the intersection of their sets of ``length``-word
    shingles is ``percent`` of the union or more.  Returns ``doc_id,
    n_shingles, component_id`` (smallest id reachable by links).  A text with
    fewer words is one shingle; NULL texts and texts without words have none
    and link with nothing.

    First every set that shares many of its rarest shingles with another is
    compared, in blocks, with the one that shares most; that connects groups of
    copies without looking at all their pairs.  Then every pair that is still
    unconnected and shares as many of them as linked sets of their sizes do is
    compared, so no link between classes is missed.  Rows that repeat a
    ``doc_id`` are kept and judged by their texts.
    """
    described = stored(_described(documents, length))
    owners = materialize(described.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")))
    members = _shingle_members(documents, length, percent, _common_shingles(described)).repartition("part").sortWithinPartitions("part", "node")
    shared = stored(members.mapInArrow(_shared_parts, "part long, pivot long, node long"))
    stars = shared.where("node != pivot").groupBy("pivot", "node").count().join(owners, "node")
    many = stars.where(F.col("count") * 400 >= F.col("n_shingles") * (100 - percent))
    nearest = materialize(many.groupBy("node").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot")))
    links = materialize(_links(nearest, owners.drop("n_shingles"), documents, length, percent))

    # Linked sets lie in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("n_shingles") / math.log(100 / min(percent, 99)) + 1e-9)
    placed = shared.join(link_components(links), "node", "left").join(owners.select("node", "n_shingles"), "node")
    placed = placed.select("part", "pivot", "node", "n_shingles", F.coalesce("component", "node").alias("component"), F.explode(F.array(band, band + 1)).alias("band"))
    mixed = placed.groupBy("part", "band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    unsettled = stored(placed.join(mixed, ["part", "band"]).select("part", "pivot", "node", "component", "n_shingles").distinct())
    # Copies meet at many shingles, most of them with the same smallest node.
    # Counting these together leaves one row for each pair, not one for each
    # shingle.
    crowds = unsettled.select("pivot", "node").distinct().groupBy("pivot").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("cuts"))
    cells = (
        unsettled.join(crowds, "pivot")
        .join(unsettled.groupBy("node").agg(F.count("*").alias("shared")), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .select(F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "part", "own", (F.col("own") != F.col("other")).alias("across"), "node", "component", "n_shingles", "shared")
    )
    met = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda b: _close_pairs(b, percent), "pivot long, node long, met long, need long")
    close = met.groupBy("pivot", "node").agg(F.sum("met").alias("met"), F.max("need").alias("need")).where("met >= need").select("pivot", "node")
    every = materialize(links.union(_links(materialize(close), owners.drop("n_shingles"), documents, length, percent)))

    named = described.join(link_components(every), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return similar_documents(load_table(spark, data_dir, "documents"))
