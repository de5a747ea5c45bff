"""Mixing sources to target weights by iterative proportional fitting.

The corpus has a token count for every cell of source, language and topic.
The cells are raked: scaled to each target share in turn until all hold, which
is the nearest mix to the corpus that meets the targets.  Documents are then
sampled with their cell's probability; small cells that the targets would lift
beyond what they hold are kept whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.links import stored
from delayscope.llm.spans import add_text_columns, byte_sums, span_hashes, text_blocks, word_spans
from delayscope.session import load_table, materialize

#: NULL and values that have no target are raked together under this name.
REST = "(rest)"


def count_words(texts: pa.Array, topic_bits: int = 3) -> list[np.ndarray]:
    """Words of each text and its topic: every longer word votes for or
    against each of a few fixed directions, so texts that share vocabulary
    share a topic."""
    words, topics = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    for first, data, offsets in text_blocks(texts):
        starts, ends, bounds = word_spans(data, offsets)
        hashes = span_hashes(byte_sums(data), starts, ends)
        rows = slice(first, first + len(bounds) - 1)
        words[rows] = np.diff(bounds)
        for bit in range(topic_bits):
            votes = np.where(ends - starts >= 5, (hashes >> np.uint64(40 + bit) & np.uint64(1)).astype(np.int64) * 2 - 1, 0)
            sums = np.r_[0, np.cumsum(votes)]
            topics[rows] |= (sums[bounds[1:]] > sums[bounds[:-1]]).astype(np.int64) << bit
    return [words, topics]


def with_topics(documents: DataFrame) -> DataFrame:
    """``documents`` with ``tokens`` (words of the text) and ``topic``."""
    counted = add_text_columns(documents, "text", count_words, "tokens long, topic long")
    return counted.withColumn("topic", F.concat(F.lit("topic"), F.col("topic").cast("string")))


def _reachable(target: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Shares in proportion to ``target`` that no value's capacity falls short
    of: what some values can't fill goes to the others."""
    wanted, full = target / (target.sum() or 1.0), np.zeros(len(target), dtype=bool)
    while (more := (wanted > capacity) & ~full).any():
        full |= more
        others = target[~full].sum()
        wanted = np.where(full, capacity, target * max(1 - capacity[full].sum(), 0.0) / (others or 1.0))
    return wanted


def rake(cells: np.ndarray, members: Sequence[np.ndarray], targets: Sequence[np.ndarray], rounds: int = 200, tolerance: float = 1e-9, most: np.ndarray | None = None) -> np.ndarray:
    """Scale the token counts ``cells`` until, for every margin, the cells of
    each value have their target share.  ``members[m][i]`` is the value of
    cell ``i`` in margin ``m``; ``most`` bounds the share of each cell.  Values
    without enough tokens lose their share to the others.  Targets that
    contradict each other are met as nearly as they can be before further
    rounds only shift the error, which would empty cells."""
    free, before = cells / cells.sum(), np.inf
    most = np.full(len(cells), np.inf) if most is None else most
    wants = [_reachable(np.where(np.bincount(v, weights=cells, minlength=len(t)) > 0, t, 0.0), np.bincount(v, weights=most, minlength=len(t))) for v, t in zip(members, targets)]
    for _ in range(rounds):
        gap = 0.0
        for value, wanted in zip(members, wants):
            held = np.bincount(value, weights=np.minimum(free, most), minlength=len(wanted))
            gap += float(np.abs(wanted - held).sum())
            free = free * np.divide(wanted, held, out=np.zeros_like(held), where=held > 0)[value]
        if gap < tolerance or gap > 0.99 * before:
            break
        before = gap
    return np.minimum(free, most)


#: Share of the tokens, in the most lifted cells, that never sets the scale.
RARE = 0.01


def mix_scale(weight: np.ndarray, tokens: np.ndarray, least: float) -> float:
    """Factor from raked weights to probabilities, which are cut at 1.

    It is as small as keeps every cell below 1 but the rare ones, so that a
    tiny value can't thin out the whole corpus, and large enough to keep the
    share ``least`` of all tokens that have a weight."""
    order = np.argsort(-weight, kind="stable")
    order = order[weight[order] > 0]
    w, t = weight[order], tokens[order]
    whole, part = np.cumsum(t), np.cumsum((w * t)[::-1])[::-1]
    scale = 1 / w[np.searchsorted(whole, RARE * whole[-1])]
    kept = whole - t + part / w  # if cells up to each one reach probability 1
    first = min(int(np.searchsorted(kept, least * whole[-1])), len(w) - 1)
    return max(scale, (least * whole[-1] - whole[first] + t[first]) / part[first])


def keep_probabilities(tokens: np.ndarray, members: Sequence[np.ndarray], targets: Sequence[np.ndarray], least: float) -> np.ndarray:
    """Probability for each cell that brings the token shares to the targets.
    Small cells that would need more than they have are kept whole, and the
    others are raked again around them."""
    fitted = rake(tokens, members, targets)
    if not fitted.any():
        return fitted
    scaled = fitted / tokens * mix_scale(fitted / tokens, tokens, least)
    size = float((np.minimum(scaled, 1.0) * tokens).sum())
    if scaled.max() > 1:
        fitted = rake(fitted, members, targets, most=np.where(fitted > 0, tokens / size, 0.0))
    return np.minimum(fitted * size / tokens, 1.0)


def tempered_targets(documents: DataFrame, columns: Sequence[str], power: float) -> dict[str, DataFrame]:
    """Target shares ``value, share`` for each column: the token share of every
    value to the power ``power``, below 1 to lift small values.  NULL is a value
    too, named ``REST``."""
    cells, found = materialize(documents.groupBy(*columns).agg(F.sum("tokens").alias("tokens"))), {}
    for column in columns:
        sizes = cells.groupBy(F.coalesce(column, F.lit(REST)).alias("value")).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
        total = sizes.agg(F.sum(F.pow("tokens", F.lit(power)))).first()[0] or 1.0
        found[column] = sizes.select("value", (F.pow("tokens", F.lit(power)) / total).alias("share"))
    return found


def _cells(documents: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Tokens of each combination of the targets' columns (``_0``, ``_1``, ...)
    with the value whose target it counts for (``value0``) and that target
    (``share0``)."""
    cells = documents.groupBy(*(F.col(c).alias(f"_{i}") for i, c in enumerate(targets))).agg(F.sum("tokens").cast("double").alias("cell_tokens")).where("cell_tokens > 0")
    for i, target in enumerate(targets.values()):
        rest = target.where(F.col("value") == REST).first()
        named = target.select(F.col("value").alias(f"value{i}"), F.col("share").alias(f"share{i}"))
        cells = cells.join(named, F.coalesce(f"_{i}", F.lit(REST)) == F.col(f"value{i}"), "left")
        cells = cells.fillna({f"value{i}": REST, f"share{i}": float(rest["share"]) if rest else 0.0})
    return materialize(cells)


def _rake_table(cells: DataFrame, margins: int, rounds: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """``rake`` for any number of cells, by grouped sums and joins: scales
    ``free`` with ``most`` as its bound."""
    held, wants, before = F.sum(F.least("free", "most")), [], np.inf
    for i in range(margins):
        values = materialize(cells.groupBy(f"value{i}").agg(F.first(f"share{i}").alias("target"), F.sum("most").alias("capacity")))
        level, last = 1 / (values.agg(F.sum("target")).first()[0] or 1.0), 0.0
        while level > last:
            full = F.col("target") * level > F.col("capacity")
            filled, others = values.agg(F.sum(F.when(full, F.col("capacity")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("target")))).first()
            last, level = level, max(1 - filled, 0.0) / others if others else level
        wants.append(materialize(values.select(f"value{i}", F.least(F.col("target") * last, "capacity").alias("wanted"))))
    for _ in range(rounds):
        gaps = []
        for i, wanted in enumerate(wants):
            sums = materialize(cells.groupBy(f"value{i}").agg(held.alias("held")).join(wanted, f"value{i}"))
            gaps.append(sums.select(F.abs(F.col("wanted") - F.col("held")).alias("gap")))
            factors = sums.select(f"value{i}", F.when(F.col("held") > 0, F.col("wanted") / F.col("held")).otherwise(0.0).alias("factor"))
            cells = cells.join(factors, f"value{i}").withColumn("free", F.col("free") * F.col("factor")).drop("factor")
        # Read back from a table, cells don't carry ever more of the planner's constraints.
        cells, gap = stored(cells), reduce(DataFrame.union, gaps).agg(F.sum("gap")).first()[0]
        if gap < tolerance or gap > 0.99 * before:
            break
        before = gap
    return cells.withColumn("free", F.least("free", "most"))


def _table_scale(fitted: DataFrame, least: float) -> float:
    """``mix_scale`` for any number of cells: the weight at which the most
    lifted cells reach their share of the tokens, found between ever closer
    bounds, then the scale that keeps the share ``least`` of the tokens."""
    weighted = materialize(fitted.where("free > 0").select((F.col("free") / F.col("cell_tokens")).alias("weight"), "cell_tokens", "free"))
    total, low, high = weighted.agg(F.sum("cell_tokens"), F.min("weight"), F.max("weight")).first()
    above = 0.0  # tokens of cells heavier than ``high``
    while low < high:
        step = F.least(F.floor((F.col("weight") - low) / ((high - low) / 1024)), F.lit(1023))
        inside = weighted.where(F.col("weight").between(low, high)).groupBy(step.alias("step"))
        for _, tokens, low, high in sorted(inside.agg(F.sum("cell_tokens"), F.min("weight"), F.max("weight")).collect(), reverse=True):
            if above + tokens >= RARE * total:
                break
            above += tokens
    scale, last = 1 / high, 0.0
    while scale > last:
        whole = F.col("weight") * scale >= 1
        kept, rest = weighted.agg(F.sum(F.when(whole, F.col("cell_tokens")).otherwise(0.0)), F.sum(F.when(whole, 0.0).otherwise(F.col("free")))).first()
        last, scale = scale, max(scale, (least * total - kept) / rest) if rest else scale
    return scale


def _keep_table(cells: DataFrame, margins: int, least: float) -> DataFrame:
    """``keep_probabilities`` for any number of cells, as column ``keep``."""
    total = cells.agg(F.sum("cell_tokens")).first()[0]
    fitted = materialize(_rake_table(cells.withColumns({"free": F.col("cell_tokens") / total, "most": F.lit(float("inf"))}), margins))
    if fitted.where("free > 0").isEmpty():
        return fitted.withColumn("keep", F.lit(0.0))
    weight, scale = F.col("free") / F.col("cell_tokens"), _table_scale(fitted, least)
    size, most = fitted.agg(F.sum(F.least(weight * scale, F.lit(1.0)) * F.col("cell_tokens")), F.max(weight * scale)).first()
    if most > 1:
        bounded = fitted.withColumn("most", F.when(F.col("free") > 0, F.col("cell_tokens") / size).otherwise(0.0))
        fitted = _rake_table(bounded, margins)
    return fitted.withColumn("keep", F.least(weight * size, F.lit(1.0)))


#: Up to so many cells are raked in memory, which saves many small Spark jobs.
FEW_CELLS = 100_000


def mixing_weights(documents: DataFrame, targets: Mapping[str, DataFrame], least: float = 0.5, few: int = FEW_CELLS) -> DataFrame:
    """Raked cells of ``documents`` (with ``tokens``): one row for each
    combination of the columns' values (``_0``, ``_1``, ... in the targets'
    order), with its ``cell_tokens`` and the ``keep`` probability that brings
    the token shares to the targets while keeping the share ``least`` of the
    tokens or more.  More than ``few`` cells are raked as a table, with the same
    result."""
    cells, margins = _cells(documents, targets), range(len(targets))
    names = [*(f"_{i}" for i in margins), *(f"value{i}" for i in margins), "cell_tokens", "keep"]
    if cells.count() > few:
        return materialize(_keep_table(cells, len(targets), least).select(names))
    rows = sorted(cells.collect(), key=lambda r: tuple(str(r[f"_{i}"]) for i in margins))
    schema = ", ".join(f"{n} {'double' if n in ('cell_tokens', 'keep') else 'string'}" for n in names)
    if not rows:
        return documents.sparkSession.createDataFrame([], schema)
    members, shares = [], []
    for i in margins:
        _, first, member = np.unique([r[f"value{i}"] for r in rows], return_index=True, return_inverse=True)
        members.append(member)
        shares.append(np.array([r[f"share{i}"] for r in rows])[first])
    keep = keep_probabilities(np.array([r["cell_tokens"] for r in rows]), members, shares, least)
    return documents.sparkSession.createDataFrame([(*(r[n] for n in names[:-1]), float(k)) for r, k in zip(rows, keep)], schema)


def target_gaps(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """What the mix of ``cells`` (from ``mixing_weights``) leaves open:
    ``column, value, target`` and the ``expected`` share of tokens."""
    found, kept = [], F.sum(F.col("keep") * F.col("cell_tokens"))
    total = cells.agg(kept).first()[0] or 1.0
    for i, (column, wanted) in enumerate(targets.items()):
        held = cells.groupBy(F.col(f"value{i}").alias("value")).agg((kept / total).alias("expected"))
        found.append(wanted.join(held, "value", "left").select(F.lit(column).alias("column"), "value", F.col("share").alias("target"), F.coalesce("expected", F.lit(0.0)).alias("expected")))
    return reduce(DataFrame.union, found)


def sample_mix(documents: DataFrame, targets: Mapping[str, DataFrame], key: str = "doc_id", seed: int = 0, least: float = 0.5) -> DataFrame:
    """Sample ``documents`` (with ``tokens`` and the targets' columns) so that
    expected token shares come as near to the targets as a mix can that keeps
    the share ``least`` of the tokens; adds ``keep_probability``.
    ``target_gaps`` tells what is left open.

    A value without a target of its own, NULL included, belongs to the rest,
    which is dropped if the targets give it no share.  Texts without words
    weigh nothing and are always kept.  The draw depends on the key and the
    seed only, so a rerun keeps the same documents.
    """
    own = [f"_{i}" for i in range(len(targets))]
    cells = mixing_weights(documents, targets, least).select(*own, "keep")
    on = [F.col(c).eqNullSafe(cells[n]) for c, n in zip(targets, own)]
    uniform = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed), F.lit("mix")), 11).cast("double") / float(1 << 53)
    chance = F.when(F.col("tokens") == 0, F.lit(1.0)).otherwise(F.coalesce("keep", F.lit(0.0)))
    joined = documents.drop("keep_probability", "keep").join(cells, on, "left").withColumn("keep_probability", chance)
    return joined.where(uniform < F.col("keep_probability")).drop("keep", *own)


#: Power that lifts small sources, languages and topics in the standard mix.
STANDARD_POWER = 0.8


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard mix of the whole ``documents`` table: documents drawn, with
    their cell and probability."""
    counted = with_topics(load_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")).drop("text")
    targets = tempered_targets(counted, ["source", "lang", "topic"], STANDARD_POWER)
    return sample_mix(counted, targets)
