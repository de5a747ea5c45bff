"""Chat formatting: turns of typed content parts to training text.

A turn's content is an ordered list of parts (text, image, audio, document).
Text is written as it is, with control strings escaped; every other part
becomes a placeholder in its place, and the turn keeps a list of what the
placeholders stand for and how many tokens each expands to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One content part.  ``uri`` names the attachment; sizes decide its tokens.
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make text free of control strings: ``<|`` becomes ``<\\|``, and one that
    already holds backslashes gets one more, so ``unescape`` restores any text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _measured(value: Column, per: float) -> Column:
    """How many steps of ``per`` a measure takes; an unknown measure takes one."""
    return F.greatest(F.ceil(F.coalesce(value.cast("double"), F.lit(0.0)) / per), F.lit(1)).cast("long")


#: Tokens that each kind of attachment expands to: image patches of 28 x 28
#: pixels, 25 audio frames a second, 600 tokens a document page.
ATTACHMENT_TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: _measured(part["width"], 28) * _measured(part["height"], 28),
    "audio": lambda part: _measured(part["seconds"], 1 / 25),
    "document": lambda part: _measured(part["pages"], 1) * 600,
}


def _visit(part: Column, text: Callable[[Column], Column], attachment: Callable[[str, Column], Column]) -> Column:
    """Apply the matching visitor to a part; a part of unknown or no kind is text."""
    found = text(part)
    for kind in ATTACHMENT_TOKENS:
        found = F.when(part["kind"] == kind, attachment(kind, part)).otherwise(found)
    return found


def format_turns(turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format turns ``conv_id, turn, role, parts``, one row for each turn.

    A conversation's training text is its turns' ``formatted`` joined by
    ascending ``turn`` (equal turns by role, then text).  Adds:

    * ``formatted``: ``<|im_start|>role``, a line break, the content and
      ``<|im_end|>`` with a line break;
    * ``loss_from, loss_to``: the code points of ``formatted`` to learn from,
      the whole content for the roles to learn, else an empty span;
    * ``attachments``: ``kind, uri, tokens`` of each placeholder, in order;
    * ``attachment_tokens``: what the placeholders expand to.

    NULL roles, parts and texts count as empty.  A line break in a role is
    written as ``<|n|>``.  Turns stay separate rows, so a very long
    conversation is never gathered; other columns are kept.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    content = F.array_join(
        F.transform(parts, lambda p: _visit(p, lambda q: F.coalesce(escape(q["text"]), F.lit("")), lambda kind, _: F.lit(f"<|{kind}|>"))), ""
    )
    attached = F.transform(
        F.filter(parts, lambda p: F.coalesce(p["kind"].isin(*ATTACHMENT_TOKENS), F.lit(False))),
        lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _visit(p, lambda _: F.lit(0).cast("long"), lambda kind, q: ATTACHMENT_TOKENS[kind](q)).alias("tokens")),
    )
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|n|>")
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    learnt = F.coalesce(F.col("role").isin(*learn_roles), F.lit(False))
    return (
        turns.withColumns({"formatted": content, "attachments": attached})
        .withColumn("loss_from", F.char_length(head))
        .withColumn("loss_to", F.col("loss_from") + F.when(learnt, F.char_length("formatted")).otherwise(0))
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]))
        .withColumn("formatted", F.concat(head, "formatted", F.lit(f"{TURN_END}\n")))
    )


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of one formatted turn, as they were before formatting."""
    found = re.fullmatch(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", formatted, re.DOTALL)
    if not found:
        raise ValueError(f"not a formatted turn: {formatted[:80]!r}")
    return unescape(found[1].replace("<|n|>", "\n")), unescape(found[2])


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each conversation from its formatted turns as they stream by."""
    current, state = None, None

    def row() -> list:
        n, turns, loss, loss_chars, chars = state
        return [current[0], n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

    for batch in batches:
        done = []
        for conv_id, formatted, begin, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to"))):
            if current != (conv_id,):
                if current:
                    done.append(row())
                current, state = (conv_id,), [0, hashlib.sha256(), hashlib.sha256(), 0, 0]
            role, content = read_turn(formatted)
            learnt = unescape(formatted[begin:end])
            state[0] += 1
            state[1].update(f"{role}\n{content}\n".encode())
            state[2].update(learnt.encode())
            state[3] += len(learnt)
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), _DIGESTS.types)], schema=_DIGESTS)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row(), _DIGESTS.types)], schema=_DIGESTS)


_DIGESTS = pa.schema(
    {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text turns ``conv_id, turn, role, text`` and read them back: one
    row for each conversation with its turn count, a digest of roles and
    texts, the length and digest of all text to learn from, and the length of
    the formatted conversation.  Conversations without an id form one."""
    part = F.struct(
        F.lit("text").alias("kind"), F.col("text").alias("text"), *[F.lit(None).cast(t).alias(n) for n, t in (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    )
    formatted = format_turns(turns.select("conv_id", "turn", "role", F.array(part).alias("parts")))
    ordered = formatted.select("conv_id", "turn", "role", "formatted", "loss_from", "loss_to").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.mapInArrow(_conversation_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

