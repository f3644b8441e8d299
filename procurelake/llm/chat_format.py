"""Conversations as training text, with the spans a model learns to write.

Turns are marked by control strings. Where a turn's own text holds one, it is escaped, so text
from the outside can neither end its turn nor speak for another role, and can be read back.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.chat_template import compile_template

TURN, SAYS, END = "<turn>", "<says>", "</turn>"
TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + SAYS
    + '{% if m.role == "assistant" %}{% generation %}{{ m.text | escape }}{% endgeneration %}'
    + "{% else %}{{ m.text | escape }}{% endif %}" + END + "\n{% endfor %}"
)
# Characters after which a long conversation goes on in another row.
PART_CHARS = 1 << 20

_CONTROL = re.compile("|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in (TURN, SAYS, END)))
_FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))]
)
_DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)
_ROWS_AT_ONCE, _CHARS_AT_ONCE = 4096, 1 << 23


def escape(text: str) -> str:
    """``text`` without any control string: a backslash splits each, and backslashes are doubled."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; ``text`` is the place of a long column."""
    held: list[tuple] = []
    chars = 0
    for row in rows:
        held.append(row)
        chars += len(row[text]) if text is not None else 0
        if len(held) == _ROWS_AT_ONCE or chars > _CHARS_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Format each conversation (``conv_id``, ``turn``, ``role``, ``text``) by ``template``.

    The template sees ``messages``, each with a ``role`` and a ``text``, and the filter
    ``escape``. Returns rows of ``conv_id``, ``part``, ``text`` and the spans of text in generation
    blocks, as ``loss_starts`` and ``loss_ends`` in code points from the row's start. Most
    conversations are one row; one of over ``part_chars`` characters goes on in further rows,
    numbered from 0, so that its length does not matter. A conversation's rows follow each other in order.

    Messages stand by turn, those without a turn last; ties go by role, then text. Repeated rows
    are repeated messages. A null role or text is empty, and rows without a ``conv_id`` form one
    conversation. Other columns are ignored; an empty table gives no rows.
    """
    render = compile_template(template, {"escape": escape})

    def parts(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, turns in itertools.groupby(rows, itemgetter("conv_id")):
            part, text, chars, starts, ends = 0, [], 0, [], []
            for piece, generated in render(messages=turns):
                if chars >= part_chars:
                    yield conv_id, part, "".join(text), starts, ends
                    part, text, chars, starts, ends = part + 1, [], 0, [], []
                text.append(piece)
                if generated:
                    starts.append(chars)
                    ends.append(chars + len(piece))
                chars += len(piece)
            yield conv_id, part, "".join(text), starts, ends

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(
        lambda batches: _in_batches(parts(_rows(batches)), _FORMATTED, 2),
        "conv_id long, part long, text string, loss_starts array<long>, loss_ends array<long>",
    )


def read_turns(texts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of one conversation, from its formatted text in order."""
    rest = ""
    for text in texts:
        *turns, rest = (rest + text).split(END + "\n")
        for turn in turns:
            role, mark, said = turn.partition(SAYS)
            if not mark or not role.startswith(TURN):
                raise ValueError(f"expected a turn, found {turn[:40]!r}")
            yield unescape(role[len(TURN) :]), unescape(said)
    if rest:
        raise ValueError(f"the text ends within a turn: {rest[:40]!r}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations in the default template back, and digest what they say.

    ``formatted`` is what :func:`format_conversations` returns; if it was stored since, sort it
    again by ``conv_id`` and ``part`` within partitions of whole conversations. Returns per
    conversation ``n_turns``, ``turns_sha256`` (of each turn's role and text, each followed by a
    line feed), ``loss_chars`` and ``loss_sha256`` (code points and digest of the text under the
    loss spans, without escapes) and ``formatted_chars``.
    """

    def digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in itertools.groupby(rows, itemgetter("conv_id")):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            counts = {"turns": 0, "loss": 0, "chars": 0}

            def texts() -> Iterator[str]:
                for part in parts:
                    counts["chars"] += len(part["text"])
                    for start, end in zip(part["loss_starts"], part["loss_ends"], strict=True):
                        learnt = unescape(part["text"][start:end])
                        counts["loss"] += len(learnt)
                        loss.update(learnt.encode())
                    yield part["text"]

            for role, said in read_turns(texts()):
                counts["turns"] += 1
                turns.update(f"{role}\n{said}\n".encode())
            yield conv_id, counts["turns"], turns.hexdigest(), counts["loss"], loss.hexdigest(), counts["chars"]

    return formatted.mapInArrow(
        lambda batches: _in_batches(digests(_rows(batches)), _DIGESTS),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
