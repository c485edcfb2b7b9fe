"""Format conversations of typed content parts for training, with a loss mask.

A turn's content is a list of parts: text, image, audio or document. A visitor goes over them
in order. Text is written with its control strings escaped; any other part becomes a
placeholder, and its attachment is recorded with its place and the tokens that it will expand
to. The loss mask covers what the assistant says.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Tokens per unit of an attachment: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}

PART = pa.struct([("type", pa.string()), ("text", pa.string()), ("uri", pa.string()), ("units", pa.float64())])
ATTACHMENT = pa.struct([("type", pa.string()), ("uri", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())])
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(SPAN)), ("attachments", pa.list_(ATTACHMENT))])
PARTS_TYPE = "array<struct<type: string, text: string, uri: string, units: double>>"
FORMATTED_TYPE = (
    "conv_id long, formatted string, learned array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, position: long, tokens: long>>"
)


def escape(text: str) -> str:
    r"""Text in which no control string can stand: ``\`` becomes ``\\``, and ``<|`` becomes ``<\|``.

    A ``|`` at the start is escaped too, as the text before it may end with ``<``.
    """
    escaped = text.replace("\\", "\\\\").replace("<|", "<\\|")
    return "\\" + escaped if escaped.startswith("|") else escaped


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class Formatter:
    """Visits the parts of a conversation and builds its formatted text."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def turn(self, role: str, parts: list[dict]) -> None:
        self.write(TURN + escape(role) + BODY)
        start = self.length
        for part in parts:
            (self.visit_text if part["type"] == "text" else self.visit_attachment)(part)
        if role == LEARNED_ROLE:
            self.learned.append({"start": start, "end": self.length})
        self.write(END)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_attachment(self, part: dict) -> None:
        kind = part["type"] or "unknown"
        tokens = ceil((part["units"] or 1) * TOKENS_PER_UNIT.get(kind, 1))
        self.attachments.append({"type": kind, "uri": part["uri"], "position": self.length, "tokens": tokens})
        self.write(f"<|part:{re.sub(r'\W+', '_', kind)}|>")  # unlike any control string, whatever the type is called


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation; placeholders are left out."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, body = turn.removesuffix(END).split(BODY)
        turns.append((unescape(role), unescape(re.sub(r"<\|.*?\|>", "", body, flags=re.DOTALL))))
    return turns


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("units")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, content).

    ``content`` is an array of parts (type, text, uri, units); null has none. Returns conv_id,
    formatted, learned (spans under the loss mask, in code points) and attachments. Turns are
    ordered by number, nulls first, then role and content; a repeated row is a turn of its own. A null role
    is empty. A conversation is one text, so one task holds it whole.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "content")))
    whole = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("content", F.array()).cast(PARTS_TYPE).alias("content"),
    ).groupBy("conv_id").agg(ordered.alias("turns"))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, own in zip(batch["conv_id"].to_pylist(), batch["turns"]):
                formatter = Formatter()
                for turn in own.as_py():
                    formatter.turn(turn["role"], turn["content"])
                out.append({"conv_id": conv_id, "formatted": "".join(formatter.pieces), "learned": formatter.learned, "attachments": formatter.attachments})
            yield pa.RecordBatch.from_pylist(out, FORMATTED)

    return whole.mapInArrow(visit, FORMATTED_TYPE)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` says when it is read back.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of the unescaped text under the loss mask) and formatted_chars.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sha(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()

        for batch in batches:
            out = []
            for row in batch.select(["conv_id", "formatted", "learned"]).to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in row["learned"])
                out.append((row["conv_id"], len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(text)))
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return formatted.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
