"""Formatting conversations of typed content parts for chat training.

A message is a list of parts: text, image, audio or document. A visitor turns the parts into
one string, with a numbered placeholder where an attachment stood, and records each
attachment's reference and the number of tokens its placeholder will expand to. Turns are
marked with control strings; the same strings inside a text are escaped so that reading the
output back gives the exact input.

There is one output row per turn. A conversation is the concatenation of its rows in order,
so it may have any number of turns without being gathered in one place.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PATCH = 28  # pixels a side that make one image token
AUDIO_TOKENS = 25  # a second
PAGE_TOKENS = 1200
# "<|" opens control strings and placeholders; in texts it gets a backslash more than it has.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one message; unknown types are rejected."""

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        if kind not in ("text", "image", "audio", "document"):
            raise ValueError(f"unknown content part: {kind}")
        getattr(self, f"visit_{kind}")(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (-(-(part[side] or PATCH) // PATCH) for side in ("width", "height"))
        self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, int(-(-(part["seconds"] or 0) * AUDIO_TOKENS // 1)))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 1) * PAGE_TOKENS)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.pieces.append(f"<|{kind}:{len(self.attachments)}|>")
        self.attachments.append({"type": kind, "uri": part["uri"], "tokens": max(1, tokens)})


def text_part(text: Column) -> Column:
    """A message of one text part."""
    fields = [F.lit("text").alias("type"), text.alias("text")]
    return F.array(F.struct(*fields, *[F.lit(None).alias(n) for n in
                                       ("uri", "width", "height", "seconds", "pages")]).cast(PART))


def _role(role: str | None) -> str:
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(written: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written))


def format_turns(messages: DataFrame) -> DataFrame:
    """One row per row of ``messages`` (conv_id, turn, role, parts): conv_id, turn, formatted,
    loss_start and loss_end (code points in formatted that the loss covers: the content of
    assistant turns, else none), and attachments (type, uri, tokens) in order.

    Null roles, parts and texts count as empty. Other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            out = {"formatted": [], "loss_start": [], "loss_end": [], "attachments": []}
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                visitor = PartVisitor()
                for part in parts or []:
                    if part is not None:
                        visitor.visit(part)
                head, content = f"{START}{_role(role)}\n", "".join(visitor.pieces)
                out["formatted"].append(head + content + END)
                out["loss_start"].append(len(head))
                out["loss_end"].append(len(head) + (len(content) if role == "assistant" else 0))
                out["attachments"].append(visitor.attachments)
            kinds = {"formatted": pa.string(), "attachments": pa.list_(pa.struct(
                [("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))}
            yield pa.RecordBatch.from_pydict(
                {"conv_id": batch.column("conv_id"), "turn": batch.column("turn")}
                | {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in out.items()})

    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role",
                           F.col("parts").cast(f"array<{PART}>"))
    return rows.mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, "
                                "loss_end long, attachments array<struct<type:string,uri:string,tokens:long>>")


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, content) of one formatted turn, control strings restored."""
    written_role, content = TURN.fullmatch(formatted).groups()
    return _plain_role(written_role), unescape(content)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        role, content = read_turn(formatted)
        learned = unescape(formatted[start:end])
        self.all.update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
        self.loss.update(learned.encode("utf-8", "surrogatepass"))
        self.turns, self.chars = self.turns + 1, self.chars + len(formatted)
        self.loss_chars += len(learned)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation, read back from the rows of ``format_turns``.

    Turns are taken by number, then by their formatted text; null numbers come first. The
    turns of a conversation stream through one task in order, one batch at a time.
    """
    def run(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in
                                        ("conv_id", "formatted", "loss_start", "loss_end"))):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(*turn)
            yield _batch(done)
        yield _batch([current.row()] if current else [])

    def _batch(rows):
        names = [column.split()[0] for column in DIGESTS.split(", ")]
        kinds = [pa.string() if "sha256" in name else pa.int64() for name in names]
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return (turns.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, DIGESTS))
