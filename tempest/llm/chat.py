"""Chat formatting for conversations whose turns hold text, images, audio and documents.

Each turn becomes one segment of the training text: a start mark with the role, the flattened
parts, and an end mark. Control strings inside texts are escaped, so no text can forge a mark, and
reading the output back gives the very same turns.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"
SEGMENT = "conv_id long, turn long, segment string, loss_begin int, loss_end int, attachments array<struct<kind:string,ref:string,position:int,tokens:long>>"
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


class PartVisitor:
    """Flattens a turn's parts in order; attachments leave a placeholder and a record."""

    def __init__(self):
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        # A mark may be split between two parts; it is escaped like one within a part.
        if text.startswith("|") and self.pieces and self.pieces[-1].endswith("<"):
            text = "\\" + text
        if text:
            self.pieces.append(text)

    def visit_attachment(self, part: dict) -> None:
        kind = part["kind"]
        tokens = max(1, math.ceil((part["units"] or 1) * TOKENS_PER_UNIT[kind]))
        self.attachments.append({"kind": kind, "ref": part["ref"], "position": sum(map(len, self.pieces)), "tokens": tokens})
        self.pieces.append(f"<|{kind}|>")

    visit_image = visit_audio = visit_document = visit_attachment

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            visitor = PartVisitor()
            for part in row["parts"] or ():
                visitor.visit(part)
            head = f"{START}{escape(row['role'] or '').replace(chr(10), chr(92) + 'n')}\n"
            body = "".join(visitor.pieces)
            trained = row["role"] == TRAINED_ROLE
            for a in visitor.attachments:
                a["position"] += len(head)
            rows.append({"conv_id": row["conv_id"], "turn": row["turn"], "segment": head + body + END,
                         "loss_begin": len(head) if trained else 0, "loss_end": len(head) + len(body) if trained else 0,
                         "attachments": visitor.attachments})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("turn", pa.int64()), ("segment", pa.string()), ("loss_begin", pa.int32()), ("loss_end", pa.int32()),
                ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("position", pa.int32()), ("tokens", pa.int64())])))]))


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column as turns with one text part each."""
    part = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted segment per turn; a conversation's text is its segments in turn order.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (kind, text, ref, units). ``loss_begin`` and
    ``loss_end`` mark what the model learns from, the assistant's parts. ``attachments`` lists kind, reference, position
    of the placeholder and expanded token count. Null parts, texts and roles count as empty. Repeated rows stay.
    An unknown kind of part is an error. No shuffle: turns are formatted where they lie.
    """
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(_format, SEGMENT)


def parse_segment(segment: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, body = segment[len(START):-len(END)].partition("\n")
    return unescape(role), unescape(body)


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, seen, done = None, False, []

    def close() -> None:
        if seen:
            done.append((current, turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_begin", "loss_end"))
        for conv, segment, begin, end in zip(*columns):
            if not seen or conv != current:
                close()
                current, seen = conv, True
                turns = loss_chars = chars = 0
                all_turns, loss = hashlib.sha256(), hashlib.sha256()
            role, text = parse_segment(segment)
            learned = unescape(segment[begin:end])
            turns, chars, loss_chars = turns + 1, chars + len(segment), loss_chars + len(learned)
            all_turns.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
            done.clear()
    close()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Reads formatted segments back: turns, learned text and length of each conversation with digests.

    Turns stream past in order, so a conversation of any length needs little memory. Turns with equal numbers are
    ordered by their text."""
    return (segments.select("conv_id", "turn", "segment", "loss_begin", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
            .mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
