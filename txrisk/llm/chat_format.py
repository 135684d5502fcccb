"""Formatting conversations as training text that reads back exactly.

The template has three kinds of turns::

    [INST] user text [/INST]        assistant text </s><s>other role<s>text</s>

A deterministic parser reads the output back: the first characters of a turn decide its
kind, and the kind's closing mark ends it. Each turn is rendered, parsed and compared with
its source. If the text holds one of the template's marks and so comes back different, a
backslash goes into every mark in it and the turn is tried again. The parser takes one such
backslash out of each mark, so every text can be written.

Only the assistant's text bears loss. The output has one row per turn, in order, and a
conversation is the turns' texts end to end; no conversation is ever held as a whole.

Defined cases: null texts and roles count as empty; turns are ordered by their number, then
role and text, nulls first; repeated rows are repeated turns; rows with a null conversation
id form one conversation; an empty table gives an empty result. Only the named columns are
read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = re.compile(r"(\[|<)(\\*)(/?INST\]|/?s>)")
KINDS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
TURNS = "conv_id long, turn long, part long, formatted string, loss_start int, loss_end int"
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: str) -> str:
    return MARK.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return MARK.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def rendered(role: str, text: str) -> tuple[str, int, int]:
    """A turn's formatted text and where its loss starts and ends."""
    start, end = KINDS.get(role, (f"<s>{role}<s>", "</s>"))
    loss = (len(start), len(start) + len(text)) if role == "assistant" else (0, 0)
    return start + text + end, *loss


def parsed(formatted: str, at: int = 0) -> tuple[str, str, int]:
    """The role and text of the turn at a position, and where the next one starts. Raises
    ValueError where no turn starts."""
    for role, (start, end) in KINDS.items():
        if formatted.startswith(start, at):
            begin, close = at + len(start), end
            break
    else:
        if not formatted.startswith("<s>", at):
            raise ValueError(f"no turn starts at {at}")
        begin = formatted.index("<s>", at + 3) + 3
        role, close = unescaped(formatted[at + 3:begin - 3]), "</s>"
    # The mark itself ends the text, also where a space before it belongs to the mark.
    mark = formatted.index(close.strip(), begin)
    stop = mark - (len(close) - len(close.strip()))
    if stop < begin or formatted[stop:mark].strip():
        raise ValueError(f"the turn at {at} isn't closed as its kind requires")
    return role, unescaped(formatted[begin:stop]), stop + len(close)


def formatted_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn rendered so that it parses back to exactly this role and text."""
    for form in (lambda s: s, escaped):
        name = role if role in KINDS else form(role)
        out = rendered(name, form(text))
        try:
            if parsed(out[0]) == (role, text, len(out[0])) and (form is escaped or not MARK.search(role + text)):
                return out
        except ValueError:
            continue
    raise ValueError(f"a turn of {role!r} can't be written in this template")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, turn, part, formatted, loss_start, loss_end)``, one row per turn.

    ``part`` counts the turns of a conversation from 0. The loss positions are code points
    within ``formatted``, end exclusive.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part = object(), 0
        for batch in batches:
            conv, turn, role, text = (c.to_pylist() for c in batch.columns)
            parts, out = [], []
            for c, r, t in zip(conv, role, text):
                current, part = c, part + 1 if c == current else 0
                parts.append(part)
                out.append(formatted_turn(r, t))
            texts, starts, ends = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv, pa.int64()), pa.array(turn, pa.int64()), pa.array(parts, pa.int64()),
                 pa.array(texts, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["conv_id", "turn", "part", "formatted", "loss_start", "loss_end"])

    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(formatted, TURNS))


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation's turns and loss text, from the formatted
    text alone. Digests grow turn by turn."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def closed() -> list:
            key, turns, chars, loss_chars, whole, loss = current
            return [key, turns, whole.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            for key, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != key:
                    if current:
                        rows.append(closed())
                    current = [key, 0, 0, 0, hashlib.sha256(), hashlib.sha256()]
                at = 0
                while at < len(text):
                    role, said, at = parsed(text, at)
                    current[4].update(f"{role}\n{said}\n".encode())
                    current[1] += 1
                under_loss = unescaped(text[start:end])
                current[5].update(under_loss.encode())
                current[2] += len(text)
                current[3] += len(under_loss)
            if rows:
                yield batch_of(rows)
                rows = []
        if current:
            yield batch_of([closed()])

    def batch_of(rows: list) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          [f.split()[0] for f in READ.split(", ")])

    return (formatted.select("conv_id", "formatted", "loss_start", "loss_end", "part")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part").drop("part")
            .mapInArrow(digested, READ))
