"""Packing tokenized examples into training sequences under several limits at once.

Each example needs tokens, one segment, and loss-bearing tokens, and a sequence has a limit
on each. An open sequence takes the waiting example whose needs point most in the direction
of what is still free: the largest dot product of the two vectors, in shares of the limits.
Where examples may be cut, the last one is cut to fill its sequence, and what is left over at
the end of a partition closes as sequences whose lengths are powers of two, so that they need
no padding.

Every task packs the rows it reads, with a bounded number of examples waiting, so nothing
is shuffled and a lost task is simply run again. A sequence never mixes partitions.

Defined cases: a null or empty text gives one piece that holds only the end token; texts of
any length are cut into as many pieces as they need, or raise an error if cutting is off and
they exceed a limit; equal rows are packed separately; an empty table gives an empty
result. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm.bpe import PIECES, Vocabulary

COLUMNS = ["id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
SCHEMA = ("id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048

    def array(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=np.int64)


@dataclass
class Example:
    """What is left to place of an example. Tokens before ``loss_from`` carry no loss."""

    id: int | None
    ids: np.ndarray
    loss_from: int
    start: int = 0

    def needs(self, length: int | None = None) -> tuple[int, int, int]:
        end = len(self.ids) if length is None else self.start + length
        return end - self.start, 1, max(0, end - max(self.start, self.loss_from))

    def longest(self, free: np.ndarray) -> int:
        """The most tokens that a piece from ``start`` may have."""
        return int(min(free[0], len(self.ids) - self.start, max(0, self.loss_from - self.start) + free[2]))


class Packer:
    """Places examples. It holds up to ``waiting``, or more if those don't fill a sequence."""

    def __init__(self, limits: Limits, cut: bool, waiting: int = 512):
        self.limits, self.cut = limits.array(), cut
        self.pool: list[Example | None] = [None] * waiting
        self.needs = np.zeros((waiting, 3), dtype=np.int64)  # zeros: a free place
        self.count = 0

    def add(self, example: Example) -> Iterator[list[tuple[Example, int]]]:
        """Sequences, as lists of pieces, that are complete after adding an example."""
        if self.cut:
            while example.longest(self.limits) == self.limits[0]:
                yield [(example, int(self.limits[0]))]
                example = self._rest(example, int(self.limits[0]))
                if example is None:
                    return
        elif (np.array(example.needs()) > self.limits).any():
            raise ValueError(f"example {example.id} exceeds the limits of a sequence: {example.needs()}")
        if self.count == len(self.pool):
            if self.needs[:, 0].sum() < self.limits[0]:
                self._grow()
            else:
                yield self.sequence()
        self._put(example)

    def _grow(self) -> None:
        """Make room for more examples, as those waiting are too short to fill a sequence."""
        self.pool += [None] * len(self.pool)
        self.needs = np.concatenate((self.needs, np.zeros_like(self.needs)))

    def _put(self, example: Example) -> None:
        place = int(np.argmin(self.needs[:, 1]))
        self.pool[place], self.needs[place] = example, example.needs()
        self.count += 1

    @staticmethod
    def _rest(example: Example, length: int) -> Example | None:
        start = example.start + length
        return Example(example.id, example.ids, example.loss_from, start) if start < len(example.ids) else None

    def sequence(self) -> list[tuple[Example, int]]:
        free, pieces, shares = self.limits.copy(), [], 1 / self.limits.astype(float) ** 2
        while self.count and free[0] and free[1]:
            fits = (self.needs[:, 1] > 0) & (self.needs <= free).all(axis=1)
            score = np.where(fits, self.needs @ (free * shares), -1.0)
            best = int(np.argmax(score))
            if score[best] < 0:
                break
            pieces.append((self.pool[best], int(self.needs[best, 0])))
            free -= self.needs[best]
            self._take(best)
        if self.cut and self.count and free[0] and free[1]:
            score = np.where(self.needs[:, 1] > 0, self.needs @ (free * shares), -1.0)
            best = int(np.argmax(score))
            example = self.pool[best]
            if length := example.longest(free):
                pieces.append((example, length))
                self._take(best)
                if rest := self._rest(example, length):
                    self._put(rest)
        return pieces

    def _take(self, place: int) -> None:
        self.pool[place], self.needs[place] = None, 0
        self.count -= 1

    def close(self) -> Iterator[list[tuple[Example, int]]]:
        while self.count:
            pieces = self.sequence()
            yield from self._powers(pieces) if self.cut else [pieces]

    def _powers(self, pieces: list[tuple[Example, int]]) -> Iterator[list[tuple[Example, int]]]:
        """The pieces as sequences whose lengths are the limit or powers of two."""
        left = sum(length for _, length in pieces)
        if left == self.limits[0]:
            yield pieces
            return
        size, out = 1 << (left.bit_length() - 1), []
        for example, length in pieces:
            while length:
                part = min(length, size)
                out.append((example, part))
                example, length = self._rest(example, part) or example, length - part
                size, left = size - part, left - part
                if not size:
                    yield out
                    size, out = 1 << (left.bit_length() - 1) if left else 0, []


def byte_encoder(content: str, special: bool = True) -> Callable[[str], list[int]]:
    """A fast encoder for a byte-level tokenizer file whose ids follow the order of merges.
    ``special`` says whether the strings of special tokens in a text become those tokens.

    tiktoken can't split very long runs of white space. The tokenizers library, which gives
    the same ids, takes over for such texts.
    """
    v = Vocabulary(content)
    own = set(v.special.values())
    fast = tiktoken.Encoding("corpus", pat_str=PIECES, special_tokens=v.special,
                             mergeable_ranks={t: i for i, t in v.token.items() if i not in own})
    allowed = set(v.special) if special else set()

    @cache
    def thorough() -> Tokenizer:
        tokenizer = Tokenizer.from_str(content)
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            return thorough().encode(text, add_special_tokens=False).ids

    return encode


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), cut: bool = True,
               id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """One row per piece: ``id, start, length, ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, loss_tokens, sequence_id, offset``.

    ``end_id`` follows each text. ``prompt_col`` names a text that goes before ``text_col``
    and carries no loss. Only the driver reads the tokenizer file.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def examples(batches: Iterator[pa.RecordBatch], encode: Callable[[str], list[int]]) -> Iterator[Example]:
        for batch in batches:
            for doc, text, prompt in zip(*batch.columns):
                before = encode(prompt.as_py() or "")
                ids = encode(text.as_py() or "")
                yield Example(doc.as_py(), np.array([*before, *ids, end_id], dtype="<u4"), len(before))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, rows = Packer(limits, cut), []
        number = TaskContext.get().partitionId() << 32

        def sequences() -> Iterator[list[tuple[Example, int]]]:
            for example in examples(batches, byte_encoder(content.value)):
                yield from packer.add(example)
            yield from packer.close()

        def batch() -> pa.RecordBatch:
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], COLUMNS)

        for pieces in sequences():
            offset = 0
            for example, length in pieces:
                ids = example.ids[example.start:example.start + length]
                rows.append((example.id, example.start, length, ids.tobytes(), len(example.ids),
                             example.needs(length)[2], number, offset))
                offset += length
            number += 1
            if len(rows) >= 2000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        prompt.cast("string").alias("prompt"))
    return texts.mapInArrow(packed, SCHEMA)
