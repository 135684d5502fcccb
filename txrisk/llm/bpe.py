"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Merging pair by pair is not needed to find a BPE encoding. Every prefix of a piece of text
has exactly one possible last token: a vocabulary entry that ends there and is compatible
with the last token of the prefix before it. An Aho-Corasick automaton over the vocabulary
lists the entries that end at each byte, one table keeps the last token of every prefix,
and the ids follow from it backwards. Two tokens are compatible when no merge across their
border would have come before the merges inside them.

Pieces repeat, so each task remembers a bounded number of encoded pieces.

Defined cases: a null text counts as empty and has no ids; special tokens written out in a
text become their single id; null ids decode to an empty text; bytes that aren't UTF-8
decode to replacement characters; an empty table gives an empty result. Other columns of
the input are not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# How byte-level vocabularies split text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 250_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    letters = {chr(b): b for b in plain}
    rest = (b for b in range(256) if chr(b) not in letters)
    return letters | {chr(256 + n): b for n, b in enumerate(rest)}


class Vocabulary:
    """Tokens as bytes, merges by rank, and special tokens of a tokenizer file's content."""

    def __init__(self, content: str):
        model = json.loads(content)
        letters = byte_letters()
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.token = {i: bytes(letters[c] for c in text) for text, i in ids.items() if text not in self.special}
        self.token |= {i: text.encode() for text, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.halves.setdefault(ids[left + right], pair)


class Remembered(dict):
    """Values by key, made when first asked for; emptied when full."""

    def __init__(self, make, most: int = REMEMBERED):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.edges = [Remembered(lambda token: self._edge(token, 0)), Remembered(lambda token: self._edge(token, 1))]
        self.compatible = Remembered(lambda pair: not self._crossed(*pair, NEVER), 1_000_000)
        self.whole = Remembered(self._merges_whole)
        self.ids_of = Remembered(self.encode_piece)
        self.split = regex.compile(PIECES).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") \
            if vocabulary.special else None
        self.automaton = ahocorasick.Automaton()
        special = set(vocabulary.special.values())
        for i, token in vocabulary.token.items():
            if i not in special:
                self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that lie at one edge of ``token`` while it is being merged, each with
        the rank of the merge that ends it."""
        out = [(token, NEVER)]
        while token in self.v.halves:
            pair = self.v.halves[token]
            token = pair[side]
            out.append((token, self.v.rank[pair]))
        return out

    def _crossed(self, left: int, right: int, until: int) -> bool:
        """Whether a merge across the border comes first, before the rank ``until``. Of equal
        merges, the left one comes first."""
        ends, ranks = self.edges[0][right], self.v.rank
        for a, a_ends in self.edges[1][left]:
            for b, b_ends in ends:
                rank = ranks.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends and rank < until:
                    return True
        return False

    def _merges_whole(self, token: int) -> bool:
        """Whether the token's own bytes merge into it."""
        if token not in self.v.halves:
            return True
        left, right = self.v.halves[token]
        return self.whole[left] and self.whole[right] and not self._crossed(left, right, self.v.rank[left, right])

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode().decode("latin-1")
        tokens, lengths = [0] * len(data), [0] * len(data)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(data):
            if not lengths[end]:
                before = end - length
                if compatible[tokens[before], token] if before >= 0 else self.whole[token]:
                    tokens[end], lengths[end] = token, length
        ids, at = [], len(data) - 1
        while at >= 0:
            ids.append(tokens[at])
            at -= lengths[at]
        return tuple(ids[::-1])

    def encode(self, text: str) -> np.ndarray:
        parts = self.specials.split(text) if self.specials and self.specials.search(text) else [text]
        found = (((self.v.special[p],),) if p in self.v.special else map(self.ids_of.__getitem__, self.split(p))
                 for p in parts)
        return np.fromiter(chain.from_iterable(chain.from_iterable(found)), dtype=np.int32)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids ARRAY<INT>)``: every text encoded with the tokenizer file's vocabulary.
    Only the driver reads the file."""
    with open(tokenizer, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(content.value))
        for batch in batches:
            found = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])

    return (docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
            .mapInArrow(encoded, f"`{id_col}` long, ids array<int>"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``encoded`` with a column ``decoded``: the text of their ``ids``."""
    with open(tokenizer, encoding="utf-8") as f:
        content = encoded.sparkSession.sparkContext.broadcast(f.read())
    encoded = encoded.drop("decoded")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = Vocabulary(content.value).token
        for batch in batches:
            ids = batch.column("ids")
            texts = [b"".join(map(token.__getitem__, x.values.to_numpy().tolist() if x.is_valid else ()))
                     .decode(errors="replace") for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, StructType([*encoded.schema, StructField("decoded", StringType())]))
