"""Removing passages that an earlier document already has.

A word goes when it lies in a window of ``WINDOW`` consecutive words whose sequence also
starts in a document with a smaller id. The steps:

1. Every window picks an anchor, the group of ``ANCHOR`` words in it with the smallest hash.
   Equal windows pick equal anchors, so only anchors found in several documents can lie in
   repeated windows. These anchors are marked in a bitmap of fixed size, which is broadcast.
   When it fills up at some size of corpus, it lets more windows through and loses none.
2. Documents are dealt into shards of a few megabytes of text, by id and text, so rows that
   share an id spread too. Equal rows become one with a count. Each shard reports the windows
   that pass the bitmap, once each. Grouping them by hash confirms which passages recur and
   where each is found first, so a passage in a third of all documents arrives as one row
   per shard.
3. Each shard compiles the passages it needs into an Aho-Corasick automaton over words and
   streams its documents through it, which finds every occurrence.

Defined cases: a null text counts as empty; texts shorter than a window are kept whole;
equal texts under one id don't remove each other; rows with a null id come after all
others; an empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 13
ANCHOR = 5
ANCHOR_BITS = 40  # enough to fill the bitmap, and fewer bytes to shuffle
BITMAP_BITS = 27
SHARD_BYTES = 2 << 20
PIECE_BYTES = 1 << 20
LETTERS = 2  # for each word
LOW_LETTERS = 1024
KEY = (WINDOW + 1) // 2 * LETTERS
LAST = (1 << 63) - 1
MIX = 0x9E3779B97F4A7C15


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every n consecutive word hashes."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(MIX) + words[k:k + count]
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)


def _word_hashes(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where it starts. A word's hash is a polynomial in its bytes,
    taken from running sums over all of them."""
    data = np.frombuffer(joined, np.uint8)
    space = (data == 32) | (data >= 9) & (data <= 13)
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(MIX, len(data)), out=sums[1:])
    # The sum of a word starts at the power of its place; the inverse power takes that away.
    inverse = pow(MIX, -1, 1 << 64)
    hashes = (sums[ends] - sums[starts]) * _powers(inverse, len(data) + 1)[starts]
    return hashes ^ hashes >> np.uint64(29), starts


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


class Windows:
    """The windows of some texts laid end to end."""

    def __init__(self, texts: list[bytes | None]):
        joined = b" ".join(t or b"" for t in texts)
        self._hashes, starts = _word_hashes(joined)
        begins = np.cumsum([0] + [len(t or b"") + 1 for t in texts])[:-1]
        text = np.searchsorted(begins, starts, side="right") - 1
        count = max(0, len(text) - WINDOW + 1)
        # Where each window starts, in words from the first text's start.
        self.place = np.flatnonzero(text[:count] == text[len(text) - count:])
        anchors = _grams(self._hashes, ANCHOR) >> np.uint64(64 - ANCHOR_BITS)
        smallest = anchors[:count].copy()
        for k in range(1, WINDOW - ANCHOR + 1):
            np.minimum(smallest, anchors[k:k + count], out=smallest)
        self.text = text[self.place]
        self.anchor = smallest[self.place]

    def hashes(self, chosen: np.ndarray) -> np.ndarray:
        return _grams(self._hashes, WINDOW)[self.place[chosen]]


def _pieces(texts: list[bytes | None], ids: np.ndarray) -> Iterator[tuple[list[bytes | None], np.ndarray]]:
    """The texts in runs of about a megabyte."""
    start, size = 0, 0
    for n, text in enumerate(texts, 1):
        size += len(text or b"")
        if size > PIECE_BYTES or n == len(texts):
            yield texts[start:n], ids[start:n]
            start, size = n, 0


def shared_anchors(texts: DataFrame) -> np.ndarray:
    """The bitmap of anchors that lie in more than one document of ``(id, text)``."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, ids in (piece for batch in batches for piece in
                           _pieces(batch.column("text").to_pylist(), batch.column("id").to_numpy())):
            found = Windows(texts)
            # Neighbouring windows of a text often pick the same anchor; it counts once for each text.
            changed = np.flatnonzero((np.diff(found.anchor, prepend=found.anchor[:1]) != 0)
                                     | (np.diff(found.text, prepend=-1) != 0))
            anchor, doc = found.anchor[changed], ids[found.text[changed]]
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            first = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] + np.uint64(1)) != 0)
            last = np.append(first[1:], len(anchor))[:len(first)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[first].view(np.int64)), pa.array(doc[first]), pa.array(doc[last])],
                ["anchor", "low", "high"])

    shared = (texts.mapInArrow(anchors, "anchor long, low long, high long").groupBy("anchor")
              .agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high"))
    bit = F.shiftrightunsigned("anchor", ANCHOR_BITS - BITMAP_BITS)
    marks = (shared.groupBy(F.shiftright(bit, 6).cast("int").alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {ANCHOR_BITS - BITMAP_BITS}) & 63 as int))"))
                  .alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    bitmap[marks.column("at").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    return bitmap


def in_shards(texts: DataFrame, count: int) -> DataFrame:
    """``(shard, id, text, copies)`` with one row for all equal rows of ``(id, text)``. They are
    counted where the shard is put together, which moves each text once."""
    shard = F.pmod(F.xxhash64("id", "text"), F.lit(count)).cast("int")
    return (texts.withColumn("shard", shard).repartition("shard")
            .groupBy("shard", "id", "text").agg(F.count(F.lit(1)).alias("copies")))


def _in_order(table: pa.Table) -> tuple[list[int], list[bytes], list[int]]:
    """Ids, texts and copies of a shard, in the same order however the rows arrive."""
    rows = sorted(zip(table.column("id").to_pylist(), (t or b"" for t in table.column("text").to_pylist()),
                      table.column("copies").to_pylist()))
    return [i for i, _, _ in rows], [t for _, t, _ in rows], [n for _, _, n in rows]


def _first_places(table: pa.Table, bitmap: np.ndarray) -> pa.Table:
    """Each distinct window of a shard that passes the bitmap, with the id that has it first.
    One number says where: the shard, the place there, and whether a larger id has it too."""
    ids, texts, _ = _in_order(table)
    found = Windows(texts)
    bit = found.anchor >> np.uint64(ANCHOR_BITS - BITMAP_BITS)
    chosen = np.flatnonzero(bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
    window, doc, place = found.hashes(chosen), np.array(ids)[found.text[chosen]], found.place[chosen]
    order = np.argsort(window, kind="stable")
    window, doc, place = window[order], doc[order], place[order]
    first = np.flatnonzero(np.diff(window, prepend=window[:1] + np.uint64(1)) != 0)
    last = np.append(first[1:], len(window))[:len(first)] - 1
    where = (table.column("shard")[0].as_py() << 32) + (place[first] << 1) + (doc[last] != doc[first])
    return pa.table({"window": window[first].view(np.int64), "at": where, "low": doc[first]})


def _letters(number: int) -> str:
    """The spelling of a shard's n-th distinct word. Two letters are enough for more words than
    a text can hold, and they keep the automaton's nodes small. First letters are never second
    ones, so a match starts where a word starts."""
    high, low = divmod(number, LOW_LETTERS)
    return chr(LOW_LETTERS + high) + chr(low)


class Passages:
    """Recurring passages of a shard, found in a text by an automaton. Both are spelt with
    ``LETTERS`` letters a word.

    Its keys are the passages cut every ``KEY`` letters, so that each window of a passage holds
    a whole key. Where a key is found, the text is compared with the passage around it.
    """

    def __init__(self, passages: list[tuple[str, int]]):
        self.passages = passages
        keys: dict[str, list[tuple[int, int]]] = {}
        for n, (spelling, _) in enumerate(passages):
            for at in range(0, len(spelling) - KEY + 1, KEY):
                keys.setdefault(spelling[at:at + KEY], []).append((n, at))
        self.automaton = ahocorasick.Automaton()
        for key, uses in keys.items():
            self.automaton.add_word(key, uses)
        if keys:
            self.automaton.make_automaton()

    def find(self, text: str, before: int) -> list[tuple[int, int]]:
        """Stretches of a window or more, in words, that lie in a passage first found under an
        id smaller than ``before``."""
        found, reached = [], {}
        for last, uses in self.automaton.iter(text) if len(self.automaton) else ():
            for n, at in uses:
                spelling, first = self.passages[n]
                shift = last + 1 - KEY - at
                if first >= before or reached.get((n, shift), 0) > last:
                    continue
                start, end = at, at + KEY
                while start and start + shift and spelling[start - 1] == text[start + shift - 1]:
                    start -= 1
                end += _alike(spelling[end:], text[last + 1:last + 1 + len(spelling) - end])
                reached[n, shift] = end + shift
                # Words that have only one letter in common are not alike.
                first_word, end_word = -(-(start + shift) // LETTERS), (end + shift) // LETTERS
                if end_word - first_word >= WINDOW:
                    found.append((first_word, end_word))
        return found


def _alike(a: str, b: str) -> int:
    """How many characters two strings have in common from their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _kept_words(table: pa.Table, places: pa.Table) -> pa.Table:
    """The documents of a shard without the passages that an earlier document has."""
    ids, texts, copies = _in_order(table)
    letters: dict[bytes, str] = {}
    words = [t.split() for t in texts]
    for word in set(chain.from_iterable(words)):
        letters[word] = _letters(len(letters))
    spelt = ["".join(map(letters.__getitem__, text)) for text in words]
    whole = "".join(spelt)

    place, first = (places.column(c).to_numpy() for c in ("place", "first"))
    order = np.argsort(place)
    place, first = place[order].astype(np.int64), first[order]
    # Neighbouring windows that are first found in the same document make one passage.
    starts = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(first) != 0)))[:len(place)]
    ends = np.append(starts[1:], len(place))[:len(starts)] - 1
    passages = Passages([(whole[a * LETTERS:(b + WINDOW) * LETTERS], f) for a, b, f in zip(
        place[starts].tolist(), place[ends].tolist(), first[starts].tolist())])

    removed, kept = [], []
    for own, text, spelling in zip(ids, words, spelt):
        if found := passages.find(spelling, own):
            stays = np.ones(len(text), dtype=bool)
            for start, end in found:
                stays[start:end] = False
            text = list(compress(text, stays.tolist()))
        removed.append(len(spelling) // LETTERS - len(text))
        kept.append(b" ".join(text))
    return pa.table({"id": pa.array(ids, pa.int64()), "n_words": pa.array(map(len, words), pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()),
                     "copies": pa.array(copies, pa.int64())})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_removed, kept)`` for every row; ``kept`` joins the words that
    stay by one space."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    bitmap = spark.sparkContext.broadcast(shared_anchors(texts))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sharded = in_shards(texts, size // SHARD_BYTES + 1)
    places = sharded.groupBy("shard").applyInArrow(
        lambda table: _first_places(table, bitmap.value),
        "window long, at long, low long")
    first = F.min("low").over(Window.partitionBy("window"))
    passages = (places.withColumn("first", first).where("first < low or at & 1 = 1")
                .select(F.shiftright("at", 32).cast("int").alias("shard"),
                        F.shiftright(F.col("at").bitwiseAND(0xFFFFFFFF), 1).cast("int").alias("place"), "first"))
    kept = sharded.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(
        _kept_words, "id long, n_words long, n_removed long, kept binary, copies long")
    every = kept.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return every.select(F.nullif("id", F.lit(LAST)).alias(id_col), "n_words", "n_removed",
                       F.col("kept").cast("string").alias("kept"))
