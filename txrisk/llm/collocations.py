"""Phrases whose words occur together far more often than alone, for each language.

Lower-cased texts are cut into pieces at punctuation and line ends, and pieces into words. A
phrase is a candidate if it occurs ``least_count`` times or more. Cut in two parts, it scores
by how often it occurs compared with chance, and its weakest cut counts. A candidate that
(nearly) always occurs inside a longer one is left to that one.

Counting goes up one word at a time. The units of one length get numbers in the order of
their frequency, neighbouring units form the phrases of the next length, and those that are
frequent are ranked again. Each task counts pairs of numbers in square tiles: a tile with many
pairs is an array with one cell for each possible pair, and the rest are sorted and counted as
coordinates. Tasks pass on counts, never occurrences, so a phrase that fills the corpus costs
no more than any other.

The numbers of the most frequent units, ``head_units`` at most, are broadcast. If more units
are frequent, the others go by a 63-bit hash instead of a number. The counts stay whole, but
units that turn out to be rare are then counted too.

Defined cases: a null text counts as empty; a null language is ``und``; phrases never cross
pieces; repeated rows count repeatedly; equal scores are ordered by count and then by phrase;
an empty table gives an empty result. Only the text and language columns are read.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.frequent import least_frequent_count
from txrisk.sources.sinks import shared_folder

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
MARK = b"."  # stands for every separator
SIGN = -(1 << 63)
BREAK = (1 << 63) - 1  # between pieces, and in place of units that can't be part of a phrase
SIDE = 512  # of a tile, in units
ROW = 512  # words that a stored row has at least; small rows keep Spark's batches small
CHUNK = 1 << 18  # words counted together
MOST_WAITING = 1_000_000  # counted pairs that a task holds


def _words(text: bytes | None) -> list[bytes]:
    """The words of a text in lower case, and a mark for each separator."""
    lower = (text or b"").translate(bytes.maketrans(
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SEPARATORS, b"abcdefghijklmnopqrstuvwxyz" + MARK * len(SEPARATORS)))
    return [w for w in lower.replace(b"\t", b" ").replace(MARK, b" . ").split(b" ") if w]


def word_hash(language: str, word: bytes) -> int:
    """What Spark's ``xxhash64`` gives for both, with the sign bit set."""
    seed = xxhash.xxh64_intdigest(language.encode(), 42)
    return (xxhash.xxh64_intdigest(word, seed) | 1 << 63) - (1 << 64)


def _mixed(value: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """XXH64 of 8-byte values, each with its own seed."""
    one, two, three, four, five = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turned = lambda x, n: x << np.uint64(n) | x >> np.uint64(64 - n)
    h = (seed + five + np.uint64(8)) ^ turned(value * two, 31) * one
    h = turned(h, 27) * one + four
    h = (h ^ h >> np.uint64(33)) * two
    h = (h ^ h >> np.uint64(29)) * three
    return h ^ h >> np.uint64(32)


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for two long columns, with the sign bit set."""
    first = _mixed(left.astype(np.int64).view(np.uint64), np.full(len(left), 42, np.uint64))
    return _mixed(right.astype(np.int64).view(np.uint64), first).view(np.int64) | np.int64(SIGN)


def hashed(*columns: str) -> Column:
    return F.xxhash64(*columns).bitwiseOR(F.lit(SIGN))


@dataclass(frozen=True)
class Units:
    """The frequent units of one length: their keys by number, and whether these are all."""

    keys: np.ndarray
    complete: bool
    order: np.ndarray = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "order", np.argsort(self.keys))

    def keys_of(self, codes: np.ndarray) -> np.ndarray:
        """Keys of units given by number or by key."""
        if not len(self.keys):
            return codes
        numbered = (codes >= 0) & (codes != BREAK)
        return np.where(numbered, self.keys[np.where(numbered, codes, 0)], codes)

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each unit that has one; others keep their key, or break a phrase if
        it is known that they are rare."""
        other = np.full(len(keys), BREAK) if self.complete else keys
        if not len(self.keys):
            return other
        ranked = self.keys[self.order]
        place = np.minimum(np.searchsorted(ranked, keys), len(ranked) - 1)
        return np.where(ranked[place] == keys, self.order[place], other)


def _longer(codes: np.ndarray, units: Units, next_units: Units) -> np.ndarray:
    """Codes of the units that are one word longer, by where they start."""
    out = np.full(max(0, len(codes) - 1), BREAK)
    at = np.flatnonzero((codes[:-1] != BREAK) & (codes[1:] != BREAK))
    out[at] = next_units.codes_of(pair_hash(units.keys_of(codes[at]), units.keys_of(codes[at + 1])))
    return out


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, as ``left << 31 | right``, and how often each occurs."""
    side = int(max(left.max(initial=0), right.max(initial=0))) // SIDE + 1
    tile = left // SIDE * side + right // SIDE
    tiles, size = np.unique(tile, return_counts=True)
    full = tiles[size >= SIDE * SIDE // 8]
    slot = np.minimum(np.searchsorted(full, tile), max(0, len(full) - 1))
    dense = full[slot] == tile if len(full) else np.zeros(len(tile), bool)
    keys, counts = np.unique(left[~dense] << 31 | right[~dense], return_counts=True)
    if len(full):
        cells = np.bincount((slot[dense] * SIDE + left[dense] % SIDE) * SIDE + right[dense] % SIDE)
        cell = np.flatnonzero(cells)
        at = full[cell // SIDE ** 2]
        row, column = at // side * SIDE + cell // SIDE % SIDE, at % side * SIDE + cell % SIDE
        keys, counts = np.concatenate((keys, row << 31 | column)), np.concatenate((counts, cells[cell]))
    return keys, counts


def count_words(docs: DataFrame) -> DataFrame:
    """``(language, word, n)`` over all texts of ``docs(language, text binary)``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for language, words in seen.items():
                words.pop(MARK, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(words), pa.string()), pa.array(list(words), pa.string()),
                     pa.array(list(words.values()), pa.int64())], ["language", "word", "n"])
            seen.clear()

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen.setdefault(language, Counter()).update(_words(text.as_py()))
            if sum(map(len, seen.values())) > MOST_WAITING // 4:
                yield from found()
        yield from found()

    return (docs.mapInArrow(counted, "language string, word string, n long")
            .groupBy("language", "word").agg(F.sum("n").alias("n")))


def _head(frequent: DataFrame, head_units: int) -> tuple[pa.Table, bool]:
    """The most frequent units in descending order, and whether these are all."""
    least = least_frequent_count(frequent, "n", head_units)
    head = frequent.where(F.col("n") >= least).orderBy(F.col("n").desc(), "key").toArrow()
    return head, not frequent.where(F.col("n") < least).take(1)


def _packed(codes: np.ndarray, complete: bool) -> bytes:
    """Codes as bytes: 32-bit numbers with -1 for breaks if there are no keys among them."""
    return (np.where(codes == BREAK, -1, codes).astype(np.int32) if complete else codes).tobytes()


def _chunks(batches: Iterator[pa.RecordBatch], complete: bool) -> Iterator[np.ndarray]:
    """The codes of many rows together."""
    waiting, size = [], 0
    for batch in batches:
        for row in batch.column(0):
            codes = np.frombuffer(row.as_buffer(), np.int32 if complete else np.int64).astype(np.int64)
            waiting.append(np.where(codes == -1, BREAK, codes) if complete else codes)
            size += len(codes)
            if size >= CHUNK:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _encoded(docs: DataFrame, numbers: dict[str, dict[bytes, int]], complete: bool) -> DataFrame:
    """``codes``: the words of many texts by number, with breaks between pieces and texts."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, rows = [], 0, []
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, number = _words(text.as_py()), known.value.get(language, {}).get
                if complete:
                    codes = (number(w, BREAK) for w in words)
                else:
                    codes = (BREAK if w == MARK else word_hash(language, w) if (n := number(w)) is None else n
                             for w in words)
                waiting += [np.fromiter(codes, np.int64, len(words)), np.array([BREAK])]
                size += len(words) + 1
                if size >= ROW:
                    rows.append(_packed(np.concatenate(waiting), complete))
                    waiting, size = [], 0
            yield pa.RecordBatch.from_pydict({"codes": pa.array(rows, pa.binary())})
            rows.clear()
        if waiting:
            yield pa.RecordBatch.from_pydict({"codes": [_packed(np.concatenate(waiting), complete)]})

    return docs.mapInArrow(encoded, "codes binary")


def _count_phrases(texts: DataFrame, lengths: list[Units], least_count: int) -> DataFrame:
    """``(left, right, n)``: neighbouring units of the last of ``lengths``, by their keys, that
    occur ``least_count`` times or more. Numbers travel packed into one column (``pair``), as
    most pairs are rare; only the frequent ones are turned into keys."""
    known = texts.sparkSession.sparkContext.broadcast(lengths)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(pair: np.ndarray, other: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, (pair, other, n))), ["pair", "other", "n"])

        for codes in _chunks(batches, known.value[0].complete):
            for units, next_units in zip(known.value, known.value[1:]):
                codes = _longer(codes, units, next_units)
            left, right = codes[:-1], codes[1:]
            both = (left != BREAK) & (right != BREAK)
            numbered = both & (left >= 0) & (right >= 0)
            new, n = count_pairs(left[numbered], right[numbered])
            keys, counts = _added(np.concatenate((keys, new)), np.concatenate((counts, n)))
            if (rest := both & ~numbered).any():
                yield found(*map(known.value[-1].keys_of, (left[rest], right[rest])), np.ones(rest.sum(), np.int64))
            if len(keys) > MOST_WAITING:
                yield found(keys, np.zeros_like(keys), counts)
                keys, counts = keys[:0], counts[:0]
        yield found(keys, np.zeros_like(keys), counts)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, other = (batch.column(side).to_numpy() for side in (0, 1))
            left, right = (known.value[-1].keys_of(code) for code in (
                np.where(pair < 0, pair, pair >> 31), np.where(pair < 0, other, pair & (1 << 31) - 1)))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), batch.column(2)], ["left", "right", "n"])

    counts = (texts.mapInArrow(counted, "pair long, other long, n long")
              .groupBy("pair", "other").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    return counts.mapInArrow(keyed, "left long, right long, n long")


def _phrases(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent pairs of units as phrases, with the counts of their beginnings and ends."""
    side = lambda name: shorter.select(*[F.col(c).alias(f"{name}_{c}") for c in shorter.columns])
    joined = (counts.join(side("a"), F.col("left") == F.col("a_key")).join(side("b"), F.col("right") == F.col("b_key")))
    return joined.select(
        hashed("left", "right").alias("key"), F.col("a_language").alias("language"),
        F.concat_ws(" ", "a_phrase", F.substring_index("b_phrase", " ", -1)).alias("phrase"), "n",
        F.concat("a_begins", F.array("a_n")).alias("begins"), F.concat("b_ends", F.array("b_n")).alias("ends"),
        "left", "right")


def _outside_longer(phrases: DataFrame, longer: DataFrame | None, share: int) -> DataFrame:
    """The phrases without those of which ``share`` percent lie in one longer phrase. It is
    enough to look one word further, as a part occurs at least as often as the whole."""
    if longer is None:
        return phrases
    around = (longer.select(F.col("left").alias("key"), "n").unionByName(longer.select(F.col("right").alias("key"), "n"))
              .groupBy("key").agg(F.max("n").alias("most")))
    return (phrases.join(around, "key", "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < share * F.col("n"))).drop("most"))


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the score of its weakest cut, in exact decimal arithmetic."""
    whole = lambda c: c.cast("decimal(17,0)")
    parts = F.arrays_zip(F.col("begins").alias("l"), F.reverse("ends").alias("r"), F.sequence(
        F.lit(1), F.size("begins")).alias("k"))
    joined = phrases.join(totals, "language").withColumn("parts", parts)
    above = F.lit(1000).cast("decimal(4,0)") * whole(F.col("n")) * whole(F.col("total"))
    cuts = joined.withColumn("above", above).withColumn("cuts", F.expr(
        "transform(parts, p -> struct(above div (cast(p.l as decimal(17,0)) * cast(p.r as decimal(17,0))) as score, "
        "p.k, p.l, p.r))"))
    return cuts.withColumn("cut", F.array_min("cuts"))


def collocations(docs: DataFrame, least_count: int = 100, longest: int = 5, first: int = 2000, share: int = 100,
                 head_units: int = 1 << 20, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """The ``first`` phrases of each language by score: ``language, rank, phrase``, the counts
    ``a`` of the phrase, ``l`` and ``r`` of its parts and ``n`` of all words, and ``score``."""
    spark: SparkSession = docs.sparkSession
    store = shared_folder(spark, f"txrisk/collocations/{uuid.uuid4()}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{store}/{name}")
        return spark.read.parquet(f"{store}/{name}")

    rows = docs.select(F.coalesce(F.col(language_col), F.lit("und")).alias("language"),
                       F.col(text_col).cast("binary").alias("text"))
    words = stored(count_words(rows), "words")
    totals = words.groupBy("language").agg(F.sum("n").alias("total"))
    none = F.array().cast("array<long>")
    units = words.where(F.col("n") >= least_count).select(
        hashed("language", "word").alias("key"), "language", F.col("word").alias("phrase"), "n",
        none.alias("begins"), none.alias("ends"))
    head, complete = _head(units.select("key", "language", "phrase", "n"), head_units)
    numbers: dict[str, dict[bytes, int]] = {}
    for number, (language, word) in enumerate(zip(head["language"].to_pylist(), head["phrase"].to_pylist())):
        numbers.setdefault(language, {})[word.encode()] = number
    texts = stored(_encoded(rows, numbers, complete), "texts")

    lengths, levels = [Units(head["key"].to_numpy(), complete)], []
    for length in range(2, longest + 1):
        counts = _count_phrases(texts, lengths, least_count)
        units = stored(_phrases(counts, units), f"phrases-{length}")
        levels.append(units)
        head, complete = _head(units.select("key", "n"), head_units)
        if not len(head) and complete:
            break
        lengths.append(Units(head["key"].to_numpy(), complete))
    kept = reduce(DataFrame.unionByName, [_outside_longer(phrases, longer, share)
                                          for phrases, longer in zip(levels, [*levels[1:], None])])
    order = Window.partitionBy("language").orderBy(F.col("cut.score").desc(), F.col("n").desc(), "phrase")
    return (_scored(kept, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
            .select("language", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"),
                    F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("total").alias("n"),
                    F.col("cut.score").alias("score")))
