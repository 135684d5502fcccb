"""SimHash near-duplicate groups.

A text's fingerprint has 64 bits, each set when more than half of its shingle hashes set
it. Two fingerprints are linked when they differ in at most ``max_bits`` bits, and a group
is everything reachable over links.

Links are found by pigeonhole. The bits are cut into ``max_bits + shared`` blocks, so two
linked fingerprints agree on at least ``shared`` whole blocks, and every choice of
``shared`` blocks is one join key. Within a key's bucket the Hamming distance decides. Only
distinct fingerprints enter the buckets, so copies cost nothing. A bucket that outgrows a
tile is cut into tiles that meet pairwise in separate tasks, and a tile emits links that
join each fingerprint to its group there, never all pairs.

Defined cases: a null text counts as empty; a text without words has fingerprint 0 and is
linked like any other; texts with fewer words than a shingle hash their whole word
sequence; rows that share an id keep their own fingerprints and all point to their groups;
an empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import graph
from txrisk.operators.joins import salted_join
from txrisk.operators.materialize import materialize

SEED = 42


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as an unsigned integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED)
                       for a, b in zip(starts[:len(starts) - last].tolist(), ends[last:].tolist())],
                      dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, fingerprint BIGINT)`` for every row; the 64 bits are stored as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "id long, fingerprint long")


def block_masks(max_bits: int, shared: int) -> list[int]:
    """One mask for every choice of ``shared`` out of ``max_bits + shared`` blocks of bits."""
    edges = np.linspace(0, 64, max_bits + shared + 1).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _joined_groups(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For links between positions of ``values``: the smallest value each position reaches."""
    label = np.arange(len(values))
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _linked(rows: tuple[np.ndarray, ...], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by group, comparing each row with the next, the one after
    that, and so on while both lie in one group. Of the two ends, the first is the smallest
    member that the second reaches within the group."""
    prints, group = rows
    at = np.arange(len(prints) - 1)
    left, right, step = [], [], 1
    while len(at := at[at + step < len(prints)]) and len(at := at[group[at] == group[at + step]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    if not left:
        return prints[:0], prints[:0]
    label = _joined_groups(prints, np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[label[moved]], prints[moved]


def links(prints: DataFrame, max_bits: int, shared: int = 2, tile: int = 1024) -> DataFrame:
    """``(a, b)`` links between distinct values of ``fingerprint`` that connect everything
    within ``max_bits`` bits of each other; links implied by others may be left out.

    ``shared`` sets the key length: 64 * shared / (max_bits + shared) bits. Raise it with
    the number of distinct texts, so that chance meetings in a bucket stay few.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in block_masks(max_bits, shared)])
    keyed = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(masks).alias("key", "mask"))
             .select("fingerprint", "key", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block")))
    sizes = (keyed.groupBy("key", "block").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    # A bucket of up to one tile is a single group. A larger one has `tiles` tiles, and every
    # pair of them is a group, so each fingerprint is sent to `tiles` groups.
    tiles = F.ceil(F.col("size") / tile).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    placed = (keyed.join(sizes, ["key", "block"]).withColumn("tiles", tiles).withColumn("own", own)
              .select("fingerprint", "key", "block", "own",
                      F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
              .select("fingerprint", F.xxhash64("key", "block", F.least("own", "other"),
                                                F.greatest("own", "other")).alias("group")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, np.uint64), np.empty(0, np.int64))
        for batch in batches:
            rows = tuple(np.concatenate((old, new.to_numpy(zero_copy_only=False).view(old.dtype)))
                         for old, new in zip(kept, batch.columns))
            whole = int(np.searchsorted(rows[1], rows[1][-1])) if len(rows[1]) else 0
            kept = tuple(r[whole:] for r in rows)
            yield found(tuple(r[:whole] for r in rows))
        yield found(kept)

    def found(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        a, b = _linked(rows, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (placed.repartition("group").sortWithinPartitions("group")
            .mapInArrow(compared, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, shared: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row, where ``component_id`` is the
    smallest id reachable over links, the row itself included."""
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    groups = graph.groups(links(prints, max_bits, shared)).withColumnRenamed("id", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    rooted = materialize(first.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    component = rooted.groupBy(F.col("root").alias("group")).agg(F.min("first").alias("component_id"))
    # One text may hold a third of the rows, and one component most of the texts.
    by_print = salted_join(rooted, component, "root", "group").select(F.col("fingerprint").alias("print"), "component_id")
    return (salted_join(prints, by_print, "fingerprint", "print")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
