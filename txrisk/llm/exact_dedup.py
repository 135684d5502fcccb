"""Exact deduplication over an index of live text digests.

Two texts are equal when they are identical after lower-casing A-Z. Of equal texts, the row
with the largest id stays. The index is cut by digest into parts, and each part is a cuckoo
filter: two candidate buckets per digest with four slots each, a short tag in every slot and
the full digest stored beside it. A tag that matches is verified against the stored digest.
When a newer row brings a text that is already live, the old entry is deleted and the new
one inserted. When insertion finds no free slot, the part doubles and is refilled from its
stored digests.

Every task first combines the copies that it reads, so a text that fills a third of the
table reaches its part as a few rows.

Defined cases: a null text counts as empty, and empty texts equal each other; rows with a
null id are kept only when no equal text has an id; rows that share an id and a text count
as separate members of their group; an empty table gives an empty result. Only the id and
text columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.materialize import materialize

SLOTS = 4
MAX_MOVES = 256
ENTRY = "digest binary, keep_id long, group_size long"


def normalised(text: bytes | None) -> bytes:
    return (text or b"").lower()  # of bytes, this changes A-Z only


class CuckooIndex:
    """Live digests with a value each. Digests are uniformly distributed byte strings."""

    def __init__(self, buckets: int = 1024):
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self.buckets = buckets  # a power of two
        self.size = 0
        self.tags = bytearray(buckets * SLOTS)  # 0: free
        self.entries: list[tuple[bytes, tuple] | None] = [None] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = digest[0] or 1
        first = int.from_bytes(digest[1:8], "little") & (self.buckets - 1)
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x9E3779B1 & (self.buckets - 1))

    def _slot(self, digest: bytes) -> int:
        tag, *both = self._places(digest)
        for bucket in both:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.tags[slot] == tag and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> tuple | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot][1]

    def delete(self, digest: bytes) -> tuple | None:
        """Remove a digest; returns its value, or None when it isn't live."""
        slot = self._slot(digest)
        if slot < 0:
            return None
        gone, self.entries[slot], self.tags[slot] = self.entries[slot][1], None, 0
        self.size -= 1
        return gone

    def insert(self, digest: bytes, value: tuple) -> None:
        """Add a digest that isn't live."""
        entry = (digest, value)
        tag, bucket, other = self._places(digest)
        for turn in range(MAX_MOVES):
            for start in (bucket * SLOTS, other * SLOTS):
                slot = self.tags.find(0, start, start + SLOTS)
                if slot >= 0:
                    self.tags[slot], self.entries[slot] = tag, entry
                    self.size += 1
                    return
            slot = other * SLOTS + turn % SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            entry, self.entries[slot] = self.entries[slot], entry
            bucket, other = other, self._other(other, tag)
        live = [*self.items(), entry]
        self._reset(self.buckets * 2)
        for one in live:
            self.insert(*one)

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        return (e for e in self.entries if e is not None)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)``: SHA-256 of the normalised text of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(normalised(t.as_py())).digest() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "digest"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "id long, digest binary")


def _live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The live entries after applying entries in order; a group_size of 0 deletes."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep_id, size in zip(*(c.to_pylist() for c in batch.columns)):
            old = index.delete(digest)
            if size and old:
                keep_id = max((i for i in (keep_id, old[0]) if i is not None), default=None)
                size += old[1]
            if size:
                index.insert(digest, (keep_id, size))
    live = list(index.items())
    for start in range(0, len(live), 10_000):
        part = live[start:start + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in part], pa.binary()), pa.array([v[0] for _, v in part], pa.int64()),
             pa.array([v[1] for _, v in part], pa.int64())], ["digest", "keep_id", "group_size"])


def live_index(digests: DataFrame, index: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index ``(digest, keep_id, group_size)`` after deleting the texts of ``removed``
    from ``index`` and then inserting ``digests``. All but the index are ``(id, digest)``."""
    added = digests.select("digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    steps = [added.mapInArrow(_live, ENTRY)]
    if removed is not None:
        steps.insert(0, removed.select("digest", F.lit(None).cast("long").alias("keep_id"),
                                       F.lit(0).cast("long").alias("group_size")).distinct())
    if index is not None:
        steps.insert(0, index.select("digest", "keep_id", "group_size"))
    if len(steps) == 1:
        return steps[0].repartition("digest").mapInArrow(_live, ENTRY)
    ordered = steps[0].withColumn("step", F.lit(0))
    for n, step in enumerate(steps[1:], 1):
        ordered = ordered.unionByName(step.withColumn("step", F.lit(n)))
    return (ordered.repartition("digest").sortWithinPartitions("step").drop("step").mapInArrow(_live, ENTRY))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_sha256)`` for every row."""
    digests = materialize(text_digests(docs, id_col, text_col))
    return (digests.join(live_index(digests), "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
