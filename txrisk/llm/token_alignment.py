"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes of a text. Where tokens of both end at one byte, a group
ends, and two tokens are linked where their bytes overlap. The corpus-wide number of links
of each pair of ids tells which tokens stand for each other.

The work runs on Arrow columns. Tokens of many texts are flattened with the index of their
text, cumulative sums of token lengths give the byte where each token ends in its text, and a
hash join on (text, end) brings the ends of both sides together. In the order of the ends,
each row is one link: its tokens are the next ones to end on either side. Links are counted
by pair in each task, and Spark adds the counts up.

A text's links are stored once, so tokenizing is never repeated. The counts of the most
frequent pairs, ``head_pairs`` at most, are broadcast. Links of the other pairs get theirs
in a join, and as those pairs are rare, no key of that join is large.

Defined cases: null and empty texts have no tokens, and neither have texts that a tokenizer
doesn't give back byte by byte; rows that share an id are aligned separately; equal texts
count repeatedly; an empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.bpe import Vocabulary
from txrisk.llm.frequent import least_frequent_count
from txrisk.llm.packing import byte_encoder
from txrisk.sources.sinks import shared_folder

ALIGNED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs binary")
PIECE_BITS = 24  # of a pair's key; the rest holds the other side's id
TEXT_BYTES = 1 << 20  # texts aligned together, unless one is longer
LINK_BYTES = 1 << 23  # links counted or looked up together, unless a text has more


def _token_bytes(tokens: dict[int, bytes]) -> pa.Array:
    return pa.array([tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)], pa.binary())


class ByteSide:
    """A byte-level tokenizer of a JSON file, applied to a space and the text."""

    def __init__(self, content: str):
        self.encode_one = byte_encoder(content, special=False)
        self.tokens = _token_bytes(Vocabulary(content).token)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encode_one(" " + t) for t in texts]


class PieceSide:
    """A SentencePiece model, which puts the space before the text by itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.tokens = _token_bytes({i: self._bytes(i) for i in range(self.model.get_piece_size())})

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _joined(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each text's tokens."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b"")


def _ends(ids: pa.ListArray, tokens: pa.Array, name: str) -> pa.Table:
    """A row per token: its text, the byte where it ends there, and its id."""
    text = pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.binary_length(tokens).cast(pa.int64()).take(ids.values))
    # What the sum had reached where each text starts.
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets[:-1])
    return pa.table({"text": text, "end": pc.subtract(total, before.take(text)), name: ids.values})


def _grouped(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Strings joined in runs that end before the given places."""
    offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


@dataclass
class Alignment:
    """What the texts of one batch have: columns by name, and the links of all texts in
    order, with the place where each text's links end."""

    columns: dict[str, np.ndarray | list[str]]
    pairs: np.ndarray
    ends: np.ndarray


def align(texts: list[str | None], a: ByteSide, b: PieceSide) -> Alignment:
    """Align the tokens of both sides in each text."""
    whole = [t or "" for t in texts]
    sides = [pa.array(side.encode(whole), pa.list_(pa.int32())) for side in (a, b)]
    given = pa.array([b" " + t.encode() for t in whole], pa.binary())
    usable = pc.not_equal(pc.binary_length(given), 1)
    for ids, side in zip(sides, (a, b)):
        usable = pc.and_(usable, pc.equal(_joined(ids, side.tokens), given))
    # Texts without usable tokens take part with empty lists.
    at = np.flatnonzero(usable.to_numpy(zero_copy_only=False))
    ids_a, ids_b = (ids.take(pa.array(at)) for ids in sides)
    rows = (_ends(ids_a, a.tokens, "a").join(_ends(ids_b, b.tokens, "b"), ["text", "end"], join_type="full outer",
                                             use_threads=False)
            .sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks())
    here_a, here_b = (rows[c].is_valid().to_numpy().astype(bool) for c in "ab")
    both = here_a & here_b
    link_a, link_b = (pc.fill_null_backward(rows[c]).to_numpy().astype(np.int64) for c in "ab")

    in_order = lambda ids: pc.cast(ids.values, pa.string())
    groups = pc.binary_join_element_wise(_grouped(in_order(ids_a), np.cumsum(here_a)[both], ","),
                                         _grouped(in_order(ids_b), np.cumsum(here_b)[both], ","), "|")
    link_ends = np.searchsorted(rows["text"].to_numpy(), np.arange(len(at)), side="right")
    group_ends = np.concatenate(([0], np.cumsum(both)))[link_ends]
    digests = [hashlib.sha256(g.as_py().encode()).hexdigest() for g in _grouped(groups, group_ends, ";")]

    def spread(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[at] = values
        return out

    shown = [""] * len(texts)
    for place, digest in zip(at.tolist(), digests):
        shown[place] = digest
    n_links = spread(np.diff(link_ends, prepend=0))
    return Alignment(
        {"n_a": spread(np.diff(ids_a.offsets.to_numpy())), "n_b": spread(np.diff(ids_b.offsets.to_numpy())),
         "n_groups": spread(np.diff(group_ends, prepend=0)), "n_links": n_links, "groups_sha256": shown},
        link_a << PIECE_BITS | link_b, np.cumsum(n_links))


def _parts(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows whose ``column`` has at most ``most_bytes``, or a single row."""
    for batch in batches:
        start = size = 0
        for n, length in enumerate(pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()):
            if size and size + length > most_bytes:
                yield batch[start:n]
                start, size = n, 0
            size += length
        if start < len(batch):
            yield batch[start:]


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per text with its numbers of tokens, groups and links, a digest of its groups,
    and its links as 64-bit pair keys. Only Spark's driver reads the tokenizer files."""
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteSide(files.value[0]), PieceSide(files.value[1])
        row = TaskContext.get().partitionId() << 40
        for part in _parts(batches, "text", TEXT_BYTES):
            found = align(part["text"].to_pylist(), a, b)
            pairs = [p.tobytes() for p in np.split(found.pairs, found.ends[:-1])]
            yield pa.RecordBatch.from_pydict({"row": np.arange(row, row + len(part)), "id": part["id"],
                                              **found.columns, "pairs": pa.array(pairs, pa.binary())})
            row += len(part)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(aligned, ALIGNED))


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The pair keys of a batch of rows, and the row that each belongs to."""
    keys = [np.frombuffer(p.as_buffer(), np.int64) for p in column]
    return np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(k) for k in keys])


def pair_counts(aligned: DataFrame, most_waiting: int = 2_000_000) -> DataFrame:
    """``(pair, n)``: how many links of all texts hold each pair of ids. A task adds up the
    counts of its batches until it has ``most_waiting`` pairs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for part in _parts(batches, "pairs", LINK_BYTES):
            new = pa.table({"pair": _links(part["pairs"])[0]}).group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]).rename_columns(["pair", "n"])
            waiting = pa.concat_tables([waiting, new]).group_by("pair", use_threads=False).aggregate(
                [("n", "sum")]).rename_columns(["pair", "n"])
            if len(waiting) > most_waiting:
                yield from waiting.to_batches()
                waiting = waiting[:0]
        yield from waiting.to_batches()

    return aligned.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_best(counts: DataFrame) -> DataFrame:
    """The counts with ``best``: whether no pair with the same second id has a larger one."""
    second = F.col("pair").bitwiseAND(F.lit((1 << PIECE_BITS) - 1))
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return (counts.withColumn("second", second).join(most, "second")
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def alignment_scores(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                     text_col: str = "text", head_pairs: int = 1 << 20) -> DataFrame:
    """Each text's alignment, with ``count_sum``, the corpus-wide counts of its links added
    up, and ``n_best``, its links whose count is the highest of their second id."""
    spark = docs.sparkSession
    store = shared_folder(spark, f"txrisk/alignment/{uuid.uuid4()}")
    align_texts(docs, byte_file, piece_file, id_col, text_col).write.option("compression", "zstd").parquet(
        f"{store}/texts")
    aligned = spark.read.parquet(f"{store}/texts")
    with_best(pair_counts(aligned)).write.parquet(f"{store}/pairs")
    counts = spark.read.parquet(f"{store}/pairs")
    least = least_frequent_count(counts, "n", head_pairs)
    known = spark.sparkContext.broadcast(counts.where(F.col("n") >= least).toArrow().combine_chunks())

    def looked_up(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pair keys, their rows, their places among the frequent pairs, and whether they have one."""
        keys, rows = _links(column)
        place = pc.index_in(pa.array(keys), known.value["pair"].combine_chunks())
        return keys, rows, place.fill_null(0).to_numpy(), place.is_valid().to_numpy(zero_copy_only=False)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, best = (known.value[c].to_numpy() for c in ("n", "best"))
        for part in _parts(batches, "pairs", LINK_BYTES):
            _, rows, place, found = looked_up(part["pairs"])
            ends = np.searchsorted(rows, np.arange(len(part)), side="right")
            total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[ends], prepend=0)
            sums = [total(n[place] * found), total(best[place] & found)] if len(n) else [np.zeros(len(part), int)] * 2
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, sums)],
                                             [*part.schema.names[:-1], "count_sum", "n_best"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "pairs", LINK_BYTES):
            keys, rows, _, found = looked_up(part["pairs"])
            yield pa.RecordBatch.from_arrays(
                [part["row"].take(pa.array(rows[~found])), pa.array(keys[~found])], ["row", "pair"])

    scores = aligned.mapInArrow(summed, ALIGNED.replace("pairs binary", "count_sum long, n_best long"))
    if least > 1 and (rare := counts.where(F.col("n") < least)).take(1):
        rest = (aligned.select("row", "pairs").mapInArrow(others, "row long, pair long").join(rare, "pair")
                .groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("best").cast("long")).alias("more_best")))
        added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
        scores = scores.join(rest, "row", "left").withColumns(
            {"count_sum": added("count_sum", "more"), "n_best": added("n_best", "more_best")})
    return scores.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups_sha256")
