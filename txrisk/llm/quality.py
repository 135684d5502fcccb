"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics: shares of kinds of characters, word and line
lengths, and how much of it repeats. Each class gets a mean and a covariance, shrunk towards
the pooled covariance and its diagonal, and the Cholesky factor of each covariance is kept
with the model. The score is the probability of the good class, from the difference of the
two log densities, whose quadratic terms are Mahalanobis distances.

Moments are summed where the rows are and added up in one grouped sum, so the driver gets a
few hundred numbers however many labels there are. Scoring is one pass over the texts.

Defined cases: a null text counts as empty and is scored like any other; rows without a
usable label (0 or 1) are scored but not learnt from; repeated labels count repeatedly; with
no labels for a class, every score is 0.5; an empty table gives an empty result. An existing
score column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ["log_words", "lower", "upper", "digit", "stop", "symbol", "space", "word_length",
              "word_spread", "distinct_words", "distinct_lines", "line_words", "common_word", "word_ends"]


def _classes() -> np.ndarray:
    """The kind of each byte: lower case or part of a longer character, upper case, digit,
    sentence punctuation, other symbol, white space."""
    kind = np.full(256, 4)
    kind[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = 0
    kind[128:] = 0
    kind[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = 1
    kind[np.frombuffer(b"0123456789", np.uint8)] = 2
    kind[np.frombuffer(b".,;:?'\"()-", np.uint8)] = 3
    kind[np.frombuffer(b" \t\n\r\v\f", np.uint8)] = 5
    return kind


def statistics(text: bytes | None, kinds: np.ndarray) -> list[float]:
    """The transformed statistics of one UTF-8 text, in the order of ``STATISTICS``. Shares
    go through an arcsine square root and counts through a logarithm."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    n, n_words = max(1, len(text)), max(1, len(words))
    counts = np.bincount(kinds, weights=np.bincount(np.frombuffer(text, np.uint8), minlength=256), minlength=6)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    seen: dict[bytes, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    ends = sum(w[-1:].isalpha() or w[-1] > 127 for w in seen)
    shares = [*(counts / n), len(seen) / n_words ** 0.8 / 4, len(set(lines)) / len(lines),
              max(seen.values(), default=0) / n_words, ends / max(1, len(seen))]
    lower, upper, digit, stop, symbol, space, distinct, distinct_lines, common, ends = np.arcsin(
        np.sqrt(np.minimum(shares, 1))).tolist()
    return [np.log1p(len(words)), lower, upper, digit, stop, symbol, space, np.log1p(lengths.mean()),
            np.log1p(lengths.std()), distinct, distinct_lines, np.log1p(len(words) / len(lines)), common, ends]


@dataclass(frozen=True)
class Discriminant:
    """Class log priors, means and lower Cholesky factors; no classes: every score is 0.5."""

    log_prior: np.ndarray
    mean: np.ndarray
    factor: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        if not len(self.mean) or not len(x):
            return np.full(len(x), 0.5)
        density = []
        for prior, mean, factor in zip(self.log_prior, self.mean, self.factor):
            away = np.linalg.solve(factor, (x - mean).T)
            density.append(prior - (away ** 2).sum(axis=0) / 2 - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _rows(texts: pd.Series | list) -> np.ndarray:
    kinds = _classes()
    return np.array([statistics(t, kinds) for t in texts]).reshape(-1, len(STATISTICS))


def _moments(texts: DataFrame, labels: DataFrame, id_col: str) -> dict[int, np.ndarray]:
    """By class: the sum of the outer products of (1, statistics) with itself."""
    size = len(STATISTICS)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), size).cast(
                    pa.list_(pa.float64()))], ["id", "x"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            y = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.column_stack([np.ones(len(y)), batch.column(1).flatten().to_numpy().reshape(-1, size)])
            for c in (0, 1):
                total[c] += x[y == c].T @ x[y == c]
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    known = (labels.where("label in (0, 1)").select("label", F.col(id_col).cast("long").alias("id")))
    rows = (texts.mapInArrow(measured, "id long, x array<double>").join(known, "id")
            .select(F.col("label").cast("int"), "x").mapInArrow(summed, "at long, total double")
            .groupBy("at").agg(F.sum("total").alias("total")).toPandas())
    total = np.zeros((2, size + 1, size + 1))
    total.ravel()[rows["at"].to_numpy(dtype=int)] = rows["total"]
    return {c: total[c] for c in (0, 1)}


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        pooled: float = 0.5, diagonal: float = 0.01) -> Discriminant:
    """Learn from the documents that ``labels`` (``id_col``, ``label``) marks 1 (good) or 0.

    ``pooled`` is the weight of the covariance of both classes in that of each class, and
    ``diagonal`` the weight of its diagonal.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    moments = _moments(texts, labels, id_col)
    count = np.array([m[0, 0] for m in moments.values()])
    if not count.all():
        return Discriminant(*[np.empty(0)] * 3)
    mean = np.array([m[0, 1:] / m[0, 0] for m in moments.values()])
    scatter = np.array([m[1:, 1:] - m[0, 0] * np.outer(u, u) for m, u in zip(moments.values(), mean)])
    both = scatter.sum(axis=0) / count.sum()
    covariance = (1 - pooled) * scatter / count[:, None, None] + pooled * both
    spread = np.array([np.diag(np.diag(c)) for c in covariance]) + 1e-6 * np.eye(len(both))
    covariance = (1 - diagonal) * covariance + diagonal * spread
    return Discriminant(np.log(count / count.sum()), mean, np.linalg.cholesky(covariance))


def score(text: Column, model: Discriminant) -> Column:
    """The probability that a text is good, as a column."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_rows(texts)))

    return scored(text.cast("binary"))


def score_documents(docs: DataFrame, model: Discriminant, text_col: str = "text",
                    score_col: str = "score") -> DataFrame:
    """The documents with their score from 0 to 1; higher means better."""
    return docs.withColumn(score_col, score(F.col(text_col), model))
