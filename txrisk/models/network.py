"""Small neural scorers trained on Spark: a dense network and a 1-D convolutional network.

The networks are tiny (a few thousand weights), the data is not. Training is
synchronous *parameter averaging*: each epoch broadcasts the weights, every partition
runs Adam over its own rows in mini-batches inside one Arrow batch function, and the
driver averages the returned weight vectors by row count. One Spark job per epoch;
rows never leave the executors. Scoring is a vectorised forward pass per Arrow batch.

Shapes: the dense network is d → 32 → 8 → 1 with leaky ReLU between layers. The
convolutional network has three blocks of kernel-3 convolution, leaky ReLU and
max-pool 2 (channels 1 → 5 → 3 → 3), then linear layers to 14 and 1 with no activation
between; the flattened width is 3 · L3 with L → ⌊(L − 2) / 2⌋ applied three times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOPE = 0.01
CHUNK = 256  # rows whose layer outputs are in memory at once while scoring


def _lrelu(x):
    return np.where(x > 0, x, SLOPE * x)


def _dlrelu(x):
    return np.where(x > 0, 1.0, SLOPE)


@dataclass(frozen=True)
class Spec:
    """Layer shapes of a network; ``kind`` is 'dense' or 'conv'."""

    kind: str
    d: int

    def shapes(self) -> list[tuple[int, ...]]:
        if self.kind == "dense":
            return [(32, self.d), (32,), (8, 32), (8,), (1, 8), (1,)]
        L = self.d
        for _ in range(3):
            L = (L - 2) // 2
        if L < 1:
            raise ValueError("the convolutional network needs at least 22 inputs")
        return [(5, 1, 3), (5,), (3, 5, 3), (3,), (3, 3, 3), (3,), (14, 3 * L), (14,), (1, 14), (1,)]

    def size(self) -> int:
        return int(sum(np.prod(s) for s in self.shapes()))

    def unpack(self, theta: np.ndarray) -> list[np.ndarray]:
        out, i = [], 0
        for s in self.shapes():
            n = int(np.prod(s))
            out.append(theta[i:i + n].reshape(s))
            i += n
        return out

    def init(self, seed: int = 0) -> np.ndarray:
        rng = np.random.default_rng(seed)
        parts = []
        for s in self.shapes():
            fan_in = int(np.prod(s[1:])) if len(s) > 1 else s[0]
            bound = 1.0 / np.sqrt(max(fan_in, 1))
            parts.append(rng.uniform(-bound, bound, size=int(np.prod(s))))
        return np.concatenate(parts)


def _conv(x, w, b):
    # x (B, C, L), w (O, C, 3) -> (B, O, L - 2), valid convolution.
    L = x.shape[2] - 2
    cols = np.stack([x[:, :, k:k + L] for k in range(3)], axis=3)  # (B, C, L, 3)
    return np.einsum("bclk,ock->bol", cols, w) + b[None, :, None], cols


def _conv_back(dout, cols, w, x_shape):
    dw = np.einsum("bol,bclk->ock", dout, cols)
    db = dout.sum(axis=(0, 2))
    dcols = np.einsum("bol,ock->bclk", dout, w)
    dx = np.zeros(x_shape)
    L = dout.shape[2]
    for k in range(3):
        dx[:, :, k:k + L] += dcols[:, :, :, k]
    return dx, dw, db


def _pool(x):
    B, C, L = x.shape
    m = L // 2
    r = x[:, :, :2 * m].reshape(B, C, m, 2)
    idx = r.argmax(axis=3)
    return np.take_along_axis(r, idx[..., None], axis=3)[..., 0], idx


def _pool_back(dout, idx, L):
    B, C, m = dout.shape
    d = np.zeros((B, C, m, 2))
    np.put_along_axis(d, idx[..., None], dout[..., None], axis=3)
    out = np.zeros((B, C, L))
    out[:, :, :2 * m] = d.reshape(B, C, 2 * m)
    return out


def forward(spec: Spec, theta: np.ndarray, x: np.ndarray, keep: bool = False):
    """Logits of a batch ``x`` (B, d); with ``keep`` also the values backprop needs."""
    p = spec.unpack(theta)
    cache = []
    if spec.kind == "dense":
        h = x
        for i in range(3):
            w, b = p[2 * i], p[2 * i + 1]
            z = h @ w.T + b
            cache.append((h, z))
            h = _lrelu(z) if i < 2 else z
        out = h[:, 0]
    else:
        h = x[:, None, :]
        for i in range(3):
            w, b = p[2 * i], p[2 * i + 1]
            z, cols = _conv(h, w, b)
            a = _lrelu(z)
            pooled, idx = _pool(a)
            cache.append((h.shape, cols, z, idx, a.shape[2]))
            h = pooled
        flat = h.reshape(h.shape[0], -1)
        z1 = flat @ p[6].T + p[7]
        out = (z1 @ p[8].T + p[9])[:, 0]
        cache.append((h.shape, flat, z1))
    return (out, cache) if keep else out


def logits(spec: Spec, theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Logits of any number of rows; the layers' outputs, many times the rows' size, are kept for ``CHUNK`` rows only."""
    parts = [forward(spec, theta, x[start:start + CHUNK]) for start in range(0, len(x), CHUNK)]
    return np.concatenate(parts) if parts else np.zeros(0)


def backward(spec: Spec, theta: np.ndarray, cache, dlogit: np.ndarray) -> np.ndarray:
    """Gradient of ``Σ loss`` for the weights, given ``d loss / d logit`` per row."""
    p = spec.unpack(theta)
    grads = [np.zeros_like(a) for a in p]
    g = dlogit[:, None]
    if spec.kind == "dense":
        for i in (2, 1, 0):
            h, z = cache[i]
            if i < 2:
                g = g * _dlrelu(z)
            grads[2 * i] = g.T @ h
            grads[2 * i + 1] = g.sum(axis=0)
            g = g @ p[2 * i]
    else:
        pooled_shape, flat, z1 = cache[3]
        grads[8] = g.T @ z1
        grads[9] = g.sum(axis=0)
        g = g @ p[8]
        grads[6] = g.T @ flat
        grads[7] = g.sum(axis=0)
        g = (g @ p[6]).reshape(pooled_shape)
        for i in (2, 1, 0):
            x_shape, cols, z, idx, L = cache[i]
            g = _pool_back(g, idx, L) * _dlrelu(z)
            g, grads[2 * i], grads[2 * i + 1] = _conv_back(g, cols, p[2 * i], x_shape)
    return np.concatenate([a.ravel() for a in grads])


def focal_loss_grad(logit: np.ndarray, y: np.ndarray, alpha: float = 0.25, gamma: float = 2.0):
    """Per-row sigmoid focal loss ``−α_t (1 − p_t)^γ ln p_t`` and its derivative in the logit."""
    p = 1.0 / (1.0 + np.exp(-logit))
    p = np.clip(p, 1e-12, 1 - 1e-12)
    pos = y == 1
    loss = np.where(pos, -alpha * (1 - p) ** gamma * np.log(p),
                    -(1 - alpha) * p ** gamma * np.log(1 - p))
    d_pos = alpha * (1 - p) ** gamma * (gamma * p * np.log(p) - (1 - p))
    d_neg = (1 - alpha) * p ** gamma * (p - gamma * (1 - p) * np.log(1 - p))
    return loss, np.where(pos, d_pos, d_neg)


def cross_entropy_grad(logit: np.ndarray, y: np.ndarray):
    p = np.clip(1.0 / (1.0 + np.exp(-logit)), 1e-12, 1 - 1e-12)
    loss = -(y * np.log(p) + (1 - y) * np.log(1 - p))
    return loss, p - y


def _matrix(batch: pa.RecordBatch, feature_cols: Sequence[str]) -> np.ndarray:
    cols = [np.nan_to_num(batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)) for c in feature_cols]
    return np.stack(cols, axis=1) if cols else np.zeros((batch.num_rows, 0))


def _local_epoch(spec, theta, loss_name, lr, batch_size, feature_cols, seed):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        th = theta.copy()
        m = np.zeros_like(th)
        v = np.zeros_like(th)
        t = 0
        n = 0
        total = 0.0
        grad_fn = focal_loss_grad if loss_name == "focal" else cross_entropy_grad
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, feature_cols)
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            for s in range(0, len(y), batch_size):
                xb, yb = x[s:s + batch_size], y[s:s + batch_size]
                logit, cache = forward(spec, th, xb, keep=True)
                loss, dl = grad_fn(logit, yb)
                g = backward(spec, th, cache, dl) / len(yb)
                t += 1
                m = 0.9 * m + 0.1 * g
                v = 0.999 * v + 0.001 * g * g
                th -= lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
                n += len(yb)
                total += float(loss.sum())
        yield pa.RecordBatch.from_pydict({"theta": [th.tolist()], "n": [n], "loss": [total]})
    return run


def train(rows: DataFrame, spec: Spec, feature_cols: Sequence[str], epochs: int = 5, loss: str = "focal",
          lr: float = 1e-3, batch_size: int = 32, seed: int = 0) -> tuple[np.ndarray, list[float]]:
    """Train by per-partition Adam and parameter averaging; returns weights and mean loss per epoch.

    Each epoch is one job: partitions return their weights and row counts, and a grouped
    sum by weight index (with map-side partial sums) averages them on the executors. The
    driver receives the averaged vector alone, never rows and never one vector per
    partition.
    """
    theta = spec.init(seed)
    data = rows.select(*feature_cols, F.col("label").cast("double").alias("label"))
    schema = "theta ARRAY<DOUBLE>, n BIGINT, loss DOUBLE"
    losses = []
    for epoch in range(epochs):
        parts = data.mapInArrow(_local_epoch(spec, theta, loss, lr, batch_size, list(feature_cols), seed + epoch),
                                schema).filter(F.col("n") > 0)
        cells = parts.select("n", "loss", F.posexplode("theta").alias("i", "w"))
        avg = cells.groupBy("i").agg(F.sum(F.col("w") * F.col("n")).alias("wn"), F.sum("n").alias("n"),
                                     F.sum(F.when(F.col("i") == 0, F.col("loss"))).alias("loss"))
        got = sorted(avg.collect(), key=lambda r: r["i"])
        if not got:
            break
        n = got[0]["n"]
        theta = np.array([r["wn"] for r in got]) / n
        losses.append(got[0]["loss"] / n)
    return theta, losses


def score(rows: DataFrame, spec: Spec, theta: np.ndarray, feature_cols: Sequence[str],
          keep: Sequence[str] = ("id", "time_step", "label")) -> DataFrame:
    """Logit, probability and label (probability > 0.5) of every row, batch by batch."""
    keep = [c for c in keep if c in rows.columns]
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(theta)
    in_schema = rows.select(*keep).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields)
    schema = (fields + ", " if fields else "") + "logit DOUBLE, probability DOUBLE, prediction INT"
    cols = list(feature_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        th = bc.value
        for batch in batches:
            x = _matrix(batch, cols)
            logit = logits(spec, th, x)
            prob = 1.0 / (1.0 + np.exp(-logit))
            out = {c: batch.column(c) for c in keep}
            out.update(logit=pa.array(logit, pa.float64()), probability=pa.array(prob, pa.float64()),
                       prediction=pa.array((prob > 0.5).astype(np.int32), pa.int32()))
            yield pa.RecordBatch.from_pydict(out)

    return rows.select(*dict.fromkeys(keep + cols)).mapInArrow(run, schema)
