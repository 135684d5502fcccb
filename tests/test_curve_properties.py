"""Score-ordered operators on small generated runs, against brute force.

Runs are built here: a handful of rows per run, with heavy score ties, runs of one class
only, a null contamination level and scores at the ends of [0, 1]. Each example is
checked for exact AUC, average precision and the best-F1 threshold. The hierarchical
running totals behind them are checked with cells small enough that every level of the
hierarchy holds several cells.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from txrisk.operators.ordering import running_totals

SCORES = st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])
ROW = st.tuples(st.sampled_from([("boost", None, 0), ("boost", None, 1), ("outlier", 0.05, 0)]),
                SCORES, st.integers(0, 1))
RUNS = st.lists(ROW, min_size=1, max_size=25)


def _brute(rows):
    s = np.array([r[1] for r in rows])
    y = np.array([r[2] for r in rows])
    P, N = int(y.sum()), int((1 - y).sum())
    pos, neg = s[y == 1], s[y == 0]
    auc = None if P == 0 or N == 0 else (
        ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (P * N))
    ap, best = 0.0, (-1.0, None)
    prev_recall = 0.0
    for t in sorted(set(s.tolist()), reverse=True):
        sel = s >= t
        tp, fp = int(y[sel].sum()), int((1 - y[sel]).sum())
        recall = tp / P if P else 0.0
        ap += (recall - prev_recall) * (tp / (tp + fp))
        prev_recall = recall
        f1 = 0.0 if tp == 0 else 2 * tp / (tp + fp + P)
        if f1 >= best[0]:
            best = (f1, t)
    return auc, (ap if P else None), best


@pytest.fixture(scope="module")
def make(spark):
    def build(rows):
        data = [(m, lvl, run, i, score, label) for i, ((m, lvl, run), score, label) in enumerate(rows)]
        return spark.createDataFrame(
            data, "model STRING, level DOUBLE, run INT, txId BIGINT, score DOUBLE, label INT")
    return build


KEYED = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 200), st.integers(-3, 5)),
                 min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=KEYED)
def test_running_totals_across_many_small_cells(spark, rows):
    # Cells of four keys force every level of the hierarchy to hold several cells.
    df = spark.createDataFrame(rows, "part STRING, k BIGINT, v BIGINT")
    got = running_totals(df, ["part"], [F.col("k")], F.col("k"), ["v"], bits=2, depth=2).collect()
    expected = {}
    for part in {r[0] for r in rows}:
        total = 0
        for _, k, v in sorted((r for r in rows if r[0] == part), key=lambda r: r[1]):
            total += v
            expected[(part, k)] = total
    assert {(r["part"], r["k"]): r["cum_v"] for r in got} == expected
