"""Jobs without an exact SQL form, checked against brute-force versions computed locally.

The dirty tables are small, so each check collects the job's input to pandas and
recomputes the answer directly: approximate AUC against the exact pair count, sketch
quantiles against ranks, curves against per-threshold counts, macro ROC against
``numpy.interp``, PCA against an eigen-decomposition, and written reports against a
read-back of the files.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data_path, duck_for
from txrisk.plans import evaluation, modeling
from txrisk.plans.sql_views import EVALUATED_SQL, with_views
from txrisk.sources import sinks

RUN = ["model", "level", "run"]


def _evaluated(folder: str) -> pd.DataFrame:
    return duck_for(folder).execute(with_views(EVALUATED_SQL, "SELECT * FROM ev")).df()


def _groups(df: pd.DataFrame):
    return df.assign(level=df["level"].fillna(-1.0)).groupby(RUN, dropna=False)


def _exact_auc(g: pd.DataFrame) -> float | None:
    pos = g.loc[g["label"] == 1, "score"].to_numpy()
    neg = g.loc[g["label"] == 0, "score"].to_numpy()
    if len(pos) == 0 or len(neg) == 0:
        return None
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_auc_is_within_two_per_mille(spark, folder):
    path = data_path(folder)
    got = evaluation.roc_auc_approx(spark, path).toPandas()
    got["level"] = got["level"].fillna(-1.0)
    got = got.set_index(RUN)
    for key, g in _groups(_evaluated(path)):
        exact = _exact_auc(g)
        row = got.loc[key]
        assert row["n_pos"] == (g["label"] == 1).sum()
        assert row["n_neg"] == (g["label"] == 0).sum()
        if exact is None:
            assert pd.isna(row["roc_auc"])
        else:
            assert abs(row["roc_auc"] - exact) <= 0.002 * exact, (key, row["roc_auc"], exact)


def test_sketch_deciles_are_within_one_percent_of_rank(spark):
    path = data_path("sf0.01")
    got = evaluation.score_quantiles_approx(spark, path).toPandas()
    cur = duck_for(path).execute(with_views(EVALUATED_SQL, "SELECT * FROM cur")).df()
    by_run = {k: np.sort(g["score"].to_numpy()) for k, g in _groups(cur)}
    got["level"] = got["level"].fillna(-1.0)
    assert len(got) == 9 * len(by_run)
    for r in got.itertuples(index=False):
        s = by_run[(r.model, r.level, r.run)]
        n = len(s)
        assert r.score in set(s.tolist())
        # With tied scores a value covers a range of ranks; the band must meet that range.
        below = np.searchsorted(s, r.score, side="left")
        upto = np.searchsorted(s, r.score, side="right")
        assert upto >= (r.q - 0.01) * n and below <= (r.q + 0.01) * n + 1, (r, below, upto, n)


def _brute_curve(scores: np.ndarray, hits: np.ndarray) -> pd.DataFrame:
    rows = []
    P, N = hits.sum(), (1 - hits).sum()
    for t in np.unique(scores):
        sel = scores >= t
        tp, fp = hits[sel].sum(), (1 - hits[sel]).sum()
        rows.append((t, tp / (tp + fp) if tp + fp else 0.0, tp / P if P else None, fp / N if N else None))
    return pd.DataFrame(rows, columns=["threshold", "precision", "recall", "fpr"])


def test_per_class_curves_match_brute_force(spark):
    path = data_path("odd")
    got = evaluation.per_class_curves(spark, path).toPandas()
    got["level"] = got["level"].fillna(-1.0)
    for key, g in _groups(_evaluated(path)):
        s, y = g["score"].to_numpy(), g["label"].to_numpy()
        inputs = {"1": (s, (y == 1).astype(int)), "0": (1.0 - s, (y == 0).astype(int)),
                  "micro": (np.concatenate([1.0 - s, s]), np.concatenate([(y == 0), (y == 1)]).astype(int))}
        mine = got[(got["model"] == key[0]) & (got["level"] == key[1]) & (got["run"] == key[2])]
        for curve, (sc, hit) in inputs.items():
            exp = _brute_curve(sc, hit).sort_values("threshold").reset_index(drop=True)
            act = mine[mine["curve"] == curve].sort_values("threshold").reset_index(drop=True)
            assert len(act) == len(exp), (key, curve)
            np.testing.assert_allclose(act["threshold"], exp["threshold"], rtol=1e-12)
            np.testing.assert_allclose(act["precision"], exp["precision"], rtol=1e-12)
            np.testing.assert_allclose(act["recall"].astype(float), exp["recall"].astype(float), rtol=1e-12)
            np.testing.assert_allclose(act["fpr"].astype(float), exp["fpr"].astype(float), rtol=1e-12)
        # Macro ROC: each class's curve from the origin, at every FPR that either curve has.
        ends = []
        for curve in ("0", "1"):
            c = _brute_curve(*inputs[curve]).sort_values("threshold", ascending=False)
            if c["fpr"].isna().any() or c["recall"].isna().any():
                continue
            ends.append((np.concatenate([[0.0], c["fpr"].to_numpy(float)]),
                         np.concatenate([[0.0], c["recall"].to_numpy(float)])))
        macro = mine[mine["curve"] == "macro"].sort_values("fpr")
        grid = np.unique(np.concatenate([f for f, _ in ends])) if ends else np.empty(0)
        np.testing.assert_allclose(macro["fpr"].to_numpy(float), grid, atol=1e-12)
        if ends:
            np.testing.assert_allclose(macro["tpr"].to_numpy(), np.mean([np.interp(grid, f, t) for f, t in ends], axis=0),
                                       atol=1e-9)


def test_written_reports_read_back_equal(spark, tmp_path):
    path = data_path("odd")
    folder = str(tmp_path / "reports")
    reports = evaluation.write_report(spark, path, folder)
    back = spark.read.json(sinks.latest_version(spark, folder))
    assert back.count() == reports.count()
    mine = {(r["model"], r["level"], r["run"]): r for r in reports.collect()}
    for r in back.collect():
        m = mine[(r["model"], r["level"], r["run"])]
        assert r["log_loss"] == pytest.approx(m["log_loss"], rel=1e-12)
        assert json.loads(r["report"]) == json.loads(m["report"])


def test_report_log_loss_and_supports_match_sql(spark):
    path = data_path("odd")
    got = {(r["model"], r["level"], r["run"]): r for r in evaluation.run_reports(spark, path).collect()}
    expected = duck_for(path).execute(evaluation.LOG_LOSS_SQL).df()
    assert len(got) == len(expected)
    for row in expected.itertuples(index=False):
        level = None if pd.isna(row.level) else row.level
        r = got[(row.model, level, row.run)]
        assert r["log_loss"] == pytest.approx(row.log_loss, rel=1e-9)
        report = json.loads(r["report"])
        assert report["0"]["support"] + report["1"]["support"] == row.n
        assert report["macro avg"]["support"] == row.n


def test_no_components_without_complete_rows(spark):
    # Every training row of the dirty tables has a null feature somewhere.
    assert modeling.pca_variance(spark, data_path("odd")).count() == 0


def test_principal_components_match_eigen_decomposition(spark):
    path = data_path("sf0.01")
    got = modeling.pca_variance(spark, path).orderBy("component").toPandas()
    train, _ = modeling.design_rows(spark, path)
    cols = modeling.FEATURES
    x = train.select(*cols).toPandas().dropna().to_numpy(float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    np.testing.assert_allclose(got["explained_variance"].to_numpy(), eig, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(got["ratio"].to_numpy(), eig / eig.sum(), rtol=1e-6, atol=1e-10)
    cum = modeling.cumulative_variance(spark, path).orderBy("component").toPandas()
    expect = np.cumsum(np.round(got["ratio"].to_numpy(), 3) * 100)
    np.testing.assert_allclose(cum["cumulative"].to_numpy(), expect, atol=1e-9)


def test_model_scores_survive_save_and_load(spark):
    out = modeling.model_roundtrip(spark, data_path("odd"))
    assert out.columns == ["id", "score_fitted", "score_loaded"]
    row = out.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(~F.col("score_fitted").eqNullSafe(F.col("score_loaded"))).alias("differ"),
                  F.min("score_fitted").alias("lo"), F.max("score_fitted").alias("hi")).first()
    assert row["n"] > 0 and row["differ"] == 0
    assert 0.0 <= row["lo"] <= row["hi"] <= 1.0
