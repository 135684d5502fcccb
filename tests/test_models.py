"""Model jobs: every held-out transaction is scored once, and scores carry signal.

Model outputs are not fixed row by row, so these tests check shapes against the
prepared tables in DuckDB and accuracy on the held-out test steps.
"""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pytest
from helpers import data_path, duck_for

from txrisk.models import classifiers, network
from txrisk.plans import modeling
from txrisk.plans.sql_views import TRANSACTIONS_SQL, with_views

TEST_ROWS_SQL = with_views(TRANSACTIONS_SQL, "SELECT id, label FROM labelled WHERE time_step BETWEEN 35 AND 49")


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    pos, neg = scores[labels == 1], scores[labels == 0]
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def test_forest_scores_every_held_out_row_and_ranks_illicit_first(spark):
    path = data_path("sf0.01")
    got = modeling.random_forest(spark, path).toPandas()
    expected = duck_for(path).execute(TEST_ROWS_SQL).df()
    assert sorted(got["id"]) == sorted(expected["id"])
    assert got["score"].between(0.0, 1.0).all()
    assert _auc(got["score"].to_numpy(), got["label"].to_numpy()) > 0.8


def test_logistic_regression_is_optimal_on_complete_rows(spark):
    """At the optimum of C * log loss + |w|² / 2, each weight equals C times its gradient sum."""
    path = data_path("sf0.1")
    got = modeling.logistic_regression(spark, path).collect()
    assert [r["term"] for r in got] == modeling.FEATURES + ["(intercept)"]
    rows = duck_for(path).execute(with_views(TRANSACTIONS_SQL, """
        SELECT f.*, l.label FROM (SELECT DISTINCT * FROM tx_features) f
        JOIN (SELECT id, label FROM labelled WHERE time_step BETWEEN 0 AND 34) l ON f.id = l.id""")).df()
    rows = rows.dropna(subset=modeling.FEATURES)
    x, y = rows[modeling.FEATURES].to_numpy(dtype=float), rows["label"].to_numpy(dtype=float)
    w = np.array([r["coefficient"] for r in got])
    residual = y - 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))
    assert abs(residual.sum()) < 0.05 * len(y) ** 0.5
    assert np.abs(x.T @ residual - w[:-1]).max() < 0.02 * np.abs(x).sum(axis=0).max() ** 0.5


def test_logistic_regression_without_complete_rows_is_empty(spark):
    assert modeling.logistic_regression(spark, data_path("odd")).collect() == []


def test_boosting_history_has_every_round_for_both_parts(spark):
    got = modeling.boosting_history(spark, data_path("odd")).toPandas()
    for part in ("train", "validation"):
        rounds = sorted(got.loc[got["part"] == part, "round"])
        assert rounds == list(range(1, len(rounds) + 1)) and len(rounds) > 0
    assert np.isfinite(got["log_loss"]).all()
    train = got[got["part"] == "train"].sort_values("round")["log_loss"].to_numpy()
    assert train[-1] < train[0]


def test_search_with_its_evaluation_ends_within_the_budget(spark):
    budget, start = 60.0, time.monotonic()
    got = modeling.hyperparameter_search(spark, data_path("odd"), budget_seconds=budget, n_folds=2).toPandas()
    assert time.monotonic() - start < budget + 10
    log, winner = got[got["trial"] >= 0], got[got["trial"] == -1].iloc[0]
    assert list(log["trial"]) == list(range(len(log))) and log["loss"].iloc[:-1].between(0.0, 1.0).all()
    assert winner["elapsed"] <= budget and winner["config"] in list(log["config"]) and winner["metrics"]


def test_networks_train_on_incomplete_rows_and_score_every_held_out_row(spark):
    path = data_path("odd")
    expected = sorted(duck_for(path).execute(TEST_ROWS_SQL).df()["id"])
    for job in (modeling.dense_network, modeling.convnet_score):
        got = job(spark, path).toPandas()
        assert sorted(got["id"]) == expected
        assert got["probability"].between(0.0, 1.0).all()
        assert (got["prediction"] == (got["probability"] > 0.5).astype(int)).all()
        assert _auc(got["probability"].to_numpy(), got["label"].to_numpy()) > 0.7
    losses = modeling.convnet_fit(spark, path).toPandas()["focal_loss"].to_numpy()
    assert len(losses) == 5 and losses[-1] < losses[0]


def test_scoring_many_rows_takes_little_memory():
    spec = network.Spec("conv", 166)
    theta, x = spec.init(), np.random.default_rng(1).normal(size=(4000, 166))
    tracemalloc.start()
    got = network.logits(spec, theta, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    np.testing.assert_allclose(got, network.forward(spec, theta, x), rtol=1e-9, atol=1e-12)
    assert len(network.logits(spec, theta, x[:0])) == 0


@pytest.mark.parametrize("at_once", [1, 4])
def test_fits_run_in_no_more_tasks_than_they_have_cores(spark, at_once):
    rows = spark.range(400, numPartitions=40).selectExpr("id", "id % 7 AS a", "id % 5 AS b", "CAST(id % 3 = 0 AS INT) AS label")
    context, group = spark.sparkContext, f"fit-{at_once}"
    context.setJobGroup(group, "fit")
    try:
        classifiers.fit(rows, "rf", feature_cols=["a", "b"], n_trees=2, at_once=at_once)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= max(2, context.defaultParallelism // at_once)


@pytest.mark.parametrize("family", ["rf", "xgboost", "lr"])
def test_a_fit_assembles_its_rows_once(spark, family):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.range(400, numPartitions=4).selectExpr("id % 7 AS a", "id % 5 AS b", "CAST(id % 3 = 0 AS INT) AS label")
    options = {"rf": dict(n_trees=2), "xgboost": dict(maxIter=2), "lr": {}}[family]
    classifiers.fit(rows.mapInPandas(counted, rows.schema), family, feature_cols=["a", "b"], **options)
    assert read.value <= 400 * (3 if family == "lr" else 2)  # means, vectors, and for "lr" the row count
