"""Whole model jobs on the small dirty tables, with presets of few rounds.

Metrics are recomputed from predictions, held-out rows must be scored exactly once, and jobs
that store something are run twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from helpers import data_path, duck_for
from txrisk.plans import modeling, search
from txrisk.plans.sql_views import TRANSACTIONS_SQL, with_views
from txrisk.sources import sinks

SMALL = "importance"  # the boosting preset with five rounds
LABELLED = "SELECT id, label, time_step FROM labelled WHERE time_step BETWEEN {} AND {}"


@pytest.fixture(scope="module")
def path():
    return data_path("odd")


@pytest.fixture(scope="module")
def held_out(path):
    rows = duck_for(path).execute(with_views(TRANSACTIONS_SQL, LABELLED.format(35, 49))).df()
    return rows.set_index("id")["label"].sort_index()


def _f1(label, prediction):
    tp = ((label == 1) & (prediction == 1)).sum()
    wrong = (label != prediction).sum()
    return 2 * tp / (2 * tp + wrong) if tp else 0.0


@pytest.mark.parametrize("job", [
    lambda s, p: modeling.boosted_trees(s, p, preset=SMALL),
    lambda s, p: modeling.boosted_trees_depthwise(s, p, rounds=3),
    lambda s, p: modeling.boosting_early_stop(s, p, preset=SMALL, patience=2),
    lambda s, p: modeling.fit_predict(s, p, "lr"),
    lambda s, p: modeling.fit_predict(s, p, "ones"),
], ids=["boosted", "depth-wise", "early stop", "logistic", "ones"])
def test_every_held_out_row_is_scored_once(spark, path, held_out, job):
    got = job(spark, path).toPandas().set_index("id").sort_index()
    assert got.index.equals(held_out.index) and (got["label"] == held_out).all()
    assert got["score"].between(0, 1).all()
    assert (got["prediction"] == (got["score"] >= 0.5)).all()
    if "model" not in got or got["model"].iloc[0] != "ones":
        assert got.loc[held_out == 1, "score"].mean() > got.loc[held_out == 0, "score"].mean()


def test_repeated_fits_score_every_row_in_every_run(spark, path, held_out):
    got = modeling.repeated_fit_predict(spark, path, runs=2).toPandas()
    scores = got.pivot(index="id", columns="run", values="score")
    assert scores.index.equals(held_out.index) and list(scores) == [0, 1]
    assert scores.notna().all(axis=None) and (scores[0] != scores[1]).any()


def test_importance_of_models_fitted_in_the_job(spark, path):
    got = modeling.fitted_importance(spark, path, preset=SMALL).toPandas()
    assert list(got) == ["model_id", "fold", "feature", "splits", "gain"]
    assert set(got["fold"]) == set(range(5)) and not got.duplicated(["fold", "feature"]).any()
    assert (got["splits"] > 0).all() and (got["gain"] > 0).all()


def test_cross_validation_holds_out_every_training_row_once(spark, path):
    got = modeling.cross_validate(spark, path, "lr", k=3).toPandas()
    n = duck_for(path).execute(with_views(TRANSACTIONS_SQL, LABELLED.format(0, 34))).df()
    assert sorted(got["fold"]) == [0, 1, 2] and got["n"].sum() == len(n)
    assert got[["f1", "micro_f1"]].apply(lambda c: c.between(0, 1)).all(axis=None)


@pytest.mark.parametrize("family", ["rf", "lgbm"])
def test_walk_forward_averages_its_folds(spark, path, family):
    got = modeling.walk_forward_evaluation(spark, path, family, preset=SMALL).toPandas()
    folds = got[got["stage"] == "validation"]
    mean = got[got["stage"] == "validation_mean"].iloc[0]
    assert sorted(folds["fold"]) == list(range(5))
    for column in ("threshold", "f1", "precision", "recall"):
        assert mean[column] == pytest.approx(folds[column].mean())
    test = got.set_index("stage").loc[["test_at_validation_threshold", "test_tuned"]]
    assert test["threshold"].iloc[0] == pytest.approx(mean["threshold"])
    assert test["f1"].iloc[1] >= test["f1"].iloc[0]


def test_holdout_threshold_is_no_better_than_the_tuned_one(spark, path):
    got = modeling.holdout_evaluation(spark, path, preset=SMALL).toPandas().set_index("stage")
    assert list(got.index) == ["test_at_validation_threshold", "test_tuned"]
    assert 0 <= got["f1"].iloc[0] <= got["f1"].iloc[1] <= 1


def test_comparison_logs_each_run_once(spark, path, tmp_path, held_out):
    store = str(tmp_path / "runs")
    options = dict(fold_counts=(2,), families=("lr",), weightings=(False,), store=store)
    got = modeling.model_comparison(spark, path, **options).toPandas().set_index("metric")["value"]
    scored = modeling.fit_predict(spark, path, "lr", seed=456).toPandas()
    assert got["test_f1"] == pytest.approx(_f1(scored["label"], scored["prediction"]))
    assert got["test_accuracy"] == pytest.approx((scored["label"] == scored["prediction"]).mean())
    for step, rows in scored.groupby("time_step"):
        assert got[f"test_f1_step_{step}"] == pytest.approx(_f1(rows["label"], rows["prediction"]))
    modeling.model_comparison(spark, path, **options)
    assert sinks.read_runs(spark, store).count() == 1


def test_logging_the_same_searches_again_adds_nothing(spark, path, tmp_path):
    store = str(tmp_path / "log")
    first = search.run_log(spark, path, store).toPandas()
    assert len(first) > 0 and not first.duplicated(["experiment", "run_id"]).any()
    assert len(search.run_log(spark, path, store).toPandas()) == len(first)


def test_scoring_appends_to_the_log_with_the_saved_model(spark, path, tmp_path):
    log = str(tmp_path / "scores")
    first, second = [modeling.score_transactions(spark, path, log=log).toPandas().set_index("txId")["score"].sort_index()
                     for _ in range(2)]
    want = duck_for(path).execute(with_views(TRANSACTIONS_SQL, "SELECT id FROM tx WHERE time_step BETWEEN 35 AND 49")).df()
    assert sorted(first.index) == sorted(want["id"])
    pd.testing.assert_series_equal(first, second)
    assert spark.read.parquet(log).count() == 2 * len(first)
