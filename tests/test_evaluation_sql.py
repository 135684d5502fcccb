"""Evaluation jobs agree with their DuckDB statements on clean and on dirty tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_path, duck_for
from txrisk.plans import evaluation

NAMES = [
    "score_per_step", "align_predictions", "apply_threshold", "argmax_label", "model_scores",
    "confusion_matrix", "per_class_metrics", "roc_auc", "average_precision", "metrics_at_threshold",
    "pr_curve", "roc_curve", "best_threshold", "tuned_evaluation", "log_loss", "focal_loss",
    "classification_report", "score_mean_std_per_step", "performance_vs_volume",
    "score_by_contamination", "cv_summary", "multi_run_pr_summary",
    "threshold_backtest",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_dirty_tables(spark, name):
    folder = data_path("odd")
    got = getattr(evaluation, name)(spark, folder)
    expected = duck_for(folder).execute(getattr(evaluation, name.upper() + "_SQL")).df()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", ["score_per_step", "tuned_evaluation", "pr_curve", "threshold_backtest"])
def test_matches_sql_at_sf001(spark, name):
    folder = data_path("sf0.01")
    got = getattr(evaluation, name)(spark, folder)
    expected = duck_for(folder).execute(getattr(evaluation, name.upper() + "_SQL")).df()
    assert_same_rows(got, expected)
