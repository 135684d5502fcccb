"""Jobs over hyperparameter-search logs: best trial, learning curve and run records.

The ``*_SQL`` constants state the same results in DuckDB SQL over ``search_trials``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import search
from txrisk.plans import common
from txrisk.sources import sinks

_TRIALS = "WITH tr AS (SELECT DISTINCT ON (search_id, trial) * FROM search_trials)\n"


def best_trial(spark: SparkSession, path: str) -> DataFrame:
    """The lowest-loss successful trial of each search, with its configuration."""
    return search.best_trial(common.tables(spark, path).trials())


BEST_TRIAL_SQL = _TRIALS + """
SELECT search_id, trial, model, loss, fit_seconds, elapsed, config FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY search_id ORDER BY loss, trial) AS rk FROM tr WHERE loss IS NOT NULL
) WHERE rk = 1
"""


def search_learning_curve(spark: SparkSession, path: str) -> DataFrame:
    """One minus loss per trial and one minus the best loss so far, by elapsed time."""
    return search.learning_curve(common.tables(spark, path).trials())


SEARCH_LEARNING_CURVE_SQL = _TRIALS + """
SELECT search_id, trial, model, elapsed, 1 - loss AS score,
       1 - MIN(loss) OVER (PARTITION BY search_id ORDER BY elapsed, trial
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_score
FROM tr WHERE loss IS NOT NULL
"""


def search_run_records(spark: SparkSession, path: str) -> DataFrame:
    """Parent and child run records of every search, not yet stored."""
    return search.search_runs(common.tables(spark, path).trials())


def run_log(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Log each search as a parent run and each trial as a child run in an append-only store.

    Records already in the store are not appended again. Returns the stored records of
    these searches. Without ``store`` the store lives under the shared checkpoint folder,
    one per input folder.
    """
    runs = search_run_records(spark, path)
    if store is None:
        tag = hashlib.sha1(path.encode()).hexdigest()[:12]
        store = sinks.shared_folder(spark, f"txrisk/run_store/{tag}")
    sinks.append_runs(runs, store)
    stored = sinks.read_runs(spark, store).join(runs.select("experiment", "run_id"),
                                                ["experiment", "run_id"], "left_semi")
    return stored.select("experiment", "run_id", "parent_id", "name", "params", "metrics")
