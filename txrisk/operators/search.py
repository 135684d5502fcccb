"""Hyperparameter-search logs: best trials, learning curves and run records.

A search is time-budgeted, so its trial count is bounded by the budget; windows per
search are therefore bounded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_trials(trials: DataFrame) -> DataFrame:
    """Each (search_id, trial) once: repeated log lines are copies."""
    return trials.dropDuplicates(["search_id", "trial"])


def best_trial(trials: DataFrame) -> DataFrame:
    """Per search, the successful trial with the lowest loss (lowest trial number on a tie)."""
    ok = unique_trials(trials).filter(F.col("loss").isNotNull())
    w = Window.partitionBy("search_id").orderBy(F.col("loss"), F.col("trial"))
    return (ok.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1)
            .select("search_id", "trial", "model", "loss", "fit_seconds", "elapsed", "config"))


def learning_curve(trials: DataFrame) -> DataFrame:
    """``1 − loss`` per successful trial and ``1 − best loss so far``, in (elapsed, trial) order."""
    ok = unique_trials(trials).filter(F.col("loss").isNotNull())
    w = (Window.partitionBy("search_id").orderBy("elapsed", "trial")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ok.select("search_id", "trial", "model", "elapsed", (1.0 - F.col("loss")).alias("score"),
                     (1.0 - F.min("loss").over(w)).alias("best_score"))


def search_runs(trials: DataFrame, experiment: str = "search") -> DataFrame:
    """Run records: one parent run per search and one child run per trial.

    Parent: run_id = search_id, name 'search', empty params, metrics n_trials and
    best_loss (omitted without a successful trial). Child: run_id = search_id/trial,
    name = learner, params = the trial's configuration, metrics loss, fit_seconds and
    elapsed with nulls omitted.
    """
    t = unique_trials(trials)
    empty_params = F.create_map().cast("map<string,string>")
    parents = t.groupBy("search_id").agg(F.count(F.lit(1)).alias("_n"), F.min("loss").alias("_best"))
    parent_metrics = F.map_filter(
        F.create_map(F.lit("n_trials"), F.col("_n").cast("double"), F.lit("best_loss"), F.col("_best")),
        lambda k, v: v.isNotNull())
    parent_rows = parents.select(
        F.lit(experiment).alias("experiment"), F.col("search_id").alias("run_id"),
        F.lit(None).cast("string").alias("parent_id"), F.lit("search").alias("name"),
        empty_params.alias("params"), parent_metrics.alias("metrics"))
    child_metrics = F.map_filter(
        F.create_map(F.lit("loss"), F.col("loss"), F.lit("fit_seconds"), F.col("fit_seconds"),
                     F.lit("elapsed"), F.col("elapsed")),
        lambda k, v: v.isNotNull())
    child_rows = t.select(
        F.lit(experiment).alias("experiment"),
        F.concat_ws("/", F.col("search_id"), F.col("trial").cast("string")).alias("run_id"),
        F.col("search_id").alias("parent_id"), F.col("model").alias("name"),
        F.col("config").alias("params"), child_metrics.alias("metrics"))
    return parent_rows.unionByName(child_rows)
