"""Model jobs for the people who review transactions: trees boosted towards what they can look
at, the reasons behind every flag, and models that need fewer features.

All train on labelled transactions of steps 0..34 and report on steps 35..49.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models import boosting, classifiers, presets
from txrisk.operators import capacity, metrics, prepare
from txrisk.operators.materialize import materialize
from txrisk.plans import common
from txrisk.plans.modeling import FEATURES, design_rows, holdout_rows, in_parallel
from txrisk.sources import sinks

STEPS = range(prepare.TRAIN_LAST_STEP + 1, prepare.TEST_LAST_STEP + 1)


def _home(spark: SparkSession, path: str, job: str) -> str:
    return sinks.shared_folder(spark, f"txrisk/{job}/{hashlib.sha1(path.encode()).hexdigest()[:12]}")


def boost_for_review(spark: SparkSession, path: str, metric: boosting.Metric = capacity.found_share,
                     preset: str = "walk_forward", patience: int = 50, home: str | None = None) -> DataFrame:
    """Boost towards a metric of the caller's and report what reviewers of one transaction in
    ten find in each test step.

    The test scores are those of the round with the highest metric on the validation rows,
    searched until ``patience`` rounds bring no gain. By default the metric is the share of
    illicit transactions that such reviewers find. Each run adds a version of the metric's
    history (part, round, value) to ``home``, which by default lies under the shared folder.
    """
    fit_rows, held, test = holdout_rows(spark, path)
    fit_rows = materialize(fit_rows)
    model = classifiers.fit(fit_rows, "lgbm", weighted=True, preset=preset)
    values = boosting.leaf_values(model)
    history = [boosting.metric_history(model, values, rows, metric).select(F.lit(part).alias("part"), "round", "value")
               for part, rows in (("train", fit_rows), ("validation", held))]
    stored = spark.read.parquet(sinks.write_version(functools.reduce(DataFrame.unionByName, history),
                                                    home or _home(spark, path, "boost_for_review")))
    validation = stored.where("part = 'validation'")
    best = len(values) if validation.isEmpty() else boosting.early_stop_round(validation, patience, -F.col("value"))
    found = capacity.reviewed(materialize(boosting.scores_at_round(model, values, test, best)), ["time_step"])
    every = spark.createDataFrame([(s,) for s in STEPS], "time_step INT")
    return every.join(found, "time_step", "left").na.fill(0).withColumn("recall", F.try_divide("n_found", "n_illicit"))


def explain_flags(spark: SparkSession, path: str, preset: str = "walk_forward", threshold: float = 0.5) -> DataFrame:
    """Score every test transaction, labelled or not, with boosted trees, and say for each
    flagged one what every feature added to its log-odds.

    ``base`` is what all transactions start from. Features that no tree uses add 0.
    """
    train, _ = design_rows(spark, path)
    model = classifiers.fit(train.withColumn("weight", F.lit(1.0)), "lgbm", weighted=True, preset=preset)
    rows = common.in_steps(common.transactions(common.tables(spark, path)), STEPS[0], STEPS[-1])
    return boosting.explained(model, rows, FEATURES, threshold)


def select_features(spark: SparkSession, path: str, sizes=(20, 30), family: str = "rf", seed: int = 123,
                    home: str | None = None, **settings) -> DataFrame:
    """Rank the features by a forest's importances, refit on the best ones only, and compare the
    models with the full one in every test step.

    Each run adds a version of the ranking (feature, importance, rank) to ``home``, which by
    default lies under the shared folder. Of equally important features, the first column
    ranks higher. ``settings`` go to the classifier.
    """
    if family == "rf":
        settings = dict(n_trees=presets.FOREST_WALK_FORWARD_TREES) | settings
    train, test = design_rows(spark, path)
    fit = lambda columns: classifiers.fit(train, family, seed=seed, feature_cols=columns, **settings)
    full = fit(FEATURES)
    weight = dict(zip(FEATURES, full.stages[-1].featureImportances.toArray().tolist()))
    ranked = sorted(FEATURES, key=weight.get, reverse=True)
    ranking = spark.createDataFrame([(c, weight[c], i + 1) for i, c in enumerate(ranked)],
                                    "feature STRING, importance DOUBLE, rank INT")
    sinks.write_version(ranking, home or _home(spark, path, "feature_ranking"))

    models = dict(zip(sizes, in_parallel(lambda n: fit(ranked[:n]), sizes))) | {len(FEATURES): full}
    scored = functools.reduce(DataFrame.unionByName, [
        classifiers.score(m, test).withColumn("n_features", F.lit(n)) for n, m in models.items()])
    hard = scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    every = spark.createDataFrame([(n, s) for n in models for s in STEPS], "n_features INT, time_step INT")
    counts = every.join(metrics.confusion_counts(hard, every.columns), every.columns, "left").na.fill(0)
    return metrics.binary_metrics(counts, null_when_empty=True).select(
        "n_features", "time_step", "n", (F.col("tp") + F.col("fn")).alias("n_illicit"), "precision", "recall", "f1")
