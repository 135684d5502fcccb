"""Model jobs: principal components, classifiers, boosting history, validation schemes,
whole experiments and neural scorers.

Every job starts from the labelled transactions (time_step kept as a feature), trains
on steps 0..34 and scores steps 35..49 unless stated. Fits are MLlib estimators or
Arrow batch functions on executors; loops on the driver run over folds, grid cells or
epochs, never over rows.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import random
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models import boosting, classifiers, network, presets
from txrisk.models import features as feats
from txrisk.operators import curves, importance, metrics, prepare, splits
from txrisk.operators.deadline import DeadlinePassed, cancelled_at
from txrisk.operators.materialize import materialize
from txrisk.operators.ordering import positions
from txrisk.plans import common
from txrisk.sources import sinks
from txrisk.sources.tables import model_feature_names

FEATURES = model_feature_names()


def design_rows(spark: SparkSession, path: str):
    """Training and test rows of the labelled design matrix.

    The matrix is checkpointed once, so the fits, scorings and folds of a job read it
    instead of re-running the cleaning of the raw tables each time.
    """
    t = common.tables(spark, path)
    rows = materialize(common.model_matrix_rows(t))
    return prepare.training_rows(rows), prepare.test_rows(rows)


def pca_variance(spark: SparkSession, path: str) -> DataFrame:
    """Variance explained by each principal component of the standardized training features."""
    train, _ = design_rows(spark, path)
    return feats.pca_variance(train, FEATURES)


def cumulative_variance(spark: SparkSession, path: str) -> DataFrame:
    """Cumulative explained-variance percentage, summing ratios rounded to three places."""
    return feats.cumulative_variance(pca_variance(spark, path))


def logistic_regression(spark: SparkSession, path: str) -> DataFrame:
    """Coefficients of an L2 logistic regression (C = 1) on raw training rows without nulls.

    Without any complete row there is nothing to fit, and the result is empty.
    """
    train, _ = design_rows(spark, path)
    train = train.dropna(subset=FEATURES)
    if train.isEmpty():
        return spark.createDataFrame([], "term STRING, coefficient DOUBLE")
    model = classifiers.fit(train, "lr")
    lr = model.stages[-1]
    coef = [float(x) for x in lr.coefficients.toArray()]
    rows = [(c, w) for c, w in zip(FEATURES, coef)] + [("(intercept)", float(lr.intercept))]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def _scored(model, test: DataFrame, name: str, run: int = 0) -> DataFrame:
    s = classifiers.score(model, test)
    return s.select(F.lit(name).alias("model"), F.lit(run).alias("run"), "id", "time_step", "label", "score",
                    "prediction")


def random_forest(spark: SparkSession, path: str, n_trees: int = presets.FOREST["trees"]) -> DataFrame:
    """Forest with entropy splits and 87.3% of features per split; test-period scores."""
    train, test = design_rows(spark, path)
    return _scored(classifiers.fit(train, "rf", n_trees=n_trees), test, "forest")


def boosted_trees(spark: SparkSession, path: str, preset: str = "wrapper") -> DataFrame:
    """Boosted trees with 0.3/0.7 class weights and a boosting preset; test-period scores."""
    train, test = design_rows(spark, path)
    train = prepare.fixed_class_weights(train, *presets.CLASS_WEIGHTS)
    return _scored(classifiers.fit(train, "lgbm", weighted=True, preset=preset), test, "boost")


def boosted_trees_depthwise(spark: SparkSession, path: str,
                            rounds: int = presets.DEPTHWISE["rounds"]) -> DataFrame:
    """Depth-wise boosting defaults (100 rounds, depth 6, rate 0.3); test-period scores."""
    train, test = design_rows(spark, path)
    return _scored(classifiers.fit(train, "xgboost", maxIter=rounds), test, "boost_depthwise")


def holdout_rows(spark: SparkSession, path: str):
    train, test = design_rows(spark, path)
    held = splits.holdout_split(train)
    fit_rows = prepare.fixed_class_weights(held.filter(F.col("split") == "train"), *presets.CLASS_WEIGHTS)
    val_rows = held.filter(F.col("split") == "validation").withColumn("weight", F.lit(1.0))
    return fit_rows.drop("position", "split"), val_rows.drop("position", "split"), test


def boosting_history(spark: SparkSession, path: str, preset: str = "walk_forward") -> DataFrame:
    """Per round: log loss and illicit F1 on weighted training rows and unweighted validation rows."""
    fit_rows, val_rows, _ = holdout_rows(spark, path)
    model = classifiers.fit(fit_rows, "lgbm", weighted=True, preset=preset)
    values = boosting.leaf_values(model)
    tr = boosting.history(model, values, fit_rows, weighted=True)
    va = boosting.history(model, values, val_rows)
    return (tr.withColumn("part", F.lit("train")).unionByName(va.withColumn("part", F.lit("validation")))
            .select("part", "round", "log_loss", "f1"))


def boosting_early_stop(spark: SparkSession, path: str, preset: str = "walk_forward",
                        patience: int = 50) -> DataFrame:
    """Boost, find the best validation round under a 50-round patience, score test rows with it."""
    fit_rows, val_rows, test = holdout_rows(spark, path)
    model = classifiers.fit(fit_rows, "lgbm", weighted=True, preset=preset)
    values = boosting.leaf_values(model)
    best = boosting.early_stop_round(boosting.history(model, values, val_rows), patience)
    return boosting.scores_at_round(model, values, test, best).withColumn("best_round", F.lit(best))


FIT_PARALLELISM = 5


def in_parallel(fit, items, parallelism: int = FIT_PARALLELISM) -> list:
    """Run independent fits as concurrent Spark jobs, in order of ``items``.

    Fold fits share no state, so, as with ``CrossValidator(parallelism=...)``, a few of
    them run at once and small fits no longer leave most of the cluster idle. Fits that are
    given ``at_once=FIT_PARALLELISM`` share its cores.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        # Each fit takes along its own copy of the calling thread's job tags.
        session = SparkSession.getActiveSession()
        started = [pool.submit(inheritable_thread_target(session)(fit), item) for item in items]
        return [f.result() for f in started]


def _fold_scores(train: DataFrame, folds: DataFrame, family: str, weighted: bool, seed: int,
                 k: int, **kw) -> DataFrame:
    """Fit on all folds but one and score the held-out fold, for each fold."""
    tagged = train.join(folds.select("id", "fold"), "id")
    if weighted:
        tagged = prepare.fixed_class_weights(tagged, *presets.CLASS_WEIGHTS)
    # Every fold fits on and scores parts of the same rows: compute the fold tags once.
    tagged = materialize(tagged)
    models = in_parallel(lambda i: classifiers.fit(tagged.filter(F.col("fold") != i), family,
                                                   weighted=weighted, seed=seed, at_once=FIT_PARALLELISM,
                                                   **kw), range(k))
    out = None
    for i, model in enumerate(models):
        s = classifiers.score(model, tagged.filter(F.col("fold") == i)).withColumn("fold", F.lit(i))
        out = s if out is None else out.unionByName(s)
    return out


def cross_validate(spark: SparkSession, path: str, family: str = "lr", k: int = 5, weighted: bool = False,
                   seed: int = 123) -> DataFrame:
    """F1 and micro-F1 per stratified fold for one model family."""
    if family not in classifiers.FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    train, _ = design_rows(spark, path)
    folds = splits.stratified_folds(train.select("id", "time_step", "label"), k)
    scored = _fold_scores(train, folds, family, weighted, seed, k)
    m = metrics.binary_metrics(metrics.confusion_counts(scored, ["fold"]))
    return m.select(F.lit(family).alias("model"), F.lit(weighted).alias("weighted"), "fold", "n", "f1",
                    F.col("accuracy").alias("micro_f1"))


def fit_predict(spark: SparkSession, path: str, family: str = "lr", seed: int = 123) -> DataFrame:
    """Refit a classifier on all training rows; illicit probabilities and labels for test rows."""
    train, test = design_rows(spark, path)
    if family == "ones":
        return test.select(F.lit("ones").alias("model"), F.lit(0).alias("run"), "id", "time_step", "label",
                           F.lit(1.0).alias("score"), F.lit(1).alias("prediction"))
    return _scored(classifiers.fit(train, family, seed=seed), test, family)


def repeated_fit_predict(spark: SparkSession, path: str, family: str = "rf", runs: int = 5,
                         seed: int = 123) -> DataFrame:
    """Refit and predict ``runs`` times with seeds seed + run on the same split."""
    train, test = design_rows(spark, path)
    kw = dict(n_trees=presets.FOREST_DEFAULT_TREES) if family == "rf" else {}
    models = in_parallel(lambda r: classifiers.fit(train, family, seed=seed + r, at_once=FIT_PARALLELISM, **kw), range(runs))
    out = None
    for r, model in enumerate(models):
        s = _scored(model, test, family, run=r)
        out = s if out is None else out.unionByName(s)
    return out


def model_roundtrip(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Save a fitted classifier, load it in a new job, and score test rows with both."""
    train, test = design_rows(spark, path)
    model = classifiers.fit(train, "rf", n_trees=presets.FOREST_WALK_FORWARD_TREES)
    folder = folder or sinks.shared_folder(spark, f"txrisk/models/roundtrip-{uuid.uuid4().hex}")
    model.write().save(folder)
    loaded = PipelineModel.load(folder)
    a = classifiers.score(model, test).select("id", F.col("score").alias("score_fitted"))
    b = classifiers.score(loaded, test).select("id", F.col("score").alias("score_loaded"))
    return a.join(b, "id")


def _tuned_f1(scored: DataFrame, by) -> DataFrame:
    return curves.best_threshold(curves.threshold_table(scored, by), by)


def walk_forward_parts(train: DataFrame, weighted: bool):
    """``part(k, name)``: the 'train' or 'validation' rows of walk-forward fold ``k``, with their ``fold``.

    Each row is stored once with its position in time order, and the folds are intervals of it.
    """
    rows = prepare.fixed_class_weights(train, *presets.CLASS_WEIGHTS) if weighted else train
    places = positions(materialize(train.select("id", "time_step")))
    placed = materialize(rows.join(places.select("id", "position"), "id"))
    intervals = splits.fold_intervals(placed.count())

    def part(k: int, name: str) -> DataFrame:
        start, end = intervals[k]
        place = F.col("position")
        inside = place < start if name == "train" else (place >= start) & (place < end)
        return placed.where(inside).drop("position").withColumn("fold", F.lit(k))

    return part


def fitted_importance(spark: SparkSession, path: str, preset: str = "walk_forward") -> DataFrame:
    """Boost on each walk-forward fold; split count and total gain of every feature used."""
    train, _ = design_rows(spark, path)
    part = walk_forward_parts(train, weighted=True)
    models = in_parallel(lambda k: classifiers.fit(part(k, "train"), "lgbm", weighted=True, preset=preset,
                                                   at_once=FIT_PARALLELISM), range(5))
    nodes = [boosting.node_dump(m, FEATURES, f"boost-{preset}", k) for k, m in enumerate(models)]
    return importance.feature_importance(functools.reduce(DataFrame.unionByName, nodes))


def walk_forward_evaluation(spark: SparkSession, path: str, family: str = "rf", preset: str = "walk_forward",
                            patience: int = 50) -> DataFrame:
    """Per walk-forward fold: fit, tune the threshold on the fold's validation rows and score;
    then refit on all training rows and evaluate on test at the mean fold threshold and at
    the test-tuned threshold. The stage ``validation_mean`` averages the folds.

    Boosted models stop early: a fold is scored with the trees up to its best validation
    round, and the refit takes as many rounds as the folds' best rounds average."""
    boosted = family != "rf"
    train, test = design_rows(spark, path)
    kw = dict(preset=preset, weighted=True) if boosted else dict(n_trees=presets.FOREST_WALK_FORWARD_TREES)
    fit_rows = prepare.fixed_class_weights(train, *presets.CLASS_WEIGHTS) if boosted else train
    part = walk_forward_parts(train, weighted=boosted)
    results, rounds = [], []
    models = in_parallel(lambda k: classifiers.fit(part(k, "train"), "lgbm" if boosted else "rf",
                                                   at_once=FIT_PARALLELISM, **kw), range(5))
    for k, model in enumerate(models):
        held = part(k, "validation")
        if boosted:
            values = boosting.leaf_values(model)
            rounds.append(boosting.early_stop_round(boosting.history(model, values, held), patience))
            s = boosting.scores_at_round(model, values, held, rounds[-1])
        else:
            s = classifiers.score(model, held)
        results.append(_tuned_f1(s.withColumn("fold", F.lit(k)), ["fold"]).select(
            F.lit("validation").alias("stage"), "fold", "threshold", "f1", "precision", "recall"))
    folds_df = results[0]
    for r in results[1:]:
        folds_df = folds_df.unionByName(r)
    folds_df = materialize(folds_df)
    mean = folds_df.agg(*[F.avg(c).alias(c) for c in ("threshold", "f1", "precision", "recall")]).select(
        F.lit("validation_mean").alias("stage"), F.lit(None).cast("int").alias("fold"), "*")
    mean_th = mean.first()["threshold"]
    if boosted:
        kw["maxIter"] = max(1, round(sum(rounds) / len(rounds)))
    full = classifiers.fit(fit_rows, "lgbm" if boosted else "rf", **kw)
    s = classifiers.score(full, test).withColumn("_g", F.lit(0))
    at_mean = metrics.binary_metrics(metrics.confusion_counts(
        s.withColumn("prediction", (F.col("score") >= mean_th).cast("int")), ["_g"]))
    at_mean = at_mean.select(F.lit("test_at_validation_threshold").alias("stage"), F.lit(None).cast("int").alias("fold"),
                             F.lit(mean_th).alias("threshold"), "f1", "precision", "recall")
    tuned = _tuned_f1(s, ["_g"]).select(F.lit("test_tuned").alias("stage"), F.lit(None).cast("int").alias("fold"),
                                        "threshold", "f1", "precision", "recall")
    return folds_df.unionByName(mean).unionByName(at_mean).unionByName(tuned)


def explain_walk_forward(spark: SparkSession, path: str, preset: str = "walk_forward", patience: int = 50,
                         home: str | None = None) -> DataFrame:
    """Boost with early stopping on each walk-forward fold and return the nodes of all fitted trees.

    A fold keeps the trees up to its best validation round, searched until ``patience`` rounds
    bring no gain. Each run adds a version to the tables under ``home``: ``nodes``;
    ``validation``, with every fold's F1 and micro-F1 at its best-F1 threshold and their
    averages (null fold); and ``importances``, with every feature's split count per fold and
    its average, zeros included. By default ``home`` lies under the shared folder.
    """
    train, _ = design_rows(spark, path)
    part = walk_forward_parts(train, weighted=True)
    models = in_parallel(lambda k: classifiers.fit(part(k, "train"), "lgbm", weighted=True, preset=preset,
                                                   at_once=FIT_PARALLELISM), range(5))
    name, nodes, held = f"boost-{preset}", [], []
    for k, model in enumerate(models):
        values = boosting.leaf_values(model)
        rounds = boosting.early_stop_round(boosting.history(model, values, part(k, "validation")), patience)
        nodes.append(boosting.node_dump(model, FEATURES, name, k).where(F.col("tree") < rounds))
        held.append(boosting.scores_at_round(model, values, part(k, "validation"), rounds, ["fold", "label"]))
    home = home or sinks.shared_folder(spark, f"txrisk/walk_forward/{hashlib.sha1(path.encode()).hexdigest()[:12]}")
    nodes = spark.read.parquet(sinks.write_version(functools.reduce(DataFrame.unionByName, nodes), f"{home}/nodes"))

    scored = materialize(functools.reduce(DataFrame.unionByName, held))
    best = _tuned_f1(scored, ["fold"]).select("fold", "threshold")
    at_best = scored.join(F.broadcast(best), "fold").withColumn("prediction", (F.col("score") >= F.col("threshold")).cast("int"))
    folds = materialize(metrics.binary_metrics(metrics.confusion_counts(at_best, ["fold", "threshold"])).select(
        "fold", "threshold", "f1", F.col("accuracy").alias("micro_f1")))
    mean = folds.agg(*[F.avg(c).alias(c) for c in folds.columns[1:]]).withColumn("fold", F.lit(None).cast("int"))
    sinks.write_version(folds.unionByName(mean), f"{home}/validation")

    every = spark.createDataFrame([(name, c) for c in FEATURES], "model_id STRING, feature STRING")
    used = importance.fold_table(importance.feature_importance(nodes))
    sinks.write_version(every.join(used, ["model_id", "feature"], "left").na.fill(0), f"{home}/importances")
    return nodes


def rolling_retrain(spark: SparkSession, path: str, family: str = "rf", seed: int = 123, **settings) -> DataFrame:
    """Retrain before every test step on all earlier labelled rows and score that step, next to
    a model frozen after the training period. Steps without rows have null metrics.

    The frozen model is the one that scores the first test step. ``settings`` go to the classifier.
    """
    if family == "rf":
        settings = dict(n_trees=presets.FOREST_WALK_FORWARD_TREES) | settings
    rows = materialize(common.model_matrix_rows(common.tables(spark, path)).where("time_step >= 0"))
    steps = range(prepare.TRAIN_LAST_STEP + 1, prepare.TEST_LAST_STEP + 1)
    sizes = {r["time_step"]: (r["n"], r["illicit"]) for r in rows.groupBy("time_step").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("illicit")).collect()}
    base = spark.createDataFrame([(s, sum(n for step, (n, _) in sizes.items() if step < s), *sizes.get(s, (0, 0)))
                                  for s in steps], "time_step INT, n_train BIGINT, n BIGINT, n_illicit BIGINT")
    fitted = [s for s in steps if s == steps[0] or s in sizes]
    models = in_parallel(lambda s: classifiers.fit(rows.where(F.col("time_step") < s), family, seed=seed,
                                                   at_once=FIT_PARALLELISM, **settings), fitted)

    def measured(scored: DataFrame) -> DataFrame:
        hard = scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
        return metrics.binary_metrics(metrics.confusion_counts(hard, ["time_step"]))

    fresh = measured(functools.reduce(DataFrame.unionByName, [
        classifiers.score(m, rows.where(F.col("time_step") == s)) for s, m in zip(fitted, models)]))
    frozen = measured(classifiers.score(models[0], prepare.test_rows(rows)))
    return (base.join(fresh.select("time_step", "precision", "recall", "f1"), "time_step", "left")
            .join(frozen.select("time_step", F.col("f1").alias("frozen_f1")), "time_step", "left"))


def evaluate_search_winner(spark: SparkSession, path: str, seed: int = 123) -> DataFrame:
    """Refit the best forest of the search log and report its test metrics, per step and for
    the whole period (null step). Without a successful forest trial the result is empty.

    A limit on leaves becomes the depth of a full tree with as many.
    """
    t = common.tables(spark, path)
    best = t.trials().where("model = 'forest' AND loss IS NOT NULL").orderBy("loss", "search_id", "trial").first()
    config = best["config"] if best else {}
    steps = [*range(prepare.TRAIN_LAST_STEP + 1, prepare.TEST_LAST_STEP + 1), None] if best else []
    report = spark.createDataFrame([(s, best["search_id"], best["trial"]) for s in steps],
                                   "time_step INT, search_id STRING, trial INT")
    train, test = design_rows(spark, path)
    if best:
        depth = min(presets.FOREST["depth"], math.ceil(math.log2(int(config["max_leaves"]))))
        model = classifiers.fit(train, "rf", seed=seed, n_trees=int(config["n_estimators"]), maxDepth=depth,
                                impurity=config["criterion"], featureSubsetStrategy=str(float(config["max_features"])))
        scored = classifiers.score(model, test)
    else:
        scored = test.select("time_step", "label", F.lit(0).alias("prediction"))
    each = scored.withColumn("step", F.explode(F.array("time_step", F.lit(None))))
    counts = metrics.confusion_counts(each, ["step"])
    filled = report.join(counts, F.col("time_step").eqNullSafe(F.col("step")), "left").na.fill(0, ["n", "tp", "fp", "fn", "tn"])
    return metrics.binary_metrics(filled, null_when_empty=True).select(
        "time_step", "search_id", "trial", "n", (F.col("tp") + F.col("fn")).alias("n_illicit"), "accuracy", "precision",
        "recall", "f1", F.col("accuracy").alias("micro_f1"), "macro_f1", "roc_auc")


def holdout_evaluation(spark: SparkSession, path: str, preset: str = "holdout") -> DataFrame:
    """Boost on the first 80% of training rows, tune the threshold on the validation rows
    and on the test rows, and report test F1 at each."""
    fit_rows, val_rows, test = holdout_rows(spark, path)
    model = classifiers.fit(fit_rows, "lgbm", weighted=True, preset=preset)
    v = classifiers.score(model, val_rows).withColumn("_g", F.lit(0))
    th = _tuned_f1(v, ["_g"]).first()["threshold"]
    s = classifiers.score(model, test).withColumn("_g", F.lit(0))
    at_val = metrics.binary_metrics(metrics.confusion_counts(
        s.withColumn("prediction", (F.col("score") >= th).cast("int")), ["_g"]))
    a = at_val.select(F.lit("test_at_validation_threshold").alias("stage"), F.lit(th).alias("threshold"),
                      "f1", "precision", "recall")
    b = _tuned_f1(s, ["_g"]).select(F.lit("test_tuned").alias("stage"), "threshold", "f1", "precision", "recall")
    return a.unionByName(b)


def _test_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Metrics of one model's test predictions, and its F1 in each test step."""
    m = metrics.binary_metrics(metrics.confusion_counts(scored.withColumn("_g", F.lit(0)), ["_g"])).first()
    steps = metrics.f1_per_run_step(scored.select("*", F.lit("").alias("model"), F.lit(None).alias("level"),
                                                  F.lit(0).alias("run"))).select("time_step", "f1").collect()
    names = {"f1": "f1", "precision": "precision", "recall": "recall", "hard_auc": "roc_auc",
             "accuracy": "accuracy", "macro_f1": "macro_f1"}
    return ({f"test_{name}": m[column] for name, column in names.items()}
            | {f"test_f1_step_{r['time_step']}": r["f1"] for r in sorted(steps)})


def model_comparison(spark: SparkSession, path: str, fold_counts=(10,), weightings=(True,),
                     families=("lr", "xgboost"), seed: int = 456, store: str | None = None) -> DataFrame:
    """Grid of fold count × class weighting × model family: cross-validated F1, test F1 and
    per-step test F1, logged as runs. Returns one metric per row."""
    train, test = design_rows(spark, path)
    source = hashlib.sha1(path.encode()).hexdigest()[:12]
    out = None
    for k in fold_counts:
        folds = splits.stratified_folds(train.select("id", "time_step", "label"), k)
        for weighted in weightings:
            for fam in families:
                run_id = f"{fam}-{k}-{int(weighted)}-{seed}-{source}"
                cv = _fold_scores(train, folds, fam, weighted, seed, k)
                per_fold = metrics.binary_metrics(metrics.confusion_counts(cv, ["fold"]))
                cv_m = per_fold.agg(F.avg("f1").alias("cv_f1_mean"), F.stddev_pop("f1").alias("cv_f1_std"),
                                    F.avg("accuracy").alias("cv_micro_f1_mean"),
                                    F.stddev_pop("accuracy").alias("cv_micro_f1_std"))
                fit_rows = prepare.fixed_class_weights(train, *presets.CLASS_WEIGHTS) if weighted else train
                model = classifiers.fit(fit_rows, fam, weighted=weighted, seed=seed)
                vals = {**cv_m.first().asDict(), **_test_metrics(classifiers.score(model, test))}
                long = spark.createDataFrame([(k2, None if v is None else float(v)) for k2, v in vals.items()],
                                             "metric STRING, value DOUBLE")
                long = long.select(F.lit("comparison").alias("experiment"), F.lit(run_id).alias("run_id"),
                                   F.lit(fam).alias("model"), F.lit(k).alias("folds"),
                                   F.lit(weighted).alias("weighted"), "metric", "value")
                out = long if out is None else out.unionByName(long)
    if store is None:
        store = sinks.shared_folder(spark, "txrisk/run_store/comparison")
    run_rows = out.groupBy("experiment", "run_id", "model", "folds", "weighted").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics"))
    run_rows = run_rows.select("experiment", "run_id", F.lit("comparison").alias("parent_id"),
                               F.col("model").alias("name"),
                               F.create_map(F.lit("folds"), F.col("folds").cast("string"), F.lit("weighted"),
                                            F.col("weighted").cast("string")).alias("params"), "metrics")
    sinks.append_runs(run_rows, store)
    return out


_SEARCH_SPACE = {
    "numTrees": (4, 64),
    "maxDepth": (2, 12),
    "featureSubsetStrategy": (0.1, 1.0),
    "impurity": ("gini", "entropy"),
}


def hyperparameter_search(spark: SparkSession, path: str, budget_seconds: float = 1800.0, n_folds: int = 10,
                          seed: int = 0) -> DataFrame:
    """Time-budgeted random search over forest settings with stratified k-fold CV.

    Each trial's loss is 1 − mean fold F1. A trial that beats all earlier ones is refit and
    evaluated on test at once, so nothing is left to do when the budget ends. The trial that
    is running then is cancelled; it is logged like the others, without a loss. The winner's
    evaluation is the row with trial = -1, whose loss is 1 − test F1 and whose ``metrics`` hold
    all test metrics and the F1 per step. Only trials that were evaluated in time can win.
    """
    start = time.monotonic()
    train, test = design_rows(spark, path)
    folds = materialize(splits.stratified_folds(train.select("id", "time_step", "label"), n_folds))
    rng = random.Random(seed)
    trials, winner = [], None
    for trial in itertools.count():
        cfg = dict(numTrees=rng.randint(*_SEARCH_SPACE["numTrees"]), maxDepth=rng.randint(*_SEARCH_SPACE["maxDepth"]),
                   featureSubsetStrategy=str(round(rng.uniform(*_SEARCH_SPACE["featureSubsetStrategy"]), 3)),
                   impurity=rng.choice(_SEARCH_SPACE["impurity"]))
        config = {k: str(v) for k, v in cfg.items()}
        began, loss, fit_seconds = time.monotonic(), None, None
        try:
            with cancelled_at(spark, start + budget_seconds):
                scored = _fold_scores(train, folds, "rf", False, seed, n_folds, **cfg)
                f1 = metrics.binary_metrics(metrics.confusion_counts(scored, ["fold"])).agg(F.avg("f1")).first()[0]
                loss, fit_seconds = 1.0 - (f1 or 0.0), time.monotonic() - began
                if winner is None or loss < winner[0]:
                    found = _test_metrics(classifiers.score(classifiers.fit(train, "rf", seed=seed, **cfg), test))
                    winner = (loss, (-1, "forest", time.monotonic() - start, None, 1.0 - found["test_f1"], config, found))
        except DeadlinePassed:
            pass
        trials.append((trial, "forest", time.monotonic() - start, fit_seconds, loss, config, None))
        if time.monotonic() - start >= budget_seconds:
            break
    return spark.createDataFrame(trials + ([winner[1]] if winner else []), (
        "trial INT, model STRING, elapsed DOUBLE, fit_seconds DOUBLE, loss DOUBLE, config MAP<STRING,STRING>, "
        "metrics MAP<STRING,DOUBLE>"))


def _z_frame(df: DataFrame, stats: dict) -> DataFrame:
    """id, time_step, label and the z-scored features ``z_<name>``; a null feature becomes 0,
    the training mean, so every row trains and scores."""
    return df.select("id", "time_step", "label",
                     *[F.coalesce((F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0) * F.col(c),
                                  F.lit(0.0)).alias(f"z_{c}")
                       for c, (m, s) in stats.items()])


def _net_scores(spark: SparkSession, path: str, kind: str, loss: str, epochs: int, seed: int,
                batch_size: int = 32):
    train, test = design_rows(spark, path)
    stats = feats.standardization_stats(train, FEATURES)
    zf = [f"z_{c}" for c in FEATURES]
    spec = network.Spec(kind, len(FEATURES))
    theta, losses = network.train(_z_frame(train, stats), spec, zf, epochs=epochs, loss=loss, seed=seed,
                                  batch_size=batch_size)
    return network.score(_z_frame(test, stats), spec, theta, zf), losses


def dense_network(spark: SparkSession, path: str, epochs: int = 5, seed: int = 0) -> DataFrame:
    """Train the dense network (166 → 32 → 8 → 1, leaky ReLU) with cross-entropy; score test rows."""
    scored, _ = _net_scores(spark, path, "dense", "cross_entropy", epochs, seed)
    return scored


def convnet_fit(spark: SparkSession, path: str, epochs: int = 5, seed: int = 0, batch_size: int = 1) -> DataFrame:
    """Train the 1-D convolutional network with focal loss and Adam, one row per step within each
    partition as the original network did; mean loss per epoch."""
    train, _ = design_rows(spark, path)
    stats = feats.standardization_stats(train, FEATURES)
    zf = [f"z_{c}" for c in FEATURES]
    z = _z_frame(train, stats)
    spec = network.Spec("conv", len(FEATURES))
    _, losses = network.train(z, spec, zf, epochs=epochs, loss="focal", seed=seed, batch_size=batch_size)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "epoch INT, focal_loss DOUBLE")


def convnet_score(spark: SparkSession, path: str, epochs: int = 5, seed: int = 0, batch_size: int = 1) -> DataFrame:
    """Score test transactions with a trained 1-D convolutional network: logit, probability, label.

    Training steps one row at a time within each partition, as the original network did."""
    scored, _ = _net_scores(spark, path, "conv", "focal", epochs, seed, batch_size)
    return scored


def score_transactions(spark: SparkSession, path: str, first: int = 35, last: int = 49,
                       log: str | None = None, model_folder: str | None = None) -> DataFrame:
    """Apply a saved classifier to every transaction of steps first..last and append the
    scores to a score log (model, level, run, txId, score, scored_at). Returns the rows
    appended by this call.

    Without ``model_folder``, the first call on a folder of tables fits and saves a forest,
    and later calls apply that one.
    """
    txs = common.transactions(common.tables(spark, path))
    if model_folder is None:
        source = hashlib.sha1(path.encode()).hexdigest()[:12]
        model_folder = sinks.shared_folder(spark, f"txrisk/models/scorer-{source}")
        sinks.save_model_once(spark, model_folder, lambda: classifiers.fit(
            design_rows(spark, path)[0], "rf", n_trees=presets.FOREST_WALK_FORWARD_TREES))
    model = PipelineModel.load(model_folder)
    rows = txs.filter(F.col("time_step").between(first, last))
    s = classifiers.score(model, rows, keep=("id",))
    batch = uuid.uuid4().hex
    out = s.select(F.lit("forest").alias("model"), F.lit(None).cast("double").alias("level"),
                   F.lit(0).alias("run"), F.col("id").alias("txId"), "score",
                   F.current_timestamp().alias("scored_at"), F.lit(batch).alias("batch"))
    log = log or sinks.shared_folder(spark, "txrisk/score_log")
    out.write.mode("append").parquet(log)
    return spark.read.parquet(log).filter(F.col("batch") == batch).drop("batch")
