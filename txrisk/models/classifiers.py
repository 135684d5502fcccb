"""MLlib classifiers over the transaction design matrix.

The design matrix is one DataFrame with ``id``, ``time_step``, ``label``, optional
``weight`` and the model columns (``time_step`` included). Every pipeline fills null
features with their training mean (MLlib's ``Imputer``, one aggregation), assembles
the vector and fits the classifier, so every labelled row trains and every row scores.
Every fit runs on executors; only fitted parameters come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.models import presets
from txrisk.sources.tables import model_feature_names

FAMILIES = ("lr", "rf", "lgbm", "xgboost", "mlp")


def assembler(feature_cols: Sequence[str] | None = None) -> VectorAssembler:
    """Features as one vector; the imputer before it leaves no null to assemble."""
    cols = list(feature_cols or model_feature_names())
    return VectorAssembler(inputCols=cols, outputCol="features")


def classifier(family: str, weighted: bool = False, seed: int = 123, n_rows: int | None = None,
               preset: str = "wrapper", n_trees: int | None = None, n_features: int | None = None,
               **overrides):
    """A binary MLlib estimator for a model family.

    ``lr``: L2 logistic regression with C = 1 on unscaled features. MLlib minimizes
    ``mean loss + λ/2 ‖w‖²``, so C = 1 over ``n_rows`` rows (or a total weight) is
    ``λ = 1 / n_rows``. ``rf``: forest presets. ``lgbm``: weighted boosting presets.
    ``xgboost``: depth-wise boosting defaults. ``mlp``: a dense network.
    """
    weight = {"weightCol": "weight"} if weighted else {}
    if family == "lr":
        if not n_rows:
            raise ValueError("logistic regression needs the training row count (or total weight)")
        params = dict(regParam=presets.LOGISTIC["C"] / n_rows, elasticNetParam=0.0, standardization=False,
                      maxIter=presets.LOGISTIC["max_iter"], tol=1e-10, fitIntercept=True)
        params.update(overrides)
        return LogisticRegression(featuresCol="features", labelCol="label", **weight, **params)
    if family == "rf":
        f = presets.FOREST
        params = dict(numTrees=n_trees or f["trees"], impurity=f["impurity"],
                      featureSubsetStrategy=str(f["col_sample"]), maxDepth=f["depth"], seed=seed)
        params.update(overrides)
        return RandomForestClassifier(featuresCol="features", labelCol="label", **weight, **params)
    if family == "lgbm":
        params = presets.boosting_params(preset)
        params.update(seed=seed)
        params.update(overrides)
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", **params)
    if family == "xgboost":
        d = presets.DEPTHWISE
        params = dict(maxIter=d["rounds"], maxDepth=d["depth"], stepSize=d["rate"], seed=seed)
        params.update(overrides)
        return GBTClassifier(featuresCol="features", labelCol="label", **weight, **params)
    if family == "mlp":
        d = n_features or len(model_feature_names())
        params = dict(layers=[d, 32, 8, 2], maxIter=200, seed=seed)
        params.update(overrides)
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", **params)
    raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")


def in_few_parts(rows: DataFrame, at_once: int = 1) -> DataFrame:
    """``rows`` in as many partitions as one of ``at_once`` concurrent fits has cores, and at least two.

    A fit reads its rows once per group of tree nodes or per iteration, and each partition then
    sends statistics of its own, as large as the model and not as the partition. More
    partitions than cores only add to what is sent.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(2, math.ceil(cores / at_once)))


def fit(train: DataFrame, family: str, weighted: bool = False, seed: int = 123,
        feature_cols: Sequence[str] | None = None, at_once: int = 1, **kwargs) -> PipelineModel:
    """Fit imputer, assembler and classifier on the training rows, next to ``at_once`` - 1 other fits.

    Classifiers read their input several times before they keep a form of their own. They get
    the assembled vectors from the cache, so the features are filled and assembled once per fit.
    """
    train = in_few_parts(train, at_once)
    cols = list(feature_cols or model_feature_names())
    n_rows = None
    if family == "lr":
        n_rows = (train.agg(F.sum("weight")).first()[0] if weighted else train.count())
    est = classifier(family, weighted=weighted, seed=seed, n_rows=n_rows, **kwargs)
    imputer = Imputer(inputCols=cols, outputCols=cols, strategy="mean")
    prepared = Pipeline(stages=[imputer, assembler(cols)]).fit(train)
    vectors = prepared.transform(train).select("features", *[c for c in ("label", "weight") if c in train.columns]).persist()
    try:
        return PipelineModel([*prepared.stages, est.fit(vectors)])
    finally:
        vectors.unpersist()


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("id", "time_step", "label")) -> DataFrame:
    """Illicit probability (``score``) and hard prediction of each row."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    s = F.when(F.isnan(p), F.lit(None).cast("double")).otherwise(p)
    cols = [c for c in keep if c in rows.columns]
    return scored.select(*cols, s.alias("score"), F.col("prediction").cast("int").alias("prediction"))
