"""Feature importances from a node dump of fitted tree models.

A node dump has one row per (model_id, fold, tree, node); split nodes name a feature and
carry a gain. Importance by *split count* is the number of split nodes on a feature;
importance by *gain* is the sum of their gains. Per-fold tables have one row per used
feature, so windows over a (model, fold) are bounded by the feature count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NODE_KEY = ["model_id", "fold", "tree", "node"]


def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Each node once: rows equal in (model_id, fold, tree, node) are copies."""
    return nodes.dropDuplicates(NODE_KEY)


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Per (model_id, fold, feature) with at least one split: split count and total gain."""
    splits = unique_nodes(nodes).filter(F.col("feature").isNotNull())
    return splits.groupBy("model_id", "fold", "feature").agg(
        F.count(F.lit(1)).alias("splits"), F.sum(F.coalesce("gain", F.lit(0.0))).alias("gain"))


def fold_average(importance: DataFrame, n_folds: int = 5) -> DataFrame:
    """Per (model_id, feature): split count and gain averaged over ``n_folds`` folds."""
    return importance.groupBy("model_id", "feature").agg(
        (F.sum("splits") / n_folds).alias("splits_mean"),
        (F.sum("gain") / n_folds).alias("gain_mean"),
        F.count_distinct("fold").cast("int").alias("n_folds_used"))


def fold_table(importance: DataFrame, n_folds: int = 5) -> DataFrame:
    """Split counts with one column per fold (0 where unused) and their average."""
    folds = list(range(n_folds))
    wide = importance.groupBy("model_id", "feature").pivot("fold", folds).agg(F.first("splits"))
    cols = [F.coalesce(F.col(str(f)), F.lit(0)).cast("long").alias(f"fold_{f}") for f in folds]
    wide = wide.select("model_id", "feature", *cols)
    avg = sum((F.col(f"fold_{f}") for f in folds), F.lit(0)) / float(n_folds)
    return wide.withColumn("average", avg)


def importance_blend(importance: DataFrame, split_weight: float = 0.6, gain_weight: float = 0.4) -> DataFrame:
    """``100 · (0.6 · split share + 0.4 · gain share)`` per (model_id, fold), rounded half-to-even
    to one decimal; only positive values are kept. A share is 0 when its total is 0."""
    w = Window.partitionBy("model_id", "fold")
    s_tot, g_tot = F.sum("splits").over(w), F.sum("gain").over(w)
    s_share = F.when(s_tot == 0, F.lit(0.0)).otherwise(F.col("splits") / s_tot)
    g_share = F.when(g_tot == 0, F.lit(0.0)).otherwise(F.col("gain") / g_tot)
    blended = F.bround(100.0 * (split_weight * s_share + gain_weight * g_share), 1)
    return (importance.select("model_id", "fold", "feature", blended.alias("importance"))
            .filter(F.col("importance") > 0))


def top_features(importance: DataFrame, per_fold: int = 30, overall: int = 20, n_folds: int = 5) -> DataFrame:
    """Top features by split count per (model_id, fold), and by fold average per model_id.

    Ties go to the feature name that sorts first. Fold-level rows carry their fold, the
    model-level rows a null fold.
    """
    by_fold = Window.partitionBy("model_id", "fold").orderBy(F.col("splits").desc(), F.col("feature"))
    fold_rows = (importance.select("model_id", "fold", "feature", F.col("splits").cast("double").alias("splits"),
                                   F.row_number().over(by_fold).alias("rank"))
                 .filter(F.col("rank") <= per_fold))
    avg = fold_average(importance, n_folds).select("model_id", "feature", F.col("splits_mean").alias("splits"))
    by_model = Window.partitionBy("model_id").orderBy(F.col("splits").desc(), F.col("feature"))
    model_rows = (avg.select("model_id", F.lit(None).cast("int").alias("fold"), "feature", "splits",
                             F.row_number().over(by_model).alias("rank"))
                  .filter(F.col("rank") <= overall))
    return (fold_rows.unionByName(model_rows)
            .select("model_id", "fold", F.col("rank").cast("int").alias("rank"), "feature", "splits"))
