"""Feature-importance jobs over the node dump of fitted tree models.

The ``*_SQL`` constants state the same results in DuckDB SQL over ``tree_nodes``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import importance
from txrisk.plans import common
from txrisk.sources import sinks

_SPLITS = """
WITH nd AS (SELECT DISTINCT ON (model_id, fold, tree, node) * FROM tree_nodes),
fi AS (
  SELECT model_id, fold, feature, COUNT(*) AS splits, SUM(COALESCE(gain, 0)) AS gain
  FROM nd WHERE feature IS NOT NULL GROUP BY model_id, fold, feature
)
"""


def _importance(spark: SparkSession, path: str) -> DataFrame:
    return importance.feature_importance(common.tables(spark, path).tree_nodes())


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    """Split count and total gain of every used feature per model and fold."""
    return _importance(spark, path)


FEATURE_IMPORTANCE_SQL = _SPLITS + "SELECT model_id, fold, feature, splits, gain FROM fi"


def importance_fold_average(spark: SparkSession, path: str) -> DataFrame:
    """Split count and gain averaged over five folds (zeros where unused), per model and feature."""
    return importance.fold_average(_importance(spark, path))


IMPORTANCE_FOLD_AVERAGE_SQL = _SPLITS + """
SELECT model_id, feature, SUM(splits) / 5.0 AS splits_mean, SUM(gain) / 5.0 AS gain_mean,
       CAST(COUNT(DISTINCT fold) AS INTEGER) AS n_folds_used
FROM fi GROUP BY model_id, feature
"""


def importance_table(spark: SparkSession, path: str) -> DataFrame:
    """Split counts with one column per fold and their average, per model and feature."""
    return importance.fold_table(_importance(spark, path))


def write_importances(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Write the per-fold importance table as CSV (one folder per model) and return it.

    Without ``folder`` the table goes to a folder under the shared checkpoint folder,
    one per input folder. Each call writes a new version; readers see the latest.
    """
    table = importance_table(spark, path)
    if folder is None:
        tag = hashlib.sha1(path.encode()).hexdigest()[:12]
        folder = sinks.shared_folder(spark, f"txrisk/importances/{tag}")
    sinks.write_importance_csv(table, folder)
    return table


WRITE_IMPORTANCES_SQL = _SPLITS + """
SELECT model_id, feature,
  COALESCE(MAX(splits) FILTER (WHERE fold = 0), 0) AS fold_0,
  COALESCE(MAX(splits) FILTER (WHERE fold = 1), 0) AS fold_1,
  COALESCE(MAX(splits) FILTER (WHERE fold = 2), 0) AS fold_2,
  COALESCE(MAX(splits) FILTER (WHERE fold = 3), 0) AS fold_3,
  COALESCE(MAX(splits) FILTER (WHERE fold = 4), 0) AS fold_4,
  SUM(splits) FILTER (WHERE fold BETWEEN 0 AND 4) / 5.0 AS average
FROM fi GROUP BY model_id, feature
"""


def importance_blend(spark: SparkSession, path: str) -> DataFrame:
    """One importance percentage per feature and fold, blending split and gain shares."""
    return importance.importance_blend(_importance(spark, path))


IMPORTANCE_BLEND_SQL = _SPLITS + """,
sh AS (
  SELECT *, SUM(splits) OVER (PARTITION BY model_id, fold) AS st, SUM(gain) OVER (PARTITION BY model_id, fold) AS gt
  FROM fi
),
bl AS (
  SELECT model_id, fold, feature,
    round_even(100 * (0.6 * CASE WHEN st = 0 THEN 0 ELSE splits / st END
                      + 0.4 * CASE WHEN gt = 0 THEN 0 ELSE gain / gt END), 1) AS importance
  FROM sh
)
SELECT model_id, fold, feature, importance FROM bl WHERE importance > 0
"""


def top_features(spark: SparkSession, path: str) -> DataFrame:
    """Top 30 features per model fold by split count and top 20 per model by fold average."""
    return importance.top_features(_importance(spark, path))


TOP_FEATURES_SQL = _SPLITS + """,
pf AS (
  SELECT model_id, fold, feature, CAST(splits AS DOUBLE) AS splits,
         ROW_NUMBER() OVER (PARTITION BY model_id, fold ORDER BY splits DESC, feature) AS rk
  FROM fi
),
av AS (SELECT model_id, feature, SUM(splits) / 5.0 AS splits FROM fi GROUP BY model_id, feature),
pm AS (
  SELECT model_id, NULL::INTEGER AS fold, feature, splits,
         ROW_NUMBER() OVER (PARTITION BY model_id ORDER BY splits DESC, feature) AS rk
  FROM av
)
SELECT model_id, fold, CAST(rk AS INTEGER) AS rank, feature, splits FROM pf WHERE rk <= 30
UNION ALL
SELECT model_id, fold, CAST(rk AS INTEGER), feature, splits FROM pm WHERE rk <= 20
"""
