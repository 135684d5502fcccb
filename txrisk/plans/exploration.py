"""Profiling and counting jobs over the transaction tables.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import explore
from txrisk.plans import common
from txrisk.plans.sql_views import CLASS_CODE_SQL, TRANSACTIONS_SQL, with_views
from txrisk.sources.tables import feature_names


def table_profile(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the raw feature table: position, type, non-null count, table rows."""
    return explore.table_profile(common.tables(spark, path).features())


def _profile_sql() -> str:
    cols = ["id", "time_step"] + feature_names()
    types = ["bigint", "int"] + ["double"] * len(feature_names())
    parts = [f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{ty}' AS type, COUNT({c}) AS non_null, "
             f"COUNT(*) AS \"rows\" FROM tx_features" for i, (c, ty) in enumerate(zip(cols, types))]
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()


def label_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Audit of the raw feature and label tables: duplicates, conflicts, bad steps, coverage."""
    t = common.tables(spark, path)
    return explore.label_quality_report(t.features(), t.classes())


LABEL_QUALITY_REPORT_SQL = f"""
WITH fd AS (SELECT *, COUNT(*) AS m FROM tx_features GROUP BY ALL),
fi AS (SELECT id, COUNT(*) AS k FROM fd GROUP BY id),
cc AS (SELECT txId, {CLASS_CODE_SQL} AS code FROM tx_classes),
ci AS (SELECT txId, MIN(code) AS lo, MAX(code) AS hi FROM cc GROUP BY txId)
SELECT 'feature_rows' AS "check", (SELECT COUNT(*) FROM tx_features) AS n
UNION ALL SELECT 'feature_ids', (SELECT COUNT(*) FROM fi)
UNION ALL SELECT 'repeated_feature_rows', (SELECT COUNT(*) FROM tx_features) - (SELECT COUNT(*) FROM fd)
UNION ALL SELECT 'conflicting_feature_ids', (SELECT COUNT(*) FROM fi WHERE k >= 2)
UNION ALL SELECT 'bad_step_rows', (SELECT COUNT(*) FROM tx_features WHERE time_step IS NULL OR time_step < 1 OR time_step > 49)
UNION ALL SELECT 'class_rows', (SELECT COUNT(*) FROM tx_classes)
UNION ALL SELECT 'invalid_class_rows', (SELECT COUNT(*) FROM cc WHERE code IS NULL)
UNION ALL SELECT 'conflicting_class_ids', (SELECT COUNT(*) FROM ci WHERE lo <> hi)
UNION ALL SELECT 'unlabelled_ids', (SELECT COUNT(*) FROM fi WHERE id NOT IN (SELECT txId FROM ci WHERE lo IS NOT NULL))
UNION ALL SELECT 'orphan_class_ids', (SELECT COUNT(*) FROM ci WHERE txId NOT IN (SELECT id FROM fi))
"""


def class_counts(spark: SparkSession, path: str) -> DataFrame:
    """Transactions per class, null for those without a usable class."""
    return explore.class_counts(common.prepared(common.tables(spark, path)))


CLASS_COUNTS_SQL = with_views(TRANSACTIONS_SQL, 'SELECT class, COUNT(*) AS n FROM prep GROUP BY class')


def tx_per_step(spark: SparkSession, path: str) -> DataFrame:
    """Transactions per delivered time step, in step order with null last."""
    return explore.tx_per_step(common.transactions(common.tables(spark, path), ("id", "time_step")))


TX_PER_STEP_SQL = with_views(TRANSACTIONS_SQL, """
SELECT time_step, COUNT(*) AS n FROM tx GROUP BY time_step ORDER BY time_step NULLS LAST
""")


def class_counts_per_step(spark: SparkSession, path: str) -> DataFrame:
    """Transactions per occurring (time step, class) pair."""
    return explore.class_counts_per_step(common.prepared(common.tables(spark, path)))


CLASS_COUNTS_PER_STEP_SQL = with_views(TRANSACTIONS_SQL, """
SELECT time_step, class, COUNT(*) AS n FROM prep GROUP BY time_step, class
""")


def feature_mean_per_step(spark: SparkSession, path: str) -> DataFrame:
    """Non-null count and mean of every feature per (step 1..49, label)."""
    t = common.tables(spark, path)
    return explore.feature_mean_per_step(common.model_matrix_rows(t))


def _feature_mean_sql() -> str:
    parts = [f"SELECT time_step, label, '{c}' AS feature, COUNT({c}) AS n, AVG({c}) AS mean FROM lt "
             f"GROUP BY time_step, label" for c in feature_names()]
    return with_views(TRANSACTIONS_SQL + """,
lt AS (SELECT tx.*, l.label FROM tx JOIN labelled l ON tx.id = l.id WHERE l.time_step BETWEEN 1 AND 49)""",
                      "\nUNION ALL\n".join(parts))


FEATURE_MEAN_PER_STEP_SQL = _feature_mean_sql()


def illicit_per_test_step(spark: SparkSession, path: str) -> DataFrame:
    """Illicit transactions in each test step 35..49, zero where none."""
    return explore.illicit_per_test_step(common.labelled(common.tables(spark, path)))


ILLICIT_PER_TEST_STEP_SQL = with_views(TRANSACTIONS_SQL, """
SELECT CAST(s.range AS INTEGER) AS time_step, COUNT(l.id) AS n_illicit
FROM range(35, 50) s LEFT JOIN labelled l ON l.time_step = s.range AND l.label = 1
GROUP BY s.range
""")


def positive_rate(spark: SparkSession, path: str) -> DataFrame:
    """Share of illicit transactions among labelled ones, in the train and test periods."""
    return explore.positive_rate(common.labelled(common.tables(spark, path)))


_SPLIT = """,
sp AS (SELECT *, CASE WHEN time_step BETWEEN 0 AND 34 THEN 'train'
                      WHEN time_step > 34 AND time_step <= 49 THEN 'test' END AS split FROM labelled)"""

POSITIVE_RATE_SQL = with_views(TRANSACTIONS_SQL + _SPLIT, """
SELECT split, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = 1) AS n_illicit,
       COUNT(*) FILTER (WHERE label = 1) / COUNT(*) AS rate
FROM sp WHERE split IS NOT NULL GROUP BY split
""")


def split_summary(spark: SparkSession, path: str) -> DataFrame:
    """Size and first and last step of the train and test splits."""
    return explore.split_summary(common.labelled(common.tables(spark, path)))


SPLIT_SUMMARY_SQL = with_views(TRANSACTIONS_SQL + _SPLIT, """
SELECT split, COUNT(*) AS n, MIN(time_step) AS first_step, MAX(time_step) AS last_step
FROM sp WHERE split IS NOT NULL GROUP BY split
""")
