"""Reading, cleaning, labelling, splitting and weighting jobs.

Each job takes the folder of Parquet tables and returns one lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models import features as feats
from txrisk.operators import explore, prepare, splits
from txrisk.plans import common
from txrisk.plans.sql_views import CLASS_CODE_SQL, CLASS_NAME_SQL, TRANSACTIONS_SQL, with_views
from txrisk.sources import sinks, tables
from txrisk.sources.tables import model_feature_names


def read_classes(spark: SparkSession, path: str) -> DataFrame:
    """The label file as delivered: every row, class text unchanged."""
    return common.tables(spark, path).classes()


READ_CLASSES_SQL = "SELECT txId, class FROM tx_classes"


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """The payment edge list as delivered: repeats, self loops and null targets kept."""
    return common.tables(spark, path).edges()


READ_EDGES_SQL = "SELECT txId1, txId2 FROM tx_edges"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table as delivered, with its declared 167-column schema."""
    return common.tables(spark, path).features()


READ_FEATURES_SQL = "SELECT * FROM tx_features"


def name_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature file read with the schema it carries, its columns named by position."""
    return tables.name_features(spark.read.parquet(common.tables(spark, path).path("tx_features")))


NAME_FEATURES_SQL = "SELECT * FROM tx_features"


def encode_classes(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Integer labels (1 illicit, 0 licit, 2 unknown) of the rows with valid class text.

    The other rows are written with their raw text as a new version in the ``quarantine``
    folder, which is a shared one for each input folder if none is given.
    """
    if quarantine is None:
        tag = hashlib.sha1(path.encode()).hexdigest()[:12]
        quarantine = sinks.shared_folder(spark, f"txrisk/quarantine/{tag}")
    sinks.write_version(quarantined_classes(spark, path), quarantine)
    return prepare.encode_classes(common.tables(spark, path).classes())


ENCODE_CLASSES_SQL = f"""
SELECT txId, CAST({CLASS_CODE_SQL} AS INTEGER) AS class FROM tx_classes WHERE {CLASS_CODE_SQL} IS NOT NULL
"""


def quarantined_classes(spark: SparkSession, path: str) -> DataFrame:
    """Label rows with null or invalid class text, with the raw value."""
    return prepare.quarantine_classes(common.tables(spark, path).classes())


def class_names(spark: SparkSession, path: str) -> DataFrame:
    """Readable class names (illicit, licit, unknown; null if invalid) per label row."""
    return prepare.class_names(common.tables(spark, path).classes())


CLASS_NAMES_SQL = f"SELECT txId, {CLASS_NAME_SQL} AS class_name FROM tx_classes"


def attach_labels(spark: SparkSession, path: str) -> DataFrame:
    """One row per transaction with its class (0, 1, 2 or null)."""
    return common.prepared(common.tables(spark, path))


ATTACH_LABELS_SQL = with_views(TRANSACTIONS_SQL, "SELECT id, time_step, class FROM prep")


def labeled_only(spark: SparkSession, path: str) -> DataFrame:
    """Transactions labelled illicit (1) or licit (0)."""
    return common.labelled(common.tables(spark, path)).select("id", "time_step", "label")


LABELED_ONLY_SQL = with_views(TRANSACTIONS_SQL, "SELECT id, time_step, label FROM labelled")


def feature_label_projection(spark: SparkSession, path: str) -> DataFrame:
    """Labelled transactions of steps 0..49 as (id, 166-element feature array, label)."""
    t = common.tables(spark, path)
    rows = common.in_steps(common.model_matrix_rows(t), 0, 49)
    return rows.select("id", prepare.feature_array().alias("features"), "label")


FEATURE_LABEL_PROJECTION_SQL = with_views(TRANSACTIONS_SQL, f"""
SELECT tx.id, [{", ".join(f"CAST(tx.{c} AS DOUBLE)" for c in model_feature_names())}] AS features, l.label
FROM tx JOIN labelled l ON tx.id = l.id WHERE l.time_step BETWEEN 0 AND 49
""")


def temporal_split(spark: SparkSession, path: str) -> DataFrame:
    """Labelled transactions marked 'train' (steps 0..34), 'test' (35..49) or neither."""
    t = common.tables(spark, path)
    return prepare.temporal_split(common.labelled(t)).select("id", "time_step", "label", "split")


TEMPORAL_SPLIT_SQL = with_views(TRANSACTIONS_SQL, """
SELECT id, time_step, label,
  CASE WHEN time_step BETWEEN 0 AND 34 THEN 'train' WHEN time_step > 34 AND time_step <= 49 THEN 'test' END AS split
FROM labelled
""")


def _train(t) -> DataFrame:
    return prepare.training_rows(common.labelled(t))


def fixed_class_weights(spark: SparkSession, path: str) -> DataFrame:
    """Weights 0.3 (licit) and 0.7 (illicit) for labelled training rows."""
    t = common.tables(spark, path)
    return prepare.fixed_class_weights(_train(t)).select("id", "label", "weight")


FIXED_CLASS_WEIGHTS_SQL = with_views(TRANSACTIONS_SQL, """
SELECT id, label, CASE WHEN label = 0 THEN 0.3 ELSE 0.7 END AS weight
FROM labelled WHERE time_step BETWEEN 0 AND 34
""")


def balanced_class_weights(spark: SparkSession, path: str) -> DataFrame:
    """Weights n / (2 · n_c) so both classes carry equal total weight."""
    t = common.tables(spark, path)
    return prepare.balanced_class_weights(_train(t)).select("id", "label", "weight")


BALANCED_CLASS_WEIGHTS_SQL = with_views(TRANSACTIONS_SQL + """,
tr AS (SELECT * FROM labelled WHERE time_step BETWEEN 0 AND 34),
cc AS (SELECT label, COUNT(*) AS n_c FROM tr GROUP BY label)""", """
SELECT tr.id, tr.label, (SELECT COUNT(*) FROM tr) / ((SELECT COUNT(*) FROM cc) * cc.n_c) AS weight
FROM tr JOIN cc ON tr.label = cc.label
""")


def holdout_split(spark: SparkSession, path: str) -> DataFrame:
    """Training-period rows in (time_step, id) order: first 80% (inclusive) train, rest validate."""
    t = common.tables(spark, path)
    return splits.holdout_split(_train(t)).select("id", "time_step", "label", "position", "split")


_POSITIONED = """,
tr AS (SELECT * FROM labelled WHERE time_step BETWEEN 0 AND 34),
pos AS (SELECT *, ROW_NUMBER() OVER (ORDER BY time_step, id) - 1 AS position, COUNT(*) OVER () AS n FROM tr)"""

HOLDOUT_SPLIT_SQL = with_views(TRANSACTIONS_SQL + _POSITIONED, """
SELECT id, time_step, label, position, CASE WHEN position * 5 <= n * 4 THEN 'train' ELSE 'validation' END AS split
FROM pos
""")


def expanding_folds(spark: SparkSession, path: str) -> DataFrame:
    """Five walk-forward folds, each validating the next 10% block of training rows."""
    t = common.tables(spark, path)
    return splits.expanding_folds(_train(t)).select("fold", "id", "position", "split")


_FOLDS = """,
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(0, 5)),
fp AS (
  SELECT f.fold, p.id, p.label, p.position,
    CASE WHEN p.position < p.n - (5 - f.fold) * (p.n // 10) THEN 'train'
         WHEN p.position < p.n - (4 - f.fold) * (p.n // 10) THEN 'validation' END AS split
  FROM pos p CROSS JOIN folds f
)"""

EXPANDING_FOLDS_SQL = with_views(TRANSACTIONS_SQL + _POSITIONED + _FOLDS, """
SELECT fold, id, position, split FROM fp WHERE split IS NOT NULL
""")


def fold_label_counts(spark: SparkSession, path: str) -> DataFrame:
    """Label counts of each walk-forward fold's training and validation parts."""
    t = common.tables(spark, path)
    return splits.fold_label_counts(splits.expanding_folds(_train(t)))


FOLD_LABEL_COUNTS_SQL = with_views(TRANSACTIONS_SQL + _POSITIONED + _FOLDS, """
SELECT fold, split, label, COUNT(*) AS n FROM fp WHERE split IS NOT NULL GROUP BY fold, split, label
""")


def stratified_folds(spark: SparkSession, path: str) -> DataFrame:
    """Five unshuffled stratified folds: contiguous blocks within each class."""
    t = common.tables(spark, path)
    return splits.stratified_folds(_train(t), k=5).select("id", "label", "fold")


STRATIFIED_FOLDS_SQL = with_views(TRANSACTIONS_SQL + """,
tr AS (SELECT * FROM labelled WHERE time_step BETWEEN 0 AND 34),
q AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY label ORDER BY time_step, id) - 1 AS qpos,
            ROW_NUMBER() OVER (ORDER BY time_step, id) AS gpos FROM tr),
firsts AS (SELECT label, MIN(gpos) AS first_key, COUNT(*) AS n_c FROM q GROUP BY label),
class_offsets AS (SELECT label, n_c, COALESCE(SUM(n_c) OVER (ORDER BY first_key ROWS BETWEEN UNBOUNDED PRECEDING
                  AND 1 PRECEDING), 0) AS o FROM firsts),
fb AS (
  SELECT c.label, f.fold,
    GREATEST(FLOOR((c.o + c.n_c - f.fold + 4) / 5), 0) - GREATEST(FLOOR((c.o - f.fold + 4) / 5), 0) AS cnt
  FROM class_offsets c CROSS JOIN (SELECT CAST(range AS INTEGER) AS fold FROM range(0, 5)) f
),
bounds AS (SELECT label, fold, SUM(cnt) OVER (PARTITION BY label ORDER BY fold) - cnt AS lo,
                  SUM(cnt) OVER (PARTITION BY label ORDER BY fold) AS hi FROM fb)""", """
SELECT q.id, q.label, b.fold FROM q JOIN bounds b ON q.label = b.label AND q.qpos >= b.lo AND q.qpos < b.hi
""")


def edges_with_time(spark: SparkSession, path: str) -> DataFrame:
    """Edges whose source is a known transaction, dated by the source's time step."""
    t = common.tables(spark, path)
    return explore.edges_with_time(t.edges(), common.transactions(t, ("id", "time_step")))


EDGES_WITH_TIME_SQL = with_views(TRANSACTIONS_SQL, """
SELECT e.txId1, e.txId2, tx.time_step FROM tx_edges e JOIN tx ON e.txId1 = tx.id
""")


def edges_per_step(spark: SparkSession, path: str) -> DataFrame:
    """Edge rows, distinct pairs and distinct sources per source time step."""
    return explore.edges_per_step(edges_with_time(spark, path))


EDGES_PER_STEP_SQL = with_views(TRANSACTIONS_SQL + """,
ewt AS (SELECT e.txId1, e.txId2, tx.time_step FROM tx_edges e JOIN tx ON e.txId1 = tx.id)""", """
SELECT time_step, COUNT(*) AS n_edges,
       COUNT(DISTINCT (txId1, COALESCE(txId2, -9223372036854775808), txId2 IS NULL)) AS n_distinct,
       COUNT(DISTINCT txId1) AS n_sources
FROM ewt GROUP BY time_step
""")


def edge_degree_profile(spark: SparkSession, path: str) -> DataFrame:
    """Out- and in-degree histogram of the payment graph per source time step.

    Shows how skewed the graph is: a hub source or target appears as a lone node with a
    large degree. Columns: time_step, direction ('out' or 'in'), degree, n_nodes (how
    many transactions have that degree) and n_edges (degree × n_nodes). Per step, n_edges
    sums to the same total in both directions: the distinct pairs with a known target.
    """
    return explore.degree_histogram(edges_with_time(spark, path))


EDGE_DEGREE_PROFILE_SQL = with_views(TRANSACTIONS_SQL + """,
ewt AS (SELECT e.txId1, e.txId2, tx.time_step FROM tx_edges e JOIN tx ON e.txId1 = tx.id),
pairs AS (SELECT DISTINCT time_step, txId1, txId2 FROM ewt WHERE txId2 IS NOT NULL),
deg AS (
  SELECT time_step, 'out' AS direction, txId1 AS node, COUNT(*) AS degree FROM pairs GROUP BY time_step, txId1
  UNION ALL
  SELECT time_step, 'in' AS direction, txId2 AS node, COUNT(*) AS degree FROM pairs GROUP BY time_step, txId2
)""", """
SELECT time_step, direction, degree, COUNT(*) AS n_nodes, CAST(SUM(degree) AS BIGINT) AS n_edges
FROM deg GROUP BY time_step, direction, degree
""")


def labelled_training_rows(spark: SparkSession, path: str) -> DataFrame:
    """Labelled transactions of the training period with all model features."""
    t = common.tables(spark, path)
    return prepare.training_rows(common.model_matrix_rows(t))


def name_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Class names mapped back to labels, for checking against the encoded classes."""
    names = class_names(spark, path)
    return names.select("txId", prepare.name_to_code("class_name").alias("class")).filter(F.col("class").isNotNull())


def prepare_dataset(spark: SparkSession, path: str, last_train: int = prepare.TRAIN_LAST_STEP,
                    last_step: int = prepare.TEST_LAST_STEP) -> DataFrame:
    """Labelled transactions with every model feature, their label and their split.

    One lazy plan from the raw tables: clean the feature rows, settle each id's class,
    keep illicit and licit transactions and mark steps 0..last_train ``train`` and the
    steps after it up to last_step ``test``; rows of neither period are left out.
    """
    rows = prepare.temporal_split(common.model_matrix_rows(common.tables(spark, path)), last_train, last_step)
    return rows.filter(F.col("split").isNotNull()).select("id", *model_feature_names(), "label", "split")


_PREPARED_ROWS = """,
d AS (
  SELECT tx.*, l.label, CASE WHEN tx.time_step <= 34 THEN 'train' ELSE 'test' END AS split
  FROM tx JOIN labelled l ON tx.id = l.id WHERE tx.time_step BETWEEN 0 AND 49
)"""

PREPARE_DATASET_SQL = with_views(TRANSACTIONS_SQL + _PREPARED_ROWS, "SELECT * FROM d")


def preview(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions with their class, in (time_step, id) order.

    The ids are chosen on narrow rows, and the features of these ``n`` alone are read then, so
    no shuffle carries the features of other rows.
    """
    t = common.tables(spark, path)
    order = [F.asc_nulls_last("time_step"), F.asc("id")]
    chosen = common.prepared(t).orderBy(*order).limit(n).select("id", "class")
    # All rows of a chosen id are identical.
    return t.features().join(F.broadcast(chosen), "id").dropDuplicates(["id"]).orderBy(*order)


PREVIEW_SQL = with_views(TRANSACTIONS_SQL, """
SELECT tx.*, cls.class FROM tx LEFT JOIN cls ON tx.id = cls.id ORDER BY tx.time_step NULLS LAST, tx.id LIMIT 5
""")


def standardize(spark: SparkSession, path: str) -> DataFrame:
    """Z-scores of every model feature for the labelled rows of both periods.

    Means and population standard deviations come from the training period only (one
    aggregation, 2·d numbers), so the test period is scaled as a model trained on the
    past would see it. A feature constant over training becomes 0; null cells stay null.
    """
    rows = prepare_dataset(spark, path)
    cols = model_feature_names()
    stats = feats.standardization_stats(rows.filter(F.col("split") == "train"), cols)
    return feats.standardize(rows, stats, keep=("id", "label", "split"))


def _standardize_sql() -> str:
    cols = model_feature_names()
    stats = ",\n".join(f"  AVG({c}) AS m{i}, COALESCE(STDDEV_POP({c}), 0) AS s{i}" for i, c in enumerate(cols))
    zs = ",\n".join(f"  CASE WHEN s.s{i} > 0 THEN (d.{c} - COALESCE(s.m{i}, 0)) / s.s{i} ELSE 0 * d.{c} END AS {c}"
                     for i, c in enumerate(cols))
    return with_views(TRANSACTIONS_SQL + _PREPARED_ROWS + f""",
s AS (SELECT
{stats}
FROM d WHERE split = 'train')""", f"""
SELECT d.id, d.label, d.split,
{zs}
FROM d CROSS JOIN s
""")


STANDARDIZE_SQL = _standardize_sql()
