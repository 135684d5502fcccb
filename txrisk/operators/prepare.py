"""Cleaning, labelling, splitting and weighting of transactions.

The raw feature table repeats some rows and re-sends some ids with different values; the
label table has repeats, conflicts and dirty text. These operators settle both once:

* a *transaction* is an id whose delivered rows are all identical; it is kept once;
* an id's *class* is its valid normalized label if all its valid label rows agree.

Both are single-key aggregations, so each costs one shuffle keyed by id and no
broadcast: the label table grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import class_code, class_name, row_fingerprint
from txrisk.sources.tables import model_feature_names

TRAIN_LAST_STEP = 34
TEST_LAST_STEP = 49


def transactions(features: DataFrame, id_col: str = "id", keep: Sequence[str] | None = None,
                 by_id: bool = False) -> DataFrame:
    """One row per transaction: identical rows kept once, ids with differing rows dropped.

    With ``keep`` (a few columns, ``id_col`` among them) only a 128-bit fingerprint of
    each whole row travels: one aggregation by id with map-side partial aggregation keeps
    ids whose fingerprints all agree, and the kept columns, equal on all such rows, ride
    along as a minimum. The wide rows never shuffle.

    Without ``keep`` every column is returned: the table is hash-partitioned by id once;
    the distinct step and the per-id count both run on that partitioning, so the wide
    rows shuffle a single time. With ``by_id`` the table is stored in buckets of
    ``id_col``, and they don't shuffle at all.
    """
    if keep is not None:
        h1, h2 = row_fingerprint(features.columns)
        others = [c for c in keep if c != id_col]
        agg = (features.select(id_col, *others, h1.alias("_h1"), h2.alias("_h2")).groupBy(id_col)
               .agg(*[F.min(c).alias(c) for c in others],
                    F.min("_h1").alias("_lo1"), F.max("_h1").alias("_hi1"),
                    F.min("_h2").alias("_lo2"), F.max("_h2").alias("_hi2")))
        same = (F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))
        return agg.filter(same).select(*keep)
    distinct = (features if by_id else features.repartition(id_col)).dropDuplicates()
    n = F.count(F.lit(1)).over(Window.partitionBy(id_col))
    return distinct.withColumn("_rows", n).filter(F.col("_rows") == 1).drop("_rows")


def id_classes(classes: DataFrame) -> DataFrame:
    """One row per labelled id: ``id`` and its ``class`` (1 illicit, 0 licit, 2 unknown).

    Invalid text is ignored; an id whose valid values disagree gets no row.
    """
    coded = classes.select(F.col("txId").alias("id"), class_code("class").alias("code"))
    return (coded.filter(F.col("code").isNotNull())
            .groupBy("id").agg(F.min("code").alias("lo"), F.max("code").alias("hi"))
            .filter(F.col("lo") == F.col("hi"))
            .select("id", F.col("lo").alias("class")))


def encode_classes(classes: DataFrame) -> DataFrame:
    """Integer labels of valid rows (repeats and conflicts kept): ``txId``, ``class``."""
    return (classes.select("txId", class_code("class").alias("class"))
            .filter(F.col("class").isNotNull()))


def quarantine_classes(classes: DataFrame) -> DataFrame:
    """Rows whose class text is null or none of the valid values, with the raw text."""
    return (classes.filter(class_code("class").isNull())
            .select("txId", F.col("class").alias("raw_class")))


def class_names(classes: DataFrame) -> DataFrame:
    """Readable class names per row: illicit, licit, unknown, or null if invalid."""
    return classes.select("txId", class_name("class").alias("class_name"))


def name_to_code(name_col: str = "class_name"):
    """Map readable names back to labels: illicit 1, licit 0, unknown 2."""
    c = F.col(name_col)
    return (F.when(c == "illicit", 1).when(c == "licit", 0).when(c == "unknown", 2)
            .otherwise(F.lit(None)).cast("int"))


def attach_labels(txs: DataFrame, classes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Left-join each transaction with its id class; transactions without one keep null.

    ``columns`` selects the transaction columns to carry (all by default).
    """
    left = txs if columns is None else txs.select(*columns)
    return left.join(id_classes(classes), "id", "left")


def labeled_only(labelled: DataFrame) -> DataFrame:
    """Transactions labelled illicit or licit, with ``class`` renamed ``label``."""
    return (labelled.filter(F.col("class").isin(0, 1))
            .withColumnRenamed("class", "label"))


def split_column(step_col: str = "time_step", last_train: int = TRAIN_LAST_STEP,
                 last_step: int = TEST_LAST_STEP):
    """'train' for 0 ≤ step ≤ last_train, 'test' for last_train < step ≤ last_step, else null."""
    s = F.col(step_col)
    return (F.when((s >= 0) & (s <= last_train), F.lit("train"))
            .when((s > last_train) & (s <= last_step), F.lit("test"))
            .otherwise(F.lit(None).cast("string")))


def temporal_split(labelled: DataFrame, last_train: int = TRAIN_LAST_STEP,
                   last_step: int = TEST_LAST_STEP) -> DataFrame:
    return labelled.withColumn("split", split_column("time_step", last_train, last_step))


def training_rows(labelled: DataFrame, last_train: int = TRAIN_LAST_STEP) -> DataFrame:
    return labelled.filter(F.col("time_step").between(0, last_train))


def test_rows(labelled: DataFrame, last_train: int = TRAIN_LAST_STEP,
              last_step: int = TEST_LAST_STEP) -> DataFrame:
    return labelled.filter((F.col("time_step") > last_train) & (F.col("time_step") <= last_step))


def fixed_class_weights(rows: DataFrame, w0: float = 0.3, w1: float = 0.7) -> DataFrame:
    """Weight ``w0`` for label 0 and ``w1`` for any other label."""
    return rows.withColumn("weight", F.when(F.col("label") == 0, F.lit(w0)).otherwise(F.lit(w1)))


def balanced_class_weights(rows: DataFrame) -> DataFrame:
    """Weight ``n / (k · n_c)`` per row of class c, k the number of classes present.

    The class counts are one row per class, so the join back is a broadcast of a table
    whose size is the number of classes.
    """
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n_c"))
    w = Window.partitionBy()
    counts = counts.select("label", "_n_c", F.sum("_n_c").over(w).alias("_n"),
                           F.count(F.lit(1)).over(w).alias("_k"))
    return (rows.join(F.broadcast(counts), "label")
            .withColumn("weight", F.col("_n") / (F.col("_k") * F.col("_n_c")))
            .drop("_n_c", "_n", "_k"))


def feature_array(feature_cols: Sequence[str] | None = None):
    """The model features as ``ARRAY<DOUBLE>`` in model order; null cells stay null."""
    cols = list(feature_cols or model_feature_names())
    return F.array(*[F.col(c).cast("double") for c in cols])


def prepared_transactions(features: DataFrame, classes: DataFrame,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Transactions with their class attached (``class`` null when unusable)."""
    return attach_labels(transactions(features), classes, columns)


def labelled_transactions(features: DataFrame, classes: DataFrame,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Transactions labelled 0 or 1, with ``label``; the usual start of every model job."""
    return labeled_only(prepared_transactions(features, classes, columns))
