"""Readers for the transaction tables, with declared schemas.

Tables are Parquet, columnar with filter push-down. Schemas are declared, never inferred, so a
scan reads only the columns a plan uses. ``txrisk.plans.loading`` makes the tables from the
comma-separated files that the original data set ships in.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_TRANS_FEATURES = 93
N_AGG_FEATURES = 72


def feature_names(n_trans: int = N_TRANS_FEATURES, n_agg: int = N_AGG_FEATURES) -> list[str]:
    """Names of the feature columns after ``id`` and ``time_step``, by position."""
    return ([f"trans_feat_{i}" for i in range(n_trans)]
            + [f"agg_feat_{i}" for i in range(n_agg)])


def model_feature_names(n_trans: int = N_TRANS_FEATURES, n_agg: int = N_AGG_FEATURES) -> list[str]:
    """The columns models see: ``time_step`` stays a feature, as in the original work."""
    return ["time_step"] + feature_names(n_trans, n_agg)


def features_schema(n_trans: int = N_TRANS_FEATURES, n_agg: int = N_AGG_FEATURES) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("time_step", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in feature_names(n_trans, n_agg)]
    )


CLASSES_SCHEMA = T.StructType([T.StructField("txId", T.LongType()),
                               T.StructField("class", T.StringType())])

EDGES_SCHEMA = T.StructType([T.StructField("txId1", T.LongType()),
                             T.StructField("txId2", T.LongType())])

SCORES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("txId", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TRIALS_SCHEMA = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("elapsed", T.DoubleType()),
    T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("config", T.MapType(T.StringType(), T.StringType())),
])

TREE_NODES_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
])

TABLE_SCHEMAS = {
    "tx_features": features_schema(),
    "tx_classes": CLASSES_SCHEMA,
    "tx_edges": EDGES_SCHEMA,
    "tx_scores": SCORES_SCHEMA,
    "search_trials": TRIALS_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def name_features(raw: DataFrame, n_trans: int = N_TRANS_FEATURES, n_agg: int = N_AGG_FEATURES) -> DataFrame:
    """Name a feature table's columns by position (``id``, ``time_step``, then the features)
    and give them their declared types, whatever names the file carried."""
    schema = features_schema(n_trans, n_agg)
    if len(raw.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} feature columns, found {len(raw.columns)}")
    return raw.toDF(*schema.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@dataclass(frozen=True)
class Tables:
    """The tables of one data set, as Parquet files ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str
    by_id: ClassVar[bool] = False  # whether all rows of a transaction lie in one partition

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def features(self) -> DataFrame:
        return self.read("tx_features")

    def classes(self) -> DataFrame:
        return self.read("tx_classes")

    def edges(self) -> DataFrame:
        return self.read("tx_edges")

    def scores(self) -> DataFrame:
        return self.read("tx_scores")

    def trials(self) -> DataFrame:
        return self.read("search_trials")

    def tree_nodes(self) -> DataFrame:
        return self.read("tree_nodes")


@dataclass(frozen=True)
class StoredTables(Tables):
    """The tables that ``txrisk.sources.store.store_tables`` keeps in the catalog under the name ``root``."""

    by_id: ClassVar[bool] = True

    def read(self, name: str) -> DataFrame:
        return self.spark.table(stored_name(self.root, name))


def stored_name(store: str, table: str) -> str:
    return f"{store}_{table}"
