"""Profiles, counts and audits of the transaction tables.

Each operator is one or two grouped aggregations with map-side partial aggregation; the
wide feature table is scanned once per operator and unpivoted only after aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import class_code, row_fingerprint
from txrisk.operators.joins import salted_join
from txrisk.operators.materialize import materialize
from txrisk.operators.prepare import split_column
from txrisk.sources.tables import feature_names


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, SQL type, non-null count and table row count.

    One aggregation computes every count in a single scan; the result is unpivoted.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(types[c]).alias("type"), F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(cols)])
    return (counts.select(F.explode(cells).alias("p"), F.col("_rows").alias("rows"))
            .select("p.column", F.col("p.position").cast("int").alias("position"), "p.type",
                    "p.non_null", "rows"))


def class_counts(prepared: DataFrame) -> DataFrame:
    """Transactions per class (0, 1, 2, or null for no usable class)."""
    return prepared.groupBy("class").agg(F.count(F.lit(1)).alias("n"))


def tx_per_step(txs: DataFrame) -> DataFrame:
    """Transactions per delivered time step, ascending with null last."""
    return (txs.groupBy("time_step").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("time_step").asc_nulls_last()))


def class_counts_per_step(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("time_step", "class").agg(F.count(F.lit(1)).alias("n"))


def feature_mean_per_step(labelled: DataFrame, features: Sequence[str] | None = None,
                          first: int = 1, last: int = 49) -> DataFrame:
    """Per (step, label, feature): non-null count and mean, for steps first..last.

    All features are aggregated in one pass, then unpivoted to one row per feature.
    """
    feats = list(features or feature_names())
    rows = labelled.filter(F.col("time_step").between(first, last))
    agg = rows.groupBy("time_step", "label").agg(
        *[F.count(c).alias(f"_n{i}") for i, c in enumerate(feats)],
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(feats)])
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_n{i}").alias("n"),
                               F.col(f"_m{i}").alias("mean")) for i, c in enumerate(feats)])
    return (agg.select("time_step", "label", F.explode(cells).alias("f"))
            .select("time_step", "label", "f.feature", "f.n", "f.mean"))


def illicit_per_test_step(labelled: DataFrame, first: int = 35, last: int = 49) -> DataFrame:
    """Illicit transactions in every step first..last, zero for steps with none."""
    spark = labelled.sparkSession
    counts = (labelled.filter((F.col("label") == 1) & F.col("time_step").between(first, last))
              .groupBy("time_step").agg(F.count(F.lit(1)).alias("n_illicit")))
    spine = _step_range(spark, first, last)
    # Both sides have at most (last - first + 1) rows.
    return (spine.join(F.broadcast(counts), "time_step", "left")
            .select("time_step", F.coalesce("n_illicit", F.lit(0)).alias("n_illicit")))


def _step_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("time_step"))


def positive_rate(labelled: DataFrame, last_train: int = 34, last_step: int = 49) -> DataFrame:
    rows = labelled.withColumn("split", split_column("time_step", last_train, last_step))
    agg = (rows.filter(F.col("split").isNotNull()).groupBy("split")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_illicit")))
    return agg.withColumn("rate", F.col("n_illicit") / F.col("n"))


def split_summary(labelled: DataFrame, last_train: int = 34, last_step: int = 49) -> DataFrame:
    rows = labelled.withColumn("split", split_column("time_step", last_train, last_step))
    return (rows.filter(F.col("split").isNotNull()).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"), F.min("time_step").alias("first_step"),
                 F.max("time_step").alias("last_step")))


def label_quality_report(features: DataFrame, classes: DataFrame, first: int = 1,
                         last: int = 49) -> DataFrame:
    """Audit counts of the raw tables, one row per check.

    The feature side is one pass over narrow rows: each row becomes its id, a 128-bit
    fingerprint and a bad-step flag, hash-partitioned by id once; distinct rows with
    their multiplicity and the per-id counts both run on that partitioning. The label
    side is one aggregation by id; a full outer join of the two per-id tables feeds a
    single global aggregation.
    """
    step = F.col("time_step")
    bad = (step.isNull() | (step < first) | (step > last)).cast("int")
    h1, h2 = row_fingerprint(features.columns)
    narrow = features.select("id", h1.alias("_h1"), h2.alias("_h2"), bad.alias("_bad")).repartition("id")
    rows = narrow.groupBy("id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_m"), F.max("_bad").alias("_bad"))
    bad = F.col("_bad") == 1
    per_id = rows.groupBy("id").agg(
        F.sum("_m").alias("raw"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(bad, F.col("_m")).otherwise(0)).alias("bad"))
    coded = classes.select("txId", class_code("class").alias("code"))
    per_cls = coded.groupBy(F.col("txId").alias("cid")).agg(
        F.count(F.lit(1)).alias("class_rows"),
        F.count_if(F.col("code").isNull()).alias("invalid"),
        F.min("code").alias("lo"), F.max("code").alias("hi"))
    both = per_id.join(per_cls, per_id["id"] == per_cls["cid"], "full_outer")
    has_f, has_c = F.col("id").isNotNull(), F.col("cid").isNotNull()
    totals = both.agg(
        F.sum("raw").alias("feature_rows"),
        F.count_if(has_f).alias("feature_ids"),
        (F.sum("raw") - F.sum("distinct_rows")).alias("repeated_feature_rows"),
        F.count_if(F.col("distinct_rows") >= 2).alias("conflicting_feature_ids"),
        F.sum("bad").alias("bad_step_rows"),
        F.sum("class_rows").alias("class_rows"),
        F.sum("invalid").alias("invalid_class_rows"),
        F.count_if(F.col("lo") != F.col("hi")).alias("conflicting_class_ids"),
        F.count_if(has_f & F.col("lo").isNull()).alias("unlabelled_ids"),
        F.count_if(has_c & ~has_f).alias("orphan_class_ids"),
    )
    checks = ["feature_rows", "feature_ids", "repeated_feature_rows", "conflicting_feature_ids",
              "bad_step_rows", "class_rows", "invalid_class_rows", "conflicting_class_ids",
              "unlabelled_ids", "orphan_class_ids"]
    cells = F.array(*[F.struct(F.lit(c).alias("check"),
                               F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n")) for c in checks])
    return totals.select(F.explode(cells).alias("c")).select("c.check", "c.n")


def edges_with_time(edges: DataFrame, txs: DataFrame) -> DataFrame:
    """Edges whose source is a transaction, dated by the source's time step.

    One source can carry a large share of all edges, so the join is salted.
    """
    j = salted_join(edges, txs.select(F.col("id").alias("_src"), "time_step"), "txId1", "_src")
    return j.select("txId1", "txId2", "time_step")


def edges_per_step(dated: DataFrame) -> DataFrame:
    """Per source step: edge rows, distinct (source, target) pairs and distinct sources.

    Three stacked aggregations, each with partial aggregation, so a hub source is
    collapsed map-side before any shuffle.
    """
    pairs = dated.groupBy("time_step", "txId1", "txId2").agg(F.count(F.lit(1)).alias("_m"))
    src = pairs.groupBy("time_step", "txId1").agg(F.sum("_m").alias("_e"), F.count(F.lit(1)).alias("_d"))
    return src.groupBy("time_step").agg(F.sum("_e").alias("n_edges"), F.sum("_d").alias("n_distinct"),
                                        F.count(F.lit(1)).alias("n_sources"))


def degree_histogram(dated: DataFrame) -> DataFrame:
    """Per source step and direction: how many transactions have each out- or in-degree.

    A degree counts distinct (source, target) pairs of the step; repeated edge rows count
    once and edges with a null target, having no target node, are left out. Each pair
    becomes one 'out' row for its source and one 'in' row for its target, so the edges are
    read once for both directions. Every stage is an aggregation with map-side partial
    aggregation: a hub holding a third of all edges reaches the shuffle as a few partial
    counts, and the histogram has one row per distinct degree, so it stays small however
    many transactions there are.
    """
    pairs = (dated.filter(F.col("txId2").isNotNull())
             .groupBy("time_step", "txId1", "txId2").agg(F.count(F.lit(1)).alias("_m")))
    ends = pairs.select("time_step", F.inline(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("txId1").alias("_node")),
        F.struct(F.lit("in").alias("direction"), F.col("txId2").alias("_node")))))
    degrees = ends.groupBy("time_step", "direction", "_node").agg(F.count(F.lit(1)).alias("degree"))
    return degrees.groupBy("time_step", "direction", "degree").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.sum("degree").alias("n_edges"))
