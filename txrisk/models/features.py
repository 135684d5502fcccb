"""Feature transforms: z-scores on training statistics and principal components.

Statistics are one aggregation over the training rows (two numbers per feature), so
the standardizing projection is a plain ``select`` of literals; PCA runs MLlib's
distributed covariance and a local eigen-decomposition of the d × d matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.sources.tables import model_feature_names


def standardization_stats(rows: DataFrame, feature_cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each feature (one row of 2·d numbers)."""
    agg = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(feature_cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(feature_cols)]).first()
    return {c: (agg[f"m{i}"] or 0.0, agg[f"s{i}"] or 0.0) for i, c in enumerate(feature_cols)}


def standardize(rows: DataFrame, stats: dict[str, tuple[float, float]], keep: Sequence[str] = ()) -> DataFrame:
    """``(x − mean) / std`` with the given statistics; a constant feature becomes 0."""
    cols = []
    for c, (m, s) in stats.items():
        z = (F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0) * F.col(c)
        cols.append(z.alias(c))
    return rows.select(*keep, *cols)


def pca_variance(rows: DataFrame, feature_cols: Sequence[str] | None = None) -> DataFrame:
    """Eigenvalues of the sample covariance of the standardized features, and their shares.

    Rows with a null feature are left out; without complete rows there are no
    components. MLlib's PCA returns the shares; the
    eigenvalues are the shares times the total variance (the trace), which is one more
    aggregation.
    """
    cols = list(feature_cols or model_feature_names())
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    complete = rows.filter(cond).select(*cols)
    spark: SparkSession = rows.sparkSession
    schema = "component INT, explained_variance DOUBLE, ratio DOUBLE"
    if complete.isEmpty():
        return spark.createDataFrame([], schema)
    z = standardize(complete, standardization_stats(complete, cols))
    trace = z.agg(sum((F.coalesce(F.var_samp(c), F.lit(0.0)) for c in cols), F.lit(0.0))).first()[0]
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(z).select("v")
    model = PCA(k=len(cols), inputCol="v", outputCol="pc").fit(vec)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    data = [(i + 1, r * trace, r) for i, r in enumerate(ratios)]
    return spark.createDataFrame(data, schema)


def cumulative_variance(variance: DataFrame) -> DataFrame:
    """Running sum of ``100 · round_half_even(ratio, 3)`` by component (d rows)."""
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return variance.select("component", "ratio", F.sum(F.bround(F.col("ratio"), 3) * 100).over(w).alias("cumulative"))
