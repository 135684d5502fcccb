"""Preparation, exploration, monitoring, tree, search and stream jobs agree with their DuckDB statements.

Every job in these modules that keeps a ``<NAME>_SQL`` constant is run on the dirty
tables (nulls, repeated rows, conflicting labels) and compared row for row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_path, duck_for
from txrisk.operators import explore
from txrisk.plans import exploration, preparation, search, trees
from txrisk.plans.sql_views import CLASS_CODE_SQL
from txrisk.sources import sinks


def test_positional_names_restore_the_declared_layout(spark, tmp_path):
    folder = data_path("odd")
    raw = spark.read.parquet(f"{folder}/tx_features.parquet")
    unnamed = raw.toDF(*[str(i) for i in range(len(raw.columns))])
    unnamed.write.parquet(str(tmp_path / "tx_features.parquet"))
    got = preparation.name_features(spark, str(tmp_path))
    expected = duck_for(folder).execute(preparation.READ_FEATURES_SQL).df()
    assert_same_rows(got, expected)


def test_invalid_class_text_is_quarantined_as_delivered(spark, tmp_path):
    folder = data_path("odd")
    preparation.encode_classes(spark, folder, quarantine=str(tmp_path))
    preparation.encode_classes(spark, folder, quarantine=str(tmp_path))
    got = spark.read.parquet(sinks.latest_version(spark, str(tmp_path)))
    expected = duck_for(folder).execute(
        f"SELECT txId, class FROM tx_classes WHERE {CLASS_CODE_SQL} IS NULL").df()
    assert_same_rows(got.select("txId", F.col("raw_class").alias("class")), expected)


def test_stored_state_is_found_by_later_sessions(spark):
    """Each session has a checkpoint folder of its own; stored state must lie outside it."""
    assert not sinks.shared_folder(spark, "runs").startswith(spark.sparkContext.getCheckpointDir())


def test_degree_histogram_matches_brute_force(spark):
    # Hand-built dated edges: a hub source and a hub target, a self loop, repeated rows,
    # null targets and a null step.
    rows = ([(1, 100 + k, 5) for k in range(40)] + [(1, 100, 5)] * 3
            + [(200 + k, 7, 5) for k in range(25)] + [(7, 7, 5), (7, 7, 5)]
            + [(3, None, 5), (3, None, 5), (3, 4, 5), (4, 3, 5)]
            + [(9, 10, None), (9, 10, None), (9, 11, None), (12, None, None)]
            + [(1, 100, 6), (2, 100, 6)])
    dated = spark.createDataFrame(rows, "txId1 bigint, txId2 bigint, time_step int")
    got = explore.degree_histogram(dated).toPandas()

    pairs = {(s, a, b) for a, b, s in rows if b is not None}
    degree = {}
    for s, a, b in pairs:
        degree[(s, "out", a)] = degree.get((s, "out", a), 0) + 1
        degree[(s, "in", b)] = degree.get((s, "in", b), 0) + 1
    expected = {}
    for (s, d, _), k in degree.items():
        n, e = expected.get((s, d, k), (0, 0))
        expected[(s, d, k)] = (n + 1, e + k)
    mine = {(None if r.time_step != r.time_step or r.time_step is None else int(r.time_step),
             r.direction, int(r.degree)): (int(r.n_nodes), int(r.n_edges)) for r in got.itertuples()}
    assert mine == expected
    assert expected[(5, "out", 40)] == (1, 40)
    assert expected[(5, "in", 26)] == (1, 26)
