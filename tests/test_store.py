"""Tables stored by transaction id: the same rows as from files, without a shuffle of features."""

from __future__ import annotations

import re
import uuid

import pytest
from helpers import assert_same_rows, data_path, duck_for

from txrisk.plans import evaluation, exploration, loading, preparation
from txrisk.sources.store import store_tables


def shuffled_columns(df) -> set[str]:
    """Every column that some exchange of the plan carries."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    found = re.findall(r"^\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.M)
    return {c.split("#")[0] for columns in found for c in columns.split(", ")}


@pytest.fixture
def store(spark):
    return f"test_{uuid.uuid4().hex}"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_tables_give_the_same_dataset(spark, store, folder):
    got = loading.prepare_stored(spark, data_path(folder), store)
    assert_same_rows(got, duck_for(data_path(folder)).execute(preparation.PREPARE_DATASET_SQL).df())


def test_no_shuffle_carries_features(spark, store):
    settings = {"spark.sql.debug.maxToStringFields": "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        from_files = shuffled_columns(preparation.prepare_dataset(spark, data_path("sf0.01")))
        stored = shuffled_columns(loading.prepare_stored(spark, data_path("sf0.01"), store))
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert "trans_feat_5" in from_files and not {c for c in stored if "feat" in c}


def test_any_job_reads_stored_tables_and_storing_again_adds_nothing(spark, store):
    folder = data_path("odd")
    for _ in range(2):
        store_tables(spark, folder, store, buckets=3)
    assert spark.table(f"{store}_tx_features").count() == preparation.read_features(spark, folder).count()
    for job in (exploration.feature_mean_per_step, evaluation.score_per_step, preparation.edges_per_step):
        assert_same_rows(job(spark, f"stored:{store}"), job(spark, folder).toPandas())
