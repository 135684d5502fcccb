"""Joins with a hot key: the rows are those of a plain join, and no task gets most of them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from txrisk.operators.joins import hot_keys, salted_join


def test_a_source_with_half_the_edges_is_spread_by_its_share(spark):
    rows = [(1, n) for n in range(8000)] + [(n, n) for n in range(2, 8002)] + [(None, 5), (1, None), (1, None)]
    edges = spark.createDataFrame(rows, "a bigint, b bigint").repartition(8)
    steps = spark.createDataFrame([(n, n % 49) for n in range(1, 6000)], "id bigint, step int")
    assert [tuple(r) for r in hot_keys(edges, "a", 16)] == [(1, 9)]

    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = salted_join(edges, steps, "a", "id").select("a", "b", "step", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert Counter((r["a"], r["b"], r["step"]) for r in got) == Counter(
        (a, b, a % 49) for a, b in rows if a is not None and a < 6000)
    assert max(Counter(r["task"] for r in got).values()) < len(got) / 3


def test_joins_without_rows_or_hot_keys(spark):
    none = spark.createDataFrame([], "a bigint, b bigint")
    steps = spark.createDataFrame([(n, n % 49) for n in range(100)], "id bigint, step int")
    assert salted_join(none, steps, "a", "id").count() == 0
    even = steps.select(F.col("id").alias("a"), F.col("step").alias("b"))
    assert salted_join(even, steps, "a", "id").count() == 100
