"""The payment graph: direct partners, and what can be reached over payments.

``edges`` has one row per payment, from ``txId1`` to ``txId2``. A hub may hold a large share
of the edges; the joins here deal the rows of every id over several tasks.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.joins import hot_keys, salted_join
from txrisk.operators.materialize import materialize


def partners(edges: DataFrame) -> DataFrame:
    """``(id, partner)`` once for every two different ids that a payment joins, both ways round."""
    known = edges.where("txId1 != txId2")  # leaves out nulls too
    return (known.select(F.col("txId1").alias("id"), F.col("txId2").alias("partner"))
            .unionByName(known.select(F.col("txId2").alias("id"), F.col("txId1").alias("partner"))).distinct())


def reached(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``(id, hops, origin)`` for the ids of ``sources`` and everything they pay, directly or not.

    ``hops`` is the fewest payments from a source and ``origin`` the lowest source at that
    distance. Each step follows the payments of the ids found last, so the number of Spark
    jobs grows with the longest such path, and the data read in a step with the payments.
    """
    payments = materialize(edges.where("txId1 != txId2").select(F.col("txId1").alias("payer"),
                                                                F.col("txId2").alias("payee")).distinct())
    steps = [materialize(sources.select("id", F.lit(0).alias("hops"), F.col("id").alias("origin")).distinct())]
    hot = hot_keys(payments, "payer")
    while not steps[-1].isEmpty():
        last = steps[-1].select(F.col("id").alias("from"), "origin")
        found = (salted_join(payments, last, "payer", "from", hot).groupBy(F.col("payee").alias("id"))
                 .agg(F.lit(len(steps)).alias("hops"), F.min("origin").alias("origin")))
        seen = functools.reduce(DataFrame.unionByName, steps).select("id")
        steps.append(materialize(found.join(seen, "id", "left_anti")))
    return functools.reduce(DataFrame.unionByName, steps)


def groups(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in the columns ``a`` and ``b`` of ``links``: the lowest id
    that it is linked to, directly or through others.

    Each round hangs the higher neighbours of every id on its lowest one, then does the same
    for the lower neighbours, until only stars around the lowest ids are left. The number of
    rounds grows with the logarithm of the longest chain. A group may be of any size: the
    links of its centre are dealt over as many tasks as they fill.
    """
    def with_lowest(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy(F.col("high").alias("node")).agg(F.least("node", F.min("low")).alias("lowest"))
        return salted_join(pairs, lowest, "high", "node")

    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        hung = materialize(with_lowest(both).where("low > high")
                           .select(F.col("low").alias("high"), F.col("lowest").alias("low")).distinct())
        pairs = with_lowest(hung).select(F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low"))
        stars = materialize(pairs.where("high != low").distinct())
    centres = stars.select(F.col("low").alias("id"), F.col("low").alias("root")).distinct()
    return stars.select(F.col("high").alias("id"), F.col("low").alias("root")).unionByName(centres)
