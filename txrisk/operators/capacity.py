"""What reviewers find if they can look at a fixed share of the transactions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.ordering import ranks


def reviewed(scored: DataFrame, by: Sequence[str], one_in: int = 10) -> DataFrame:
    """Per group: its size ``n``, ``n_illicit``, how many are reviewed (one in ``one_in``, rounded
    up) and how many illicit ones are among them. The highest scores are reviewed, and of
    equal scores the lowest id first.

    A quantile sketch first finds a score that more rows than the reviewed ones reach, and only
    these are ranked. Its error is a tenth of the margin left for it. The columns ``by`` have no nulls.
    """
    by = list(by)
    share = 1 - 1.1 / one_in
    groups = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_illicit"),
                                     F.percentile_approx("score", share, 100 * one_in).alias("_least"))
    groups = groups.withColumn("n_reviewed", F.ceil(F.col("n") / one_in))
    # One row per group: boosting rounds or time steps.
    high = scored.join(F.broadcast(groups), by).where("score >= _least").select(*by, "id", "label", "score", "n_reviewed")
    ranked = ranks(high, by, [F.desc("score"), F.asc("id")])
    found = ranked.where("position <= n_reviewed").groupBy(*by).agg(F.count_if(F.col("label") == 1).alias("n_found"))
    return groups.join(found, by).select(*by, "n", "n_illicit", "n_reviewed", "n_found")


def found_share(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """``value``: the share of each group's illicit rows that reviewers find, null without any."""
    return reviewed(scored, by).select(*by, F.try_divide("n_found", "n_illicit").alias("value"))
