"""Cutting the lineage of a result that several branches of one plan read.

Running totals, curves and their summaries read the same intermediate table many
times; without a cut, each read re-plans and re-runs everything upstream of it (the
scan and the cleaning shuffle of the raw tables included). ``materialize`` writes the
table once as a reliable checkpoint in the session's checkpoint folder, which the
cluster shares, so a lost executor costs a re-read, not a recomputation. Without a
checkpoint folder the plan is returned as it is: the results are the same, only
computed more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)
