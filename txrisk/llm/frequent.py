"""The most frequent rows of a table of counts, as many as fit a fixed bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_frequent_count(counts: DataFrame, count_col: str, most: int) -> int:
    """The smallest count such that at most ``most`` rows have it or a larger one.

    Counts fall into bins that are about one percent wide, so Spark's driver gets a few
    thousand numbers whatever the table's size.
    """
    bin_of = F.floor(F.log2(F.col(count_col).cast("double")) * 64)
    bins = counts.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"), F.min(count_col).alias("least"),
                                                   F.max(count_col).alias("largest"))
    taken, limit = 0, None
    for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
        taken += row["rows"]
        if taken > most:
            return row["largest"] + 1 if limit is None else limit
        limit = row["least"]
    return limit or 1
