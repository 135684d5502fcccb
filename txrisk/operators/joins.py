"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, tasks: int | None = None) -> list[Row]:
    """``(key, width)`` for the keys that hold more than one task's share of ``rows``.

    ``width`` is how many of ``tasks`` equal shares the key fills, rounded up; by default
    there are as many tasks as the session has shuffle partitions. Fewer than ``tasks`` keys
    can fill more than one share. A frequent-items sketch finds them in one pass, so no key
    column is shuffled; an error in its counts only makes the shares less even.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = rows.where(F.col(key).isNotNull())
    found = known.agg(F.expr(f"approx_top_k(`{key}`, {tasks}, {16 * tasks})").alias("top"), F.count(F.lit(1)).alias("n"))
    share = F.ceil(F.col("count") * tasks / F.col("n")).cast("int")
    return (found.select("n", F.inline("top")).select(F.col("item").alias("key"), share.alias("width"))
            .where("width > 1").collect())


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: list[Row] | None = None) -> DataFrame:
    """Inner join of ``big`` with the narrow table ``small`` (one row per BIGINT key).

    The rows of a hot key of ``big`` are dealt over as many groups as it fills tasks, by
    their other columns, and its row of ``small`` is repeated once for each. All other rows
    are joined as they are. ``hot`` is what ``hot_keys`` found, for callers that join the
    same rows again; by default ``big`` is read once more to find it.
    """
    hot = hot_keys(big, big_key) if hot is None else hot
    if not hot:
        return big.join(small, F.col(big_key) == F.col(small_key))
    widths = F.broadcast(big.sparkSession.createDataFrame(hot, "_hot_key BIGINT, _width INT"))
    width = F.coalesce("_width", F.lit(1))
    salt = F.pmod(F.xxhash64(*big.columns), width).cast("int")
    dealt = (big.join(widths, F.col(big_key) == F.col("_hot_key"), "left").withColumn("_salt", salt)
             .drop("_hot_key", "_width"))
    copies = (small.join(widths, F.col(small_key) == F.col("_hot_key"), "left")
              .withColumn("_small_salt", F.explode(F.sequence(F.lit(0), width - 1))).drop("_hot_key", "_width"))
    on = (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_small_salt"))
    return dealt.join(copies, on).drop("_salt", "_small_salt")
