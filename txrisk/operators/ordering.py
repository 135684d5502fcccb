"""Order-dependent building blocks that stay distributed.

A window with only an ORDER BY moves every row into one task. The computations that
depend on row order (running totals along a score, positions in time order) are
written here as *hierarchical running totals*: rows are cut into cells of at most
``2**bits`` consecutive key values, a window runs inside each cell, and the cells' own
totals get running offsets by the same method one level up. Every window task is
bounded by ``2**bits`` rows per level no matter how large the data or how skewed a
partition key is; only the top level is bounded by the key range instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.materialize import materialize


def null_safe_on(left_cols: Sequence[str], right_prefix: str) -> Column:
    cond = F.lit(True)
    for c in left_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(right_prefix + c))
    return cond


def running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    key: Column,
    value_cols: Sequence[str],
    bits: int = 20,
    depth: int = 2,
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` of ``value_cols`` per partition, along ``order``.

    ``key`` is a BIGINT that never decreases along ``order``; rows that share a key stay
    in one cell. Rows must be unique per (partition, order) for the sums to be exact
    row by row; ties in ``order`` get an arbitrary but consistent split.
    """
    parts = list(partition_cols)
    base_cols = df.columns
    if depth <= 0:
        w = (Window.partitionBy(*parts).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.select(*base_cols, *[F.sum(v).over(w).alias(prefix + v) for v in value_cols])

    cell = f"_cell{depth}"
    cut = df.withColumn(cell, F.shiftright(key, bits))
    w = (Window.partitionBy(*parts, cell).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = cut.select(*base_cols, cell,
                        *[F.sum(v).over(w).alias(f"_in_{v}") for v in value_cols])

    totals = cut.groupBy(*parts, cell).agg(*[F.sum(v).alias(v) for v in value_cols])
    ran = running_totals(totals, parts, [F.col(cell)], F.col(cell), value_cols,
                         bits=bits, depth=depth - 1, prefix="_run_")
    o = "_o_"
    offsets = ran.select(*[F.col(p).alias(o + p) for p in parts], F.col(cell).alias(o + cell),
                         *[(F.col("_run_" + v) - F.col(v)).alias(f"_off_{v}") for v in value_cols])
    joined = within.join(offsets, null_safe_on(parts, o) & (F.col(cell) == F.col(o + cell)))
    return joined.select(
        *base_cols, *[(F.col(f"_in_{v}") + F.col(f"_off_{v}")).alias(prefix + v) for v in value_cols]
    )


def running_max_before(df: DataFrame, partition_cols: Sequence[str], key: Column, value_col: str, name: str,
                       bits: int = 20, depth: int = 2) -> DataFrame:
    """Add ``name``: the largest non-null ``value_col`` of the partition's rows with a smaller ``key``.

    ``key`` is a BIGINT, unique per partition. Values may be structs. Cells work as in
    ``running_totals``.
    """
    parts = list(partition_cols)
    keyed = df.withColumn("_key", key)
    before = lambda *cols: F.max(value_col).over(
        Window.partitionBy(*cols).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1))
    if depth <= 0:
        return keyed.withColumn(name, before(*parts)).drop("_key")
    # The names of a level's columns, so that the levels above keep theirs.
    cell, earlier_max = f"_cell{depth}", f"_earlier{depth}"
    cut = keyed.withColumn(cell, F.shiftright("_key", bits))
    cells = cut.groupBy(*parts, cell).agg(F.max(value_col).alias(value_col))
    earlier = running_max_before(cells, parts, F.col(cell), value_col, earlier_max, bits, depth - 1)
    earlier = earlier.select(*[F.col(p).alias("_e_" + p) for p in [*parts, cell]], earlier_max)
    joined = cut.withColumn(name, before(*parts, cell)).join(earlier, null_safe_on([*parts, cell], "_e_"))
    return joined.select(*df.columns, F.greatest(name, earlier_max).alias(name))


def positions(
    df: DataFrame,
    step_col: str = "time_step",
    id_col: str = "id",
    partition_cols: Sequence[str] = (),
    name: str = "position",
    total_name: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in (step, id) order, per partition.

    Steps are few, so each step's offset comes from a small table of step counts; within
    a step the position is a hierarchical running count along ``id``. Ids must be unique
    per (partition, step). ``total_name`` adds the partition's row count as well.
    """
    parts = list(partition_cols)
    counted = running_totals(df.withColumn("_one", F.lit(1).cast("long")),
                             parts + [step_col], [F.col(id_col)], F.col(id_col).cast("long"),
                             ["_one"])
    steps = df.groupBy(*parts, step_col).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*parts).orderBy(step_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    o = "_s_"
    whole = Window.partitionBy(*parts)
    step_off = steps.select(*[F.col(p).alias(o + p) for p in parts + [step_col]],
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_step_off"),
                            F.sum("_n").over(whole).alias("_total"))
    # One row per (partition, step): at most a few hundred rows, safe to broadcast.
    out = counted.join(F.broadcast(step_off), null_safe_on(parts + [step_col], o))
    extra = [F.col("_total").alias(total_name)] if total_name else []
    return out.select(*df.columns, (F.col("cum__one") - 1 + F.col("_step_off")).alias(name), *extra)


def in_ranges(df: DataFrame, order: Sequence[Column], key: str = "_range") -> DataFrame:
    """``df`` dealt into ranges of ``order``, with a BIGINT column ``key`` that never decreases
    along it, as ``running_totals`` needs. For orders that no single number expresses.

    The result is stored once, because Spark samples the data to choose the ranges.
    """
    number = F.shiftleft(F.spark_partition_id().cast("long"), 20)
    return materialize(df.repartitionByRange(*order).withColumn(key, number))


def ranks(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row of its partition in ``order``, which has no ties."""
    ranged = in_ranges(df.withColumn("_one", F.lit(1).cast("long")), [*map(F.col, partition_cols), *order])
    counted = running_totals(ranged, partition_cols, order, F.col("_range"), ["_one"])
    return counted.select(*df.columns, F.col("cum__one").alias(name))
