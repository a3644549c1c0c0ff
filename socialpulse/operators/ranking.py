"""Distributed running sums in value order, for mid-ranks and dense indexes.

A window ordered over a whole table puts every row in one task.  Instead the
ordered values are cut into contiguous blocks at approximate quantiles (a
bounded array computed by one scalar subquery), each block runs its own
window, and block offsets (one row per group and block) are added back.  The
result is exact whatever the cut points are; they only balance the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.session import reliable

DEFAULT_BLOCKS = 128


def _block_of(value: Column, cuts: Column) -> Column:
    """Number of cut points strictly below ``value`` (cuts are distinct)."""
    merged = F.sort_array(F.array_union(cuts, F.array(value)))
    return (F.array_position(merged, value) - 1).cast("int")


def exclusive_running_sum(df: DataFrame, order: str, weight: Column | str,
                          by: Sequence[str] = (), out: str = "before",
                          blocks: int = DEFAULT_BLOCKS, materialize: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the same ``by`` group with smaller ``order``.

    ``order`` must be non-null and distinct within each group (one row per
    value, as after a ``groupBy(by, value)``).  The input is read three times
    (cut points, block totals, block windows); with ``materialize`` it is
    checkpointed first, so the scans under it run once.  Pass False when the
    caller already materialized it.
    """
    by = list(by)
    if materialize:
        df = reliable(df)
    weight = F.col(weight) if isinstance(weight, str) else weight
    fractions = [i / blocks for i in range(1, blocks)]
    cuts = df.select(F.array_distinct(F.percentile_approx(order, fractions, 10000))).scalar()
    keyed = df.withColumns({"_block": _block_of(F.col(order), cuts), "_w": weight})
    totals = keyed.groupBy(*by, "_block").agg(F.sum("_w").alias("_block_total"))
    prior = (Window.partitionBy(*by) if by else Window).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_block",
                            F.coalesce(F.sum("_block_total").over(prior), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*by, "_block").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_within", F.coalesce(F.sum("_w").over(inner), F.lit(0)))
    return (within.join(offsets, [*by, "_block"])
            .withColumn(out, F.col("_offset") + F.col("_within"))
            .drop("_block", "_w", "_offset", "_within"))


def dense_index(df: DataFrame, key: str, by: Sequence[str] = (), out: str = "idx",
                blocks: int = DEFAULT_BLOCKS, materialize: bool = True) -> DataFrame:
    """0-based position of ``key`` in ascending order within each ``by`` group (keys distinct)."""
    return exclusive_running_sum(df, key, F.lit(1).cast("long"), by, out, blocks, materialize)
