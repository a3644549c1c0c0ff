"""Histograms per group, on bins shared by all groups or on each group's own.

Shared edges come from the minimum and maximum over all groups together (one
scalar subquery), so the groups are comparable bin by bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_bins(df: DataFrame, value: str, group: str, bins: int = 30) -> DataFrame:
    """Rows (group, bin 1..k, bin_low, bin_high, users) for bins holding values.

    Bin i covers [lo + (i-1)w, lo + iw) with w = (hi - lo) / k; the last bin
    also holds hi, and all values fall in bin 1 when hi = lo.  Nulls are left out.
    """
    present = df.where(F.col(value).isNotNull())
    bounds = present.select(F.struct(F.min(value).alias("lo"),
                                     F.max(value).alias("hi")).alias("b")).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / bins
    raw = F.floor((F.col(value) - lo) / width).cast("int") + 1
    binned = present.withColumn("bin", F.when(hi == lo, F.lit(1))
                                .otherwise(F.least(raw, F.lit(bins))).cast("int"))
    counts = binned.groupBy(group, "bin").agg(F.count("*").alias("users"))
    return counts.select(group, "bin", (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                         (lo + F.col("bin") * width).alias("bin_high"), "users")


def own_bins(df: DataFrame, value: str, group: str, bins: int = 30) -> DataFrame:
    """Rows (group, bin 1..k, bin_low, bin_high, n), each group between its own extremes.

    Bins are cut as in ``shared_bins``; nulls are left out.
    """
    present = df.where(F.col(value).isNotNull())
    ends = present.groupBy(group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    place = F.floor(F.try_divide(F.col(value) - F.col("lo"), width)).cast("int") + 1
    place = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(place, F.lit(bins)))
    return (present.join(ends, group)
            .groupBy(group, "lo", "hi", place.alias("bin"))
            .agg(F.count("*").alias("n"))
            .select(group, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_high"), "n"))
