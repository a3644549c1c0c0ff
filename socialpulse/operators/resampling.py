"""Repeatable resampling: Poisson bootstrap weights and exact-n draws with replacement.

Randomness comes from hashing (seed, side, replicate, unit), never from
``rand()``, so the same seed gives the same rows on any cluster and any
partitioning, and a recomputed task after an executor loss draws the same
numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.functions.expressions import poisson1_weight, uniform32
from socialpulse.operators.ranking import dense_index
from socialpulse.session import reliable


def poisson_bootstrap(units: DataFrame, replicates: int, seed: int,
                      group: str = "exp_group", key: str = "user_id",
                      numerator: str = "likes", denominator: str = "views") -> DataFrame:
    """Per (group, replicate 1..B): sum(w * numerator) / sum(w * denominator), w ~ Poisson(1).

    Each unit is expanded to its B weights and aggregated straight away, so
    the partial aggregate runs map-side and only (group, replicate) partial
    sums are shuffled, never units x replicates rows.
    """
    rep = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    expanded = units.select(group, key, numerator, denominator, rep)
    w = poisson1_weight(uniform32(seed, F.col(group), F.col("replicate"), F.col(key)))
    sums = (expanded.withColumn("_w", w)
            .groupBy(group, "replicate")
            .agg(F.sum(F.col("_w") * F.col(numerator)).alias("_num"),
                 F.sum(F.col("_w") * F.col(denominator)).alias("_den")))
    return sums.select(group, F.col("replicate").cast("int").alias("replicate"),
                       F.try_divide(F.col("_num").cast("double"),
                                    F.col("_den").cast("double")).alias("ctr"))


def draw_with_replacement(spark: SparkSession, units: DataFrame, sides: Sequence[tuple[str, int]],
                          n: int, replicates: int, seed: int, group: str = "exp_group",
                          key: str = "user_id") -> DataFrame:
    """Exactly ``n`` draws per (side, replicate) from the side's group, with replacement.

    ``sides`` maps a side label to the group it draws from; different labels
    draw independently even from the same group.  Units get a dense index
    0..m-1 per group, each draw hashes (seed, side, replicate, draw) to an
    index modulo m, and an equi-join on (group, index) fetches the unit.
    """
    arms = sorted({arm for _, arm in sides})
    # Read for the index, its cut points and the sizes: materialized once.
    units = reliable(units.where(F.col(group).isin(arms)))
    indexed = dense_index(units, key, [group], materialize=False)
    total = n * replicates
    h = F.xxhash64(F.lit(seed), F.col("side"), F.col("replicate"), F.col("draw"))
    draws = None
    for label, arm in sides:
        # The arm's number of units, as a scalar subquery: no join, nothing collected.
        size = units.where(F.col(group) == arm).agg(F.count("*")).scalar()
        part = spark.range(total).select(
            F.lit(label).alias("side"), F.lit(arm).cast("int").alias(group),
            ((F.col("id") / n).cast("long") + 1).cast("int").alias("replicate"),
            ((F.col("id") % n) + 1).cast("int").alias("draw"))
        part = part.withColumn("idx", F.when(size > 0, F.pmod(h, size)))
        draws = part if draws is None else draws.unionByName(part)
    return draws.join(indexed, [group, "idx"]).drop("idx")
