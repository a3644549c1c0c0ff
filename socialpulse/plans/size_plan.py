"""How many users an experiment needs: the chance that each test notices a given lift.

Experiments are simulated on the users of a past period.  Each replicate draws a control
and a treatment of the same users with replacement, raises the treatment's likes by the
lift, and runs the six tests of the experiment report on both sides.  The share of
replicates with a small p-value is the chance of noticing that lift with that many users.
The rows of lift 0 are the false alarms: a method whose share lies above alpha there, as that
of values smoothed towards their own arm's rate, notices lifts sooner only for that reason.

All sizes and lifts share a replicate's draws: a size takes the first draws of each side.
A replicate is then a few thousand rows, whatever the number of users, and is tested as
arrays in one task; the replicates run in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.functions.expressions import count_action, on_days
from socialpulse.functions.stats import normal_two_sided_p, student_t_two_sided_p
from socialpulse.operators.resampling import draw_with_replacement
from socialpulse.plans.experiments import METHODS
from socialpulse.sources import tables

STATISTICS = "replicate int, method string, n int, lift double, t double, df double, z double"


def over(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """The ratio of both arrays, NaN where the denominator is 0."""
    return np.divide(numerator, denominator, out=np.full(np.shape(denominator), np.nan),
                     where=np.asarray(denominator) != 0)


def welch_statistic(control: np.ndarray, treatment: np.ndarray) -> tuple[float, float]:
    """Welch's t and degrees of freedom without NaN values; NaN if the test is undefined."""
    sides = [side[~np.isnan(side)] for side in (control, treatment)]
    if min(map(len, sides)) < 2:
        return np.nan, np.nan
    spread = np.array([side.var(ddof=1) / len(side) for side in sides])
    if not spread.sum() > 0:
        return np.nan, np.nan
    free = spread.sum() ** 2 / sum(s**2 / (len(side) - 1) for s, side in zip(spread, sides))
    return (sides[0].mean() - sides[1].mean()) / np.sqrt(spread.sum()), free


def rank_sum_statistic(control: np.ndarray, treatment: np.ndarray) -> float:
    """The Mann-Whitney z with mid-ranks, tie and continuity corrections; NaN if undefined."""
    control, treatment = (side[~np.isnan(side)] for side in (control, treatment))
    n_c, n_t = len(control), len(treatment)
    _, place, ties = np.unique(np.concatenate([control, treatment]), return_inverse=True,
                               return_counts=True)
    ranks = np.cumsum(ties) - (ties - 1) / 2
    u = ranks[place[:n_c]].sum() - n_c * (n_c + 1) / 2
    n, ties = n_c + n_t, ties.astype(float)
    variance = n_c * n_t / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))) if n > 1 else 0
    return (abs(u - n_c * n_t / 2) - 0.5) / np.sqrt(variance) if variance > 0 else np.nan


def compared_values(likes: np.ndarray, views: np.ndarray, buckets: int,
                    smoothing: float) -> dict[str, np.ndarray]:
    """What the tests compare: each value as (control, treatment) rows, from (2, n) counts."""
    n = likes.shape[1]
    bucket = np.arange(1, n + 1) % buckets
    pooled = [np.stack([np.bincount(bucket, side, min(buckets, n + 1)) for side in counts])
              for counts in (likes, views)]
    rate = over(likes.sum(1, keepdims=True), views.sum(1, keepdims=True))
    smooth = over(likes + smoothing * rate, views + smoothing)
    return {"ctr": over(likes, views), "buckets": over(*pooled),
            "smoothed": np.where((views == 0) & (smoothing > 0), rate, smooth),
            "linearized": likes - rate[0] * views}


def replicate_tests(drawn: pd.DataFrame, sizes: Sequence[int], lifts: Sequence[float],
                    buckets: int = 50, smoothing: float = 5.0) -> pd.DataFrame:
    """The statistics of one replicate's tests, a row for each method, size and lift.

    ``drawn`` has the columns side (``control`` or ``treatment``), draw (from 1), likes and views.
    """
    drawn = drawn.sort_values(["side", "draw"])
    likes, views = (drawn[c].to_numpy(float).reshape(2, -1) for c in ("likes", "views"))
    rows = []
    for n in sizes:
        for lift in lifts:
            raised = likes[:, :n] * np.array([[1.0], [1.0 + lift]])
            values = compared_values(raised, views[:, :n], buckets, smoothing)
            for method in METHODS:
                test, value = method.rsplit("_", 1)
                both = values[value]
                found = ((*welch_statistic(*both), np.nan) if test == "welch"
                         else (np.nan, np.nan, rank_sum_statistic(*both)))
                rows.append((drawn["replicate"].iloc[0], method, n, lift, *found))
    return pd.DataFrame(rows, columns=["replicate", "method", "n", "lift", "t", "df", "z"])


def detection_rates(units: DataFrame, sizes: Sequence[int], lifts: Sequence[float],
                    replicates: int, alpha: float, seed: int) -> DataFrame:
    """The share of replicates that each method notices, for every size and lift.

    ``units`` has one row per user: user_id, likes, views.  A replicate without a p-value
    notices nothing, and neither do tests without any users.
    """
    spark, sizes, lifts = units.sparkSession, sorted(set(sizes)), sorted(set(map(float, lifts)))
    one_group = units.withColumn("exp_group", F.lit(0))
    drawn = draw_with_replacement(spark, one_group, [("control", 0), ("treatment", 0)],
                                  sizes[-1], replicates, seed)
    tests = (drawn.select("replicate", "side", "draw", "likes", "views").groupBy("replicate")
             .applyInPandas(lambda replicate: replicate_tests(replicate, sizes, lifts), STATISTICS))
    p_value = F.when(F.col("method").startswith("welch"), student_t_two_sided_p(F.col("t"), F.col("df"))) \
        .otherwise(normal_two_sided_p(F.col("z")))
    # NaN is greater than every number, so an undefined test never counts.
    noticed = (tests.withColumn("p_value", p_value).groupBy("method", "n", "lift")
               .agg(F.count_if(F.col("p_value") <= alpha).alias("noticed")))
    cases = spark.createDataFrame([(m, n, lift) for m in METHODS for n in sizes for lift in lifts],
                                  "method string, n int, lift double")
    return (cases.join(noticed, ["method", "n", "lift"], "left")
            .select("method", "n", "lift",
                    (F.coalesce("noticed", F.lit(0)) / F.lit(float(replicates))).alias("detected")))


def experiment_size_plan(spark: SparkSession, data_dir: str, first: dt.date = params.AA_FIRST_DAY,
                         last: dt.date = params.AA_LAST_DAY,
                         sizes: Sequence[int] = (500, 2000, 5000),
                         lifts: Sequence[float] = (0.0, 0.05, 0.1), replicates: int = 1000,
                         alpha: float = 0.05, seed: int = params.DEFAULT_SEED) -> DataFrame:
    """The chance that each test notices a lift in likes with so many users per side."""
    units = (tables.feed_actions(spark, data_dir).where(on_days(F.col("ts"), first, last))
             .groupBy("user_id")
             .agg(count_action("like").alias("likes"), count_action("view").alias("views")))
    return detection_rates(units, sizes, lifts, replicates, alpha, seed)
