"""Two-sample tests composed from aggregates: Welch's t-test and Mann-Whitney U.

Rows carry a value and a boolean ``is_control`` column (true for control,
false for treatment, null for rows of neither arm).  Each test is one
``groupBy(by).agg`` over the rows, so it runs once per group (experiment,
replicate, arm pair) in parallel and no unit row reaches the driver.  Units
with a null value are dropped and counted in ``n_dropped``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.stats import normal_two_sided_p, student_t_two_sided_p
from socialpulse.operators.ranking import DEFAULT_BLOCKS, exclusive_running_sum
from socialpulse.session import reliable

WELCH_COLUMNS = ("n_control", "n_treatment", "n_dropped", "mean_control", "mean_treatment",
                 "t", "df", "p_value")
MANN_WHITNEY_COLUMNS = ("n_control", "n_treatment", "n_dropped", "u", "z", "p_value")


def welch(df: DataFrame, value: str, is_control: Column, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided unequal-variance t-test of control against treatment, per ``by`` group.

    t = (mean_c - mean_t) / sqrt(v_c + v_t) with v = sample variance / n, Welch's
    degrees of freedom and Student's two-sided p.  t, df and p are null when an
    arm has fewer than two values or v_c + v_t = 0.
    """
    v = F.col(value).cast("double")
    ctl, trt = is_control, ~is_control
    stats = df.where(is_control.isNotNull()).groupBy(*by).agg(
        F.count(F.when(ctl, v)).alias("n_control"),
        F.count(F.when(trt, v)).alias("n_treatment"),
        F.count_if(v.isNull()).alias("n_dropped"),
        F.avg(F.when(ctl, v)).alias("mean_control"),
        F.avg(F.when(trt, v)).alias("mean_treatment"),
        F.var_samp(F.when(ctl, v)).alias("_var_c"),
        F.var_samp(F.when(trt, v)).alias("_var_t"))
    vc = F.col("_var_c") / F.col("n_control")
    vt = F.col("_var_t") / F.col("n_treatment")
    ok = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2) & ((vc + vt) > 0)
    t = F.when(ok, (F.col("mean_control") - F.col("mean_treatment")) / F.sqrt(vc + vt))
    dof = F.when(ok, (vc + vt) ** 2 / (vc ** 2 / (F.col("n_control") - 1)
                                       + vt ** 2 / (F.col("n_treatment") - 1)))
    with_t = stats.withColumns({"t": t, "df": dof})
    return with_t.select(*by, "n_control", "n_treatment", "n_dropped", "mean_control",
                         "mean_treatment", "t", "df",
                         student_t_two_sided_p(F.col("t"), F.col("df")).alias("p_value"))


def mann_whitney(df: DataFrame, value: str, is_control: Column, by: Sequence[str] = (),
                 blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Two-sided Mann-Whitney U test of control against treatment, per ``by`` group.

    Ties share mid-ranks; u is the control's rank sum minus n_c(n_c+1)/2; the
    variance is tie-corrected and a 0.5 continuity correction applied; p uses
    the normal approximation always.  z and p are null when sigma is 0 or an
    arm is empty.  Values are first reduced to one row per distinct value, so a
    value shared by a third of all units is a single row.
    """
    keep = df.where(is_control.isNotNull()).select(
        *by, F.col(value).cast("double").alias("_v"), is_control.alias("_c"))
    # One row per (group, value), read several times below: materialized once.
    per_value = reliable(keep.groupBy(*by, "_v").agg(F.count_if("_c").alias("_cc"),
                                                    F.count_if(~F.col("_c")).alias("_ct")))
    ranked = exclusive_running_sum(per_value.where(F.col("_v").isNotNull()), "_v",
                                   F.col("_cc") + F.col("_ct"), by, "_before", blocks,
                                   materialize=False)
    rows = ranked.unionByName(per_value.where(F.col("_v").isNull())
                              .withColumn("_before", F.lit(None).cast("long")))
    c = (F.col("_cc") + F.col("_ct")).cast("double")
    present = F.col("_v").isNotNull()
    stats = rows.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(present, F.col("_cc"))), F.lit(0)).alias("n_control"),
        F.coalesce(F.sum(F.when(present, F.col("_ct"))), F.lit(0)).alias("n_treatment"),
        F.coalesce(F.sum(F.when(~present, c)), F.lit(0)).cast("long").alias("n_dropped"),
        F.sum(F.when(present, F.col("_cc") * (F.col("_before") + (c + 1) / 2))).alias("_rank_sum"),
        F.sum(F.when(present, c * c * c - c)).alias("_ties"))
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    n = nc + nt
    u = F.col("_rank_sum") - nc * (nc + 1) / 2
    sigma2 = nc * nt / 12 * (n + 1 - F.col("_ties") / (n * (n - 1)))
    ok = (nc > 0) & (nt > 0) & (sigma2 > 0)
    z = F.when(ok, (F.abs(u - nc * nt / 2) - 0.5) / F.sqrt(sigma2))
    out = stats.withColumns({"u": F.when((nc > 0) & (nt > 0), u), "z": z})
    return out.select(*by, F.col("n_control").cast("long").alias("n_control"),
                      F.col("n_treatment").cast("long").alias("n_treatment"), "n_dropped",
                      "u", "z", normal_two_sided_p(F.col("z")).alias("p_value"))
