"""A/A and A/B experiment analysis of user like-through rate (CTR).

The unit table holds one row per (arm, user) with likes, views and ctr for a
test period.  Every test is an aggregate over units grouped by comparison
(experiment, arm pair, replicate), so many comparisons run in one job and no
unit row reaches the driver.  Small lookup tables (arm totals, arm pairs) are
broadcast; their size is bounded by the arms or pairs passed in, never by
the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.functions.expressions import count_action, on_days, ratio, user_bucket
from socialpulse.operators import histogram, resampling, two_sample
from socialpulse.session import reliable
from socialpulse.sources import tables

METHODS = ("welch_ctr", "mann_whitney_ctr", "welch_buckets", "mann_whitney_buckets",
           "welch_smoothed", "welch_linearized")


def units_of(feed: DataFrame, first: dt.date, last: dt.date, arms: Sequence[int]) -> DataFrame:
    """One row per (exp_group, user_id) of the period: likes, views, ctr (null if no views)."""
    return (feed.where(on_days(F.col("ts"), first, last) & F.col("exp_group").isin(list(arms)))
            .groupBy("exp_group", "user_id")
            .agg(count_action("like").alias("likes"), count_action("view").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def _units(spark, data_dir, first, last, arms) -> DataFrame:
    return units_of(tables.feed_actions(spark, data_dir), first, last, arms)


def _pair(df: DataFrame, control: int, treatment: int) -> DataFrame:
    return df.select(F.lit(control).alias("control"), F.lit(treatment).alias("treatment"), "*")


def _is_control(control: int | Column, treatment: int | Column, group: str = "exp_group") -> Column:
    """True on control rows, false on treatment rows, null otherwise."""
    g = F.col(group)
    control = control if isinstance(control, Column) else F.lit(control)
    treatment = treatment if isinstance(treatment, Column) else F.lit(treatment)
    return F.when(g == control, F.lit(True)).when(g == treatment, F.lit(False))


def arm_rates(units: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Pooled CTR per arm: sum of likes / sum of views (null without views)."""
    return units.groupBy(*by).agg(F.sum("likes").alias("arm_likes"),
                                  F.sum("views").alias("arm_views")) \
        .withColumn("arm_ctr", ratio("arm_likes", "arm_views"))


def smooth_ctr(units: DataFrame, alpha: float = 5.0, by: Sequence[str] = ()) -> DataFrame:
    """Add arm_ctr and smoothed_ctr = (likes + alpha * g) / (views + alpha), g the arm's pooled CTR.

    A user without views gets g when alpha > 0; with alpha = 0 it equals ctr.
    """
    keys = [*by, "exp_group"]
    rates = arm_rates(units, keys).select(*keys, "arm_ctr")
    # One row per (comparison, arm): bounded by the arms analysed.
    joined = units.join(F.broadcast(rates), keys)
    a = F.lit(float(alpha))
    formula = ratio(F.col("likes") + a * F.col("arm_ctr"), F.col("views") + a)
    smoothed = F.when((F.col("views") == 0) & (a > 0), F.col("arm_ctr")).otherwise(formula)
    return joined.withColumn("smoothed_ctr", smoothed)


def bucket_rates(units: DataFrame, buckets: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Per (arm, hash bucket): users, summed likes and views, pooled bucket_ctr."""
    return (units.withColumn("bucket", user_bucket(F.col("user_id"), buckets))
            .groupBy(*by, "exp_group", "bucket")
            .agg(F.count("*").alias("users"), F.sum("likes").alias("likes"),
                 F.sum("views").alias("views"))
            .withColumn("bucket_ctr", ratio("likes", "views")))


def _pairs_table(spark: SparkSession, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    rows = [(c, t, arm) for c, t in pairs for arm in (c, t)]
    return spark.createDataFrame(rows, "control int, treatment int, exp_group int")


def linearize(spark: SparkSession, units: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Per pair and user of its two arms: lin_likes = likes - c * views, c the control's pooled CTR."""
    pair_arms = F.broadcast(_pairs_table(spark, pairs))
    rates = arm_rates(units).select(F.col("exp_group").alias("control"),
                                    F.col("arm_ctr").alias("control_ctr"))
    per_pair = pair_arms.join(F.broadcast(rates), "control", "left")
    joined = units.join(F.broadcast(per_pair), "exp_group")
    return joined.select("control", "treatment", "exp_group", "user_id", "likes", "views",
                         "control_ctr",
                         (F.col("likes") - F.col("control_ctr") * F.col("views")).alias("lin_likes"))


# --- queries ------------------------------------------------------------------------


def user_ctr(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
             last: dt.date = params.AB_LAST_DAY,
             arms: Sequence[int] = (params.AB_CONTROL, params.AB_TREATMENT)) -> DataFrame:
    """Per experiment user: likes, views and CTR over a test period, for chosen arms."""
    return _units(spark, data_dir, first, last, arms)


def welch_ttest_ctr(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                    last: dt.date = params.AB_LAST_DAY, control: int = params.AB_CONTROL,
                    treatment: int = params.AB_TREATMENT) -> DataFrame:
    """Welch's t-test of user CTR between a control and a treatment arm."""
    units = _units(spark, data_dir, first, last, (control, treatment))
    return _pair(two_sample.welch(units, "ctr", _is_control(control, treatment)), control, treatment)


def mann_whitney_ctr(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                     last: dt.date = params.AB_LAST_DAY, control: int = params.AB_CONTROL,
                     treatment: int = params.AB_TREATMENT) -> DataFrame:
    """Mann-Whitney U test of user CTR between a control and a treatment arm."""
    units = _units(spark, data_dir, first, last, (control, treatment))
    return _pair(two_sample.mann_whitney(units, "ctr", _is_control(control, treatment)),
                 control, treatment)


def bucket_ctr(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
               last: dt.date = params.AB_LAST_DAY,
               arms: Sequence[int] = (params.AB_CONTROL, params.AB_TREATMENT),
               buckets: int = 50) -> DataFrame:
    """Users of each arm split into stable hash buckets, CTR pooled within each bucket."""
    return bucket_rates(_units(spark, data_dir, first, last, arms), buckets).select(
        "exp_group", "bucket", "users", "likes", "views", "bucket_ctr")


def mann_whitney_buckets(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                         last: dt.date = params.AB_LAST_DAY, control: int = params.AB_CONTROL,
                         treatment: int = params.AB_TREATMENT, buckets: int = 50) -> DataFrame:
    """Mann-Whitney U test between control and treatment on bucket CTRs."""
    b = bucket_rates(_units(spark, data_dir, first, last, (control, treatment)), buckets)
    return _pair(two_sample.mann_whitney(b, "bucket_ctr", _is_control(control, treatment)),
                 control, treatment)


def welch_buckets(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                  last: dt.date = params.AB_LAST_DAY, control: int = params.AB_CONTROL,
                  treatment: int = params.AB_TREATMENT, buckets: int = 50) -> DataFrame:
    """Welch's t-test between control and treatment on bucket CTRs."""
    b = bucket_rates(_units(spark, data_dir, first, last, (control, treatment)), buckets)
    return _pair(two_sample.welch(b, "bucket_ctr", _is_control(control, treatment)),
                 control, treatment)


def smoothed_ctr(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                 last: dt.date = params.AB_LAST_DAY,
                 arms: Sequence[int] = (params.AB_CONTROL, params.AB_TREATMENT),
                 alpha: float = 5.0) -> DataFrame:
    """Per user, CTR smoothed toward the pooled CTR of the user's own arm."""
    return smooth_ctr(_units(spark, data_dir, first, last, arms), alpha).select(
        "exp_group", "user_id", "likes", "views", "arm_ctr", "smoothed_ctr")


def welch_smoothed(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                   last: dt.date = params.AB_LAST_DAY, control: int = params.AB_CONTROL,
                   treatment: int = params.AB_TREATMENT, alpha: float = 5.0) -> DataFrame:
    """Welch's t-test between control and treatment on smoothed user CTR."""
    s = smooth_ctr(_units(spark, data_dir, first, last, (control, treatment)), alpha)
    return _pair(two_sample.welch(s, "smoothed_ctr", _is_control(control, treatment)),
                 control, treatment)


def _pair_arms(pairs):
    return sorted({arm for pair in pairs for arm in pair})


def linearized_likes(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                     last: dt.date = params.AB_LAST_DAY,
                     pairs: Sequence[tuple[int, int]] = params.LINEARIZED_PAIRS) -> DataFrame:
    """Per pair and user: likes minus the control arm's pooled CTR times views."""
    return linearize(spark, _units(spark, data_dir, first, last, _pair_arms(pairs)), pairs)


def welch_linearized(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                     last: dt.date = params.AB_LAST_DAY,
                     pairs: Sequence[tuple[int, int]] = params.LINEARIZED_PAIRS) -> DataFrame:
    """Welch's t-test on linearized likes, one row per (control, treatment) pair."""
    lin = linearize(spark, _units(spark, data_dir, first, last, _pair_arms(pairs)), pairs)
    return two_sample.welch(lin, "lin_likes",
                            _is_control(F.col("control"), F.col("treatment")),
                            by=["control", "treatment"])


def linearized_likes_as_written(spark: SparkSession, data_dir: str,
                                first: dt.date = params.AB_FIRST_DAY,
                                last: dt.date = params.AB_LAST_DAY) -> DataFrame:
    """Linearized likes as first computed for arms 0-3: arm 1's rate over arm 0's views.

    c0 = likes(0) / views(0) serves arms 0 and 3; c1 = likes(1) / views(0)
    serves arms 1 and 2.
    """
    units = _units(spark, data_dir, first, last, (0, 1, 2, 3))
    totals = units.groupBy().agg(
        F.sum(F.when(F.col("exp_group") == 0, F.col("likes"))).alias("l0"),
        F.sum(F.when(F.col("exp_group") == 1, F.col("likes"))).alias("l1"),
        F.sum(F.when(F.col("exp_group") == 0, F.col("views"))).alias("v0"))
    consts = totals.select(F.struct(ratio("l0", "v0").alias("c0"),
                                    ratio("l1", "v0").alias("c1")).alias("c")).scalar()
    used = F.when(F.col("exp_group").isin(0, 3), consts.getField("c0")) \
        .otherwise(consts.getField("c1"))
    return units.select("exp_group", "user_id", "likes", "views", used.alias("used_ctr")) \
        .withColumn("lin_likes", F.col("likes") - F.col("used_ctr") * F.col("views"))


def user_bucket_hash(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    """Stable bucket 0..buckets-1 of every feed user."""
    users = tables.feed_actions(spark, data_dir).select("user_id").distinct()
    return users.select("user_id", user_bucket(F.col("user_id"), buckets).alias("bucket"))


def ctr_histogram_by_arm(spark: SparkSession, data_dir: str,
                         first: dt.date = params.AB_FIRST_DAY, last: dt.date = params.AB_LAST_DAY,
                         arms: Sequence[int] = (params.AB_CONTROL, params.AB_TREATMENT),
                         bins: int = 30) -> DataFrame:
    """Distribution of user CTR per arm on shared bins."""
    return histogram.shared_bins(_units(spark, data_dir, first, last, arms), "ctr",
                                 "exp_group", bins)


def poisson_bootstrap(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                      last: dt.date = params.AB_LAST_DAY,
                      arms: Sequence[int] = (params.AB_CONTROL, params.AB_TREATMENT),
                      replicates: int = 2000, seed: int = params.DEFAULT_SEED) -> DataFrame:
    """Poisson bootstrap replicates of each arm's pooled CTR."""
    return resampling.poisson_bootstrap(_units(spark, data_dir, first, last, arms),
                                        replicates, seed)


def bootstrap_histogram_by_arm(spark: SparkSession, data_dir: str,
                               first: dt.date = params.AB_FIRST_DAY,
                               last: dt.date = params.AB_LAST_DAY,
                               arms: Sequence[int] = (params.AB_CONTROL, params.AB_TREATMENT),
                               replicates: int = 2000, seed: int = params.DEFAULT_SEED,
                               bins: int = 30) -> DataFrame:
    """Distribution of each arm's bootstrap replicates, to see how far apart the arms lie."""
    reps = reliable(poisson_bootstrap(spark, data_dir, first, last, arms, replicates, seed))
    return histogram.own_bins(reps, "ctr", "exp_group", bins).withColumnRenamed("n", "replicates")


def compare_replicates(reps: DataFrame, control: int, treatment: int,
                       replicates: int) -> DataFrame:
    """t-statistic on two sets of replicate CTRs and the 95% percentile interval of their difference.

    The t-test treats replicates as observations, so its p shrinks as
    replicates grow; the interval of treatment minus control, paired by
    replicate number, is the one to read.
    """
    test = two_sample.welch(reps, "ctr", _is_control(control, treatment))
    diffs = (reps.groupBy("replicate")
             .agg((F.max(F.when(F.col("exp_group") == treatment, F.col("ctr")))
                   - F.max(F.when(F.col("exp_group") == control, F.col("ctr")))).alias("d")))
    interval = diffs.select(F.percentile("d", [0.025, 0.975]).alias("q")).scalar()
    return test.select(F.lit(control).alias("control"), F.lit(treatment).alias("treatment"),
                       F.lit(replicates).cast("long").alias("replicates"), "t", "p_value",
                       interval.getItem(0).alias("diff_low"), interval.getItem(1).alias("diff_high"))


def bootstrap_test(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                   last: dt.date = params.AB_LAST_DAY, control: int = params.AB_CONTROL,
                   treatment: int = params.AB_TREATMENT, replicates: int = 2000,
                   seed: int = params.DEFAULT_SEED) -> DataFrame:
    """Compare two arms through their Poisson bootstrap replicates."""
    # replicates x 2 rows, read by the test and twice by the interval: materialized once.
    reps = reliable(resampling.poisson_bootstrap(
        _units(spark, data_dir, first, last, (control, treatment)), replicates, seed))
    return compare_replicates(reps, control, treatment, replicates)


def resample_users(spark: SparkSession, data_dir: str, first: dt.date = params.AA_FIRST_DAY,
                   last: dt.date = params.AA_LAST_DAY, arm: int = params.AA_ARMS[0],
                   n: int = 500, replicates: int = 100, side: str = "a",
                   seed: int = params.DEFAULT_SEED) -> DataFrame:
    """Exactly n users drawn with replacement from an arm, per replicate, repeatably."""
    units = _units(spark, data_dir, first, last, (arm,))
    drawn = resampling.draw_with_replacement(spark, units, [(side, arm)], n, replicates, seed)
    return drawn.select("side", "replicate", "draw", "user_id", "ctr")


def resampled_split_check(spark: SparkSession, units: DataFrame, sides, n: int, replicates: int,
                          seed: int, alpha: float = 0.05, bins: int = 20) -> DataFrame:
    """Welch p-value of each replicate's two samples; share at or below alpha and p bins."""
    drawn = resampling.draw_with_replacement(spark, units, sides, n, replicates, seed)
    first_side = sides[0][0]
    tests = two_sample.welch(drawn, "ctr", F.col("side") == first_side, by=["replicate"])
    # A replicate without a p-value (a side without spread) counts, but falls in no bin.
    last = F.least(F.floor(F.col("p_value") * bins), F.lit(bins - 1)).cast("int")
    binned = tests.select(F.when(F.col("p_value").isNotNull(), last).alias("bin"), "p_value")
    per_bin = binned.groupBy("bin").agg(F.count("*").alias("n"),
                                        F.count_if(F.col("p_value") <= alpha).alias("hits"))
    totals = per_bin.agg(F.sum("n").cast("long").alias("replicates"),
                         (100.0 * F.sum("hits") / F.sum("n")).alias("share_pct"),
                         F.map_from_entries(F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "n"))))
                         .alias("_counts"))
    p_bins = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                         lambda i: F.coalesce(F.element_at(F.col("_counts"), i), F.lit(0).cast("long")))
    return totals.select("replicates", "share_pct", p_bins.alias("p_bins"))


def aa_validation(spark: SparkSession, data_dir: str, first: dt.date = params.AA_FIRST_DAY,
                  last: dt.date = params.AA_LAST_DAY, arms: tuple[int, int] = params.AA_ARMS,
                  replicates: int = 10_000, n: int = 500, alpha: float = 0.05,
                  seed: int = params.DEFAULT_SEED) -> DataFrame:
    """Check the traffic split: resampled t-tests between two arms, share of p <= alpha."""
    units = _units(spark, data_dir, first, last, arms)
    return resampled_split_check(spark, units, [("a", arms[0]), ("b", arms[1])],
                                 n, replicates, seed, alpha)


def aa_self_check(spark: SparkSession, data_dir: str, first: dt.date = params.AA_FIRST_DAY,
                  last: dt.date = params.AA_LAST_DAY, arm: int = params.AA_ARMS[0],
                  replicates: int = 10_000, n: int = 500, alpha: float = 0.05,
                  seed: int = params.DEFAULT_SEED) -> DataFrame:
    """Calibrate the split check: an arm against itself, both sides drawn independently."""
    units = _units(spark, data_dir, first, last, (arm,))
    return resampled_split_check(spark, units, [("a", arm), ("b", arm)], n, replicates, seed, alpha)


# --- all tests of every experiment ----------------------------------------------------


def experiment_arm_days(experiments: DataFrame) -> DataFrame:
    """One row per experiment, arm and day of its period."""
    return experiments.select(
        "experiment_id", "control_group", "treatment_group",
        F.explode(F.array("control_group", "treatment_group")).alias("exp_group"),
        F.explode(F.sequence("start_date", "end_date")).alias("day")) \
        .dropDuplicates(["experiment_id", "exp_group", "day"])


def experiment_span(experiments: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """From the first start to the last end: literal bounds the scan can skip row groups with."""
    return tuple(experiments.agg(F.min("start_date"), F.max("end_date")).first())


def experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Units of every experiment over its own period and its two arms.

    Events are summed to one row per (arm, day, user) before the experiments, one row per
    (experiment, arm, day), join them, so the join's size follows users and not events.
    Events outside the span from the first start to the last end are filtered at the scan.
    """
    user_days = (feed.where(on_days(F.col("ts"), *experiment_span(experiments)))
                 .groupBy("exp_group", F.to_date("ts").alias("day"), "user_id")
                 .agg(count_action("like").alias("likes"), count_action("view").alias("views")))
    return (user_days.join(experiment_arm_days(experiments), ["exp_group", "day"])
            .groupBy("experiment_id", "control_group", "treatment_group", "exp_group", "user_id")
            .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def compared_values(units: DataFrame, buckets: int, alpha: float) -> DataFrame:
    """What the tests of an experiment compare, as long rows: compared, exp_group, value.

    Each user has a ctr, a smoothed and a linearized value, each hash bucket one pooled ctr.
    """
    by = ["experiment_id", "control_group", "treatment_group"]
    control_rate = (units.where(F.col("exp_group") == F.col("control_group"))
                    .groupBy("experiment_id")
                    .agg(ratio(F.sum("likes"), F.sum("views")).alias("control_ctr")))
    users = smooth_ctr(units, alpha, by).join(control_rate, "experiment_id", "left")
    values = {"ctr": F.col("ctr"), "smoothed": F.col("smoothed_ctr"),
              "linearized": F.col("likes") - F.col("control_ctr") * F.col("views")}
    of_users = users.select(*by, "exp_group", F.inline(F.array(*[
        F.struct(F.lit(name).alias("compared"), value.alias("value")) for name, value in values.items()])))
    return of_users.unionByName(bucket_rates(units, buckets, by).select(
        *by, "exp_group", F.lit("buckets").alias("compared"), F.col("bucket_ctr").alias("value")))


def all_experiment_tests(units: DataFrame, buckets: int = 50, alpha: float = 5.0) -> DataFrame:
    """The six deterministic tests of every experiment in ``units``, as long rows.

    Each kind of test runs once, over all experiments and compared values together.
    """
    values, by = compared_values(units, buckets, alpha), ["experiment_id", "compared"]
    is_control = _is_control(F.col("control_group"), F.col("treatment_group"))
    ranked = values.where(F.col("compared").isin("ctr", "buckets"))
    return reduce(DataFrame.unionByName, [
        tests.select("experiment_id", F.concat(F.lit(f"{test}_"), "compared").alias("method"),
                     F.col("n_control").cast("long").alias("n_control"),
                     F.col("n_treatment").cast("long").alias("n_treatment"),
                     F.col(statistic).alias("statistic"), "p_value")
        for test, statistic, tests in (
            ("welch", "t", two_sample.welch(values, "value", is_control, by)),
            ("mann_whitney", "u", two_sample.mann_whitney(ranked, "value", is_control, by)))])


def report_of(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per experiment and method; without events its sizes are 0 and its results null."""
    # The unit table feeds six tests: materialize it once in the checkpoint folder.
    tests = all_experiment_tests(reliable(experiment_units(feed, experiments)))
    methods = F.explode(F.array(*map(F.lit, METHODS))).alias("method")
    return (experiments.select("experiment_id").distinct().select("experiment_id", methods)
            .join(tests, ["experiment_id", "method"], "left")
            .select("experiment_id", "method", *[F.coalesce(n, F.lit(0)).cast("long").alias(n)
                                                 for n in ("n_control", "n_treatment")],
                    "statistic", "p_value"))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deterministic test for every listed experiment over its own period and arms."""
    return report_of(tables.feed_actions(spark, data_dir), tables.ab_experiments(spark, data_dir))
