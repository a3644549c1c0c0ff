"""Experiments looked at more closely: effects by user segment, and whether an experiment is sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.functions.expressions import age_band, count_action, on_days, ratio
from socialpulse.functions.stats import normal_two_sided_p
from socialpulse.operators import two_sample
from socialpulse.plans.etl_sql import AGE_BAND_SQL
from socialpulse.plans.experiments import experiment_arm_days, experiment_span, experiment_units
from socialpulse.plans.experiments_sql import welch_sql
from socialpulse.session import reliable
from socialpulse.sources import tables

DIMENSIONS = ("gender", "age", "os", "country", "source")


def segment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per experiment, segment, arm and user: likes, views and ctr of the rows in the segment.

    Events are summed by day and user attributes before they meet the experiments and are
    dealt to the dimensions, so both steps follow users and not events.
    """
    attributes = {"gender": F.col("gender").cast("string"), "age": F.when(F.col("age").isNotNull(), age_band(F.col("age"))),
                  **{c: F.col(c) for c in ("os", "country", "source")}}
    totals = (feed.where(on_days(F.col("ts"), *experiment_span(experiments)))
              .groupBy("exp_group", F.to_date("ts").alias("day"), "user_id", *[c.alias(n) for n, c in attributes.items()])
              .agg(count_action("like").alias("likes"), count_action("view").alias("views")))
    places = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in DIMENSIONS]))
    keys = ["experiment_id", "control_group", "treatment_group", "exp_group", "user_id"]
    return (totals.join(experiment_arm_days(experiments), ["exp_group", "day"])
            .groupBy(*keys, *DIMENSIONS).agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .select(*keys, "likes", "views", places).where(F.col("segment").isNotNull())
            .groupBy(*keys, "dimension", "segment").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def with_holm(tests: DataFrame, by: str, *order: str) -> DataFrame:
    """Adds ``p_adjusted``: Holm's correction of ``p_value`` within each ``by`` group; null stays null.

    The i-th smallest of m p-values becomes the greatest of (m - j + 1) * p_j over j up to i,
    at most 1.  ``order`` orders equal ones and doesn't change the result.
    """
    ranked = Window.partitionBy(by).orderBy(F.asc_nulls_last("p_value"), *order)
    left = F.count("p_value").over(Window.partitionBy(by)) - F.row_number().over(ranked) + 1
    highest = F.max(F.col("_left") * F.col("p_value")).over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    return (tests.withColumn("_left", left).withColumn(
        "p_adjusted", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), highest))).drop("_left"))


def segment_effects(units: DataFrame) -> DataFrame:
    """Welch's t-test of every segment of every experiment in one job, p-values corrected by Holm."""
    control = F.when(F.col("exp_group") == F.col("control_group"), F.lit(True)).when(
        F.col("exp_group") == F.col("treatment_group"), F.lit(False))
    tests = two_sample.welch(units, "ctr", control, by=["experiment_id", "dimension", "segment"])
    return with_holm(tests, "experiment_id", "dimension", "segment").select(
        "experiment_id", "dimension", "segment", "n_control", "n_treatment", "mean_control", "mean_treatment",
        (F.col("mean_treatment") - F.col("mean_control")).alias("effect"), "t", "p_value", "p_adjusted")


def experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which user groups gained and which lost in every experiment."""
    return segment_effects(segment_units(tables.feed_actions(spark, data_dir), tables.ab_experiments(spark, data_dir)))


def health_of(feed: DataFrame, experiments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per experiment: arm sizes, shared users, a chi-square test of the split and a test of the time before.

    The time before has as many days as the experiment and ends the day before its start.
    """
    group, control, treatment = F.col("exp_group"), F.col("control_group"), F.col("treatment_group")
    users = (experiment_units(feed, experiments).groupBy("experiment_id", "user_id")
             .agg(F.bool_or(group == control).alias("c"), F.bool_or(group == treatment).alias("t")))
    sizes = users.groupBy("experiment_id").agg(F.count_if("c").alias("n_control"), F.count_if("t").alias("n_treatment"),
                                               F.count_if(F.col("c") & F.col("t")).alias("n_both"))
    earlier = experiments.withColumns({
        "start_date": F.date_sub("start_date", F.date_diff("end_date", "start_date") + 1),
        "end_date": F.date_sub("start_date", 1)})
    is_control = F.when(group == control, F.lit(True)).when(group == treatment, F.lit(False))
    before = (two_sample.welch(experiment_units(feed, earlier), "ctr", is_control, by=["experiment_id"])
              .select("experiment_id", F.col("p_value").alias("p_before")))
    counts = (experiments.select("experiment_id").distinct().join(sizes, "experiment_id", "left")
              .na.fill(0, ["n_control", "n_treatment", "n_both"]).join(before, "experiment_id", "left"))
    chi2 = ratio(F.pow(F.col("n_control") - F.col("n_treatment"), 2), F.col("n_control") + F.col("n_treatment"))
    # A chi-square variable with one degree of freedom is a squared normal one.
    tested = counts.withColumn("chi2", chi2).withColumn("p_split", normal_two_sided_p(F.sqrt("chi2")))
    low = [F.coalesce(F.col(p) <= alpha, F.lit(False)) for p in ("p_split", "p_before")]
    return tested.select("experiment_id", "n_control", "n_treatment", "n_both", "chi2", "p_split", "p_before",
                         ((F.col("n_both") == 0) & ~low[0] & ~low[1]).alias("passed"))


def experiment_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment's arms are equally large, free of shared users and alike before the start."""
    return health_of(tables.feed_actions(spark, data_dir), tables.ab_experiments(spark, data_dir))


def adjusted_effects(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Effects on linearized likes, less what each user's linearized likes before the start foretold.

    The slope ``theta`` of likes during the experiment on those of as many days before is
    fitted over both arms.  Users without earlier rows have 0 there.  ``variance_left`` is the
    share of the squared standard error that remains.
    """
    control, treatment = F.col("control_group"), F.col("treatment_group")
    now = experiment_units(feed, experiments)
    rates = (now.where(F.col("exp_group") == control).groupBy("experiment_id")
             .agg(ratio(F.sum("likes"), F.sum("views")).alias("rate")))
    days = experiments.select("experiment_id", F.explode(F.sequence(
        F.date_sub("start_date", F.date_diff("end_date", "start_date") + 1), F.date_sub("start_date", 1))).alias("day"))
    span = days.agg(F.min("day"), F.max("day")).first()
    before = (feed.where(on_days(F.col("ts"), *span)).groupBy(F.to_date("ts").alias("day"), "user_id")
              .agg(count_action("like").alias("likes"), count_action("view").alias("views"))
              .join(days, "day").groupBy("experiment_id", "user_id")
              .agg(F.sum("likes").alias("likes_before"), F.sum("views").alias("views_before")))
    earlier = F.coalesce(F.col("likes_before") - F.col("rate") * F.col("views_before"), F.lit(0.0))
    units = reliable(now.join(rates, "experiment_id").join(before, ["experiment_id", "user_id"], "left")
                     .where(F.col("rate").isNotNull())
                     .select("experiment_id", F.when(F.col("exp_group") == control, F.lit(True)).when(
                         F.col("exp_group") == treatment, F.lit(False)).alias("is_control"),
                         (F.col("likes") - F.col("rate") * F.col("views")).alias("y"), earlier.alias("x")))
    slopes = units.groupBy("experiment_id").agg(F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("theta"))
    adjusted = units.join(slopes, "experiment_id").withColumn("adjusted", F.col("y") - F.col("theta") * F.col("x"))

    def squared_error(value: str):
        arms = [F.when(arm, F.col(value)) for arm in (F.col("is_control"), ~F.col("is_control"))]
        return F.var_samp(arms[0]) / F.count(arms[0]) + F.var_samp(arms[1]) / F.count(arms[1])

    left = adjusted.groupBy("experiment_id", "theta").agg(ratio(squared_error("adjusted"), squared_error("y")).alias("left"))
    tests = two_sample.welch(adjusted, "adjusted", F.col("is_control"), by=["experiment_id"])
    return (experiments.select("experiment_id").distinct().join(tests.join(left, "experiment_id"), "experiment_id", "left")
            .na.fill(0, ["n_control", "n_treatment"])
            .select("experiment_id", "n_control", "n_treatment", "theta",
                    (F.col("mean_treatment") - F.col("mean_control")).alias("effect"),
                    F.when(F.col("t").isNotNull(), F.col("left")).alias("variance_left"), "t", "df", "p_value"))


def experiment_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's effect on likes, made sharper by the users' behaviour before its start."""
    return adjusted_effects(tables.feed_actions(spark, data_dir), tables.ab_experiments(spark, data_dir))


_ROWS = f"""
r AS (SELECT e.*, f.exp_group, f.user_id, f.action, CAST(f.gender AS VARCHAR) AS gender,
             CASE WHEN f.age IS NOT NULL THEN {AGE_BAND_SQL.replace("age <", "f.age <")} END AS age, f.os, f.country, f.source
      FROM ab_experiments e JOIN feed_actions f
        ON f.exp_group IN (e.control_group, e.treatment_group) AND CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date)"""

EXPERIMENT_SEGMENT_EFFECTS_SQL = f"""
WITH {_ROWS},
l AS ({" UNION ALL ".join(f"SELECT *, '{d}' AS dimension, {d} AS segment FROM r WHERE {d} IS NOT NULL" for d in DIMENSIONS)}),
u AS (SELECT experiment_id, control_group, treatment_group, dimension, segment, exp_group, user_id,
             CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
               / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
      FROM l GROUP BY ALL),
{welch_sql("u", "ctr", "control_group", "treatment_group", "experiment_id, dimension, segment")},
k AS (SELECT *, count(p_value) OVER (PARTITION BY experiment_id) + 1
                - row_number() OVER (PARTITION BY experiment_id ORDER BY p_value NULLS LAST, dimension, segment) AS left_over FROM pt)
SELECT experiment_id, dimension, segment, n_control, n_treatment, mean_control, mean_treatment,
       mean_treatment - mean_control AS effect, t, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(1.0, max(left_over * p_value) OVER (
         PARTITION BY experiment_id ORDER BY p_value NULLS LAST, dimension, segment
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS p_adjusted
FROM k
"""
