"""The chance of noticing a lift: the array tests against the grouped ones, and laws."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from socialpulse.operators import two_sample
from socialpulse.plans import experiments, size_plan


def test_array_tests_equal_the_grouped_tests(spark):
    rng = random.Random(4)
    rows = [(1, side, draw, rng.randrange(6), rng.choice([0, 1, 3, 8, 20]))
            for side in ("control", "treatment") for draw in range(1, 301)]
    drawn = pd.DataFrame(rows, columns=["replicate", "side", "draw", "likes", "views"])
    found = size_plan.replicate_tests(drawn.sample(frac=1, random_state=1), [120, 300], [0.0, 0.2])
    found = {(r.method, r.n, r.lift): r for r in found.itertuples()}
    assert len(found) == 6 * 2 * 2
    units = (spark.createDataFrame(rows, "replicate int, side string, draw int, likes long, views long")
             .where("draw <= 120").withColumn("exp_group", F.when(F.col("side") == "control", 0).otherwise(1))
             .withColumn("likes", F.when(F.col("side") == "control", F.col("likes")).otherwise(F.col("likes") * 1.2)))
    pooled = (units.groupBy("exp_group", (F.col("draw") % 50).alias("bucket"))
              .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")))
    rate = F.try_divide("likes", "views")
    is_control = F.col("exp_group") == 0
    values = {"ctr": (units.withColumn("v", rate), "v"), "buckets": (pooled.withColumn("v", rate), "v"),
              "smoothed": (experiments.smooth_ctr(units), "smoothed_ctr"),
              "linearized": (experiments.linearize(spark, units.withColumn("user_id", F.col("draw")), [(0, 1)]),
                             "lin_likes")}
    for method in experiments.METHODS:
        test, value = method.rsplit("_", 1)
        expected = getattr(two_sample, test)(*values[value], is_control).first()
        got = found[method, 120, 0.2]
        if test == "welch":
            assert (got.t, got.df) == pytest.approx((expected.t, expected.df))
        else:
            assert got.z == pytest.approx(expected.z)


def test_larger_lifts_and_samples_are_noticed_more_often(spark, sf001):
    plan = {(r.method, r.n, r.lift): r.detected for r in size_plan.experiment_size_plan(
        spark, sf001, sizes=(200, 1500), lifts=(0, 0.3), replicates=200).collect()}
    assert len(plan) == 6 * 2 * 2 and all(0 <= share <= 1 for share in plan.values())
    for method in experiments.METHODS:
        assert plan[method, 1500, 0.3] > plan[method, 1500, 0.0] + 0.3
        assert plan[method, 1500, 0.3] >= plan[method, 200, 0.3]
    assert plan["welch_ctr", 200, 0.0] <= 0.1 and plan["welch_ctr", 1500, 0.0] <= 0.1


def test_the_same_seed_gives_the_same_rows_and_odd_units_notice_nothing(spark):
    schema = "user_id long, likes long, views long"
    units = spark.createDataFrame([(i, i % 4, i % 9) for i in range(300)], schema)
    run = lambda table, seed=1: sorted(map(tuple, size_plan.detection_rates(
        table, (50, 1), (0.5,), 40, 0.05, seed).collect()))
    assert run(units) == run(units.repartition(5)) != run(units, 2)
    silent = spark.createDataFrame([(1, 0, 0), (2, 3, 0)], schema)
    assert [r[3] for r in run(units.limit(0))] == [r[3] for r in run(silent) if r] == [0.0] * 12
