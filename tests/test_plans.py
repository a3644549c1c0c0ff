"""Plan shapes and partitioning laws of the jobs.

The jobs must stay JVM-side (no Python evaluation), never pair rows in a
nested loop, never order event or user rows in one task, and give the same
result whatever the number of shuffle partitions.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from socialpulse.operators import two_sample
from socialpulse.plans import etl, experiments, reports
from tests.conftest import assert_same_rows

EVENT_AND_USER_JOBS = [
    reports.feed_kpis_day, reports.feed_kpis_week, reports.service_changes,
    reports.audience_by_day, reports.feed_only_users_day, reports.feed_users_who_message,
    reports.daily_service_metrics, etl.user_feed_activity, etl.user_message_activity,
    etl.demographic_summary, etl.demographic_summary_as_written, experiments.user_ctr,
    experiments.welch_ttest_ctr, experiments.mann_whitney_ctr, experiments.bucket_ctr,
    experiments.smoothed_ctr, experiments.welch_linearized, experiments.poisson_bootstrap,
    experiments.resample_users, experiments.aa_validation, experiments.experiment_report,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")
PAIRING_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> list[str]:
    """The top-level ``[...]`` groups of a plan line, in order."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def global_window_orders(plan: str) -> list[str]:
    """Order keys of every window without a partition key.

    A window prints as ``Window [exprs], [partition keys], [order keys]``;
    an empty key list is left out, so a global window has two groups.
    """
    orders = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        groups = _bracket_groups(line[at:])
        if len(groups) == 2:
            orders.append(groups[1])
    return orders


@pytest.mark.parametrize("job", EVENT_AND_USER_JOBS, ids=lambda j: j.__name__)
def test_plan_stays_distributed_and_jvm_side(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIRING_NODES if n in plan]
    for order in global_window_orders(plan):
        # Only the block offsets of the distributed running sum order without a key:
        # one row per value block, whatever the data size.
        assert order.startswith("_block"), order


def test_global_window_check_sees_keyless_windows(spark, sf0001):
    from socialpulse.plans import alerts
    # The alert series is ordered in one task on purpose: bucket rows, bounded by time.
    orders = global_window_orders(_plan(alerts.aligned_metric_series(spark, sf0001)))
    assert orders and orders[0].startswith("ts")
    ranked = global_window_orders(_plan(experiments.mann_whitney_ctr(spark, sf0001)))
    assert ranked and all(o.startswith("_block") for o in ranked)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.feed_kpis_week(spark, sf0001))
    schema = re.search(r"FileScan parquet .*?ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"user_id", "action", "time"}


@pytest.mark.parametrize("job", [
    experiments.welch_ttest_ctr, experiments.mann_whitney_ctr, experiments.mann_whitney_buckets,
    experiments.welch_linearized, reports.top_posts, etl.demographic_summary,
    reports.daily_service_metrics,
], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, sf0001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = job(spark, sf0001)
        assert_same_rows(many, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_resampling_does_not_depend_on_shuffle_partitions(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = experiments.resample_users(spark, sf0001, replicates=20).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert_same_rows(experiments.resample_users(spark, sf0001, replicates=20), few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rank_sums_of_both_arms_add_up(spark, sf0001):
    units = experiments.user_ctr(spark, sf0001)
    one = F.when(F.col("exp_group") == 1, True).when(F.col("exp_group") == 2, False)
    u1 = two_sample.mann_whitney(units, "ctr", one).first()
    u2 = two_sample.mann_whitney(units, "ctr", ~one).first()
    assert u1.n_control == u2.n_treatment and u1.n_treatment == u2.n_control
    assert u1.u + u2.u == pytest.approx(u1.n_control * u1.n_treatment)
    assert u1.p_value == pytest.approx(u2.p_value)
