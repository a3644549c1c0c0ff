"""Experiment segments and health checks: SQL, plain Python and known values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from socialpulse.plans import experiments, segments
from socialpulse.sources import tables
from tests.conftest import assert_same_rows, duck


def test_segment_effects_match_sql(spark, sf001):
    found = segments.experiment_segment_effects(spark, sf001)
    assert_same_rows(found, duck(sf001, segments.EXPERIMENT_SEGMENT_EFFECTS_SQL), rel=1e-5)
    assert found.where("p_adjusted < p_value").count() == 0


def test_holm_equals_a_plain_version(spark):
    rng = random.Random(2)
    rows = [(e, i, rng.choice([None, 0.01, rng.random() ** 4])) for e in (1, 2, 3) for i in range(12 * e)]
    found = segments.with_holm(spark.createDataFrame(rows, "e long, i long, p_value double"), "e", "i").collect()
    for e in (1, 2, 3):
        known = sorted(p for x, _, p in rows if x == e and p is not None)
        adjusted, highest = {}, 0.0
        for j, p in enumerate(known):
            highest = max(highest, (len(known) - j) * p)
            adjusted[p] = min(1.0, highest)
        assert all(r.p_adjusted == (None if r.p_value is None else pytest.approx(adjusted[r.p_value]))
                   for r in found if r.e == e)


def test_health_check_of_known_arms(spark):
    start = dt.date(2024, 3, 8)
    during, before = dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 6, 12)
    rows = [(u, "view", during, 1) for u in range(60)] + [(u, "view", during, 2) for u in range(59, 99)]
    rows += [(u, a, before, 1 + u % 2) for u in range(40) for a in ("view", "view", "like")[:3 - u % 3]]
    feed = spark.createDataFrame(rows, "user_id long, action string, ts timestamp_ntz, exp_group int")
    listed = "experiment_id long, control_group int, treatment_group int, start_date date, end_date date"
    last = start + dt.timedelta(days=2)
    table = spark.createDataFrame([(1, 1, 2, start, last), (2, 2, 1, start, last), (3, 7, 8, start, last)], listed)
    one, swapped, empty = segments.health_of(feed.union(feed), table).orderBy("experiment_id").collect()
    assert (one.n_control, one.n_treatment, one.n_both) == (60, 40, 1) and not one.passed
    # A chi-square value of 4 with one degree of freedom.
    assert one.chi2 == 4.0 and one.p_split == pytest.approx(0.0455002639)
    assert (swapped.p_split, swapped.p_before) == pytest.approx((one.p_split, one.p_before))
    assert one.p_before is not None
    assert tuple(empty)[1:] == (0, 0, 0, None, None, None, True)


def test_the_time_before_is_judged_as_any_experiment(spark, sf001):
    found = {r.experiment_id: r for r in segments.experiment_health_check(spark, sf001).collect()}
    for e in tables.ab_experiments(spark, sf001).collect():
        days = (e.end_date - e.start_date).days + 1
        first, last = e.start_date - dt.timedelta(days=days), e.start_date - dt.timedelta(days=1)
        test = experiments.welch_ttest_ctr(spark, sf001, first, last, e.control_group, e.treatment_group).first()
        assert found[e.experiment_id].p_before == (test and test.p_value and pytest.approx(test.p_value))
        users = (tables.feed_actions(spark, sf001).where(F.to_date("ts").between(e.start_date, e.end_date))
                 .where(F.col("exp_group") == e.control_group).select("user_id").distinct().count())
        assert found[e.experiment_id].n_control == users


def test_adjusted_effects_equal_a_plain_version(spark, sf001):
    feed = tables.feed_actions(spark, sf001).select("user_id", "exp_group", "action", F.to_date("ts").alias("day")).toPandas()
    found = {r.experiment_id: r for r in segments.experiment_adjusted_effects(spark, sf001).collect()}
    for e in tables.ab_experiments(spark, sf001).collect():
        length = dt.timedelta(days=(e.end_date - e.start_date).days + 1)

        def totals(first, last, by):
            rows = feed[(feed.day >= first) & (feed.day <= last)]
            return rows.groupby(by).action.agg(likes=lambda a: (a == "like").sum(), views=lambda a: (a == "view").sum())

        now = totals(e.start_date, e.end_date, ["exp_group", "user_id"]).reset_index()
        now = now[now.exp_group.isin([e.control_group, e.treatment_group])]
        control = now.exp_group == e.control_group
        rate = now[control].likes.sum() / now[control].views.sum()
        before = totals(e.start_date - length, e.start_date - dt.timedelta(days=1), ["user_id"])
        before = now[["user_id"]].join(before, on="user_id").fillna(0)
        y, x = now.likes - rate * now.views, before.likes - rate * before.views
        theta = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
        adjusted, row = y - theta * x, found[e.experiment_id]
        errors = [v[control].var() / control.sum() + v[~control].var() / (~control).sum() for v in (adjusted, y)]
        effect = adjusted[~control].mean() - adjusted[control].mean()
        assert (row.n_control, row.n_treatment) == (control.sum(), (~control).sum())
        assert (row.theta, row.effect, row.variance_left, row.t) == pytest.approx(
            (theta, effect, errors[0] / errors[1], -effect / errors[0] ** 0.5))


def test_without_earlier_rows_nothing_is_adjusted(spark, sf001):
    first, last, pairs = dt.date(2022, 3, 15), dt.date(2022, 3, 21), [(1, 2), (0, 3)]
    feed = tables.feed_actions(spark, sf001).where(F.to_date("ts") >= first)
    listed = "experiment_id long, control_group int, treatment_group int, start_date date, end_date date"
    table = spark.createDataFrame([(c, c, t, first, last) for c, t in pairs] + [(9, 77, 78, first, last)], listed)
    found = {r.experiment_id: r for r in segments.adjusted_effects(feed, table).collect()}
    for plain in experiments.welch_linearized(spark, sf001, first, last, pairs).collect():
        row = found[plain.control]
        assert (row.theta, row.variance_left) == (0.0, 1.0) and row.p_value == pytest.approx(plain.p_value)
    assert tuple(found[9])[1:] == (0, 0, None, None, None, None, None, None)
