"""Experiment jobs: reference SQL, hand-worked statistics and resampling laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
import xxhash
from pyspark.sql import functions as F

from socialpulse.functions.expressions import user_bucket
from socialpulse.operators import ranking, resampling, two_sample
from socialpulse.plans import experiments as E
from socialpulse.plans import experiments_sql as X
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("job,oracle", [
    (E.user_ctr, X.USER_CTR_SQL),
    (E.welch_ttest_ctr, X.WELCH_TTEST_CTR_SQL),
    (E.mann_whitney_ctr, X.MANN_WHITNEY_CTR_SQL),
    (E.bucket_ctr, X.BUCKET_CTR_SQL),
    (E.welch_buckets, X.WELCH_BUCKETS_SQL),
    (E.mann_whitney_buckets, X.MANN_WHITNEY_BUCKETS_SQL),
    (E.smoothed_ctr, X.SMOOTHED_CTR_SQL),
    (E.welch_smoothed, X.WELCH_SMOOTHED_SQL),
    (E.linearized_likes, X.LINEARIZED_LIKES_SQL),
    (E.welch_linearized, X.WELCH_LINEARIZED_SQL),
    (E.linearized_likes_as_written, X.LINEARIZED_LIKES_AS_WRITTEN_SQL),
    (E.user_bucket_hash, X.USER_BUCKET_HASH_SQL),
    (E.ctr_histogram_by_arm, X.CTR_HISTOGRAM_BY_ARM_SQL),
])
def test_experiment_jobs_match_sql(spark, sf001, job, oracle):
    assert_same_rows(job(spark, sf001), duck(sf001, oracle), rel=1e-6)


A = [0.1, 0.2, 0.2, 0.3, 0.4]
B = [0.2, 0.4, 0.5, 0.5, 0.6, 0.8]


def _two_arms(spark, a=A, b=B):
    rows = [(1, i, v) for i, v in enumerate(a)] + [(2, 100 + i, v) for i, v in enumerate(b)]
    return spark.createDataFrame(rows, "exp_group int, user_id long, v double")


def test_welch_known_values(spark):
    ctl = F.when(F.col("exp_group") == 1, True).when(F.col("exp_group") == 2, False)
    r = two_sample.welch(_two_arms(spark), "v", ctl).first()
    assert r.t == pytest.approx(-2.700919, abs=1e-6)
    assert r.df == pytest.approx(8.117215, abs=1e-6)
    assert r.p_value == pytest.approx(0.026683, abs=1e-6)
    swapped = two_sample.welch(_two_arms(spark), "v", ~ctl).first()
    assert swapped.t == pytest.approx(-r.t)
    one = two_sample.welch(_two_arms(spark, a=[0.5]), "v", ctl).first()
    assert one.t is None and one.p_value is None
    flat = two_sample.welch(_two_arms(spark, a=[1.0, 1.0], b=[1.0, 1.0]), "v", ctl).first()
    assert flat.t is None


def test_student_tail_closed_forms(spark):
    from socialpulse.functions.stats import student_t_two_sided_p
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "t double, df double")
    got = [r.p for r in df.select(student_t_two_sided_p(F.col("t"), F.col("df")).alias("p")).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-12)
    assert got[1] == pytest.approx(1 - 2 / math.sqrt(6), abs=1e-12)


def test_mann_whitney_known_values_and_brute_force(spark):
    ctl = F.when(F.col("exp_group") == 1, True).when(F.col("exp_group") == 2, False)
    r = two_sample.mann_whitney(_two_arms(spark), "v", ctl).first()
    assert r.u == pytest.approx(3.5)
    assert r.z == pytest.approx(2.036275, abs=1e-6)
    assert r.p_value == pytest.approx(0.041723, abs=1e-6)
    brute = sum((x > y) + 0.5 * (x == y) for x in A for y in B)
    assert r.u == pytest.approx(brute)
    other = two_sample.mann_whitney(_two_arms(spark), "v", ~ctl).first()
    assert r.u + other.u == pytest.approx(len(A) * len(B))


def test_mann_whitney_many_values_and_ties(spark):
    """Ranks across many blocks agree with a brute-force pair count."""
    rows = [(1 + (i % 2), i, float((i * 37) % 101) / 7.0) for i in range(3000)]
    rows += [(1, 10_000 + i, 0.0) for i in range(400)]  # one value held by many units
    rows += [(2, 20_000, None)]
    df = spark.createDataFrame(rows, "exp_group int, user_id long, v double")
    ctl = F.when(F.col("exp_group") == 1, True).when(F.col("exp_group") == 2, False)
    r = two_sample.mann_whitney(df, "v", ctl, blocks=16).first()
    a = [v for g, _, v in rows if g == 1 and v is not None]
    b = [v for g, _, v in rows if g == 2 and v is not None]
    from collections import Counter
    cb = Counter(b)
    sb = sorted(b)
    import bisect
    brute = sum(bisect.bisect_left(sb, x) + 0.5 * cb[x] for x in a)
    assert r.u == pytest.approx(brute)
    assert (r.n_control, r.n_treatment, r.n_dropped) == (len(a), len(b), 1)


def test_dense_index_is_a_permutation(spark):
    df = spark.createDataFrame([(g, u) for g in (1, 2) for u in range(0, 5000, 7 + g)],
                               "g int, u long")
    idx = ranking.dense_index(df, "u", ["g"], blocks=8).toPandas()
    for g, part in idx.groupby("g"):
        part = part.sort_values("u")
        assert list(part.idx) == list(range(len(part)))


def test_user_bucket_known_values(spark):
    ids = spark.createDataFrame([(i,) for i in list(range(8)) + [2 ** 32 + 5, 99999999]], "user_id long")
    got = [r.b for r in ids.select(user_bucket(F.col("user_id")).alias("b")).collect()]
    assert got[:8] == [22, 47, 12, 7, 19, 31, 10, 38]
    for uid, b in zip([2 ** 32 + 5, 99999999], got[8:]):
        assert b == xxhash.xxh64((uid % 2 ** 32).to_bytes(4, "little"), seed=0).intdigest() % 50


def test_bucket_totals_equal_arm_totals(spark, sf001):
    b = E.bucket_ctr(spark, sf001).groupBy("exp_group").agg(F.sum("likes").alias("l"))
    u = E.user_ctr(spark, sf001).groupBy("exp_group").agg(F.sum("likes").alias("l"))
    assert sorted(b.collect()) == sorted(u.collect())


def _ratio_units(spark):
    """Made-up per-user likes and views of two arms, checked by hand."""
    return spark.createDataFrame([(0, 1, 1, 10), (0, 2, 3, 10), (1, 3, 2, 5), (1, 4, 4, 15), (1, 5, 2, 0)],
                                 "exp_group int, user_id long, likes long, views long") \
        .withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def test_smoothing_and_linearization_by_hand(spark):
    s = {r.user_id: r for r in E.smooth_ctr(_ratio_units(spark), 5.0).collect()}
    assert s[1].smoothed_ctr == pytest.approx(0.133333, abs=1e-6)
    assert s[2].smoothed_ctr == pytest.approx(0.266667, abs=1e-6)
    assert s[3].arm_ctr == pytest.approx(0.4)
    assert s[5].smoothed_ctr == pytest.approx(s[5].arm_ctr)
    zero = {r.user_id: r for r in E.smooth_ctr(_ratio_units(spark), 0.0).collect()}
    assert zero[4].smoothed_ctr == pytest.approx(4 / 15) and zero[5].smoothed_ctr is None
    lin = {r.user_id: r for r in E.linearize(spark, _ratio_units(spark), [(0, 1)]).collect()}
    assert [lin[i].lin_likes for i in (1, 2)] == pytest.approx([-1.0, 1.0])
    assert lin[3].lin_likes == pytest.approx(1.0) and lin[3].control_ctr == pytest.approx(0.2)


def test_control_linearized_sum_is_zero(spark, sf001):
    lin = E.linearized_likes(spark, sf001)
    sums = lin.where(F.col("exp_group") == F.col("control")).groupBy("control") \
        .agg(F.sum("lin_likes").alias("s")).collect()
    assert all(abs(r.s) < 1e-6 for r in sums)


def test_poisson_bootstrap_laws(spark, sf001):
    reps = E.poisson_bootstrap(spark, sf001, replicates=400, seed=7)
    again = E.poisson_bootstrap(spark, sf001, replicates=400, seed=7).repartition(3)
    assert sorted(reps.collect()) == sorted(again.collect())
    units = E.user_ctr(spark, sf001).toPandas()
    stats = reps.groupBy("exp_group").agg(F.avg("ctr").alias("m"), F.stddev("ctr").alias("s"),
                                          F.count("*").alias("n")).toPandas()
    for _, row in stats.iterrows():
        arm = units[units.exp_group == row.exp_group]
        g = arm.likes.sum() / arm.views.sum()
        se = math.sqrt(((arm.likes - g * arm.views) ** 2).sum()) / arm.views.sum()
        assert row.n == 400
        assert abs(row.m - g) <= 4 * se / math.sqrt(400)
        assert abs(row.s - se) <= 0.15 * se


def test_poisson_weight_distribution(spark):
    from socialpulse.functions.expressions import poisson1_weight, uniform32
    w = spark.range(200_000).select(poisson1_weight(uniform32(11, F.col("id"))).alias("w"))
    m, v = w.agg(F.avg("w"), F.var_samp("w")).first()
    assert abs(m - 1) < 0.01 and abs(v - 1) < 0.02
    p0 = w.where("w = 0").count() / 200_000
    assert abs(p0 - math.exp(-1)) < 0.005


def test_bootstrap_interval_covers_difference(spark, sf001):
    r = E.bootstrap_test(spark, sf001, replicates=1000).first()
    units = E.user_ctr(spark, sf001).toPandas()

    def rate_se(arm):
        part = units[units.exp_group == arm]
        g = part.likes.sum() / part.views.sum()
        return g, math.sqrt(((part.likes - g * part.views) ** 2).sum()) / part.views.sum()

    (gc, sc), (gt, st) = rate_se(1), rate_se(2)
    d, se = gt - gc, math.sqrt(sc ** 2 + st ** 2)
    assert abs(r.diff_low - (d - 1.96 * se)) <= 0.25 * se
    assert abs(r.diff_high - (d + 1.96 * se)) <= 0.25 * se
    assert r.replicates == 1000


def test_resample_users_uniform_and_repeatable(spark, sf001):
    draws = E.resample_users(spark, sf001, n=200, replicates=50, seed=3)
    assert draws.count() == 200 * 50
    assert draws.groupBy("replicate").count().where("count != 200").count() == 0
    again = E.resample_users(spark, sf001, n=200, replicates=50, seed=3)
    assert sorted(draws.collect()) == sorted(again.collect())
    units = E.user_ctr(spark, sf001, first=dt.date(2022, 3, 8), last=dt.date(2022, 3, 14), arms=(2,))
    m = units.count()
    counts = draws.groupBy("user_id").count().toPandas()
    assert len(counts) <= m
    expected = 10_000 / m
    observed = list(counts["count"]) + [0] * (m - len(counts))
    chi2 = sum((o - expected) ** 2 / expected for o in observed)
    # 0.001 critical value of chi-square with m - 1 degrees of freedom (Wilson-Hilferty).
    k = m - 1
    crit = k * (1 - 2 / (9 * k) + 3.0902 * math.sqrt(2 / (9 * k))) ** 3
    assert chi2 <= crit
    other = E.resample_users(spark, sf001, n=200, replicates=50, seed=3, side="b")
    same = draws.join(other.select("replicate", "draw", F.col("user_id").alias("u2")),
                      ["replicate", "draw"]).where("user_id = u2").count()
    assert same < 200 * 50 * 0.2


def test_aa_self_check_is_calibrated(spark, sf001):
    r = E.aa_self_check(spark, sf001, replicates=4000, seed=5).first()
    assert r.replicates == 4000 and sum(r.p_bins) == 4000 and len(r.p_bins) == 20
    assert abs(r.share_pct - 5.0) <= 1.5
    sd = math.sqrt(4000 * 0.05 * 0.95)
    assert all(abs(b - 200) <= 4 * sd for b in r.p_bins)


def test_aa_validation_shape(spark, sf001):
    r = E.aa_validation(spark, sf001, replicates=2000, seed=1).first()
    r2 = E.aa_validation(spark, sf001, replicates=2000, seed=2).first()
    assert sum(r.p_bins) == r.replicates == 2000
    assert abs(r.share_pct - r2.share_pct) <= 3.0


def test_experiment_report_matches_single_queries(spark, sf001):
    report = {(r.experiment_id, r.method): r for r in E.experiment_report(spark, sf001).collect()}
    assert len(report) == 4 * 6
    welch = E.welch_ttest_ctr(spark, sf001).first()
    assert report[(302, "welch_ctr")].statistic == pytest.approx(welch.t)
    assert report[(302, "welch_ctr")].p_value == pytest.approx(welch.p_value)
    mw = E.mann_whitney_buckets(spark, sf001, control=0, treatment=3).first()
    assert report[(303, "mann_whitney_buckets")].statistic == pytest.approx(mw.u)
    lin = {(r.control, r.treatment): r for r in E.welch_linearized(spark, sf001).collect()}
    assert report[(303, "welch_linearized")].p_value == pytest.approx(lin[(0, 3)].p_value)
    sm = E.welch_smoothed(spark, sf001, first=dt.date(2022, 3, 22), last=dt.date(2022, 3, 23),
                          control=4, treatment=2).first()
    assert report[(304, "welch_smoothed")].statistic == pytest.approx(sm.t)
    aa = E.welch_buckets(spark, sf001, first=dt.date(2022, 3, 8), last=dt.date(2022, 3, 14),
                         control=2, treatment=3).first()
    assert report[(301, "welch_buckets")].statistic == pytest.approx(aa.t)
