"""Alert jobs against their reference SQL, and the band and as-of cases by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from socialpulse.operators import rolling
from socialpulse.operators.asof import asof_join
from socialpulse.plans import alerts, alerts_sql
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("job,oracle", [
    (alerts.feed_metrics_15min, alerts_sql.FEED_METRICS_15MIN_SQL),
    (alerts.message_metrics_15min, alerts_sql.MESSAGE_METRICS_15MIN_SQL),
    (alerts.aligned_metric_series, alerts_sql.ALIGNED_METRIC_SERIES_SQL),
    (alerts.anomaly_sigma_bands, alerts_sql.ANOMALY_SIGMA_BANDS_SQL),
    (alerts.anomaly_iqr_bands, alerts_sql.ANOMALY_IQR_BANDS_SQL),
    (alerts.trailing_baseline_stats, alerts_sql.TRAILING_BASELINE_STATS_SQL),
    (alerts.latest_bucket_change, alerts_sql.LATEST_BUCKET_CHANGE_SQL),
    (alerts.alert_verdicts, alerts_sql.ALERT_VERDICTS_SQL),
    (alerts.alert_chart_series, alerts_sql.ALERT_CHART_SERIES_SQL),
])
def test_alert_window_jobs_match_sql(spark, sf001, job, oracle):
    assert_same_rows(job(spark, sf001), duck(sf001, oracle))


def test_replay_matches_sql(spark, sf001):
    replay = alerts.alert_replay(spark, sf001)
    assert_same_rows(replay, duck(sf001, alerts_sql.ALERT_REPLAY_SQL))
    counts = alerts.alert_counts_replay(spark, sf001)
    assert_same_rows(counts, duck(sf001, alerts_sql.ALERT_COUNTS_REPLAY_SQL))
    assert counts.where("alerts > buckets").count() == 0


def test_buckets_are_closed_and_window_bound(spark, sf001):
    as_of = dt.datetime(2022, 3, 20, 10, 50)
    out = alerts.feed_metrics_15min(spark, sf001, as_of).agg(F.min("ts"), F.max("ts")).first()
    assert out[0] == dt.datetime(2022, 3, 19, 0, 0)
    assert out[1] == dt.datetime(2022, 3, 20, 10, 30) or out[1] < dt.datetime(2022, 3, 20, 10, 45)


def test_asof_join_hand_case(spark):
    left = spark.createDataFrame([(0,), (15,), (30,), (60,)], "ts int")
    right = spark.createDataFrame([(15, 5), (45, 7), (75, 9)], "ts int, v int")
    got = [(r.ts, r.v, r.matched_ts) for r in asof_join(left, right).orderBy("ts").collect()]
    assert got == [(0, None, None), (15, 5, 15), (30, 5, 15), (60, 7, 45)]


SERIES = [10, 12, 11, 13, 9, 10, 12, 11, 13, 10, 12, 11, 10, 40]


def _series(spark):
    rows = [("m", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i), float(v))
            for i, v in enumerate(SERIES)]
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")


def test_band_hand_case(spark):
    sig = {i + 1: r for i, r in enumerate(rolling.sigma_bands(_series(spark)).orderBy("ts").collect())}
    iqr = {i + 1: r for i, r in enumerate(rolling.iqr_bands(_series(spark)).orderBy("ts").collect())}
    assert sig[4].low is None and iqr[4].low is None and sig[5].low is None
    assert (iqr[5].low, iqr[5].up) == pytest.approx((3.0, 18.75))
    assert (sig[6].low, sig[6].up) == pytest.approx((7.038922, 15.405522), abs=1e-6)
    assert (iqr[6].low, iqr[6].up) == pytest.approx((3.125, 18.875))
    assert (sig[10].low, sig[10].up) == pytest.approx((7.047338, 15.263773), abs=1e-6)
    assert (iqr[10].low, iqr[10].up) == pytest.approx((2.833333, 19.333333), abs=1e-6)
    assert (sig[14].low, sig[14].up) == pytest.approx((7.047338, 15.263773), abs=1e-6)
    assert (iqr[14].low, iqr[14].up) == pytest.approx((4.375, 17.875))
    assert sig[14].is_outside and iqr[14].is_outside
    assert not any(sig[i].is_outside for i in range(1, 14))
    trail = {i + 1: r for i, r in enumerate(
        rolling.sigma_bands(_series(spark), centered=False).orderBy("ts").collect())}
    assert trail[9].low is None and trail[10].low is not None
    assert (trail[14].low, trail[14].up) == pytest.approx((sig[14].low, sig[14].up))
    trail_iqr = {i + 1: r for i, r in enumerate(
        rolling.iqr_bands(_series(spark), centered=False).orderBy("ts").collect())}
    assert trail_iqr[6].low is None and trail_iqr[7].low is not None


def test_null_values_never_alert(spark):
    rows = [("m", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i), None if i == 13 else float(v))
            for i, v in enumerate(SERIES)]
    s = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")
    assert rolling.sigma_bands(s).where("is_outside").count() == 0


def test_chart_series_flags_the_alerting_metrics(spark, sf001):
    # The latest bucket is the message burst of 2022-03-27 21:15.
    as_of = dt.datetime(2022, 3, 27, 21, 30)
    chart = alerts.alert_chart_series(spark, sf001, as_of)
    latest = {r.metric: r.is_alert for r in alerts.alert_verdicts(spark, sf001, as_of).collect()}
    flags = {r.metric: r.alerting for r in chart.select("metric", "alerting").distinct().collect()}
    assert flags == latest and flags["messages"]
    span = chart.agg(F.min("ts"), F.max("ts")).first()
    assert span[0] == dt.datetime(2022, 3, 26, 0, 0) and span[1] == dt.datetime(2022, 3, 27, 21, 15)
    per_metric = chart.groupBy("metric").count().collect()
    assert len({r["count"] for r in per_metric}) == 1 and len(per_metric) == 6


def _asof_by_hand(left_rows, right_rows):
    """For each (key, t, tag) left row: the (t, v) of the latest right row of its key with time <= t."""
    out = []
    for key, t, tag in left_rows:
        best = None
        if t is not None:
            for rkey, rt, v in right_rows:
                if rkey == key and rt is not None and rt <= t and (best is None or rt >= best[0]):
                    best = (rt, v)
        out.append((key, t, tag, best[0] if best else None, best[1] if best else None))
    return sorted(out, key=lambda r: (str(r[0]), str(r[1]), r[2]))


@pytest.mark.parametrize("span", [None, "day", "hour", "week"])
def test_asof_join_spans_match_brute_force(spark, span):
    # Made-up rows: left rows before any right row, days without right rows,
    # equal times on both sides, repeated left times, null keys and null times.
    day = dt.datetime(2022, 3, 1)
    hours = [0, 3, 3, 10, 26, 49, 50, 75, 75, 120, 121]
    left_rows = [(k, day + dt.timedelta(hours=h), i) for k in ("a", "b", None)
                 for i, h in enumerate(hours)] + [("a", None, 99)]
    right_hours = {"a": [3, 9, 48, 100], "b": [27, 28], None: [1]}
    right_rows = [(k, day + dt.timedelta(hours=h), 10 * h) for k, hs in right_hours.items()
                  for h in hs] + [("a", None, -1)]
    left = spark.createDataFrame(left_rows, "k string, ts timestamp_ntz, tag int")
    right = spark.createDataFrame(right_rows, "k string, ts timestamp_ntz, v int")
    got = asof_join(left, right, on="ts", by=["k"], span=span).select(
        "k", "ts", "tag", "matched_ts", "v").collect()
    assert sorted([tuple(r) for r in got], key=lambda r: (str(r[0]), str(r[1]), r[2])) == \
        _asof_by_hand(left_rows, right_rows)
    keyless = asof_join(left.where(F.col("k") == "a").drop("k"),
                        right.where(F.col("k") == "a").drop("k"), on="ts", span=span)
    assert sorted([tuple(r) for r in keyless.select("ts", "tag", "matched_ts", "v").collect()],
                  key=lambda r: (str(r[0]), r[1])) == \
        [r[1:] for r in _asof_by_hand([x for x in left_rows if x[0] == "a"],
                                      [x for x in right_rows if x[0] == "a"])]


def test_asof_join_numeric_span(spark):
    left = spark.createDataFrame([(0,), (15,), (30,), (60,), (None,)], "ts int")
    right = spark.createDataFrame([(15, 5), (45, 7), (75, 9)], "ts int, v int")
    for span in (None, 10, 25):
        got = [(r.ts, r.v, r.matched_ts) for r in
               asof_join(left, right, span=span).orderBy("ts").collect()]
        assert got == [(None, None, None), (0, None, None), (15, 5, 15), (30, 5, 15), (60, 7, 45)]


def test_series_tail_judges_like_the_whole_history(spark):
    from socialpulse.streaming import metrics_stream

    # Made-up series: feed buckets with a two-day outage, messenger buckets throughout.
    start = dt.datetime(2022, 3, 1)
    step = dt.timedelta(minutes=15)
    feed_ts = [start + i * step for i in range(60)] + \
        [start + dt.timedelta(days=3) + i * step for i in range(30)]
    msg_ts = [start + i * step for i in range(0, 400, 3)]
    rows = []
    for i, ts in enumerate(feed_ts):
        wobble = (i * 7919) % 13
        rows += [("users_feed", ts, 50.0 + wobble), ("views", ts, 400.0 + 3 * wobble),
                 ("likes", ts, 40.0 + wobble % 5), ("ctr", ts, (40.0 + wobble % 5) / (400.0 + 3 * wobble))]
    for i, ts in enumerate(msg_ts):
        rows += [("users_messenger", ts, 20.0 + (i * 31) % 7), ("messages", ts, 60.0 + (i * 17) % 11)]
    history = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")
    cut = start + dt.timedelta(days=3, hours=4)
    before, new = history.where(F.col("ts") < cut), history.where(F.col("ts") >= cut)
    tail = metrics_stream.series_tail(before)
    assert tail.count() < before.count()
    full = metrics_stream.judge_new_buckets(history, new)
    from_tail = metrics_stream.judge_new_buckets(tail.unionByName(new), new)
    assert full.count() > 0
    assert sorted(full.collect()) == sorted(from_tail.collect())
    # A tail shorter than the rolling frames changes the verdicts.
    short = metrics_stream.judge_new_buckets(
        metrics_stream.series_tail(before, 3).unionByName(new), new)
    assert sorted(short.collect()) != sorted(full.collect())


def test_asof_join_random_cases_match_brute_force(spark):
    import random

    rng = random.Random(20220315)
    day = dt.datetime(2022, 3, 1)
    for case in range(4):
        # Made-up rows: few keys and coarse times, so ties and empty spans are common.
        def when():
            return None if rng.random() < 0.05 else day + dt.timedelta(hours=rng.randrange(0, 96, 3))

        keys = ["a", "b", None]
        left_rows = [(rng.choice(keys), when(), i) for i in range(40)]
        right_rows, seen = [], set()
        for _ in range(15):
            k, t = rng.choice(keys), when()
            if (k, t) not in seen:  # one right row per key and time, as series have
                seen.add((k, t))
                right_rows.append((k, t, rng.randrange(100)))
        left = spark.createDataFrame(left_rows, "k string, ts timestamp_ntz, tag int")
        right = spark.createDataFrame(right_rows, "k string, ts timestamp_ntz, v int")
        expected = _asof_by_hand(left_rows, right_rows)
        for span in (None, "day", "hour"):
            got = asof_join(left, right, on="ts", by=["k"], span=span).select(
                "k", "ts", "tag", "matched_ts", "v").collect()
            assert sorted([tuple(r) for r in got],
                          key=lambda r: (str(r[0]), str(r[1]), r[2])) == expected, (case, span)
