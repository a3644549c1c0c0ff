"""Report jobs against their reference SQL, plus small hand-checked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from socialpulse.plans import reports, reports_sql
from socialpulse.sources import tables
from tests.conftest import assert_same_rows, duck


def test_feed_kpis_day_matches_sql(spark, sf001):
    assert_same_rows(reports.feed_kpis_day(spark, sf001), duck(sf001, reports_sql.FEED_KPIS_DAY_SQL))


def test_feed_kpis_week_matches_sql(spark, sf001):
    out = reports.feed_kpis_week(spark, sf001)
    assert out.count() == 7
    assert_same_rows(out, duck(sf001, reports_sql.FEED_KPIS_WEEK_SQL))


def test_feed_report_chart_series_is_the_week_in_long_form(spark, sf001):
    out = reports.feed_report_chart_series(spark, sf001)
    assert_same_rows(out, duck(sf001, reports_sql.FEED_REPORT_CHART_SERIES_SQL))
    wide = reports.feed_kpis_week(spark, sf001)
    assert out.count() == 4 * wide.count()


def test_service_changes_matches_sql(spark, sf001):
    assert_same_rows(reports.service_changes(spark, sf001),
                     duck(sf001, reports_sql.SERVICE_CHANGES_SQL))


def test_audience_by_day_matches_sql(spark, sf001):
    assert_same_rows(reports.audience_by_day(spark, sf001),
                     duck(sf001, reports_sql.AUDIENCE_BY_DAY_SQL))


def test_top_posts_matches_sql(spark, sf001):
    assert_same_rows(reports.top_posts(spark, sf001), duck(sf001, reports_sql.TOP_POSTS_SQL))


def test_feed_only_and_split_agree(spark, sf001):
    only = reports.feed_only_users_day(spark, sf001)
    split = reports.feed_users_who_message(spark, sf001).first()
    assert split.senders + split.feed_only == split.feed_users
    assert split.feed_only == only.count()
    assert_same_rows(only, duck(sf001, reports_sql.FEED_ONLY_USERS_DAY_SQL))
    assert_same_rows(reports.feed_users_who_message(spark, sf001),
                     duck(sf001, reports_sql.FEED_USERS_WHO_MESSAGE_SQL))


def test_daily_service_metrics_matches_sql(spark, sf001):
    assert_same_rows(reports.daily_service_metrics(spark, sf001),
                     duck(sf001, reports_sql.DAILY_SERVICE_METRICS_SQL))


def _events(spark):
    """Made-up feed and message rows for one day, small enough to check by hand."""
    t = dt.datetime(2024, 1, 30, 12, 0)
    feed_rows = []
    for user, views, likes in [(1, 3, 1), (2, 2, 0), (3, 1, 1), (4, 0, 1)]:
        feed_rows += [(user, 10, "view", t)] * views + [(user, 10, "like", t)] * likes
    feed_rows.append((5, 11, "View ", t))  # not an exact action value: counts in dau only
    feed = spark.createDataFrame(feed_rows, "user_id long, post_id long, action string, ts timestamp_ntz")
    msgs = spark.createDataFrame(
        [(1, 2, t), (1, 2, t), (1, 3, t), (2, 1, t), (5, 1, t), (6, 1, t),
         (3, 1, dt.datetime(2024, 1, 2, 8, 0))],
        "user_id long, receiver_id long, ts timestamp_ntz")
    return feed, msgs


def test_kpis_hand_case(spark):
    feed, msgs = _events(spark)
    row = reports.kpis_of_day(feed, dt.date(2024, 1, 30)).first()
    assert (row.dau, row.views, row.likes) == (5, 6, 3)
    assert abs(row.ctr - 0.5) < 1e-12
    empty = reports.kpis_of_day(feed, dt.date(2024, 1, 29)).first()
    assert (empty.dau, empty.views, empty.likes, empty.ctr) == (0, 0, 0, None)
    only = reports.feed_only_users_of_day(feed, msgs, dt.date(2024, 1, 30)).collect()
    assert [r.user_id for r in only] == [4]
    assert (only[0].views, only[0].likes) == (0, 1)


def test_service_changes_labels(spark):
    feed, msgs = _events(spark)
    rows = {r.service: r for r in reports.service_changes_of_day(feed, msgs, dt.date(2024, 1, 30)).collect()}
    assert rows["feed"].dau == 5 and rows["feed"].drop_day is None
    assert rows["messenger"].messages == 6
    lab = spark.range(1).select(*[F.lit(x).cast("double").alias(f"c{i}") for i, x in
                                 enumerate([0.125, -0.5, 0.0])])
    from socialpulse.functions.expressions import change_label
    got = lab.select(*[change_label(F.col(c)) for c in lab.columns]).first()
    assert list(got) == ["- 12.5%", "+ 50.0%", "+ 0.0%"]


def test_top_posts_k_and_ties(spark):
    t = dt.datetime(2024, 1, 25)
    feed = spark.createDataFrame(
        [(1, 7, "view", t), (2, 7, "view", t), (1, 3, "view", t), (2, 3, "view", t),
         (1, 9, "like", t), (3, 5, "view", t)],
        "user_id long, post_id long, action string, ts timestamp_ntz")
    out = reports.top_posts_of_days(feed, dt.date(2024, 1, 24), dt.date(2024, 1, 30), k=3).collect()
    assert [(r.rank, r.post_id) for r in out] == [(1, 3), (2, 7), (3, 5)]
    assert out[0].reach == 2


def test_filters_reach_the_scan(spark, sf001):
    plan = reports.feed_kpis_day(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_audience_has_no_invented_zero_rows(spark):
    # Made-up events: on the second day every feed user has sent a message.
    feed = spark.createDataFrame(
        [(1, "2022-03-01 10:00:00"), (2, "2022-03-01 11:00:00"), (2, "2022-03-02 09:00:00")],
        "user_id long, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    messages = spark.createDataFrame([(2, "2022-02-27 08:00:00")], "user_id long, ts string") \
        .withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = {(str(r.day), r.variable, r.value) for r in
           reports.audience_of_days(feed, messages, dt.date(2022, 3, 1), dt.date(2022, 3, 2)).collect()}
    assert got == {("2022-03-01", "feed_all", 2), ("2022-03-01", "feed_only", 1),
                   ("2022-03-02", "feed_all", 1)}
