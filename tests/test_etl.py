"""ETL jobs: per-user activity, the demographic summary and its table loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from socialpulse.plans import etl, etl_sql
from socialpulse.sources import summary_table, tables
from tests.conftest import assert_same_rows, duck

D = dt.date(2024, 1, 30)
_DAY = "CAST(time AS DATE) = DATE '2022-03-28'"
# The summary table after each load, starting from summary_history.
LOADED_ONCE = f"""
SELECT * FROM summary_history UNION ALL SELECT * FROM ({etl_sql.summary_sql(_DAY)})
WHERE NOT EXISTS (SELECT 1 FROM summary_history WHERE event_date = DATE '2022-03-28')"""
BACKFILLED = f"""
SELECT * FROM summary_history UNION ALL SELECT * FROM ({etl_sql.summary_sql("TRUE")})
WHERE event_date NOT IN (SELECT DISTINCT event_date FROM summary_history)"""
REPAIRED = f"""
SELECT * FROM summary_history WHERE event_date <> DATE '2022-02-26' UNION ALL
SELECT * FROM ({etl_sql.summary_sql("CAST(time AS DATE) = DATE '2022-02-26'")})"""


def test_user_feed_activity_matches_sql(spark, sf001):
    assert_same_rows(etl.user_feed_activity(spark, sf001),
                     duck(sf001, etl_sql.USER_FEED_ACTIVITY_SQL))


def test_user_message_activity_matches_sql(spark, sf001):
    assert_same_rows(etl.user_message_activity(spark, sf001),
                     duck(sf001, etl_sql.USER_MESSAGE_ACTIVITY_SQL))


def test_demographic_summary_matches_sql(spark, sf001):
    assert_same_rows(etl.demographic_summary(spark, sf001),
                     duck(sf001, etl_sql.DEMOGRAPHIC_SUMMARY_SQL))


def test_demographic_summary_as_written_matches_sql(spark, sf001):
    assert_same_rows(etl.demographic_summary_as_written(spark, sf001),
                     duck(sf001, etl_sql.DEMOGRAPHIC_SUMMARY_AS_WRITTEN_SQL))


def _hand_events(spark):
    """Made-up activity of four users on one day, worked out by hand below."""
    t = dt.datetime(2024, 1, 30, 9, 0)
    feed_rows = []
    for user, gender, age, os_, views, likes in [(1, 0, 18, "iOS", 3, 1), (2, 1, 24, "Android", 2, 0),
                                                 (3, 0, 54, "iOS", 1, 1), (4, 1, 17, "Android", 0, 1)]:
        feed_rows += [(user, gender, age, os_, "view", t)] * views
        feed_rows += [(user, gender, age, os_, "like", t)] * likes
    feed = spark.createDataFrame(
        feed_rows, "user_id long, gender int, age int, os string, action string, ts timestamp_ntz")
    msgs = spark.createDataFrame(
        [(1, 2, t), (1, 2, t), (1, 3, t), (2, 1, t), (5, 1, t), (6, 1, t),
         (3, 1, dt.datetime(2024, 1, 2, 8, 0))],
        "user_id long, receiver_id long, ts timestamp_ntz")
    msgs = msgs.select("*", F.lit(0).alias("gender"), F.lit(30).alias("age"), F.lit("iOS").alias("os"))
    return feed, msgs


def _as_tuples(df):
    return sorted(tuple(r) for r in df.drop("event_date").collect())


def test_summary_hand_case(spark):
    feed, msgs = _hand_events(spark)
    default = etl.demographic_summary_of_days(feed, msgs, D, D)
    assert _as_tuples(default) == [(0, "19-24", "iOS", 3, 1, 3, 3, 3, 2),
                                   (1, "25-34", "Android", 2, 0, 2, 1, 1, 1)]
    written = etl.demographic_summary_as_written_of_days(feed, msgs, D, D)
    assert _as_tuples(written) == [(0, "19-24", "iOS", 6, 2, 6, 3, 2, 2),
                                   (1, "25-34", "Android", 2, 0, 2, 1, 1, 1)]
    activity = {r.user_id: r for r in etl.message_activity(msgs, D, D).collect()}
    assert (activity[1].messages_sent, activity[1].users_sent) == (3, 2)
    assert (activity[1].messages_received, activity[1].users_received) == (3, 3)
    assert activity[5].messages_received is None


def test_age_bands(spark, sf001):
    ages = spark.createDataFrame([(1, a) for a in (0, 17, 18, 23, 24, 33, 34, 44, 53, 54, 99)] + [(2, None)],
                                 "user_id long, age int")
    from socialpulse.functions.expressions import age_band
    got = [r.b for r in ages.select(age_band(F.col("age")).alias("b")).collect()]
    assert got == ["0 - 18", "0 - 18", "19-24", "19-24", "25-34", "25-34", "35-44", "45-54",
                   "45-54", "55+", "55+", "55+"]
    assert_same_rows(etl.user_age_bands(spark, sf001), duck(sf001, etl_sql.USER_AGE_BANDS_SQL))


def test_approx_contacts_exact_when_small_and_close_when_large(spark, sf001):
    t = dt.datetime(2024, 1, 30, 9, 0)
    sizes = list(range(1, 61)) + [200, 1000, 5000]
    msgs = spark.range(len(sizes)).select(F.col("id").alias("user_id")) \
        .join(spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "user_id long, n int"), "user_id") \
        .select("user_id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("r")) \
        .select("user_id", (F.col("r") * 7919 + F.col("user_id")).alias("receiver_id"), F.lit(t).cast("timestamp_ntz").alias("ts"))
    msgs = msgs.unionByName(msgs.limit(10))  # repeated messages count in messages_sent
    out = {r.user_id: r for r in etl.contacts_per_sender(msgs, D, 0.02).collect()}
    for i, s in enumerate(sizes):
        est = out[i].users_sent
        assert est <= out[i].messages_sent
        if s <= 50:
            assert est == s
        else:
            assert abs(est - s) <= 3 * 0.02 * s
    real = etl.approx_contacts_per_sender(spark, sf001).toPandas()
    exact = duck(sf001, etl_sql.USER_MESSAGE_ACTIVITY_SQL)
    merged = real.merge(exact, on="user_id")
    assert len(merged) == len(exact) == len(real)
    assert (merged.messages_sent_x == merged.messages_sent_y).all()
    small = merged[merged.users_sent_y <= 50]
    assert (small.users_sent_x == small.users_sent_y).all()


def test_summary_loaded_days(spark, sf001):
    assert_same_rows(etl.summary_loaded_days(spark, sf001),
                     duck(sf001, etl_sql.SUMMARY_LOADED_DAYS_SQL))


@pytest.fixture()
def summary_path(spark, sf001, tmp_path):
    path = str(tmp_path / "summary")
    tables.summary_history(spark, sf001).write.partitionBy("event_date").parquet(path)
    return path


def test_daily_load_appends_once(spark, sf001, summary_path):
    first = etl.load_day(spark, sf001, summary_path)
    assert_same_rows(first, duck(sf001, LOADED_ONCE))
    n = first.count()
    assert etl.load_day(spark, sf001, summary_path).count() == n
    partial = etl.load_day(spark, sf001, summary_path, day=dt.date(2022, 2, 26))
    assert_same_rows(partial, duck(sf001, LOADED_ONCE))


def test_daily_load_creates_missing_table(spark, sf001, tmp_path):
    path = str(tmp_path / "fresh")
    out = etl.load_day(spark, sf001, path)
    assert out.count() == etl.demographic_summary(spark, sf001).count() > 0


def test_backfill_loads_missing_days_once(spark, sf001, summary_path):
    out = etl.backfill(spark, sf001, summary_path)
    assert_same_rows(out, duck(sf001, BACKFILLED))
    again = etl.backfill(spark, sf001, summary_path)
    assert_same_rows(again, duck(sf001, BACKFILLED))


def test_repair_replaces_days(spark, sf001, summary_path):
    out = etl.repair(spark, sf001, summary_path, [dt.date(2022, 2, 26)])
    assert_same_rows(out, duck(sf001, REPAIRED))
    again = etl.repair(spark, sf001, summary_path, [dt.date(2022, 2, 26)])
    assert_same_rows(again, duck(sf001, REPAIRED))
    # No events exist on 2022-02-19, so repairing it leaves that day empty.
    emptied = etl.repair(spark, sf001, summary_path, [dt.date(2022, 2, 19)])
    assert emptied.where(F.col("event_date") == dt.date(2022, 2, 19)).count() == 0
    assert emptied.where(F.col("event_date") == dt.date(2022, 2, 20)).count() > 0


def test_a_repair_removes_no_file_and_an_emptied_day_can_be_loaded_again(spark, tmp_path):
    path, day = tmp_path / "summary", dt.date(2022, 3, 1)
    rows = [(day, 1, "19-24", "iOS", n, 1, 1, 1, 1, 1) for n in (1, 2)]
    first, second = (spark.createDataFrame([row], tables.SUMMARY) for row in rows)
    read = lambda: list(map(tuple, summary_table.read_summary_table(spark, str(path)).collect()))
    summary_table.append_missing_days(spark, str(path), first)
    before = set(path.rglob("*.parquet"))
    summary_table.replace_days(spark, str(path), second, [day])
    assert read() == rows[1:] and before < set(path.rglob("*.parquet"))
    summary_table.replace_days(spark, str(path), first.limit(0), [day])
    assert read() == []
    summary_table.append_missing_days(spark, str(path), first)
    assert read() == rows[:1]


def test_missing_ranges_are_the_gaps_between_loaded_days(spark, tmp_path):
    path = str(tmp_path / "summary")

    def day(n):
        return dt.date(2022, 3, n)

    summary_table.create_summary_table(spark, path)
    assert summary_table.missing_ranges(spark, path, day(1), day(9)) == [(day(1), day(9))]
    rows = [(day(n), 1, "0-17", "iOS", 1, 1, 1, 1, 1, 1) for n in (1, 4, 5, 12)]
    summary_table.append_missing_days(spark, path, spark.createDataFrame(rows, tables.SUMMARY))
    assert summary_table.missing_ranges(spark, path, day(1), day(9)) == [
        (day(2), day(3)), (day(6), day(9))]
    assert summary_table.missing_ranges(spark, path, day(4), day(5)) == []


def test_backfill_reads_only_events_of_missing_days(spark, sf0001):
    feed, messages = tables.feed_actions(spark, sf0001), tables.message_actions(spark, sf0001)
    first, last = dt.date(2022, 3, 5), dt.date(2022, 3, 6)
    rows = etl.summary_of_ranges(feed, messages, [(first, first), (last, last)])
    plan = rows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("2022-03-05" in line for line in pushed)
    assert sorted(rows.collect()) == sorted(
        etl.demographic_summary_of_days(feed, messages, first, last).collect())
