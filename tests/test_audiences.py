"""Retention, the weekly audience report and the summary audit: SQL, laws and hand cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from socialpulse.plans import audiences, audit, etl
from socialpulse.sources import outbox, summary_table, tables
from tests.conftest import assert_same_rows, duck

AS_OF = dt.datetime(2022, 3, 29)


def test_retention_matches_sql_and_ignores_repeated_rows(spark, sf001):
    found = audiences.retention_by_source(spark, sf001)
    assert_same_rows(found, duck(sf001, audiences.RETENTION_BY_SOURCE_SQL))
    assert found.where("day_number = 0 and retention != 1").count() == 0
    feed, messages = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    users = feed.select("user_id").union(messages.select("user_id")).distinct().count()
    assert found.where("day_number = 0").agg(F.sum("users")).first()[0] == users
    twice = audiences.retention(audiences.user_days(feed.union(feed), messages))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, found.collect()))


def week_of(spark, rows):
    """Events of (user, days before the latest day)."""
    return spark.createDataFrame([(u, AS_OF - dt.timedelta(days=1 + d, hours=-3)) for u, d in rows], "user_id long, ts timestamp_ntz")


def test_weekly_states_by_hand(spark):
    feed = week_of(spark, [(1, 0), (1, 6), (1, 7), (2, 7), (3, 0), (3, 28), (4, 28), (5, -1)])
    found = audiences.audience_weeks(feed, feed.limit(0), AS_OF).orderBy("week").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 2, 0, 0, 0), (0, 0, 0, 0, 2), (0, 0, 0, 0, 0), (2, 2, 0, 0, 0), (2, 0, 1, 1, 1)]
    assert found[-1].week == dt.date(2022, 3, 22) and {r.service for r in found} == {"feed"}


def test_weekly_report_is_published_once(spark, sf001, tmp_path):
    box = str(tmp_path / "outbox")
    weeks = audiences.weekly_audience_report(spark, sf001, box)
    assert_same_rows(weeks, duck(sf001, audiences.AUDIENCE_WEEKS_SQL))
    audiences.weekly_audience_report(spark, sf001, box)
    (message,) = outbox.read_outbox(spark, box).collect()
    latest = {r.service: r for r in weeks.where("week = '2022-03-22'").collect()}
    assert (message.kind, message.ts, message.metric) == ("report", AS_OF, None)
    assert f"feed: {latest['feed'].active} active" in message.text and "22-03-2022" in message.text
    by_service = {}
    for row in sorted(weeks.collect(), key=lambda r: (r.service, r.week)):
        assert row.active == row.new + row.kept + row.returned
        assert row.kept + row.lost == by_service.get(row.service, 0)
        by_service[row.service] = row.active


def test_audit_matches_sql_and_a_repair_settles_it(spark, sf001, tmp_path):
    assert_same_rows(audit.summary_audit(spark, sf001), duck(sf001, audit.SUMMARY_AUDIT_SQL))
    path = str(tmp_path / "summary")
    tables.summary_history(spark, sf001).write.partitionBy("event_date").parquet(path)
    days = [r.event_date for r in audit.summary_audit(spark, sf001).where("to_repair").collect()]
    assert dt.date(2022, 2, 26) in days
    etl.repair(spark, sf001, path, days)
    after = audit.audit_summary(summary_table.read_summary_table(spark, path), tables.feed_actions(spark, sf001),
                                tables.message_actions(spark, sf001))
    assert after.where("to_repair").count() == 0 and after.where("computed != same").count() == 0


def test_a_day_that_was_loaded_twice_is_to_repair(spark, sf001):
    feed, messages = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    day = dt.date(2022, 3, 1)
    once = etl.demographic_summary(spark, sf001, day=day)
    (row,) = audit.audit_summary(once.union(once), feed, messages).where(F.col("event_date") == day).collect()
    assert row.to_repair and row.extra == row.same == row.computed and row.stored == 2 * row.computed
