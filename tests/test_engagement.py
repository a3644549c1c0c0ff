"""App sessions and message answers: SQL, laws and hand cases."""

from __future__ import annotations

import datetime as dt

from socialpulse.plans import engagement
from socialpulse.sources import tables
from tests.conftest import assert_same_rows, duck

NIGHT = dt.datetime(2024, 5, 1, 23, 50)


def at(minutes: float) -> dt.datetime:
    return NIGHT + dt.timedelta(minutes=minutes)


def test_sessions_match_sql_and_ignore_repeated_rows(spark, sf001):
    found = engagement.app_sessions(spark, sf001)
    assert_same_rows(found, duck(sf001, engagement.APP_SESSIONS_SQL))
    assert found.where("sessions != feed_only + messenger_only + both").count() == 0
    feed, messages = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    twice = engagement.sessions_by_day(engagement.sessions(feed.union(feed), messages.union(messages)))
    assert_same_rows(twice, found.toPandas())


def test_no_task_holds_its_actions_before_they_are_shuffled(spark, sf001):
    visits = engagement.sessions(tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001))
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_a_session_goes_on_past_midnight_and_ends_with_a_whole_pause(spark):
    schema = "user_id long, ts timestamp_ntz"
    feed = spark.createDataFrame([(1, at(0)), (1, at(29.5)), (1, at(59.5)), (2, at(20))], schema)
    messages = spark.createDataFrame([(1, at(10)), (3, at(1)), (None, at(1)), (3, None)], schema)
    found = {r.day: tuple(r)[1:] for r in engagement.sessions_by_day(engagement.sessions(feed, messages)).collect()}
    # User 1 pauses for exactly half an hour before the last action.
    assert found == {dt.date(2024, 5, 1): (2, 2, 0, 1, 1, 29.5 * 60 / 2), dt.date(2024, 5, 2): (2, 2, 2, 0, 0, 0.0)}


def test_answers_match_sql(spark, sf001):
    found = engagement.message_answers(spark, sf001)
    assert_same_rows(found, duck(sf001, engagement.MESSAGE_ANSWERS_SQL))
    assert found.where("messages != answered + pending + unanswered").count() == 0


def test_answers_by_hand(spark):
    day = 24 * 60
    sent = [(1, 2, 0), (1, 2, 0), (1, 2, 5), (2, 1, 5), (2, 1, 7), (3, 3, 8), (4, 5, 0), (5, 4, day), (6, 7, 0), (7, 6, day + 1), (8, 9, 2)]
    rows = spark.createDataFrame([(a, b, at(t)) for a, b, t in sent], "user_id long, receiver_id long, ts timestamp_ntz")
    found = sorted(((r.ts - NIGHT).total_seconds() / 60, r.state, r.seconds) for r in engagement.answers(rows).collect()
                   if r.ts < at(60))
    # An answer at the same instant doesn't count, one after exactly a day does.
    assert found == [(0, "answered", 300.0), (0, "answered", 86_400.0), (0, "unanswered", None), (2, "pending", None),
                     (5, "answered", 120.0), (5, "pending", None), (7, "pending", None)]
