"""Outages and alert breakdowns against their SQL, brute force and hand cases."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from socialpulse.plans import alerts, breakdown, outages
from socialpulse.sources import tables
from tests.conftest import assert_same_rows, duck

DAY, QUARTER = dt.timedelta(days=1), dt.timedelta(minutes=15)
EVENT = "user_id long, ts timestamp_ntz"


def test_outages_match_sql(spark, sf001):
    assert_same_rows(outages.outage_windows(spark, sf001), duck(sf001, outages.OUTAGE_WINDOWS_SQL))


def plain_outages(times):
    """Gaps and usual rows by looking at every bucket and every event."""
    buckets = sorted({t.replace(minute=t.minute // 15 * 15, second=0, microsecond=0) for t in times})
    for one, other in zip(buckets, buckets[1:]):
        start = one + QUARTER
        if other > start:
            usual = sum(start - k * DAY <= t < other - k * DAY for t in times for k in range(1, 8)) / 7
            yield start, other, int((other - start) / QUARTER), usual


def test_outages_equal_brute_force(spark):
    rng = random.Random(9)
    first = dt.datetime(2024, 2, 27)
    times = [first + dt.timedelta(minutes=rng.randrange(14 * 24 * 60)) for _ in range(900)]
    times += [first + 20 * DAY, first + 20 * DAY]
    events = spark.createDataFrame([(1, t) for t in times] + [(2, None)], EVENT)
    found = outages.outages_of(events, events.limit(0)).collect()
    assert {r.service for r in found} == {"feed"}
    assert sorted(tuple(r)[1:] for r in found) == sorted(plain_outages(times))


def test_no_event_lies_in_an_outage_and_outages_do_not_touch(spark, sf001):
    found = outages.outage_windows(spark, sf001)
    feed = tables.feed_actions(spark, sf001).select("ts")
    inside = feed.join(found.where("service = 'feed'"), (F.col("ts") >= F.col("gap_start")) & (F.col("ts") < F.col("gap_end")))
    assert inside.count() == 0
    rows = sorted(map(tuple, found.collect()))
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(rows, rows[1:]))


def test_breakdown_matches_sql_and_adds_up_to_the_replayed_values(spark, sf001):
    found = breakdown.alert_breakdown(spark, sf001)
    assert_same_rows(found, duck(sf001, breakdown.ALERT_BREAKDOWN_SQL))
    sums = {(r.metric, r.ts, r.dimension): (r.v, r.p) for r in found.groupBy("metric", "ts", "dimension").agg(
        F.sum("value").alias("v"), F.sum("prev_value").alias("p")).collect()}
    replay = alerts.with_change(alerts.alert_replay(spark, sf001)).where("is_alert").collect()
    expected = {(r.metric, r.ts, d): (r.value, r.prev_value) for r in replay if r.metric in breakdown.SUMMED
                for d in breakdown.DIMENSIONS}
    assert expected and sums == expected
