"""Restated feed KPIs: SQL, loading date by date, and a load that was stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from socialpulse.plans import restatements
from socialpulse.streaming import microbatch as mb
from tests.conftest import assert_same_rows, duck


def test_versions_match_sql_and_count_every_event_once(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    found = restatements.feed_kpi_restatements(spark, sf001, state)
    assert_same_rows(found, duck(sf001, restatements.FEED_KPI_RESTATEMENTS_SQL))
    events = restatements.events_of(spark, state)
    assert found.agg(F.sum("new_events")).first()[0] == events.count()
    bad = restatements.set_aside(spark, state)
    assert bad.count() > 0 and bad.where("reason is null").count() == 0


def test_loads_in_steps_and_after_a_stop_give_the_same_versions(spark, sf0001, tmp_path):
    whole = restatements.feed_kpi_restatements(spark, sf0001, str(tmp_path / "whole")).toPandas()
    state = str(tmp_path / "steps")
    first = restatements.load_restatements(spark, sf0001, state, dt.date(2022, 3, 5)).toPandas()
    assert 0 < len(first) < len(whole)
    # What a load leaves behind when it stops before recording its dates.
    rest = restatements.deliveries(spark, sf0001).where("load_date > '2022-03-05'").limit(50)
    (rest.withColumns({"event_date": F.to_date("ts"), "run": F.lit("stopped")})
     .write.mode("append").partitionBy("event_date", "run").parquet(f"{state}/events"))
    assert_same_rows(restatements.stored(spark, state, "versions", restatements.VERSIONS), first)
    restatements.load_restatements(spark, sf0001, state, dt.date(2022, 3, 14))
    assert_same_rows(restatements.load_restatements(spark, sf0001, state), whole)
    assert_same_rows(restatements.load_restatements(spark, sf0001, state), whole)
    assert mb.read_batches(spark, f"{state}/loads", restatements.LOADS).agg(F.max("batch_id")).first()[0] == 3


def test_a_load_opens_only_the_days_of_its_events(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    restatements.load_restatements(spark, sf0001, state, dt.date(2022, 3, 20))
    late = restatements.deliveries(spark, sf0001).where("load_date > '2022-03-20'")
    touched = {str(day) for (day,) in late.select(F.to_date("ts")).distinct().collect()}
    untouched = [f for f in (tmp_path / "state" / "events").rglob("*.parquet")
                 if not any(f"event_date={day}/" in str(f) for day in touched)]
    assert untouched
    for file in untouched:
        # Deliberately no Parquet file.
        file.write_bytes(b"not a table")
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    after = restatements.load_restatements(spark, sf0001, state)
    assert_same_rows(after, duck(sf0001, restatements.FEED_KPI_RESTATEMENTS_SQL))
