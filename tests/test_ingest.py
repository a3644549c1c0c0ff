"""Ingest, quarantine, dedupe and ad-hoc SQL, on the table copy with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from socialpulse.plans import etl_sql
from socialpulse.sources import ingest, sql, tables
from tests.conftest import assert_same_rows, data_root, duck


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name,job,oracle", [
    ("feed_actions", ingest.ingest_feed_actions, etl_sql.INGEST_FEED_ACTIONS_SQL),
    ("message_actions", ingest.ingest_message_actions, etl_sql.INGEST_MESSAGE_ACTIONS_SQL)])
def test_ingest_keeps_valid_and_quarantines_rest(spark, odd, tmp_path, name, job, oracle):
    out = job(spark, odd, str(tmp_path))
    assert_same_rows(out, duck(odd, oracle))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    total = tables.read_raw(spark, odd, name).count()
    assert out.count() + quarantined.count() == total
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert dict(out.dtypes)["ts"] == "timestamp_ntz"
    assert os.path.isdir(tmp_path / "typed") and any(
        p.startswith("event_date=") for p in os.listdir(tmp_path / "typed"))


@pytest.mark.parametrize("name,job", [("feed_actions", ingest.ingest_feed_actions),
                                      ("message_actions", ingest.ingest_message_actions)])
def test_rows_of_a_date_from_several_files_are_stored_in_one(spark, sf0001, tmp_path, name, job):
    # Every file has rows of every date.
    (tables.read_raw(spark, sf0001, name).repartition(4)
     .write.option("maxRecordsPerFile", 50).parquet(str(tmp_path / f"{name}.parquet")))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        job(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    days = list((tmp_path / "out" / "typed").glob("event_date=*"))
    assert len(days) > 20 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_copies_are_counted_after_the_shuffle_only(spark, sf0001):
    plan = ingest.dedupe_feed_actions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_feed_checks_are_exact(spark):
    rows = spark.createDataFrame(
        [(1, 1, "view"), (1, 1, "like"), (1, 1, "View"), (1, 1, " like"), (1, 1, None),
         (None, 1, "view"), (1, None, "like")],
        "user_id long, post_id long, action string").withColumn("ts", F.lit("2022-03-01").cast("timestamp_ntz"))
    valid, bad = ingest.split_valid(rows, ingest.feed_checks(rows))
    assert valid.count() == 2 and bad.count() == 5


@pytest.mark.parametrize("job,oracle,name", [
    (ingest.dedupe_feed_actions, etl_sql.DEDUPE_FEED_ACTIONS_SQL, "feed_actions"),
    (ingest.dedupe_message_actions, etl_sql.DEDUPE_MESSAGE_ACTIONS_SQL, "message_actions")])
def test_dedupe_counts_copies(spark, odd, job, oracle, name):
    out = job(spark, odd)
    assert_same_rows(out, duck(odd, oracle))
    assert out.agg(F.sum("copies")).first()[0] == tables.read_raw(spark, odd, name).count()


def test_sql_over_events(spark, sf001):
    assert_same_rows(sql.sql_over_events(spark, sf001), duck(sf001, etl_sql.SQL_OVER_EVENTS_SQL))
    custom = sql.sql_over_events(spark, sf001, "SELECT count(*) AS n FROM message_actions "
                                               "WHERE reciever_id = :rid", {"rid": 1000007})
    assert custom.first().n > 0


def test_quarantine_view_matches_sql_and_ingest(spark, odd, tmp_path):
    held = ingest.ingest_quarantine(spark, odd)
    assert_same_rows(held, duck(odd, etl_sql.INGEST_QUARANTINE_SQL))
    written = ingest.ingest_feed_actions(spark, odd, str(tmp_path))
    feed_held = held.where(F.col("source") == "feed_actions").count()
    assert written.count() + feed_held == tables.read_raw(spark, odd, "feed_actions").count()


def test_quarantine_reasons_list_every_failed_check(spark, tmp_path):
    # Made-up raw rows for the test: one valid row and rows breaking one or several checks.
    feed = spark.createDataFrame(
        [(1, 10, "view", "2022-03-01 10:00:00"), (None, 10, "like", "2022-03-01 10:00:00"),
         (2, None, "click", "2022-03-01 10:00:00"), (3, 11, "like", None)],
        "user_id long, post_id long, action string, time string"
    ).withColumn("time", F.col("time").cast("timestamp_ntz"))
    messages = spark.createDataFrame(
        [(1, 2, "2022-03-01 10:00:00"), (1, None, None)],
        "user_id long, reciever_id long, time string"
    ).withColumn("time", F.col("time").cast("timestamp_ntz"))
    for name, df in (("feed_actions", feed), ("message_actions", messages)):
        full = df
        for field in tables.RAW_SCHEMAS[name].fields:
            if field.name not in df.columns:
                full = full.withColumn(field.name, F.lit(None).cast(field.dataType))
        full.select(*tables.RAW_SCHEMAS[name].fieldNames()).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    got = {(r.source, r.user_id, r.reason) for r in
           ingest.ingest_quarantine(spark, str(tmp_path)).collect()}
    assert got == {
        ("feed_actions", None, "user_id is null"),
        ("feed_actions", 2, "post_id is null; action is not 'view' or 'like'"),
        ("feed_actions", 3, "time is null"),
        ("message_actions", 1, "reciever_id is null; time is null"),
    }
