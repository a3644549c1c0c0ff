"""The feed as a named table, read by days."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from socialpulse.plans import etl_sql
from socialpulse.sources import ingest, tables
from tests.conftest import assert_same_rows, duck


@pytest.fixture
def stored(spark, sf0001, tmp_path):
    """The table's name and the folder of its files."""
    name, path = f"feed_test_{uuid.uuid4().hex[:8]}", tmp_path / "feed"
    ingest.store_feed(spark, sf0001, name, str(path))
    yield name, path
    spark.sql(f"DROP TABLE {name}")


def test_days_are_read_by_name_and_unreadable_other_days_do_not_matter(spark, sf0001, stored):
    name, path = stored
    first, middle, last = (dt.date(2022, 3, d) for d in (21, 24, 27))
    default = ingest.stored_feed_days(spark, name)
    assert_same_rows(default, duck(sf0001, etl_sql.STORED_FEED_DAYS_SQL))
    parts = (ingest.stored_feed_days(spark, name, first, middle)
             .union(ingest.stored_feed_days(spark, name, middle + dt.timedelta(days=1), last)))
    assert parts.exceptAll(default).isEmpty() and default.exceptAll(parts).isEmpty()
    since = ingest.stored_feed_days(spark, name, first=first)
    assert since.agg(F.max("event_date")).first()[0] == dt.date(2022, 3, 28)
    assert ingest.stored_feed_days(spark, name, dt.date(2030, 1, 1), dt.date(2030, 1, 2)).count() == 0
    expected = default.count()
    for file in (path / "event_date=2022-03-20").glob("*.parquet"):
        # Deliberately no Parquet file.
        file.write_bytes(b"not a table")
    for checksum in (path / "event_date=2022-03-20").glob(".*.crc"):
        checksum.write_bytes(b"")
    spark.catalog.refreshTable(name)
    assert ingest.stored_feed_days(spark, name).count() == expected


def test_a_date_is_stored_in_one_file_however_many_files_it_came_in(spark, sf0001, tmp_path):
    tables.read_raw(spark, sf0001, "feed_actions").repartition(8).write.parquet(str(tmp_path / "feed_actions.parquet"))
    name = f"feed_test_{uuid.uuid4().hex[:8]}"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        ingest.store_feed(spark, str(tmp_path), name, str(tmp_path / "stored"))
        spark.sql(f"DROP TABLE {name}")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    days = list((tmp_path / "stored").glob("event_date=*"))
    assert len(days) > 20 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_an_empty_feed_is_ingested(spark, tmp_path):
    for name in ("feed_actions", "message_actions"):
        spark.createDataFrame([], tables.RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert ingest.ingest_feed_actions(spark, str(tmp_path), str(tmp_path / "a")).count() == 0
    assert ingest.ingest_message_actions(spark, str(tmp_path), str(tmp_path / "b")).count() == 0
