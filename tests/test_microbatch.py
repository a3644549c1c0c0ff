"""Stream bookkeeping: replayed batches count once, newest attempt first, nothing deleted."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.streaming import microbatch as mb

ROWS = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_replayed_batch_reads_its_newest_attempt(spark, tmp_path):
    table = str(tmp_path / "t")
    mb.write_batch(spark.createDataFrame([("a", 1)], ROWS), table, 0)
    mb.write_batch(spark.createDataFrame([("b", 2), ("c", 3)], ROWS), table, 1)
    # A replay of batch 1 after a failure writes a second attempt beside the first.
    mb.write_batch(spark.createDataFrame([("b", 2), ("c", 4)], ROWS), table, 1)
    got = sorted(tuple(r) for r in mb.read_batches(spark, table, ROWS).collect())
    assert got == [("a", 1, 0), ("b", 2, 1), ("c", 4, 1)]
    assert sorted(tuple(r) for r in mb.read_batch(spark, table, 1, ROWS).collect()) == \
        [("b", 2), ("c", 4)]
    assert mb.read_batch(spark, table, 2, ROWS) is None
    assert len(os.listdir(tmp_path / "t" / "batch_id=1")) == 2


def test_rows_of_one_batch_are_read_by_several_tasks(spark, tmp_path):
    table = str(tmp_path / "t")
    mb.write_batch(spark.range(40).select(F.lit("a").alias("k"), F.col("id").alias("v")).repartition(4), table, 0)
    # Small tables would be broadcast anyway; a large one is not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = mb.read_batches(spark, table, ROWS).select(F.spark_partition_id().alias("task"), "v").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.v for r in tasks) == list(range(40))
    assert len({r.task for r in tasks}) > 1


def test_day_layout_reads_listed_days_and_newest_attempt(spark, tmp_path):
    table = str(tmp_path / "d")
    day_rows = T.StructType(list(ROWS.fields) + [T.StructField("day", T.DateType())])
    d1, d2 = dt.date(2022, 3, 1), dt.date(2022, 3, 2)
    mb.write_by_day(spark.createDataFrame([("a", 1, d1), ("b", 1, d2)], day_rows), table, 0, "day")
    mb.write_by_day(spark.createDataFrame([("a", 2, d1), ("b", 2, d2)], day_rows), table, 0, "day")
    mb.write_by_day(spark.createDataFrame([("c", 3, d2)], day_rows), table, 1, "day")
    got = mb.read_days(spark, table, ROWS, "day", d2, dt.date(2022, 3, 5))
    assert sorted((r.k, r.v, r.batch_id) for r in got.collect()) == [("b", 2, 0), ("c", 3, 1)]
    every = mb.read_batches(spark, table, day_rows)
    assert sorted((r.k, r.v) for r in every.collect()) == [("a", 2), ("b", 2), ("c", 3)]


def test_watermark_marks_carry_the_running_maximum(spark, tmp_path):
    state = str(tmp_path / "s")
    hour = dt.timedelta(hours=1)
    t0 = dt.datetime(2022, 3, 1, 12)
    mb.record_marks(spark, state, 0, {"feed": t0})
    mb.record_marks(spark, state, 1, {"feed": t0 - 5 * hour})
    mb.record_marks(spark, state, 2, {"feed": None})
    assert mb.watermark_before(spark, state, 0, hour) is None
    assert mb.watermark_before(spark, state, 2, hour) == t0 - hour
    assert mb.watermark_before(spark, state, 3, hour) == t0 - hour
    assert mb.watermark_before(spark, state, None, hour) == t0 - hour
    assert mb.last_batch(spark, state) == 2


def test_watermark_waits_for_the_source_behind():
    hour = dt.timedelta(hours=1)
    noon = dt.datetime(2022, 3, 1, 12)
    marks = mb.advanced({}, {"feed": noon, "message": None})
    assert mb.watermark(marks, hour) is None
    marks = mb.advanced(marks, {"feed": None, "message": noon - 6 * hour})
    assert marks == {"feed": noon, "message": noon - 6 * hour}
    assert mb.watermark(marks, hour) == noon - 7 * hour
    assert mb.watermark({}, hour) is None


def test_a_silent_source_holds_the_others_up_only_for_the_idle_time():
    hour = dt.timedelta(hours=1)
    noon = dt.datetime(2022, 3, 1, 12)
    marks, before = {}, None
    # The messenger sends once, is silent for a day and comes back with old rows, then new ones.
    sent = [noon, None, None, noon + 10 * hour, noon + 25 * hour]
    for i, message in enumerate(sent):
        marks = mb.advanced(marks, {"feed": noon + i * 8 * hour, "message": message}, 6 * hour)
        now = mb.watermark(marks, hour)
        assert now >= noon + i * 8 * hour - 7 * hour and (before is None or now >= before)
        before = now
    assert mb.watermark(mb.advanced({}, {"feed": noon, "message": None}, 6 * hour), hour) == noon - 7 * hour
