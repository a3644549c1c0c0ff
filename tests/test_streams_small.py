"""The metrics stream on a few made-up arriving files: every row is counted or kept as late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from socialpulse.sources import tables
from socialpulse.streaming import metrics_stream


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_rows_without_time_and_late_rows_go_to_the_late_output(spark, tmp_path):
    feed_dir, msg_dir = str(tmp_path / "feed"), str(tmp_path / "messages")
    t = dt.datetime(2022, 3, 1, 10, 0)
    feed_schema, msg_schema = tables.FEED_ACTIONS_RAW, tables.MESSAGE_ACTIONS_RAW

    def feed_row(user, action, ts):
        return (user, 5, action, ts, 1, 30, "Country", "City", "iOS", "ads", 1)

    def msg_row(user, ts):
        return (user, 9, ts, "ads", 1, 1, 30, "Country", "City", "iOS")

    def ordered(fields, values):
        named = dict(zip(["user_id", "post_id", "action", "time", "gender", "age", "country",
                          "city", "os", "source", "exp_group"], values))
        return tuple(named.get(f.name) for f in fields)

    # Made-up arrivals: a first file, then a file holding an event two hours
    # older than the first file's events (behind the watermark of 09:20 by
    # then, with the one-hour delay) and an event without a time.
    first = [feed_row(1, "view", t), feed_row(2, "like", t + dt.timedelta(minutes=20))]
    second = [feed_row(3, "view", t + dt.timedelta(hours=3)),
              feed_row(4, "view", t - dt.timedelta(hours=2)), feed_row(5, "like", None)]
    for i, rows in enumerate((first, second)):
        _write(spark, [ordered(feed_schema.fields, r) for r in rows], feed_schema,
               f"{feed_dir}/part={i}")
    msg_names = ["user_id", "reciever_id", "time", "source", "exp_group", "gender", "age",
                 "country", "city", "os"]
    msg_rows = [dict(zip(msg_names, msg_row(7, t + dt.timedelta(minutes=5))))]
    _write(spark, [tuple(r.get(f.name) for f in msg_schema.fields) for r in msg_rows],
           msg_schema, f"{msg_dir}/part=0")

    state = str(tmp_path / "state")
    metrics_stream.run_to_end(spark, feed_dir, msg_dir, state)
    late = {(r.kind, r.user_id) for r in metrics_stream.late_rows(spark, state).collect()}
    assert late == {("feed", 4), ("feed", 5)}
    views = metrics_stream.emitted_metrics(spark, state).where(F.col("metric") == "views")
    assert views.agg(F.sum("value")).first()[0] == 2.0


def test_sources_with_files_of_different_spans_lose_no_row(spark, tmp_path):
    # Made-up arrivals: each feed file covers a day, each message file half a day.
    start, hour = dt.datetime(2022, 3, 1), dt.timedelta(hours=1)
    feed_dir, msg_dir = str(tmp_path / "feed"), str(tmp_path / "messages")
    for i in range(3):
        feed = [{"user_id": h, "post_id": 5, "action": "view", "time": start + (24 * i + h) * hour}
                for h in range(0, 24, 4)]
        messages = [{"user_id": h, "reciever_id": 9, "time": start + (12 * i + h) * hour}
                    for h in range(0, 12, 4)]
        for rows, schema, folder in ((feed, tables.FEED_ACTIONS_RAW, feed_dir),
                                     (messages, tables.MESSAGE_ACTIONS_RAW, msg_dir)):
            _write(spark, [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema,
                   f"{folder}/part={i}")
    state = str(tmp_path / "state")
    metrics_stream.run_to_end(spark, feed_dir, msg_dir, state)
    assert metrics_stream.late_rows(spark, state).count() == 0
    sums = {r.metric: r.n for r in metrics_stream.emitted_metrics(spark, state)
            .groupBy("metric").agg(F.sum("value").alias("n")).collect()}
    assert (sums["views"], sums["messages"]) == (18.0, 9.0)


def test_feed_windows_close_while_the_messenger_is_silent(spark, tmp_path):
    # Made-up arrivals: two days of feed files, and messages on the first morning only.
    start, hour = dt.datetime(2022, 3, 1), dt.timedelta(hours=1)
    for i in range(2):
        rows = [{"user_id": h, "post_id": 5, "action": "view", "time": start + (24 * i + h) * hour} for h in range(24)]
        _write(spark, [tuple(r.get(f.name) for f in tables.FEED_ACTIONS_RAW.fields) for r in rows],
               tables.FEED_ACTIONS_RAW, str(tmp_path / f"feed/part={i}"))
    message = {"user_id": 1, "reciever_id": 9, "time": start}
    _write(spark, [tuple(message.get(f.name) for f in tables.MESSAGE_ACTIONS_RAW.fields)], tables.MESSAGE_ACTIONS_RAW,
           str(tmp_path / "messages/part=0"))
    newest = {}
    for name, idle in (("waiting", None), ("going on", 6 * hour)):
        state = str(tmp_path / name)
        metrics_stream.run_to_end(spark, str(tmp_path / "feed"), str(tmp_path / "messages"), state, close=False, idle=idle)
        newest[name] = metrics_stream.emitted_metrics(spark, state).agg(F.max("ts")).first()[0]
    assert newest["waiting"] is None and newest["going on"] == start + 40 * hour - hour
