"""Streaming 15-minute metrics and alerts over arriving feed and message files.

Both event folders are read as file streams with their declared schemas, in
file order, and unioned.  The watermark follows the source that is behind, so
files of one source may cover less time than those of the other.  Each
micro-batch:

1. splits off rows whose 15-minute window already closed (window end at or
   before the watermark in force), and rows without an event time, into the
   late-rows output;
2. reduces the kept rows to partial counts per (kind, window, user) and
   stores them as that batch's partials, by day of the window;
3. advances the watermark by the batch's largest event times and emits every
   window that closes now, aggregating its partials once: distinct users are
   the distinct user rows of the partials, counts are their sums.  Only the
   day folders of the closing windows are read;
4. optionally judges each new feed bucket with the replay rules over the
   series tail kept by the batch before (the last feed buckets and the
   messenger bucket they align to, enough rows for every rolling frame),
   publishes its alerts to the outbox once, and keeps the new tail.  The
   work of a batch depends on its own rows, not on how long the stream ran.

Spark's built-in windowed aggregation would drop late rows without a trace;
keeping the watermark in the job gives a late-rows side output, and the
new attempt of a replayed batch takes the place of the earlier one, so a restart from the
checkpoint neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse import params
from socialpulse.functions.expressions import bucket_15min, ntz, ratio
from socialpulse.plans import alerts
from socialpulse.sources import outbox, tables
from socialpulse.streaming import microbatch as mb

WINDOW = dt.timedelta(minutes=15)
DEFAULT_DELAY = dt.timedelta(hours=1)
#: A running stream waits so long, in event time, for a source that has gone silent.
DEFAULT_IDLE = dt.timedelta(hours=6)
KINDS = ("feed", "message")

# Feed buckets kept in the series tail: the rolling frames of the newest
# bucket reach back n + n // 2 buckets for each band, and the change label
# one more.
TAIL_BUCKETS = max(params.SIGMA_N + params.SIGMA_N // 2, params.IQR_N + params.IQR_N // 2) + 1

PARTIALS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("likes", T.LongType())])
# Partials as read back from their root, which lays them out by window day.
PARTIALS_BY_DAY = T.StructType(list(PARTIALS.fields) + [T.StructField("window_day", T.DateType())])
METRICS = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType())])
EVENTS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()), T.StructField("ts", T.TimestampNTZType())])
JUDGED = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("up", T.DoubleType()), T.StructField("is_alert", T.BooleanType())])


def event_stream(spark: SparkSession, feed_dir: str, message_dir: str,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """Feed and message files as one stream of (kind, user_id, action, ts)."""
    def source(path: str, schema: T.StructType) -> DataFrame:
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(path))

    feed = source(feed_dir, tables.FEED_ACTIONS_RAW).select(
        F.lit("feed").alias("kind"), "user_id", "action", F.col("time").alias("ts"))
    msgs = source(message_dir, tables.MESSAGE_ACTIONS_RAW).select(
        F.lit("message").alias("kind"), "user_id", F.lit(None).cast("string").alias("action"),
        F.col("time").alias("ts"))
    return feed.unionByName(msgs)


def window_metrics(partials: DataFrame) -> DataFrame:
    """Long metric rows (metric, ts, value) of windows from their partial counts."""
    per_user = partials.groupBy("kind", "window_start", "user_id").agg(
        F.sum("rows").alias("rows"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    per_window = per_user.groupBy("kind", F.col("window_start").alias("ts")).agg(
        F.count("user_id").alias("users"), F.sum("rows").alias("rows"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    feed = per_window.where(F.col("kind") == "feed").select(
        "ts", F.col("users").cast("double").alias("users_feed"),
        F.col("views").cast("double").alias("views"), F.col("likes").cast("double").alias("likes"),
        ratio("likes", "views").alias("ctr")) \
        .unpivot("ts", ["users_feed", "views", "likes", "ctr"], "metric", "value")
    msgs = per_window.where(F.col("kind") == "message").select(
        "ts", F.col("users").cast("double").alias("users_messenger"),
        F.col("rows").cast("double").alias("messages")) \
        .unpivot("ts", ["users_messenger", "messages"], "metric", "value")
    return feed.unionByName(msgs).select("metric", "ts", "value")


def series_tail(history: DataFrame, buckets: int = TAIL_BUCKETS) -> DataFrame:
    """The rows of ``history`` (metric, ts, value) that judging later buckets needs.

    Keeps the last ``buckets`` feed buckets and every messenger bucket from
    the one they align to onward; all of history while it is shorter.
    """
    # Two scalars read from the few bucket rows of the history.
    feed_ts = history.where(F.col("metric") == "users_feed").select("ts")
    first_kept = feed_ts.orderBy(F.desc("ts")).limit(buckets).agg(F.min("ts")).first()[0]
    if first_kept is None:
        return history
    aligned_to = (history.where((F.col("metric") == "messages") & (F.col("ts") <= ntz(first_kept)))
                  .agg(F.max("ts")).first()[0])
    lowest = min(t for t in (first_kept, aligned_to) if t is not None)
    return history.where(F.col("ts") >= ntz(lowest))


def judge_new_buckets(history: DataFrame, new: DataFrame) -> DataFrame:
    """Replay verdicts of the feed buckets in ``new``, over the series history up to them.

    Rows carry the change label against the bucket before, so published texts
    equal those of a replay over the same buckets.
    """
    wide = history.groupBy("ts").pivot("metric", list(alerts.FEED_METRICS + alerts.MESSAGE_METRICS)) \
        .agg(F.first("value"))
    feed_b = wide.where(F.col("users_feed").isNotNull()).select("ts", *alerts.FEED_METRICS)
    msg_b = wide.where(F.col("messages").isNotNull()).select("ts", *alerts.MESSAGE_METRICS)
    judged = alerts.with_change(alerts.judge(alerts.aligned_series(feed_b, msg_b), centered=False))
    new_ts = new.where(F.col("metric") == "users_feed").select("ts").distinct()
    return judged.join(new_ts, "ts", "left_semi")


class MetricsBatch:
    """The foreachBatch function of the metrics (and alerts) stream."""

    def __init__(self, state: str, delay: dt.timedelta, outbox_path: str | None = None,
                 idle: dt.timedelta | None = None):
        self.state, self.delay, self.outbox_path, self.idle = state, delay, outbox_path, idle

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self._run(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _run(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        state = self.state
        wm = mb.watermark_before(spark, state, batch_id, self.delay)
        start = bucket_15min(F.col("ts"))
        closed = (start + F.expr("INTERVAL 15 MINUTES") <= ntz(wm)) if wm else F.lit(False)
        # Rows without an event time belong to no window; they go to the late
        # output too, split off first because window() drops them.
        untimed = batch.where(F.col("ts").isNull()).select(*EVENTS.fieldNames())
        marked = batch.where(F.col("ts").isNotNull()).withColumns({"window_start": start,
                                                                    "_late": closed})
        mb.write_batch(marked.where("_late").select(*EVENTS.fieldNames()).unionByName(untimed),
                       f"{state}/late", batch_id)
        partials = (marked.where(~F.col("_late"))
                    .groupBy("kind", "window_start", "user_id")
                    .agg(F.count("*").alias("rows"),
                         F.count_if(F.col("action") == "view").alias("views"),
                         F.count_if(F.col("action") == "like").alias("likes"))
                    .withColumn("window_day", F.to_date("window_start")))
        mb.write_by_day(partials, f"{state}/partials", batch_id, "window_day")
        latest = dict.fromkeys(KINDS) | {
            r.kind: r.ts for r in batch.groupBy("kind").agg(F.max("ts").alias("ts")).collect()}
        new_wm = mb.watermark(mb.advanced(mb.marks_before(spark, state, batch_id), latest, self.idle),
                              self.delay)
        if new_wm is not None and (wm is None or new_wm > wm):
            emitted = window_metrics(self._partials_closing(spark, wm, new_wm, batch_id))
        else:
            emitted = spark.createDataFrame([], METRICS)
        self._emit(spark, emitted, f"{state}/metrics", f"{state}/judged", batch_id,
                   lambda: self._tail_before(spark, batch_id), f"{state}/tail")
        mb.record_marks(spark, state, batch_id, latest, self.idle)

    def _partials_closing(self, spark: SparkSession, wm: dt.datetime | None,
                          new_wm: dt.datetime, batch_id: int) -> DataFrame:
        """Stored partials of the windows closing between ``wm`` and ``new_wm``."""
        table = f"{self.state}/partials"
        if wm is None:
            stored = mb.read_batches(spark, table, PARTIALS_BY_DAY, before=batch_id + 1)
        else:
            stored = mb.read_days(spark, table, PARTIALS, "window_day", (wm - WINDOW).date(),
                                  (new_wm - WINDOW).date()).where(F.col("batch_id") <= batch_id)
        return stored.where(_closing(wm, new_wm))

    def _tail_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The series tail kept by the batch before ``batch_id``."""
        if batch_id == 0:
            return spark.createDataFrame([], METRICS)
        tail = mb.read_batch(spark, f"{self.state}/tail", batch_id - 1, METRICS)
        if tail is None:
            # No tail kept (a stream started without an outbox): the emitted history.
            return (mb.read_batches(spark, f"{self.state}/metrics", METRICS, before=batch_id)
                    .select(*METRICS.fieldNames()))
        return tail

    def _emit(self, spark: SparkSession, emitted: DataFrame, metrics_table: str,
              judged_table: str, batch_id: int, tail_before, tail_table: str | None) -> None:
        """Write the emitted windows; with an outbox, judge and publish their buckets."""
        emitted = emitted.persist()
        mb.write_batch(emitted.coalesce(1), metrics_table, batch_id)
        if self.outbox_path is not None:
            # The tail and this batch's buckets: bounded by the batch's time span,
            # so one partition, where the windows of judging need no shuffle.
            history = tail_before().unionByName(emitted).coalesce(1).persist()
            judged = judge_new_buckets(history, emitted).persist()
            mb.write_batch(judged.drop("prev_value", "change", "label").coalesce(1),
                           judged_table, batch_id)
            outbox.publish(spark, self.outbox_path, alerts.alert_messages(judged))
            if tail_table is not None:
                mb.write_batch(series_tail(history).coalesce(1), tail_table, batch_id)
            judged.unpersist()
            history.unpersist()
        emitted.unpersist()

    def close_input(self, spark: SparkSession) -> None:
        """Declare the input finished: emit every window still open, once.

        The watermark moves to the end of time, as for a bounded source that
        reached its end; rows arriving later all count as late.  Running it
        again rewrites the same closing outputs.
        """
        state = self.state
        wm = mb.watermark_before(spark, state, None, self.delay)
        if wm == mb.END_OF_INPUT:
            return
        stored = mb.read_batches(spark, f"{state}/partials", PARTIALS_BY_DAY)
        emitted = window_metrics(stored if wm is None else stored.where(_closing(wm, None)))
        closed = mb.closed_path(state)
        last = mb.last_batch(spark, state)
        self._emit(spark, emitted, f"{closed}/metrics", f"{closed}/judged", 0,
                   lambda: self._tail_before(spark, 0 if last is None else last + 1), None)
        mb.record_closed(spark, state)


def _closing(wm: dt.datetime | None, new_wm: dt.datetime | None):
    """Windows whose end passed the watermark after ``wm`` and up to ``new_wm`` (None: no bound)."""
    cond = F.lit(True)
    if new_wm is not None:
        cond = cond & (F.col("window_start") <= ntz(new_wm - WINDOW))
    if wm is not None:
        cond = cond & (F.col("window_start") > ntz(wm - WINDOW))
    return cond


def run(spark: SparkSession, feed_dir: str, message_dir: str, state: str,
        delay: dt.timedelta = DEFAULT_DELAY, outbox_path: str | None = None,
        available_now: bool = True, max_files_per_trigger: int = 1,
        idle: dt.timedelta | None = DEFAULT_IDLE):
    """Start the stream (checkpoint under ``state``); with available_now it stops when caught up.

    When one source is silent for longer than ``idle``, the other's windows close without it.
    Its later rows may then be late.  None waits for ever, which suits a backlog whose files
    cover different spans.
    """
    writer = (event_stream(spark, feed_dir, message_dir, max_files_per_trigger).writeStream
              .foreachBatch(MetricsBatch(state, delay, outbox_path, idle))
              .option("checkpointLocation", f"{state}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, feed_dir: str, message_dir: str, state: str,
               delay: dt.timedelta = DEFAULT_DELAY, outbox_path: str | None = None,
               close: bool = True, max_files_per_trigger: int = 1,
               idle: dt.timedelta | None = None) -> None:
    """Process every file present now, then, if ``close``, declare the input finished."""
    query = run(spark, feed_dir, message_dir, state, delay, outbox_path, True, max_files_per_trigger, idle)
    query.awaitTermination()
    if close:
        MetricsBatch(state, delay, outbox_path).close_input(spark)


def stream_metrics_15min(spark: SparkSession, feed_dir: str, message_dir: str, state: str,
                         delay: dt.timedelta = DEFAULT_DELAY) -> DataFrame:
    """The six 15-minute metrics of both event streams, each window emitted once it closed."""
    run_to_end(spark, feed_dir, message_dir, state, delay)
    return emitted_metrics(spark, state).withColumn("ts", F.col("ts").cast("timestamp"))


def stream_alerts(spark: SparkSession, feed_dir: str, message_dir: str, state: str,
                  outbox_path: str, delay: dt.timedelta = DEFAULT_DELAY) -> DataFrame:
    """Verdicts of every closed bucket of the stream; alerts are published to the outbox once."""
    run_to_end(spark, feed_dir, message_dir, state, delay, outbox_path)
    return judged_buckets(spark, state).withColumn("ts", F.col("ts").cast("timestamp"))


def emitted_metrics(spark: SparkSession, state: str) -> DataFrame:
    """Every window emitted so far: (metric, ts, value)."""
    closing = mb.read_batches(spark, f"{mb.closed_path(state)}/metrics", METRICS)
    return (mb.read_batches(spark, f"{state}/metrics", METRICS).unionByName(closing)
            .select("metric", "ts", "value"))


def late_rows(spark: SparkSession, state: str) -> DataFrame:
    """Rows that arrived after their window had closed."""
    return mb.read_batches(spark, f"{state}/late", EVENTS).drop("batch_id")


def judged_buckets(spark: SparkSession, state: str) -> DataFrame:
    """Every judged (metric, ts): value, band and verdict."""
    closing = mb.read_batches(spark, f"{mb.closed_path(state)}/judged", JUDGED)
    return (mb.read_batches(spark, f"{state}/judged", JUDGED).unionByName(closing)
            .select("metric", "ts", "value", "low", "up", "is_alert"))
