"""Continuous ingest of feed event files into the typed table.

Files are read as they arrive, with the declared raw schema, in file order.
Each micro-batch:

1. renames and validates rows as the batch ingest does; invalid rows go to
   the quarantine output with their reason;
2. sends valid rows whose ``ts`` is behind the watermark in force (largest
   event time of earlier batches minus the delay) to the late-rows output;
3. drops repeated deliveries: copies within the batch, and rows equal in all
   columns (nulls equal) to a row already written.  A kept row has
   ``ts >= watermark``, so only written rows at or after the watermark can
   equal it; the anti join reads just the event-date folders from the
   watermark's day on, the state Spark's own streaming dedupe would keep;
4. writes the rest as that batch of the typed table, laid out by event date
   first (``event_date=D/batch_id=N``), so step 3 never lists old days.

A replayed batch writes its outputs to a new attempt, which readers prefer, and compares only
with earlier batches, so a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.functions.expressions import ntz
from socialpulse.sources import ingest, tables
from socialpulse.streaming import microbatch as mb

DEFAULT_DELAY = dt.timedelta(hours=1)

TYPED = T.StructType([
    T.StructField(name, tables.FEED_ACTIONS_RAW[raw].dataType)
    for name, raw in zip(tables.FEED_COLUMNS, [c if c != "ts" else "time"
                                               for c in tables.FEED_COLUMNS])])
TYPED_BY_DATE = T.StructType(list(TYPED.fields) + [T.StructField("event_date", T.DateType())])
QUARANTINE = T.StructType(list(TYPED.fields) + [T.StructField("reason", T.StringType())])


class IngestBatch:
    """The foreachBatch function of the feed ingest stream."""

    def __init__(self, state: str, delay: dt.timedelta):
        self.state, self.delay = state, delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = tables.typed_feed(batch).persist()
        try:
            self._run(spark, typed, batch_id)
        finally:
            typed.unpersist()

    def _run(self, spark: SparkSession, typed: DataFrame, batch_id: int) -> None:
        state = self.state
        valid, bad = ingest.split_valid(typed, ingest.feed_checks(typed))
        mb.write_batch(bad, f"{state}/quarantine", batch_id)
        wm = mb.watermark_before(spark, state, batch_id, self.delay)
        late = F.col("ts") < ntz(wm) if wm else F.lit(False)
        valid = valid.withColumn("_late", late)
        mb.write_batch(valid.where("_late").drop("_late"), f"{state}/late", batch_id)
        fresh = valid.where(~F.col("_late")).drop("_late").distinct()
        max_ts = valid.agg(F.max("ts")).first()[0]
        table = f"{state}/typed"
        if wm is None:
            written = mb.read_batches(spark, table, TYPED_BY_DATE, before=batch_id)
        else:
            # Rows at or after the watermark can only repeat rows of the days
            # from the watermark's day on: read those day folders alone.
            last = max(wm, max_ts or wm).date()
            written = (mb.read_days(spark, table, TYPED, "event_date", wm.date(), last)
                       .where((F.col("batch_id") < batch_id) & (F.col("ts") >= ntz(wm))))
        same = [fresh[c].eqNullSafe(written[c]) for c in tables.FEED_COLUMNS]
        new = fresh.join(written, same, "left_anti")
        mb.write_by_day(new.withColumn("event_date", F.to_date("ts")), table, batch_id, "event_date")
        mb.record_marks(spark, state, batch_id, {"feed": max_ts})


def run(spark: SparkSession, feed_dir: str, state: str, delay: dt.timedelta = DEFAULT_DELAY,
        available_now: bool = True, max_files_per_trigger: int = 1):
    """Start the ingest stream (checkpoint under ``state``)."""
    source = (spark.readStream.schema(tables.FEED_ACTIONS_RAW)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_dir))
    writer = (source.writeStream.foreachBatch(IngestBatch(state, delay))
              .option("checkpointLocation", f"{state}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def written_rows(spark: SparkSession, state: str) -> DataFrame:
    """The typed table written so far."""
    return mb.read_batches(spark, f"{state}/typed", TYPED_BY_DATE).select(*tables.FEED_COLUMNS)


def late_rows(spark: SparkSession, state: str) -> DataFrame:
    """Valid rows that arrived behind the watermark."""
    return mb.read_batches(spark, f"{state}/late", TYPED).select(*tables.FEED_COLUMNS)


def quarantined_rows(spark: SparkSession, state: str) -> DataFrame:
    """Invalid rows with the reason they failed."""
    return mb.read_batches(spark, f"{state}/quarantine", QUARANTINE).drop("batch_id")


def stream_ingest_feed(spark: SparkSession, feed_dir: str, state: str,
                       delay: dt.timedelta = DEFAULT_DELAY) -> DataFrame:
    """Ingest every feed file present now; return the typed table written."""
    run(spark, feed_dir, state, delay).awaitTermination()
    return written_rows(spark, state).withColumn("ts", F.col("ts").cast("timestamp"))
