"""Exactly-once bookkeeping for foreachBatch stream jobs.

Every attempt at a micro-batch writes its outputs to a new folder
``<table>/batch_id=<N>/attempt=<time>-<id>`` and deletes nothing.  Readers
keep the newest attempt of each batch: Spark starts batch N+1 only after an
attempt at N finished, and a replay of N recomputes the same rows, so the
newest attempt is complete and a batch never counts twice.  A batch records last (its marks) the largest
event time seen so far in each source, its own and every earlier batch's.  The
watermark of batch N is the smallest mark of batch N-1 minus the delay, so a
source whose files cover less time than another's loses no row; until every
source has delivered a row there is no watermark.  Spark's own watermark over
several sources follows the same rule.  Batch ids are consecutive, so batch N reads one small
file by its path, however long the stream has run.  Keeping the watermark
here lets a job route rows behind it to a late-rows output instead of
dropping them silently.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

MARKS = T.StructType([T.StructField("source", T.StringType()),
                      T.StructField("max_ts", T.TimestampNTZType())])

# Source name to the largest event time seen in it, None if it had no row yet.
Marks = dict[str, dt.datetime | None]


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def new_attempt() -> str:
    """A name for one attempt at a batch; later attempts sort after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def newest_attempts(df: DataFrame) -> DataFrame:
    """Rows of the newest attempt of each batch, without the attempt column.

    The choice looks at the partition columns only, one row per (batch,
    attempt) after a partial aggregate.  Its one row per batch is broadcast:
    a shuffle by batch would send all rows of a batch to one task.
    """
    newest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return (df.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi")
            .select(*[c for c in df.columns if c != "attempt"]))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt at batch ``batch_id`` of ``table``."""
    df.write.parquet(f"{batch_path(table, batch_id)}/attempt={new_attempt()}")


def read_batch(spark: SparkSession, table: str, batch_id: int,
               schema: T.StructType) -> DataFrame | None:
    """Batch ``batch_id`` of ``table``, read by its own path; None if it was never written."""
    full = T.StructType(list(schema.fields) + [T.StructField("attempt", T.StringType())])
    try:
        df = spark.read.schema(full).parquet(batch_path(table, batch_id))
        df.schema  # resolves the path now, so a missing batch is caught here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    newest = df.agg(F.max("attempt")).scalar()
    return df.where(F.col("attempt") == newest).drop("attempt")


def write_by_day(df: DataFrame, table: str, batch_id: int, day: str) -> None:
    """Write ``df`` as a new attempt at batch ``batch_id``, laid out ``<day>=D/batch_id=N``.

    Readers that need a few days read those day folders alone.
    """
    (df.withColumns({"batch_id": F.lit(batch_id).cast("long"),
                     "attempt": F.lit(new_attempt())})
     .write.mode("append").partitionBy(day, "batch_id", "attempt").parquet(table))


def read_days(spark: SparkSession, table: str, schema: T.StructType, day: str,
              first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the days in [first, last] of a ``write_by_day`` table, with ``day`` and batch_id.

    The bounds are a partition filter: folders of other days are not opened.
    """
    by_day = T.StructType(list(schema.fields) + [T.StructField(day, T.DateType())])
    return read_batches(spark, table, by_day, only=F.col(day).between(first, last))


def read_batches(spark: SparkSession, table: str, schema: T.StructType,
                 before: int | None = None, only: Column | None = None) -> DataFrame:
    """All batches of ``table`` (only those before ``before`` if given); empty if none yet.

    ``only`` is a condition on the partition columns.

    ``schema`` holds the data columns and any partition columns above
    batch_id (a ``write_by_day`` day); batch_id is added.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("attempt", T.StringType())])
    try:
        df = spark.read.schema(full).parquet(table)
        df.schema  # resolves the path now, so a missing table is caught here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full).drop("attempt")
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    if only is not None:
        df = df.where(only)
    return newest_attempts(df)


END_OF_INPUT = dt.datetime.max


def closed_path(state: str) -> str:
    """Folder of the outputs written when the input was declared finished."""
    return f"{state.rstrip('/')}/closed"


def is_closed(spark: SparkSession, state: str) -> bool:
    return read_batches(spark, f"{closed_path(state)}/marks", MARKS).limit(1).count() > 0


def watermark_before(spark: SparkSession, state: str, batch_id: int | None,
                     delay: dt.timedelta) -> dt.datetime | None:
    """Watermark in force for ``batch_id`` (after every batch if None).

    It follows from the marks of the earlier batches, or is the end of time
    once the input was declared finished.
    """
    if is_closed(spark, state):
        return END_OF_INPUT
    return watermark(marks_before(spark, state, batch_id), delay)


def watermark(marks: Marks, delay: dt.timedelta) -> dt.datetime | None:
    """The smallest mark minus ``delay``; None while any source has no mark."""
    if not marks or None in marks.values():
        return None
    return min(marks.values()) - delay


def advanced(marks: Marks, latest: Marks, idle: dt.timedelta | None = None) -> Marks:
    """``marks`` moved on to the event times in ``latest`` that are larger.

    A source that is silent must not hold up the others for ever: with ``idle`` no mark stays
    further than that behind the newest one.  Marks only grow, so the watermark never falls
    when the source comes back.
    """
    moved = {source: max([t for t in (marks.get(source), latest.get(source)) if t], default=None)
             for source in marks | latest}
    newest = max([t for t in moved.values() if t], default=None)
    if idle is None or newest is None:
        return moved
    return {source: max(t or newest - idle, newest - idle) for source, t in moved.items()}


def marks_before(spark: SparkSession, state: str, batch_id: int | None) -> Marks:
    """Each source's largest event time before ``batch_id`` (over all batches if None)."""
    if batch_id == 0:
        return {}
    if batch_id is not None:
        previous = read_batch(spark, f"{state}/marks", batch_id - 1, MARKS)
        if previous is not None:
            return {r.source: r.max_ts for r in previous.collect()}
    marks = read_batches(spark, f"{state}/marks", MARKS, before=batch_id)
    return {r.source: r.max_ts for r in marks.groupBy("source").agg(F.max("max_ts").alias("max_ts"))
            .collect()}


def last_batch(spark: SparkSession, state: str) -> int | None:
    """Id of the last batch that recorded its mark, None before the first."""
    return read_batches(spark, f"{state}/marks", MARKS).agg(F.max("batch_id")).first()[0]


def record_marks(spark: SparkSession, state: str, batch_id: int, latest: Marks,
                 idle: dt.timedelta | None = None) -> None:
    """Record each source's largest event time so far; written last, after the batch's outputs.

    ``latest`` has this batch's times, None for a source without rows.
    """
    marks = advanced(marks_before(spark, state, batch_id), latest, idle)
    write_batch(spark.createDataFrame(list(marks.items()), MARKS).coalesce(1), f"{state}/marks", batch_id)


def record_closed(spark: SparkSession, state: str) -> None:
    """Mark the input as finished; written last, after the closing outputs."""
    write_batch(spark.createDataFrame([(None, END_OF_INPUT)], MARKS).coalesce(1),
                f"{closed_path(state)}/marks", 0)
