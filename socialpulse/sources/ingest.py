"""Ingest raw event files: declared schema, renamed columns, quarantine, dedupe.

Invalid rows are never dropped silently: they go to a quarantine table with
the reason, so output rows plus quarantined rows always equal input rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.session import job_folder
from socialpulse.sources import tables

FEED_ACTIONS_VALUES = ("view", "like")


def feed_checks(df: DataFrame) -> list[tuple[Column, str]]:
    """(failing condition, reason) pairs for typed feed rows."""
    return [(F.col("user_id").isNull(), "user_id is null"),
            (F.col("post_id").isNull(), "post_id is null"),
            (F.col("ts").isNull(), "time is null"),
            (F.col("action").isNull() | ~F.col("action").isin(*FEED_ACTIONS_VALUES),
             "action is not 'view' or 'like'")]


def message_checks(df: DataFrame) -> list[tuple[Column, str]]:
    """(failing condition, reason) pairs for typed message rows."""
    return [(F.col("user_id").isNull(), "user_id is null"),
            (F.col("receiver_id").isNull(), "reciever_id is null"),
            (F.col("ts").isNull(), "time is null")]


def with_reason(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """Add ``reason``: every failing check, joined by '; ', or null for a valid row."""
    reason = F.concat_ws("; ", *[F.when(cond, F.lit(text)) for cond, text in checks])
    return df.withColumn("reason", F.when(reason != "", reason))


def split_valid(df: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a reason)."""
    marked = with_reason(df, checks)
    valid = marked.where(F.col("reason").isNull()).drop("reason")
    bad = marked.where(F.col("reason").isNotNull())
    return valid, bad


def by_event_date(rows: DataFrame) -> DataFrameWriter:
    """A writer of typed ``rows`` split by event date.

    The rows of a date are first brought together, in several parts if they are many.  So no task
    sorts a whole file of the input by date, and each date has few files.
    """
    return (rows.withColumn("event_date", F.to_date("ts")).hint("rebalance", "event_date")
            .write.partitionBy("event_date"))


def write_typed(valid: DataFrame, bad: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed table partitioned by event date, and the quarantine table.

    Both must not exist yet: the job fails rather than replace earlier output.
    """
    typed_path, quarantine_path = f"{out_dir}/typed", f"{out_dir}/quarantine"
    by_event_date(valid).parquet(typed_path)
    bad.write.parquet(quarantine_path)
    return typed_path, quarantine_path


def _ingest(spark: SparkSession, raw: DataFrame, typed: DataFrame, checks, columns,
            out_dir: str) -> DataFrame:
    valid, bad = split_valid(typed, checks(typed))
    typed_path, _ = write_typed(valid, bad, out_dir)
    # The declared schema, as a table without valid rows has no file to infer one from.
    return spark.read.schema(typed.schema).parquet(typed_path).select(*columns)


def ingest_feed_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and rename raw feed rows, write them by event date, return the written rows.

    ``out_dir`` defaults to a fresh folder under the shared checkpoint folder.
    """
    out_dir = out_dir or job_folder(spark, "ingest_feed_actions")
    raw = tables.read_raw(spark, data_dir, "feed_actions")
    return _ingest(spark, raw, tables.typed_feed(raw), feed_checks, tables.FEED_COLUMNS, out_dir)


def ingest_message_actions(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Validate and rename raw message rows, write them by event date, return the written rows.

    ``out_dir`` defaults to a fresh folder under the shared checkpoint folder.
    """
    out_dir = out_dir or job_folder(spark, "ingest_message_actions")
    raw = tables.read_raw(spark, data_dir, "message_actions")
    return _ingest(spark, raw, tables.typed_messages(raw), message_checks,
                   tables.MESSAGE_COLUMNS, out_dir)


def store_feed(spark: SparkSession, data_dir: str, table: str, path: str | None = None) -> None:
    """Store the valid, typed feed rows as the catalog's ``table``, split by ``event_date``.

    The files go to ``path``, by default a fresh folder under the shared checkpoint folder.
    Fails if there is such a table already.
    """
    valid, _ = split_valid(feed := tables.feed_actions(spark, data_dir), feed_checks(feed))
    (by_event_date(valid).format("parquet")
     .option("path", path or job_folder(spark, "stored_feed")).saveAsTable(table))


def stored_feed_days(spark: SparkSession, table: str, first: dt.date | None = None,
                     last: dt.date | None = None) -> DataFrame:
    """The stored feed rows of the days from ``first`` to ``last``, both included.

    With neither given the range is the default week; with one given the other side is open.
    The condition is on the partition column, so files of other days are never opened.
    """
    if first is None and last is None:
        first, last = params.STORED_FIRST_DAY, params.STORED_LAST_DAY
    day = F.col("event_date")
    inside = [c for c in (first and day >= F.lit(first), last and day <= F.lit(last)) if c is not None]
    return spark.table(table).where(reduce(and_, inside)).select(*tables.FEED_COLUMNS, "event_date")


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both event tables that ingest sets aside, with the reason each failed.

    Long rows (source, reason, user_id, target_id, action, ts): target_id is
    the post of a feed row or the receiver of a message, action is null for
    messages.  Computed from the raw tables without writing anything, so the
    rule "written plus quarantined equals input" can be checked on its own.
    """
    feed = tables.typed_feed(tables.read_raw(spark, data_dir, "feed_actions"))
    _, bad_feed = split_valid(feed, feed_checks(feed))
    messages = tables.typed_messages(tables.read_raw(spark, data_dir, "message_actions"))
    _, bad_messages = split_valid(messages, message_checks(messages))
    return (bad_feed.select(F.lit("feed_actions").alias("source"), "reason", "user_id",
                            F.col("post_id").alias("target_id"), "action", "ts")
            .unionByName(bad_messages.select(
                F.lit("message_actions").alias("source"), "reason", "user_id",
                F.col("receiver_id").alias("target_id"),
                F.lit(None).cast("string").alias("action"), "ts")))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the feed and message ingest set aside, each with its reason."""
    return quarantined_rows(spark, data_dir)


def count_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal, text exact) with ``copies``, its multiplicity.

    Few rows have copies, so counting before the shuffle would only hold all rows of a task in
    memory.  Equal rows are brought together first and counted there.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count("*").alias("copies"))


def dedupe_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated deliveries of feed events into one row each, counting copies."""
    return count_copies(tables.feed_actions(spark, data_dir))


def dedupe_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated deliveries of messages into one row each, counting copies."""
    return count_copies(tables.message_actions(spark, data_dir))
