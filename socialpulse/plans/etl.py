"""Daily ETL: per-user feed and messenger activity summed by gender, age band and OS.

The plan is ``user_feed_activity`` joined with ``user_message_activity`` on
(event_date, user_id), then one aggregate by the four summary keys.  Both
sides are reduced to one row per user before the join, so the shuffle carries
users, not events.  Every step works on a range of days at once, which is how
a backfill loads many days in one job.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.functions.expressions import age_band, count_action, on_days
from socialpulse.sources import summary_table, tables

COUNTERS = ("views", "likes", "messages_received", "messages_sent",
            "users_received", "users_sent")


def _on(df: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    if first is None and last is None:
        return df
    return df.where(on_days(F.col("ts"), first, last))


def feed_activity(feed: DataFrame, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    """Likes and views per (event_date, user_id, gender, age band, os); nulls are own groups."""
    return (_on(feed, first, last)
            .groupBy(F.to_date("ts").alias("event_date"), "user_id", "gender",
                     age_band(F.col("age")).alias("age"), "os")
            .agg(count_action("like").alias("likes"), count_action("view").alias("views")))


def message_activity(messages: DataFrame, first: dt.date | None = None,
                     last: dt.date | None = None) -> DataFrame:
    """Per (event_date, sender): messages and distinct contacts in both directions.

    Received columns are null for a sender who received nothing that day.
    """
    day = _on(messages, first, last).withColumn("event_date", F.to_date("ts"))
    sent = (day.groupBy("event_date", "user_id")
            .agg(F.count("*").alias("messages_sent"),
                 F.count_distinct("receiver_id").alias("users_sent")))
    received = (day.groupBy("event_date", F.col("receiver_id").alias("user_id"))
                .agg(F.count("*").alias("messages_received"),
                     F.count_distinct("user_id").alias("users_received")))
    return sent.join(received, ["event_date", "user_id"], "left")


def summarize(paired: DataFrame) -> DataFrame:
    """Sum the six counters by (event_date, gender, age, os); null gender or os is dropped."""
    keyed = paired.where(F.col("gender").isNotNull() & F.col("os").isNotNull())
    return (keyed.groupBy("event_date", F.col("gender").cast("long").alias("gender"),
                          "age", "os")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS])
            .select(*tables.SUMMARY_COLUMNS))


def demographic_summary_of_days(feed: DataFrame, messages: DataFrame,
                                first: dt.date | None = None,
                                last: dt.date | None = None) -> DataFrame:
    """The summary rows of every day in [first, last], for users active in both services.

    users_received and users_sent are sums of per-user distinct counts, not
    distinct people.
    """
    paired = feed_activity(feed, first, last).join(
        message_activity(messages, first, last), ["event_date", "user_id"], "inner")
    return summarize(paired)


def demographic_summary_as_written_of_days(feed: DataFrame, messages: DataFrame,
                                           first: dt.date | None = None,
                                           last: dt.date | None = None) -> DataFrame:
    """The summary as the original job computes it.

    Sent messages are grouped by sender *and receiver* (and the sender's
    attributes), so every (sender, receiver) pair is its own row with one
    distinct contact; the received side counts one distinct sender per
    receiver because the receiver id is aliased as user_id before counting.
    Joining feed rows to these pair rows repeats a user's views, likes and
    received counts once per receiver.
    """
    day = _on(messages, first, last).withColumn("event_date", F.to_date("ts"))
    pairs = (day.groupBy("event_date", "user_id", "receiver_id", "gender", "age", "os")
             .agg(F.count("receiver_id").alias("messages_sent"),
                  F.count_distinct("receiver_id").alias("users_sent"))
             .select("event_date", "user_id", "messages_sent", "users_sent"))
    received = (day.groupBy("event_date", F.col("receiver_id").alias("user_id"))
                .agg(F.count("receiver_id").alias("messages_received"))
                .withColumn("users_received", F.lit(1).cast("long")))
    per_pair = pairs.join(received, ["event_date", "user_id"], "left")
    paired = feed_activity(feed, first, last).join(per_pair, ["event_date", "user_id"], "inner")
    return summarize(paired)


def _day(as_of: dt.datetime, day: dt.date | None) -> dt.date:
    return day or params.previous_day(as_of)


def user_feed_activity(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = params.DEFAULT_AS_OF,
                       day: dt.date | None = None) -> DataFrame:
    """Per user and demographic group, the likes and views of one day."""
    d = _day(as_of, day)
    return feed_activity(tables.feed_actions(spark, data_dir), d, d).select(
        "event_date", "user_id", "gender", "age", "os", "likes", "views")


def user_message_activity(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = params.DEFAULT_AS_OF,
                          day: dt.date | None = None) -> DataFrame:
    """Per sender, one day's messages and distinct contacts in each direction."""
    d = _day(as_of, day)
    return message_activity(tables.message_actions(spark, data_dir), d, d).select(
        "user_id", "messages_sent", "users_sent", "messages_received", "users_received")


def demographic_summary(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = params.DEFAULT_AS_OF,
                        day: dt.date | None = None) -> DataFrame:
    """One day's activity by gender, age band and OS, for users active in both services."""
    d = _day(as_of, day)
    return demographic_summary_of_days(tables.feed_actions(spark, data_dir),
                                       tables.message_actions(spark, data_dir), d, d)


def demographic_summary_as_written(spark: SparkSession, data_dir: str,
                                   as_of: dt.datetime = params.DEFAULT_AS_OF,
                                   day: dt.date | None = None) -> DataFrame:
    """One day's summary with the original fan-out by receiver kept."""
    d = _day(as_of, day)
    return demographic_summary_as_written_of_days(tables.feed_actions(spark, data_dir),
                                                  tables.message_actions(spark, data_dir), d, d)


def user_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (user_id, age) of the feed with the summary's age band."""
    return (tables.feed_actions(spark, data_dir).select("user_id", "age").distinct()
            .select("user_id", "age", age_band(F.col("age")).alias("age_band")))


def hll_log_k(relative_error: float) -> int:
    """Sketch size for a relative standard error (HLL error is about 1.04 / sqrt(K)).

    At least 2**10 slots, with which counts up to 50 come out exact.  An error that the
    largest sketch cannot reach is refused.
    """
    log_k = math.ceil(math.log2((1.04 / relative_error) ** 2))
    if log_k > 21:
        raise ValueError(f"a relative error of {relative_error} needs more than 2**21 slots")
    return max(10, log_k)


def contacts_per_sender(messages: DataFrame, day: dt.date,
                        relative_error: float = 0.02) -> DataFrame:
    """Messages sent on ``day`` per sender and an HLL estimate of distinct receivers.

    The sketch keeps exact coupons while a sender has few receivers, so
    small counts come out exact; the estimate is capped by messages_sent.
    """
    per_sender = (messages.where(on_days(F.col("ts"), day, day)).groupBy("user_id")
                  .agg(F.count("*").alias("messages_sent"),
                       F.hll_sketch_agg("receiver_id", hll_log_k(relative_error)).alias("sk")))
    return per_sender.select(
        "user_id", "messages_sent",
        F.least(F.hll_sketch_estimate("sk"), F.col("messages_sent")).alias("users_sent"))


def approx_contacts_per_sender(spark: SparkSession, data_dir: str,
                               as_of: dt.datetime = params.DEFAULT_AS_OF,
                               day: dt.date | None = None,
                               relative_error: float = 0.02) -> DataFrame:
    """Per sender, messages sent on a day and an approximate count of distinct receivers."""
    return contacts_per_sender(tables.message_actions(spark, data_dir),
                               _day(as_of, day), relative_error)


def summary_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days the summary table holds, with row counts and summed views."""
    return summary_table.loaded_days(tables.summary_history(spark, data_dir))


def load_day(spark: SparkSession, data_dir: str, table_path: str,
             as_of: dt.datetime = params.DEFAULT_AS_OF, day: dt.date | None = None) -> DataFrame:
    """The scheduled daily load: append one day's summary unless that day has any row.

    Creates the table if absent and returns its full contents after the run.
    """
    d = _day(as_of, day)
    return backfill(spark, data_dir, table_path, d, d)


def summary_of_ranges(feed: DataFrame, messages: DataFrame,
                      ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The summary rows of the days in any of ``ranges``; events of other days are not read."""
    wanted = reduce(or_, [on_days(F.col("ts"), first, last) for first, last in ranges])
    return demographic_summary_of_days(feed.where(wanted), messages.where(wanted))


def backfill(spark: SparkSession, data_dir: str, table_path: str,
             first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Load every day of [first, last] (default: all event days) that has no row yet.

    All missing days are computed in one plan, which reads only their events, and
    appended in one commit.
    """
    summary_table.create_summary_table(spark, table_path)
    feed = tables.feed_actions(spark, data_dir)
    if first is None or last is None:
        # Only days with feed events can have rows.
        begin, end = feed.agg(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).first()
        first, last = first or begin, last or end
    missing = (summary_table.missing_ranges(spark, table_path, first, last)
               if first and last else [])
    if missing:
        summary_table.append_missing_days(spark, table_path, summary_of_ranges(
            feed, tables.message_actions(spark, data_dir), missing))
    return summary_table.read_summary_table(spark, table_path)


def repair(spark: SparkSession, data_dir: str, table_path: str,
           days: list[dt.date]) -> DataFrame:
    """Recompute the listed days and replace their rows; other days stay as they are."""
    # Each listed day is a range of its own, so that events between them are not read.
    rows = summary_of_ranges(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir),
                             [(day, day) for day in sorted(set(days))])
    summary_table.replace_days(spark, table_path, rows, days)
    return summary_table.read_summary_table(spark, table_path)
