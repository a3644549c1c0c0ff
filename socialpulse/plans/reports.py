"""Daily KPI reports over the feed and messenger event tables.

Each report is one lazy plan.  Filters are raw ``ts`` ranges so they reach the
Parquet scan; distinct counts are exact and are planned by Spark as a
two-level aggregate (user ids are combined map-side first), so a heavy user
or a viral post never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.functions.expressions import (
    change_label, count_action, ntz, on_days, ratio, relative_drop)
from socialpulse.sources import tables

DAY = dt.timedelta(days=1)


def _kpi_columns() -> list:
    return [F.count_distinct("user_id").alias("dau"),
            count_action("view").alias("views"),
            count_action("like").alias("likes")]


def kpis_of_day(feed: DataFrame, day: dt.date) -> DataFrame:
    """One row of feed KPIs for ``day``: dau, views, likes, ctr (0s and null ctr if empty)."""
    return (feed.where(on_days(F.col("ts"), day, day))
            .agg(*_kpi_columns())
            .select(F.lit(day).alias("day"), "dau", "views", "likes",
                    ratio("likes", "views").alias("ctr")))


def kpis_by_day(feed: DataFrame, first: dt.date | None = None,
                last: dt.date | None = None) -> DataFrame:
    """Feed KPIs per calendar day in [first, last] (all days if unbounded)."""
    if first is not None or last is not None:
        feed = feed.where(on_days(F.col("ts"), first, last))
    return (feed.groupBy(F.to_date("ts").alias("day"))
            .agg(*_kpi_columns())
            .withColumn("ctr", ratio("likes", "views")))


def week_before(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """The seven whole days before ``as_of``'s date."""
    return as_of.date() - 7 * DAY, as_of.date() - DAY


KPI_METRICS = ("dau", "views", "likes", "ctr")


def kpis_long(kpis: DataFrame) -> DataFrame:
    """Daily KPI rows as long rows (day, metric, value), a null ctr kept as a null value."""
    return (kpis.select("day", *[F.col(m).cast("double") for m in KPI_METRICS])
            .unpivot("day", list(KPI_METRICS), "metric", "value"))


def feed_report_chart_series(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The seven-day feed KPI series behind the feed report's charts, one row per day and metric."""
    first, last = week_before(as_of)
    return kpis_long(kpis_by_day(tables.feed_actions(spark, data_dir), first, last))


def feed_kpis_day(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's feed KPIs: active users, views, likes and like-through rate."""
    return kpis_of_day(tables.feed_actions(spark, data_dir), params.previous_day(as_of))


def feed_kpis_week(spark: SparkSession, data_dir: str,
                   as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Feed KPIs for each of the seven whole days before ``as_of`` (days with rows only)."""
    first, last = week_before(as_of)
    return (kpis_by_day(tables.feed_actions(spark, data_dir), first, last)
            .select("day", "dau", "views", "likes", "ctr").orderBy("day"))


def _dau_by_day(events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Distinct users and rows per day, for the given days only."""
    return (events.where(on_days(F.col("ts"), min(days), max(days)))
            .withColumn("day", F.to_date("ts"))
            .where(F.col("day").isin(days))
            .groupBy("day")
            .agg(F.count_distinct("user_id").alias("dau"), F.count("*").alias("rows")))


def _service_row(per_day: DataFrame, service: str, day: dt.date,
                 lags: tuple[int, int], with_messages: bool) -> DataFrame:
    def at(d: dt.date, column: str):
        return F.coalesce(F.max(F.when(F.col("day") == F.lit(d), F.col(column))), F.lit(0))

    row = per_day.agg(at(day, "dau").alias("dau"),
                      at(day - lags[0] * DAY, "dau").alias("dau_day"),
                      at(day - lags[1] * DAY, "dau").alias("dau_week"),
                      at(day, "rows").alias("rows"))
    drop_day = relative_drop(F.col("dau"), F.col("dau_day"))
    drop_week = relative_drop(F.col("dau"), F.col("dau_week"))
    return row.select(
        F.lit(service).alias("service"), F.col("dau").cast("long").alias("dau"),
        drop_day.alias("drop_day"), drop_week.alias("drop_week"),
        change_label(drop_day).alias("label_day"), change_label(drop_week).alias("label_week"),
        (F.col("rows") if with_messages else F.lit(None)).cast("long").alias("messages"))


def service_changes_of_day(feed: DataFrame, messages: DataFrame, day: dt.date,
                           lags: tuple[int, int] = (1, 6)) -> DataFrame:
    """Active users of ``day`` per service against ``lags`` days earlier, plus messages.

    "A week ago" is six days before the reported day by default, as the
    daily report has always compared.
    """
    days = [day, day - lags[0] * DAY, day - lags[1] * DAY]
    feed_row = _service_row(_dau_by_day(feed, days), "feed", day, lags, False)
    msg_row = _service_row(_dau_by_day(messages, days), "messenger", day, lags, True)
    return feed_row.unionByName(msg_row)


def service_changes(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's active users per service with day and week changes, and messages sent."""
    return service_changes_of_day(tables.feed_actions(spark, data_dir),
                                  tables.message_actions(spark, data_dir),
                                  params.previous_day(as_of))


def ever_senders(messages: DataFrame) -> DataFrame:
    """Every user id that has sent a message at any time (one row each)."""
    return messages.select("user_id").distinct()


def with_sender_flag(users: DataFrame, messages: DataFrame) -> DataFrame:
    """``users`` rows with ``_sends``: whether the user ever sent a message.

    A left join to the distinct senders, so each user row is read once and
    both "all users" and "users who never sent" come from one aggregate.
    """
    senders = ever_senders(messages).where(F.col("user_id").isNotNull()) \
        .withColumn("_sender", F.lit(True))
    return users.join(senders, "user_id", "left") \
        .withColumn("_sends", F.coalesce(F.col("_sender"), F.lit(False))).drop("_sender")


def audience_of_days(feed: DataFrame, messages: DataFrame, first: dt.date,
                     last: dt.date) -> DataFrame:
    """Per day: all feed users, feed users who never sent a message, and senders, as long rows."""
    feed_users = (feed.where(on_days(F.col("ts"), first, last))
                  .select(F.to_date("ts").alias("day"), "user_id").distinct())
    feed_series = (with_sender_flag(feed_users, messages).groupBy("day")
                   .agg(F.count("user_id").alias("feed_all"),
                        F.count_if(F.col("user_id").isNotNull() & ~F.col("_sends"))
                        .alias("feed_only"))
                   .unpivot("day", ["feed_all", "feed_only"], "variable", "value")
                   # A day whose feed users all sent messages has no feed_only row.
                   .where((F.col("variable") != "feed_only") | (F.col("value") > 0)))
    senders = (messages.where(on_days(F.col("ts"), first, last))
               .groupBy(F.to_date("ts").alias("day"))
               .agg(F.count_distinct("user_id").alias("value"))
               .select("day", F.lit("message").alias("variable"), "value"))
    return feed_series.unionByName(senders)


def audience_by_day(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Seven daily audiences: all feed users, feed-only users and senders."""
    first, last = week_before(as_of)
    return audience_of_days(tables.feed_actions(spark, data_dir),
                            tables.message_actions(spark, data_dir), first, last)


def top_posts_of_days(feed: DataFrame, first: dt.date, last: dt.date,
                      k: int = 100) -> DataFrame:
    """The ``k`` most viewed posts of [first, last], ties broken by smaller post_id."""
    per_post = (feed.where(on_days(F.col("ts"), first, last))
                .groupBy("post_id")
                .agg(count_action("view").alias("views"), count_action("like").alias("likes"),
                     F.count_distinct("user_id").alias("reach")))
    top = per_post.orderBy(F.desc("views"), F.asc("post_id")).limit(k)
    # The window runs over at most k rows, after the top-k cut.
    rank = F.row_number().over(Window.orderBy(F.desc("views"), F.asc("post_id")))
    return top.select(rank.cast("int").alias("rank"), "post_id", "views", "likes",
                      ratio("likes", "views").alias("ctr"), "reach")


def top_posts(spark: SparkSession, data_dir: str,
              as_of: dt.datetime = params.DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The week's ``k`` most viewed posts with views, likes, ctr and reach."""
    first, last = week_before(as_of)
    return top_posts_of_days(tables.feed_actions(spark, data_dir), first, last, k)


def feed_only_users_of_day(feed: DataFrame, messages: DataFrame, day: dt.date) -> DataFrame:
    """Users with feed rows on ``day`` who never sent a message, with their views and likes."""
    per_user = (feed.where(on_days(F.col("ts"), day, day)).groupBy("user_id")
                .agg(count_action("view").alias("views"), count_action("like").alias("likes")))
    return per_user.join(ever_senders(messages), "user_id", "left_anti") \
                   .select("user_id", "views", "likes")


def feed_only_users_day(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = params.DEFAULT_AS_OF,
                        day: dt.date | None = None) -> DataFrame:
    """Yesterday's feed users who have never sent a message."""
    return feed_only_users_of_day(tables.feed_actions(spark, data_dir),
                                  tables.message_actions(spark, data_dir),
                                  day or params.previous_day(as_of))


def feed_users_who_message_of_day(feed: DataFrame, messages: DataFrame,
                                  day: dt.date) -> DataFrame:
    """How many of ``day``'s feed users ever sent a message and how many did not."""
    users = feed.where(on_days(F.col("ts"), day, day)).select("user_id").distinct()
    flagged = users.join(ever_senders(messages).withColumn("is_sender", F.lit(True)),
                         "user_id", "left")
    return (flagged.agg(F.count("*").alias("feed_users"),
                        F.count_if(F.col("is_sender").isNotNull()).alias("senders"))
            .select(F.lit(day).alias("day"), "feed_users", "senders",
                    (F.col("feed_users") - F.col("senders")).alias("feed_only")))


def feed_users_who_message(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime = params.DEFAULT_AS_OF,
                           day: dt.date | None = None) -> DataFrame:
    """Yesterday's feed users split into those who ever sent a message and the rest."""
    return feed_users_who_message_of_day(tables.feed_actions(spark, data_dir),
                                         tables.message_actions(spark, data_dir),
                                         day or params.previous_day(as_of))


def service_metrics_by_day(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed and messenger KPIs side by side for every day with any row.

    The feed is reduced to one row per (day, user), flagged by whether the
    user ever sent a message, and every feed column comes from one aggregate
    of those rows, so the feed is scanned and shuffled once.  Messages are
    read twice: per (day, sender) and as the distinct senders.
    """
    feed_users = (feed.groupBy(F.to_date("ts").alias("day"), "user_id")
                  .agg(count_action("view").alias("views"), count_action("like").alias("likes")))
    msg_users = (messages.groupBy(F.to_date("ts").alias("day"), "user_id")
                 .agg(F.count("*").alias("messages")))
    feed_day = with_sender_flag(feed_users, messages).groupBy("day").agg(
        F.count("user_id").alias("dau_feed"), F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.count_if(F.col("user_id").isNotNull() & ~F.col("_sends")).alias("feed_only"))
    msg_day = msg_users.groupBy("day").agg(
        F.count("user_id").alias("senders"), F.sum("messages").alias("messages"))
    joined = feed_day.join(msg_day, "day", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "day",
        F.coalesce("dau_feed", zero).alias("dau_feed"),
        F.coalesce("views", zero).alias("views"),
        F.coalesce("likes", zero).alias("likes"),
        ratio(F.coalesce("likes", zero), F.coalesce("views", zero)).alias("ctr"),
        F.coalesce("senders", zero).alias("senders"),
        F.coalesce("messages", zero).alias("messages"),
        F.coalesce("feed_only", zero).alias("feed_only"))


def daily_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of history with feed and messenger KPIs side by side."""
    return service_metrics_by_day(tables.feed_actions(spark, data_dir),
                                  tables.message_actions(spark, data_dir))
