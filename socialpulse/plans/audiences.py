"""Who stays: retention of new users by how they arrived, and the weekly audience report.

Both first reduce the events to one row per user and day or week, so everything after that
follows the number of active users and not their activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.functions.expressions import ntz, ratio
from socialpulse.session import reliable
from socialpulse.sources import outbox, tables


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user and day with a feed row or a sent message, and the day's first source."""
    day = F.to_date("ts").alias("day")
    return (feed.select("user_id", day, "source").unionByName(messages.select("user_id", day, "source"))
            .where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("user_id", "day").agg(F.min("source").alias("source")))


def retention(active: DataFrame) -> DataFrame:
    """How many of each cohort (first day and its source) are active each number of days later."""
    own = Window.partitionBy("user_id")
    since = active.select(F.min("day").over(own).alias("cohort_day"), F.min_by("source", "day").over(own).alias("source"),
                          "day").withColumn("day_number", F.date_diff("day", "cohort_day"))
    counts = since.groupBy("cohort_day", "source", "day_number").agg(F.count("*").alias("active"))
    # Everyone is active on day 0, so its row holds the size of the cohort.
    size = F.max(F.when(F.col("day_number") == 0, F.col("active"))).over(Window.partitionBy("cohort_day", "source"))
    return (counts.withColumn("users", size)
            .select("cohort_day", "source", "day_number", "users", "active", ratio("active", "users").alias("retention")))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users who arrived through ads or by themselves come back on later days."""
    return retention(user_days(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)))


RETENTION_BY_SOURCE_SQL = """
WITH e AS (SELECT user_id, CAST(time AS DATE) AS day, source FROM feed_actions
           UNION ALL SELECT user_id, CAST(time AS DATE), source FROM message_actions),
f AS (SELECT user_id, min(day) AS cohort_day FROM e GROUP BY user_id),
c AS (SELECT user_id, cohort_day, min(source) AS source
      FROM e JOIN f USING (user_id) WHERE day = cohort_day GROUP BY user_id, cohort_day),
s AS (SELECT cohort_day, source, count(*) AS users FROM c GROUP BY cohort_day, source),
a AS (SELECT c.cohort_day, c.source, e.day - c.cohort_day AS day_number, count(DISTINCT user_id) AS active
      FROM c JOIN e USING (user_id) GROUP BY 1, 2, 3)
SELECT cohort_day, source, CAST(day_number AS INTEGER) AS day_number, users, active,
       CAST(active AS DOUBLE) / users AS retention
FROM a JOIN s USING (cohort_day, source)
"""


def audience_weeks(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per service and week: users active, and new, kept, returned and lost against the week before.

    Weeks are seven whole days; the latest ends the day before ``as_of``'s date.  A service's
    rows start with its first active week and leave no week out.
    """
    last = as_of.date() - dt.timedelta(days=7)
    # Weeks are numbered back from the latest, which is 0.
    week = -F.floor(F.date_diff(F.lit(as_of.date() - dt.timedelta(days=1)), F.to_date("ts")) / 7)
    services = [events.where((F.col("ts") < ntz(as_of.date())) & F.col("user_id").isNotNull())
                .select(F.lit(name).alias("service"), "user_id", week.alias("week"))
                for name, events in (("feed", feed), ("messenger", messages))]
    own = Window.partitionBy("service", "user_id").orderBy("week")
    weeks = services[0].unionByName(services[1]).distinct().select(
        "service", "week", F.lag("week").over(own).alias("before"), F.lead("week").over(own).alias("after"))
    following = F.col("week") + 1
    state = F.when(F.col("before").isNull(), "new").when(F.col("before") == F.col("week") - 1, "kept").otherwise("returned")
    gone = F.when((F.col("week") < 0) & ~F.col("after").eqNullSafe(following),
                  F.struct(following.alias("week"), F.lit("lost").alias("state")))
    states = weeks.select("service", F.inline(F.array_compact(F.array(F.struct("week", state.alias("state")), gone))))
    counts = states.groupBy("service", "week").agg(*[F.count_if(F.col("state") == s).alias(s)
                                                     for s in ("new", "kept", "returned", "lost")])
    every = (counts.groupBy("service").agg(F.min("week").alias("first"))
             .select("service", F.explode(F.sequence("first", F.lit(0).cast("long"))).alias("week")))
    filled = every.join(counts, ["service", "week"], "left").na.fill(0, ["new", "kept", "returned", "lost"])
    return filled.select("service", F.date_add(F.lit(last), (F.col("week") * 7).cast("int")).alias("week"),
                         (F.col("new") + F.col("kept") + F.col("returned")).alias("active"),
                         "new", "kept", "returned", "lost")


def weekly_text(weeks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One text with the latest week's figures of both services."""
    week = as_of.date() - dt.timedelta(days=7)
    latest = weeks.where(F.col("week") == F.lit(week))
    part = F.format_string("%s: %d active (%d new, %d kept, %d returned), %d lost", "service", "active", "new", "kept",
                           "returned", "lost")
    return latest.agg(F.concat(F.lit(f"Audience of the week from {week:%d-%m-%Y}. "), F.coalesce(
        F.nullif(F.array_join(F.array_sort(F.collect_list(part)), "; "), F.lit("")), F.lit("no active users"))).alias("text"))


def weekly_audience_report(spark: SparkSession, data_dir: str, outbox_path: str,
                           as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The scheduled weekly report: audiences of all weeks, the latest one published once."""
    weeks = reliable(audience_weeks(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir), as_of))
    outbox.publish_report(spark, outbox_path, weekly_text(weeks, as_of).select(
        F.lit("report").alias("kind"), ntz(as_of).alias("ts"), F.lit(None).cast("string").alias("metric"), "text"))
    return weeks


#: At the default ``as_of``, 2022-03-29.
AUDIENCE_WEEKS_SQL = """
WITH e AS (SELECT 'feed' AS service, user_id, CAST(time AS DATE) AS day FROM feed_actions
           UNION ALL SELECT 'messenger', user_id, CAST(time AS DATE) FROM message_actions),
u AS (SELECT DISTINCT service, user_id,
             DATE '2022-03-22' - CAST(7 * floor((DATE '2022-03-28' - day) / 7.0) AS INTEGER) AS week
      FROM e WHERE day < DATE '2022-03-29'),
w AS (SELECT DISTINCT service, CAST(unnest(generate_series(first, DATE '2022-03-22', INTERVAL 7 DAY)) AS DATE) AS week
      FROM (SELECT service, min(week) AS first FROM u GROUP BY service))
SELECT service, week, active, new, kept, active - new - kept AS returned, before - kept AS lost FROM (
SELECT service, week,
       (SELECT count(*) FROM u WHERE u.service = w.service AND u.week = w.week) AS active,
       (SELECT count(*) FROM u WHERE u.service = w.service AND u.week = w.week - 7) AS before,
       (SELECT count(*) FROM (SELECT service, user_id, min(week) AS first FROM u GROUP BY ALL) f
        WHERE f.service = w.service AND f.first = w.week) AS new,
       (SELECT count(*) FROM u JOIN u o ON o.service = u.service AND o.user_id = u.user_id AND o.week = u.week - 7
        WHERE u.service = w.service AND u.week = w.week) AS kept
FROM w)
"""
