"""How people use the app: visits of the day, and whether messages get answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.functions.expressions import ratio, seconds_between
from socialpulse.operators.ranking import exclusive_running_sum
from socialpulse.session import reliable
from socialpulse.sources import tables

PAUSE = dt.timedelta(minutes=30)
WAIT = dt.timedelta(hours=24)


def _numbered(rows: DataFrame, keys: list[str], first: str, last: str, pause: float) -> DataFrame:
    """Adds ``session``: within ``keys``, a row that begins at least ``pause`` after the one before starts a new one."""
    order = Window.partitionBy(*keys).orderBy(first, last)
    fresh = F.coalesce(seconds_between(F.lag(last).over(order), F.col(first)) >= pause, F.lit(True)).cast("int")
    return rows.withColumn("_fresh", fresh).withColumn("session", F.sum("_fresh").over(order)).drop("_fresh")


def _together(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition, in as many partitions as shuffles are set to have.

    A number that is given is kept, so small partitions aren't merged into a few that need much memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def sessions(feed: DataFrame, messages: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """One row per user and visit: first and last action, and the services it took in.

    Actions are first joined within each day and what is left, a few parts of visits a day,
    across days, so a user with most of the rows is spread over the days.  Repeated actions are
    dropped after the shuffle: few are repeated, and before it all rows of a task would be held.
    """
    apart = pause.total_seconds()
    actions = (feed.select("user_id", "ts", F.lit(True).alias("feed"))
               .unionByName(messages.select("user_id", "ts", F.lit(False).alias("feed")))
               .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("day", F.to_date("ts")))
    actions = (_together(actions, "user_id", "day").distinct()
               .select("user_id", "day", F.col("ts").alias("first"), F.col("ts").alias("last"),
                       "feed", (~F.col("feed")).alias("messenger")))
    used = [F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("feed").alias("feed"),
            F.bool_or("messenger").alias("messenger")]
    parts = _numbered(actions, ["user_id", "day"], "first", "last", apart).groupBy("user_id", "day", "session").agg(*used)
    return (_numbered(_together(parts.drop("session"), "user_id"), ["user_id"], "first", "last", apart)
            .groupBy("user_id", "session").agg(*used).drop("session"))


def sessions_by_day(visits: DataFrame) -> DataFrame:
    """Visits counted by the day of their first action."""
    both = F.col("feed") & F.col("messenger")
    return (visits.groupBy(F.to_date("first").alias("day"))
            .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("sessions"),
                 F.count_if(~F.col("messenger")).alias("feed_only"), F.count_if(~F.col("feed")).alias("messenger_only"),
                 F.count_if(both).alias("both"), F.sum(seconds_between(F.col("first"), F.col("last"))).alias("seconds"))
            .withColumn("seconds_per_user", ratio("seconds", "users")).drop("seconds"))


def app_sessions(spark: SparkSession, data_dir: str, pause: dt.timedelta = PAUSE) -> DataFrame:
    """How often and how long people use the app each day, in the feed, the messenger or both."""
    return sessions_by_day(sessions(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir), pause))


APP_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, time, 1 AS feed FROM feed_actions
           UNION ALL SELECT DISTINCT user_id, time, 0 FROM message_actions),
g AS (SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time, feed) AS before FROM e),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR time - before >= INTERVAL '30 minutes' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY time, feed ROWS UNBOUNDED PRECEDING) AS session FROM g),
s AS (SELECT user_id, min(time) AS first, max(time) AS last, min(feed) AS low, max(feed) AS high
      FROM n GROUP BY user_id, session)
SELECT CAST(first AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS sessions,
       count(*) FILTER (WHERE low = 1) AS feed_only, count(*) FILTER (WHERE high = 0) AS messenger_only,
       count(*) FILTER (WHERE low < high) AS both,
       sum(date_diff('microsecond', first, last)) / 1e6 / count(DISTINCT user_id) AS seconds_per_user
FROM s GROUP BY 1
"""


def answers(messages: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """One row per message to someone else: ``ts``, ``state`` and the ``seconds`` to its answer.

    The rows of a pair of users at one instant become one row, with the directions written in.
    Going back in time, the next message of either direction is then the last one seen.
    """
    latest = messages.agg(F.max("ts").alias("ts")).scalar()
    up = F.col("user_id") < F.col("receiver_id")
    instants = (messages.where((F.col("user_id") != F.col("receiver_id")) & F.col("ts").isNotNull())
                .groupBy(F.least("user_id", "receiver_id").alias("one"), F.greatest("user_id", "receiver_id").alias("other"), "ts")
                .agg(F.bool_or(up).alias("up"), F.bool_or(~up).alias("down")))
    later = Window.partitionBy("one", "other").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)

    def following(direction: str) -> Column:
        return F.last(F.when(F.col(direction), F.col("ts")), ignorenulls=True).over(later)

    known = instants.withColumns({"next_up": following("up"), "next_down": following("down")})
    sent = F.array_compact(F.array(F.when(F.col("up"), F.struct(F.col("next_down").alias("answer"))),
                                   F.when(F.col("down"), F.struct(F.col("next_up").alias("answer")))))
    most = wait.total_seconds()
    seconds = seconds_between(F.col("ts"), F.col("answer"))
    state = (F.when(seconds <= most, "answered").when(seconds_between(F.col("ts"), latest) < most, "pending")
             .otherwise("unanswered"))
    return (known.select("ts", F.inline(sent)).withColumn("state", state)
            .select("ts", "state", F.when(F.col("state") == "answered", seconds).alias("seconds")))


def medians(rows: DataFrame, by: str, value: str) -> DataFrame:
    """The exact median of each group, from counts of equal values and their running sums."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("n"))
    ranked = exclusive_running_sum(reliable(counts), value, F.col("n"), [by], "before", materialize=False)
    total = F.sum("n").over(Window.partitionBy(by))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("before") <= place) & (place < F.col("before") + F.col("n")), F.col(value)))

    return (ranked.withColumn("total", total).groupBy(by)
            .agg(((at(F.floor((F.col("total") - 1) / 2)) + at(F.floor(F.col("total") / 2))) / 2).alias("median")))


def answers_by_day(found: DataFrame) -> DataFrame:
    """Messages of each day by state, and the median time to an answer."""
    rows = reliable(found.withColumn("day", F.to_date("ts")))
    counts = rows.groupBy("day").agg(F.count("*").alias("messages"), *[F.count_if(F.col("state") == s).alias(s)
                                                                       for s in ("answered", "pending", "unanswered")])
    return (counts.join(medians(rows, "day", "seconds"), "day", "left")
            .select(*counts.columns, F.col("median").alias("median_seconds")))


def message_answers(spark: SparkSession, data_dir: str, wait: dt.timedelta = WAIT) -> DataFrame:
    """How many messages of each day get an answer, and how soon."""
    return answers_by_day(answers(tables.message_actions(spark, data_dir), wait))


MESSAGE_ANSWERS_SQL = """
WITH m AS (SELECT DISTINCT user_id, reciever_id, time FROM message_actions WHERE user_id <> reciever_id),
a AS (SELECT m.user_id, m.reciever_id, m.time, min(b.time) AS answer
      FROM m LEFT JOIN m b ON b.user_id = m.reciever_id AND b.reciever_id = m.user_id
        AND b.time > m.time AND b.time <= m.time + INTERVAL '24 hours'
      GROUP BY 1, 2, 3),
s AS (SELECT *, answer IS NULL AND time + INTERVAL '24 hours' > (SELECT max(time) FROM message_actions) AS waits FROM a)
SELECT CAST(time AS DATE) AS day, count(*) AS messages, count(answer) AS answered, count(*) FILTER (WHERE waits) AS pending,
       count(*) FILTER (WHERE answer IS NULL AND NOT waits) AS unanswered,
       median(date_diff('microsecond', time, answer) / 1e6) AS median_seconds
FROM s GROUP BY 1
"""
