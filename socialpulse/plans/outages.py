"""Outages: stretches of 15-minute buckets in which a service recorded nothing at all.

The alert rules judge buckets that have rows, so they never see an empty one.  Events are
reduced to one row count per bucket; gaps are then the jumps between neighbouring buckets,
and what is usual at that time of day is read from running totals of these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.functions.expressions import BUCKET_MINUTES, bucket_15min, seconds_between
from socialpulse.operators.asof import asof_join
from socialpulse.session import reliable
from socialpulse.sources import tables

#: An outage is told from a quiet night by the same hours of this many days before.
DAYS = 7


def bucket_totals(events: DataFrame, service: str) -> DataFrame:
    """Rows of each bucket that has any, and of all buckets up to it (``upto``)."""
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # 96 rows a day at most, so one task orders them.
    return (events.where(F.col("ts").isNotNull()).groupBy(bucket_15min(F.col("ts")).alias("bucket"))
            .agg(F.count("*").alias("rows"))
            .select(F.lit(service).alias("service"), "bucket", F.sum("rows").over(order).alias("upto")))


def gaps(totals: DataFrame) -> DataFrame:
    """The runs of empty buckets between two buckets with rows, each as long as it can be."""
    width = F.expr(f"INTERVAL {BUCKET_MINUTES} MINUTES")
    after = F.lead("bucket").over(Window.partitionBy("service").orderBy("bucket"))
    seconds = seconds_between(F.col("gap_start"), F.col("gap_end"))
    return (totals.select("service", (F.col("bucket") + width).alias("gap_start"), after.alias("gap_end"))
            .where(F.col("gap_end") > F.col("gap_start"))
            .withColumn("buckets", (seconds / (60 * BUCKET_MINUTES)).cast("long")))


def with_usual_rows(found: DataFrame, totals: DataFrame, days: int = DAYS) -> DataFrame:
    """Adds ``usual_rows``: the mean row count of the same span on each of the ``days`` before.

    A span's count is the difference of two running totals, looked up by an as-of join, so
    neither events nor empty buckets are listed.
    """
    ends = F.array(*[F.struct((F.col(end) - F.expr(f"INTERVAL {day} DAYS") - F.expr(f"INTERVAL {BUCKET_MINUTES} MINUTES"))
                              .alias("bucket"), F.lit(sign).alias("sign"))
                     for day in range(1, days + 1) for end, sign in (("gap_end", 1), ("gap_start", -1))])
    looked_up = asof_join(found.select("*", F.inline(ends)), totals, on="bucket", by=["service"], matched="known")
    return looked_up.groupBy("service", "gap_start", "gap_end", "buckets").agg(
        (F.sum(F.col("sign") * F.coalesce("upto", F.lit(0))) / F.lit(float(days))).alias("usual_rows"))


def outages_of(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The gaps of both services with the rows usual in their hours."""
    totals = reliable(bucket_totals(feed, "feed").unionByName(bucket_totals(messages, "messenger")))
    return with_usual_rows(gaps(totals), totals)


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of empty 15-minute buckets of the feed and the messenger."""
    return outages_of(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir))


OUTAGE_WINDOWS_SQL = """
WITH e AS (SELECT 'feed' AS service, time FROM feed_actions
           UNION ALL SELECT 'messenger', time FROM message_actions),
b AS (SELECT DISTINCT service, time_bucket(INTERVAL '15 minutes', time) AS bucket FROM e),
g AS (SELECT service, bucket + INTERVAL '15 minutes' AS gap_start,
             lead(bucket) OVER (PARTITION BY service ORDER BY bucket) AS gap_end FROM b)
SELECT service, gap_start, gap_end,
       CAST(date_diff('minute', gap_start, gap_end) // 15 AS BIGINT) AS buckets,
       (SELECT count(*) FROM e, range(1, 8) AS d(day)
        WHERE e.service = g.service AND e.time >= gap_start - INTERVAL '1 day' * day
          AND e.time < gap_end - INTERVAL '1 day' * day) / 7.0 AS usual_rows
FROM g WHERE gap_end > gap_start
"""
