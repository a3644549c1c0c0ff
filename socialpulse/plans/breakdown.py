"""What an alert was made of: the change of a metric by system, place, source and experiment arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.functions.expressions import bucket_15min, ratio
from socialpulse.plans import alerts, alerts_sql
from socialpulse.session import reliable
from socialpulse.sources import tables

DIMENSIONS = ("os", "country", "city", "source", "exp_group")
#: Metrics whose value is a sum over events; distinct users and rates don't add up over segments.
SUMMED = ("views", "likes", "messages")


def alerting_buckets(series: DataFrame) -> DataFrame:
    """Both buckets behind every alert of a summed metric: (metric, ts, bucket, later).

    ``bucket`` holds the events of the row at ``ts`` (``later``) or of the row before it in the
    series; for messages it is the messenger bucket carried to that row.
    """
    bucket = F.when(F.col("metric") == "messages", F.col("matched_ts")).otherwise(F.col("ts"))
    before = F.lag("bucket").over(Window.partitionBy("metric").orderBy("ts"))
    rows = series.where(F.col("metric").isin(*SUMMED)).withColumn("bucket", bucket).withColumn("before", before)
    alerting = alerts.judge(series, centered=False).where("is_alert").select("metric", "ts")
    both = F.array(F.struct("bucket", F.lit(True).alias("later")), F.struct(F.col("before").alias("bucket"), F.lit(False).alias("later")))
    return rows.join(alerting, ["metric", "ts"]).select("metric", "ts", F.inline(both)).where(F.col("bucket").isNotNull())


def segment_counts(feed: DataFrame, messages: DataFrame, buckets: DataFrame) -> DataFrame:
    """Events of the listed (metric, bucket) by segment of every dimension, in one pass over both tables.

    Only events of these buckets are kept, and they are summed before they are dealt to the
    dimensions.
    """
    own = [F.col(d).cast("string").alias(d) for d in DIMENSIONS]
    metric = F.when(F.col("action") == "view", "views").when(F.col("action") == "like", "likes")
    events = (feed.select(bucket_15min(F.col("ts")).alias("bucket"), metric.alias("metric"), *own)
              .unionByName(messages.select(bucket_15min(F.col("ts")).alias("bucket"), F.lit("messages").alias("metric"), *own)))
    totals = (events.join(buckets.select("metric", "bucket").distinct(), ["metric", "bucket"], "left_semi")
              .groupBy("metric", "bucket", *DIMENSIONS).agg(F.count("*").alias("n")))
    places = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in DIMENSIONS]))
    return (totals.select("metric", "bucket", "n", places)
            .groupBy("metric", "bucket", "dimension", "segment").agg(F.sum("n").alias("n")))


def breakdown_of(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each alert's change by segment; a null attribute is a segment of its own."""
    # Read three times below, and bounded by the time span: 96 buckets a day.
    series = reliable(alerts.aligned_series(alerts.feed_buckets(feed), alerts.message_buckets(messages)))
    buckets = reliable(alerting_buckets(series))

    def events(later: bool):
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.col("n"))), F.lit(0))

    parts = (segment_counts(feed, messages, buckets).join(buckets, ["metric", "bucket"])
             .groupBy("metric", "ts", "dimension", "segment").agg(events(True).alias("value"), events(False).alias("prev_value"))
             .withColumn("change", F.col("value") - F.col("prev_value")))
    total = F.sum("change").over(Window.partitionBy("metric", "ts", "dimension"))
    return parts.withColumn("share", ratio(F.col("change"), total))


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every alert in the history, which segments the jump or fall came from."""
    return breakdown_of(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir))


_EVENTS = " UNION ALL ".join(
    f"SELECT metric, bucket, '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment FROM e" for d in DIMENSIONS)

ALERT_BREAKDOWN_SQL = ("WITH " + alerts_sql.series_ctes("TRUE") + "," + alerts_sql.judged_ctes(False) + f""",
s AS (SELECT metric, ts, CASE WHEN metric = 'messages' THEN matched_ts ELSE ts END AS bucket,
             lag(CASE WHEN metric = 'messages' THEN matched_ts ELSE ts END) OVER (PARTITION BY metric ORDER BY ts) AS before
      FROM series),
a AS (SELECT s.* FROM s JOIN judged USING (metric, ts) WHERE is_alert AND metric IN ('views', 'likes', 'messages')),
e AS (SELECT action || 's' AS metric, time_bucket(INTERVAL '15 minutes', time) AS bucket, os, country, city, source, exp_group
      FROM feed_actions
      UNION ALL SELECT 'messages', time_bucket(INTERVAL '15 minutes', time), os, country, city, source, exp_group
      FROM message_actions),
l AS ({_EVENTS}),
p AS (SELECT a.metric, a.ts, l.dimension, l.segment, count(*) FILTER (WHERE l.bucket = a.bucket) AS value,
             count(*) FILTER (WHERE l.bucket = a.before) AS prev_value
      FROM a JOIN l ON l.metric = a.metric AND (l.bucket = a.bucket OR l.bucket = a.before) GROUP BY 1, 2, 3, 4)
SELECT *, value - prev_value AS change,
       (value - prev_value) / nullif(CAST(sum(value - prev_value) OVER (PARTITION BY metric, ts, dimension) AS DOUBLE), 0) AS share
FROM p
""")
