"""Audit of the stored daily summary against the events behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.plans.etl import COUNTERS, demographic_summary_of_days
from socialpulse.plans.etl_sql import summary_sql
from socialpulse.sources import tables

KEYS = ("event_date", "gender", "age", "os")


def audit_summary(stored: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day, how the ``stored`` summary rows compare with those computed from the events.

    Rows are matched by gender, age band and OS.  A key that was stored several times matches
    once, its other rows are ``extra``.  ``to_repair`` marks days with events whose stored rows
    are not exactly the computed ones; days without events can't be checked and are false.
    """
    again = F.row_number().over(Window.partitionBy(*KEYS).orderBy(*COUNTERS))
    computed = demographic_summary_of_days(feed, messages).withColumns({"again": F.lit(1), "counters": F.struct(*COUNTERS)})
    held = stored.select(*KEYS, again.alias("again"), F.struct(*COUNTERS).alias("counters"))
    both = held.alias("s").join(computed.alias("c"), [*KEYS, "again"], "full")
    in_s, in_c = F.col("s.counters").isNotNull(), F.col("c.counters").isNotNull()
    equal = F.col("s.counters").eqNullSafe(F.col("c.counters"))
    counts = both.groupBy("event_date").agg(
        F.count_if(in_s).alias("stored"), F.count_if(in_c).alias("computed"), F.count_if(in_s & in_c & equal).alias("same"),
        F.count_if(in_s & in_c & ~equal).alias("different"), F.count_if(in_c & ~in_s).alias("missing"),
        F.count_if(in_s & ~in_c).alias("extra"))
    day = F.to_date("ts").alias("event_date")
    days = feed.select(day).unionByName(messages.select(day)).distinct().withColumn("has_events", F.lit(True))
    return (counts.join(days, "event_date", "left")
            .select(*counts.columns, (F.col("has_events").isNotNull() & (F.col("different") + F.col("missing") + F.col("extra") > 0))
                    .alias("to_repair")))


def summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the summary history with the events and names the days to load or repair."""
    return audit_summary(tables.summary_history(spark, data_dir), tables.feed_actions(spark, data_dir),
                         tables.message_actions(spark, data_dir))


_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM c.{c}" for c in COUNTERS)

SUMMARY_AUDIT_SQL = f"""
WITH c AS ({summary_sql("TRUE")}),
j AS (SELECT coalesce(s.event_date, c.event_date) AS event_date, s.event_date IS NOT NULL AS in_s,
             c.event_date IS NOT NULL AS in_c, {_SAME} AS eq
      FROM summary_history s FULL JOIN c
        ON s.event_date = c.event_date AND s.gender = c.gender AND s.age = c.age AND s.os = c.os),
d AS (SELECT CAST(time AS DATE) AS day FROM feed_actions UNION SELECT CAST(time AS DATE) FROM message_actions)
SELECT event_date, count(*) FILTER (WHERE in_s) AS stored, count(*) FILTER (WHERE in_c) AS computed,
       count(*) FILTER (WHERE in_s AND in_c AND eq) AS same,
       count(*) FILTER (WHERE in_s AND in_c AND NOT eq) AS different,
       count(*) FILTER (WHERE in_c AND NOT in_s) AS missing, count(*) FILTER (WHERE in_s AND NOT in_c) AS extra,
       event_date IN (SELECT day FROM d) AND different + missing + extra > 0 AS to_repair
FROM j GROUP BY event_date
"""
