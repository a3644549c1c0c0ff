"""Ad-hoc SQL over the event tables and the small tables kept beside them.

Analysts keep writing SQL against the tables under their source names and
columns (``feed_actions.time``, ``message_actions.reciever_id``).  The tables
are registered as temporary views and the text runs through Spark SQL, with
named parameters bound by Spark (``:name``), never pasted into the text.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from socialpulse.sources import tables

# Feed audience and engagement by acquisition source and OS since a day.
ENGAGEMENT_BY_SOURCE = """
SELECT source, os,
       count(DISTINCT user_id) AS users,
       count_if(action = 'view') AS views,
       count_if(action = 'like') AS likes,
       try_divide(count_if(action = 'like'), count_if(action = 'view')) AS ctr
FROM feed_actions
WHERE time >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY source, os
"""


# What was loaded, published and running on each day that has a summary or a message.
LOADED_PUBLISHED_RUNNING = """
WITH loaded AS (
  SELECT event_date AS day, sum(views) AS summary_views FROM summary_history GROUP BY event_date
), published AS (
  SELECT CAST(ts AS DATE) AS day, count_if(kind = 'report') AS reports,
         count_if(kind = 'alert') AS alerts
  FROM alert_history WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
), days AS (
  SELECT coalesce(l.day, p.day) AS day, summary_views, coalesce(reports, 0) AS reports,
         coalesce(alerts, 0) AS alerts
  FROM (SELECT * FROM loaded WHERE day IS NOT NULL) l FULL JOIN published p ON l.day = p.day
)
SELECT day, any_value(summary_views) AS summary_views, any_value(reports) AS reports,
       any_value(alerts) AS alerts, count(experiment_id) AS experiments
FROM days LEFT JOIN ab_experiments ON day BETWEEN start_date AND end_date
GROUP BY day
"""


def register_event_views(spark: SparkSession, data_dir: str) -> None:
    """Register both event tables as temp views with their source columns."""
    for name in ("feed_actions", "message_actions"):
        tables.read_raw(spark, data_dir, name).createOrReplaceTempView(name)


def sql_over_events(spark: SparkSession, data_dir: str, query: str = ENGAGEMENT_BY_SOURCE,
                    args: dict[str, Any] | None = None) -> DataFrame:
    """Run an analyst's SQL text over the feed and message tables."""
    register_event_views(spark, data_dir)
    if args is None and query is ENGAGEMENT_BY_SOURCE:
        args = {"since": dt.date(2022, 3, 1)}
    return spark.sql(query, args=args) if args else spark.sql(query)


def sql_over_tables(spark: SparkSession, data_dir: str, query: str = LOADED_PUBLISHED_RUNNING,
                    args: dict[str, Any] | None = None) -> DataFrame:
    """Run an analyst's SQL text over all tables: events, summary, outbox and experiments."""
    for name in tables.RAW_SCHEMAS:
        tables.read_raw(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)
