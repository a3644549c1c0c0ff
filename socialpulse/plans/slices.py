"""Row slices and small building-block jobs over the event tables.

These are the filters, projections, joins and aggregates the reports,
alerts, ETL and experiment jobs are made of, each runnable on its own over
the whole tables: an analyst can inspect the exact rows a report starts
from.  Every slice is a raw ``ts`` range or an ``isin`` list, so it reaches
the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.functions.expressions import (age_band, bucket_15min, count_action, ntz, on_days,
                                               ratio)
from socialpulse.plans import alerts, etl, experiments, reports
from socialpulse.sources import summary_table, tables
from socialpulse.session import job_folder


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows with the derived columns the jobs group by: day, bucket, age band."""
    feed = tables.feed_actions(spark, data_dir)
    return feed.select("user_id", "post_id", "action", "ts",
                       F.to_date("ts").alias("event_date"),
                       bucket_15min(F.col("ts")).alias("bucket"),
                       age_band(F.col("age")).alias("age_band"), "os", "exp_group")


def filter_day(spark: SparkSession, data_dir: str,
               as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Feed rows of the day before ``as_of`` (the day the daily jobs report)."""
    day = params.previous_day(as_of)
    return tables.feed_actions(spark, data_dir).where(on_days(F.col("ts"), day, day))


def filter_trailing_week(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Feed rows of the seven whole days before ``as_of``'s date."""
    first, last = reports.week_before(as_of)
    return tables.feed_actions(spark, data_dir).where(on_days(F.col("ts"), first, last))


def filter_date_between(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                        last: dt.date = params.AB_LAST_DAY) -> DataFrame:
    """Feed rows of an experiment period, both end days included."""
    return tables.feed_actions(spark, data_dir).where(on_days(F.col("ts"), first, last))


def filter_closed_buckets(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Feed rows of the closed 15-minute buckets since the start of the day before ``as_of``."""
    lo, hi = alerts.alert_window(as_of)
    feed = tables.feed_actions(spark, data_dir)
    return feed.where((F.col("ts") >= ntz(lo)) & (F.col("ts") < ntz(hi)))


def filter_arms(spark: SparkSession, data_dir: str,
                arms: Sequence[int] = (params.AB_CONTROL, params.AB_TREATMENT)) -> DataFrame:
    """Feed rows of the chosen experiment arms."""
    return tables.feed_actions(spark, data_dir).where(F.col("exp_group").isin(list(arms)))


def arm_index(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
              last: dt.date = params.AB_LAST_DAY, control: int = params.AB_CONTROL,
              treatment: int = params.AB_TREATMENT) -> DataFrame:
    """Units of a control and a treatment arm, the control recoded 0 and the treatment 1."""
    units = experiments.units_of(tables.feed_actions(spark, data_dir), first, last,
                                 [control, treatment])
    return units.select(F.when(F.col("exp_group") == control, 0).otherwise(1).alias("arm"),
                        "user_id", "likes", "views", "ctr")


def join_inner(spark: SparkSession, data_dir: str,
               as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Per user active in both services on the report day: feed and message activity side by side."""
    day = params.previous_day(as_of)
    feed_side = etl.feed_activity(tables.feed_actions(spark, data_dir), day, day)
    msg_side = etl.message_activity(tables.message_actions(spark, data_dir), day, day)
    return feed_side.join(msg_side, ["event_date", "user_id"], "inner")


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: message rows, and how many of them name a sender city (count skips nulls)."""
    msgs = tables.message_actions(spark, data_dir)
    return msgs.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("messages"), F.count("city").alias("with_city"))


def agg_ratio_of_sums(spark: SparkSession, data_dir: str, first: dt.date = params.AB_FIRST_DAY,
                      last: dt.date = params.AB_LAST_DAY) -> DataFrame:
    """Pooled like-through rate of every arm over a period: summed likes over summed views."""
    feed = tables.feed_actions(spark, data_dir).where(on_days(F.col("ts"), first, last))
    return (feed.groupBy("exp_group")
            .agg(count_action("like").alias("arm_likes"), count_action("view").alias("arm_views"))
            .withColumn("arm_ctr", ratio("arm_likes", "arm_views")))


def limit_probe(spark: SparkSession, data_dir: str,
                as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Whether the report day has feed rows, read with a bounded probe (at most 10 rows)."""
    day = params.previous_day(as_of)
    probe = filter_day(spark, data_dir, as_of).limit(10)
    return probe.agg(F.count("*").alias("probed")).select(
        F.lit(day).alias("day"), (F.col("probed") > 0).alias("has_rows"))


def create_summary_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         ) -> DataFrame:
    """Create the summary table if absent and load every event day into it.

    ``table_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    table_path = table_path or job_folder(spark, "summary_table")
    summary_table.create_summary_table(spark, table_path)
    return etl.backfill(spark, data_dir, table_path)
