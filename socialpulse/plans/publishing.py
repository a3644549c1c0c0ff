"""The scheduled jobs that publish: daily reports, the alert run, the CSV attachment.

Each job computes its rows lazily, appends its message to the outbox once
(keyed by kind, time and metric, so a rerun publishes nothing new) and writes
the series a chart needs next to it.  Folders are arguments; a job never
deletes anything: each chart series and CSV attachment goes to a new run
folder, and readers take the newest run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse import params
from socialpulse.functions.expressions import ntz
from socialpulse.plans import alerts, reports
from socialpulse.session import job_folder, reliable, run_folder
from socialpulse.sources import outbox, tables

TOP_POSTS_CSV = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("reach", T.LongType()),
])


def _report_row(as_of: dt.datetime, text) -> list:
    return [F.lit("report").alias("kind"), ntz(as_of).alias("ts"),
            F.lit(None).cast("string").alias("metric"), text.alias("text")]


def _fmt_ratio(column: str, places: int = 3):
    return F.coalesce(F.format_string(f"%.{places}f", F.round(F.col(column), places)),
                      F.lit("n/a"))


def feed_report_text():
    """Feed report text: the day as dd-MM-yyyy and the four KPIs, ctr to 3 places."""
    return F.format_string("Feed report for %s: DAU %d, views %d, likes %d, CTR %s",
                           F.date_format("day", "dd-MM-yyyy"), F.col("dau"), F.col("views"),
                           F.col("likes"), _fmt_ratio("ctr"))


def feed_daily_report(spark: SparkSession, data_dir: str, outbox_path: str, chart_dir: str,
                      as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's feed KPIs published once as a report; the week's series written for a chart."""
    feed = tables.feed_actions(spark, data_dir)
    kpis = reliable(reports.kpis_of_day(feed, params.previous_day(as_of)).withColumn("text", feed_report_text()))
    outbox.publish_report(spark, outbox_path, kpis.select(*_report_row(as_of, F.col("text"))))
    first, last = reports.week_before(as_of)
    (reports.kpis_by_day(feed, first, last).coalesce(1)
     .write.parquet(run_folder(chart_dir, "feed_kpis_week")))
    return kpis.select("day", "dau", "views", "likes", "ctr", "text")


def services_report_text(changes: DataFrame, day: dt.date) -> DataFrame:
    """One text naming the day, both dau values, both labels and the messages sent."""
    def pick(service: str, column: str):
        return F.max(F.when(F.col("service") == service, F.col(column)))

    wide = changes.agg(*[pick(s, c).alias(f"{s}_{c}") for s in ("feed", "messenger")
                         for c in ("dau", "label_day", "label_week")],
                       pick("messenger", "messages").alias("messages"))
    def label(column: str):
        return F.coalesce(F.col(column), F.lit("n/a"))

    text = F.format_string(
        "Key metrics for %s. Feed users: %d (%s vs the day before, %s vs a week before). "
        "Messenger users: %d (%s vs the day before, %s vs a week before). Messages sent: %d",
        F.lit(day.strftime("%d-%m-%Y")), F.col("feed_dau"), label("feed_label_day"),
        label("feed_label_week"), F.col("messenger_dau"), label("messenger_label_day"),
        label("messenger_label_week"), F.col("messages"))
    return wide.select(text.alias("text"))


def top_posts_csv(spark: SparkSession, feed: DataFrame, folder: str,
                  as_of: dt.datetime = params.DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """Write the week's top posts as one CSV file with a header; return the rows read back.

    Each call writes a new run folder under ``folder``; an earlier file stays
    where it is and ``latest_top_posts_csv`` reads the newest.
    """
    first, last = reports.week_before(as_of)
    top = reports.top_posts_of_days(feed, first, last, k)
    target = run_folder(folder, "top_posts")
    # At most k rows: one file, in rank order.
    (top.repartition(1).sortWithinPartitions("rank")
     .write.option("header", True).csv(target))
    return spark.read.schema(TOP_POSTS_CSV).option("header", True).csv(target).orderBy("rank")


def newest_run_folder(spark: SparkSession, base: str, name: str) -> str:
    """The newest run folder of the output ``name``, also if it holds no rows."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "part-*").load(f"{base.rstrip('/')}/{name}"))
    return files.agg(F.max(F.regexp_extract("path", "^(.*/run=[^/]+)/", 1))).first()[0]


def latest_run(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The rows of the newest run of the Parquet output ``name`` under ``base``."""
    return spark.read.parquet(newest_run_folder(spark, base, name))


def latest_top_posts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the newest top-posts CSV written under ``folder``."""
    return (spark.read.schema(TOP_POSTS_CSV).option("header", True)
            .csv(newest_run_folder(spark, folder, "top_posts")).orderBy("rank"))


def top_posts_csv_export(spark: SparkSession, data_dir: str, folder: str | None = None,
                         as_of: dt.datetime = params.DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The report attachment: the week's top posts as a CSV file with a header.

    ``folder`` defaults to a fresh folder under the shared checkpoint folder.
    """
    folder = folder or job_folder(spark, "top_posts_csv")
    return top_posts_csv(spark, tables.feed_actions(spark, data_dir), folder, as_of, k)


def services_daily_report(spark: SparkSession, data_dir: str, outbox_path: str,
                          chart_dir: str, csv_dir: str,
                          as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The two-service report: changes published once, audiences and top posts written."""
    feed = tables.feed_actions(spark, data_dir)
    messages = tables.message_actions(spark, data_dir)
    day = params.previous_day(as_of)
    changes = reliable(reports.service_changes_of_day(feed, messages, day))
    text = reliable(services_report_text(changes, day))
    outbox.publish_report(spark, outbox_path, text.select(*_report_row(as_of, F.col("text"))))
    first, last = reports.week_before(as_of)
    (reports.audience_of_days(feed, messages, first, last).coalesce(1)
     .write.parquet(run_folder(chart_dir, "audience_by_day")))
    top_posts_csv(spark, feed, csv_dir, as_of)
    return changes.withColumn("text", text.select("text").scalar())


def alert_run(spark: SparkSession, data_dir: str, outbox_path: str, chart_dir: str,
              as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The scheduled alert job: judge the latest bucket and publish each alert once.

    The bands of every alerting metric are written for a chart.  Returns the
    outbox after the run.
    """
    judged = reliable(alerts.judge(alerts.series_for(spark, data_dir, as_of)))
    latest = reliable(alerts.verdicts(judged))
    (alerts.chart_series(judged, latest).where(F.col("alerting")).coalesce(1)
     .write.parquet(run_folder(chart_dir, "alert_bands")))
    return outbox.publish(spark, outbox_path, alerts.alert_messages(latest))


def replay_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox candidates for every alert of the replayed history."""
    return alerts.alert_messages(alerts.verdicts_of_replay(
        tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)))


def publish_once(spark: SparkSession, outbox_path: str, candidates: DataFrame) -> DataFrame:
    """Append report and alert messages whose kind, time and metric are new."""
    return outbox.publish(spark, outbox_path, candidates)
