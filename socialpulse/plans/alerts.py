"""Anomaly alerts on 15-minute feed and messenger metrics.

Events are first reduced to one row per closed 15-minute bucket by a
distributed aggregate; everything after that (alignment, rolling bands,
verdicts) runs on bucket rows, whose number is bounded by the time span
(96 a day), not by the event volume.  Windows are partitioned by metric.

users_feed, views and likes are judged by a sigma band (mean +/- 3 std of the
previous 9 buckets); ctr, users_messenger and messages by an interquartile
band (4 IQR around the quartiles of the previous 6 buckets).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse import params
from socialpulse.functions.expressions import (
    bucket_15min, change_label, count_action, day_start, floor_15min, ntz, ratio,
    relative_drop)
from socialpulse.operators import rolling
from socialpulse.operators.asof import asof_join
from socialpulse.sources import tables

FEED_METRICS = ("users_feed", "views", "likes", "ctr")
MESSAGE_METRICS = ("users_messenger", "messages")


def alert_window(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """[midnight of the day before as_of, as_of floored to 15 minutes): closed buckets only."""
    return day_start(as_of.date() - dt.timedelta(days=1)), floor_15min(as_of)


def _in_window(df: DataFrame, window: tuple[dt.datetime, dt.datetime] | None) -> DataFrame:
    if window is None:
        return df
    lo, hi = window
    return df.where((F.col("ts") >= ntz(lo)) & (F.col("ts") < ntz(hi)))


def feed_buckets(feed: DataFrame, window=None) -> DataFrame:
    """Per bucket: users_feed (distinct users), views, likes and ctr; empty buckets absent."""
    return (_in_window(feed, window)
            .groupBy(bucket_15min(F.col("ts")).alias("ts"))
            .agg(F.count_distinct("user_id").alias("users_feed"),
                 count_action("view").alias("views"), count_action("like").alias("likes"))
            .select("ts", F.to_date("ts").alias("date"), F.date_format("ts", "HH:mm").alias("hm"),
                    "users_feed", "views", "likes", ratio("likes", "views").alias("ctr")))


def message_buckets(messages: DataFrame, window=None) -> DataFrame:
    """Per bucket: users_messenger (distinct senders) and messages; empty buckets absent."""
    return (_in_window(messages, window)
            .groupBy(bucket_15min(F.col("ts")).alias("ts"))
            .agg(F.count_distinct("user_id").alias("users_messenger"),
                 F.count("*").alias("messages")))


def aligned_series(feed_b: DataFrame, message_b: DataFrame) -> DataFrame:
    """The six metrics on the feed buckets as long rows (metric, ts, value, matched_ts).

    Messenger values come from the latest messenger bucket at or before each
    feed bucket; matched_ts is that bucket, null on feed rows.
    """
    wide = asof_join(feed_b.select("ts", *FEED_METRICS), message_b, on="ts")
    metrics = list(FEED_METRICS + MESSAGE_METRICS)
    # One unpivot of all six metrics, so the feed buckets are computed once.
    long = (wide.select("ts", "matched_ts", *[F.col(m).cast("double") for m in metrics])
            .unpivot(["ts", "matched_ts"], metrics, "metric", "value"))
    matched = F.when(F.col("metric").isin(*MESSAGE_METRICS), F.col("matched_ts"))
    return long.select("metric", "ts", "value", matched.alias("matched_ts"))


def series_for(spark: SparkSession, data_dir: str,
               as_of: dt.datetime | None = params.DEFAULT_AS_OF) -> DataFrame:
    """The aligned series of the alert window of ``as_of`` (whole history if None)."""
    window = alert_window(as_of) if as_of is not None else None
    return aligned_series(feed_buckets(tables.feed_actions(spark, data_dir), window),
                          message_buckets(tables.message_actions(spark, data_dir), window))


def judge(series: DataFrame, centered: bool = True) -> DataFrame:
    """Bands and verdict per (metric, ts): sigma for counts, IQR for the rest.

    Both bands are computed in one pass of windows partitioned by metric and
    each metric keeps its own, so the series (and the event scan under it) is
    computed once rather than once per band type.
    """
    sigma = (rolling.sigma_bands(series, params.SIGMA_A, params.SIGMA_N, centered)
             .withColumnsRenamed({"low": "_s_low", "up": "_s_up", "is_outside": "_s_out"}))
    both = rolling.iqr_bands(sigma, params.IQR_A, params.IQR_N, centered)
    use_sigma = F.col("metric").isin(*params.SIGMA_METRICS)
    return (both.where(use_sigma | F.col("metric").isin(*params.IQR_METRICS))
            .select("metric", "ts", "value",
                    F.when(use_sigma, F.col("_s_low")).otherwise(F.col("low")).alias("low"),
                    F.when(use_sigma, F.col("_s_up")).otherwise(F.col("up")).alias("up"),
                    F.when(use_sigma, F.col("_s_out")).otherwise(F.col("is_outside"))
                    .alias("is_alert")))


def verdicts(judged: DataFrame) -> DataFrame:
    """The latest bucket of each metric with its band, verdict and change from the bucket before."""
    last = rolling.latest(rolling.with_previous(judged))
    change = relative_drop(F.col("value"), F.col("prev_value"))
    return last.select("metric", "ts", "value", "low", "up", "is_alert", "prev_value",
                       change.alias("change"), change_label(change).alias("label"))


def chart_series(judged: DataFrame, latest: DataFrame) -> DataFrame:
    """Judged rows of every metric, flagged ``alerting`` when the metric's latest bucket alerts.

    ``latest`` holds one verdict row per metric, so the join adds one flag to
    each bucket row; both sides are bucket rows, bounded by the time span.
    """
    flags = latest.select("metric", F.col("is_alert").alias("alerting"))
    return judged.join(flags, "metric").select("metric", "ts", "value", "low", "up", "is_alert",
                                               "alerting")


def alert_chart_series(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The series behind each alert chart: value and band of every bucket of the alert window.

    All six metrics are returned; ``alerting`` marks those whose latest bucket
    alerts, the ones the alert job attaches a chart for.
    """
    judged = judge(series_for(spark, data_dir, as_of))
    return chart_series(judged, verdicts(judged))


def feed_metrics_15min(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Four feed metrics for every closed 15-minute bucket since the start of yesterday."""
    return feed_buckets(tables.feed_actions(spark, data_dir), alert_window(as_of))


def message_metrics_15min(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Two messenger metrics for every closed 15-minute bucket since the start of yesterday."""
    return message_buckets(tables.message_actions(spark, data_dir), alert_window(as_of))


def aligned_metric_series(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The six alert metrics on the feed buckets as one long series."""
    return series_for(spark, data_dir, as_of)


def anomaly_sigma_bands(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = params.DEFAULT_AS_OF,
                        a: float = params.SIGMA_A, n: int = params.SIGMA_N) -> DataFrame:
    """Smoothed mean +/- a*std bands of the previous n points, for every metric series."""
    return rolling.sigma_bands(series_for(spark, data_dir, as_of), a, n).select(
        "metric", "ts", "value", "low", "up", "is_outside")


def anomaly_iqr_bands(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime = params.DEFAULT_AS_OF,
                      a: float = params.IQR_A, n: int = params.IQR_N) -> DataFrame:
    """Smoothed quartile bands a IQR wide over the previous n points, for every series."""
    return rolling.iqr_bands(series_for(spark, data_dir, as_of), a, n).select(
        "metric", "ts", "value", "low", "up", "is_outside")


def trailing_baseline_stats(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = params.DEFAULT_AS_OF, n: int = 9) -> DataFrame:
    """Mean, std and quartiles of the previous n points of every bucket of each series."""
    return rolling.trailing_stats(series_for(spark, data_dir, as_of), n).select(
        "metric", "ts", "value", "mean", "std", "q25", "q75")


def latest_bucket_change(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Each metric's latest bucket against the bucket before it, as a relative change."""
    last = rolling.latest(rolling.with_previous(series_for(spark, data_dir, as_of)))
    change = relative_drop(F.col("value"), F.col("prev_value"))
    return last.select("metric", "ts", "value", "prev_ts", "prev_value",
                       change.alias("change"), change_label(change).alias("label"))


def alert_verdicts(spark: SparkSession, data_dir: str,
                   as_of: dt.datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Judge the latest closed bucket of the six metrics against their bands."""
    return verdicts(judge(series_for(spark, data_dir, as_of)))


def replay_judged(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every bucket of the whole history judged as if it were the latest (trailing smoothing)."""
    return judge(aligned_series(feed_buckets(feed), message_buckets(messages)), centered=False)


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert rules over the whole history, judging every bucket."""
    return replay_judged(tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir))


def alert_counts(judged: DataFrame) -> DataFrame:
    """Per metric: buckets judged, alerts, and the first and last alerting bucket."""
    alert_ts = F.when(F.col("is_alert"), F.col("ts"))
    return judged.groupBy("metric").agg(
        F.count("*").alias("buckets"), F.count_if("is_alert").alias("alerts"),
        F.min(alert_ts).alias("first_alert"), F.max(alert_ts).alias("last_alert"))


def alert_counts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each metric would have alerted over the whole history."""
    return alert_counts(alert_replay(spark, data_dir))


def alert_text(metric="metric", ts="ts", value="value", label="label"):
    """Message text: the metric, its bucket, the value to 2 decimals and the change label."""
    return F.format_string("Metric %s at %s: current value %s, change %s from the previous bucket",
                           F.col(metric), F.date_format(ts, "HH:mm"),
                           F.format_string("%.2f", F.round(F.col(value), 2)),
                           F.coalesce(F.col(label), F.lit("n/a")))


def alert_messages(judged_verdicts: DataFrame) -> DataFrame:
    """Outbox rows (kind 'alert', ts, metric, text) for the alerting verdicts."""
    return judged_verdicts.where(F.col("is_alert")).select(
        F.lit("alert").alias("kind"), "ts", "metric", alert_text().alias("text"))


def with_change(judged: DataFrame) -> DataFrame:
    """Judged rows as verdict rows, each with its change from the bucket before."""
    judged = rolling.with_previous(judged)
    change = relative_drop(F.col("value"), F.col("prev_value"))
    return judged.select("metric", "ts", "value", "low", "up", "is_alert", "prev_value",
                         change.alias("change"), change_label(change).alias("label"))


def verdicts_of_replay(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every replayed bucket as a verdict row, with its change from the bucket before."""
    return with_change(replay_judged(feed, messages))
