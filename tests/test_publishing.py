"""Publishing jobs: the outbox appends once, reports and alerts are idempotent."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from socialpulse.plans import alerts_sql, publishing, reports
from socialpulse.sources import outbox, tables
from tests.conftest import assert_same_rows, duck

_ALERT_ROWS = ("SELECT 'alert' AS kind, ts, metric, " + alerts_sql.alert_text_sql()
               + " AS text FROM v WHERE is_alert")
# alert_history after publishing the latest alerts of the default window.
AFTER_ALERT_RUN = ("WITH " + alerts_sql.series_ctes() + "," + alerts_sql.judged_ctes(True) + ","
                   + alerts_sql.verdict_ctes(True, latest_only=True) + ","
                   + alerts_sql.outbox_append_sql(_ALERT_ROWS))
# alert_history after publishing every alert of the replayed history.
AFTER_REPLAY = ("WITH " + alerts_sql.series_ctes("TRUE") + "," + alerts_sql.judged_ctes(False) + ","
                + alerts_sql.verdict_ctes(False, latest_only=False) + ","
                + alerts_sql.outbox_append_sql(_ALERT_ROWS))


@pytest.fixture()
def outbox_path(spark, sf001, tmp_path):
    path = str(tmp_path / "outbox")
    tables.alert_history(spark, sf001).write.parquet(path)
    return path


def _candidates(spark):
    """Made-up candidate messages: one repeats a history key, two share a new key."""
    rows = [("alert", dt.datetime(2022, 3, 20, 10, 45), "views", "again"),
            ("alert", dt.datetime(2022, 3, 21, 9, 0), "likes", "b text"),
            ("alert", dt.datetime(2022, 3, 21, 9, 0), "likes", "a text"),
            ("report", dt.datetime(2022, 3, 26, 11, 0), None, "report again"),
            ("report", dt.datetime(2022, 3, 28, 11, 0), None, "new report")]
    return spark.createDataFrame(rows, "kind string, ts timestamp_ntz, metric string, text string")


def test_publish_once_is_idempotent(spark, sf001, outbox_path):
    history = tables.alert_history(spark, sf001).count()
    first = publishing.publish_once(spark, outbox_path, _candidates(spark))
    assert first.count() == history + 2
    assert first.where("text = 'a text'").count() == 1
    assert first.where("text in ('again', 'report again', 'b text')").count() == 0
    second = publishing.publish_once(spark, outbox_path, _candidates(spark))
    assert second.count() == history + 2
    # The duplicated history row stays as it was.
    assert second.where("metric = 'views' and ts = '2022-03-20 10:45:00'").count() == 2


def test_publish_replayed_alerts_matches_sql(spark, sf001, outbox_path):
    out = publishing.publish_once(spark, outbox_path,
                                  publishing.replay_alert_messages(spark, sf001))
    assert_same_rows(out, duck(sf001, AFTER_REPLAY))


def test_alert_run_matches_sql_and_reruns_clean(spark, sf001, outbox_path, tmp_path):
    out = publishing.alert_run(spark, sf001, outbox_path, str(tmp_path / "charts"))
    assert_same_rows(out, duck(sf001, AFTER_ALERT_RUN))
    again = publishing.alert_run(spark, sf001, outbox_path, str(tmp_path / "charts"))
    assert again.count() == out.count()


def test_alert_run_skips_published_burst(spark, sf001, outbox_path, tmp_path):
    as_of = dt.datetime(2022, 3, 27, 21, 30)
    out = publishing.alert_run(spark, sf001, outbox_path, str(tmp_path / "charts"), as_of)
    burst = out.where((F.col("metric") == "messages") & (F.col("ts") == dt.datetime(2022, 3, 27, 21, 15)))
    assert burst.count() == 1
    charts = spark.read.parquet(str(tmp_path / "charts" / "alert_bands"))
    new_alerts = out.where(F.col("ts") == dt.datetime(2022, 3, 27, 21, 15)).select("metric").distinct()
    assert charts.select("metric").distinct().count() >= new_alerts.count()


def test_feed_daily_report_publishes_once(spark, sf001, outbox_path, tmp_path):
    history = tables.alert_history(spark, sf001).count()
    row = publishing.feed_daily_report(spark, sf001, outbox_path, str(tmp_path / "c")).first()
    assert row.text.startswith("Feed report for 28-03-2022: DAU ")
    assert f"CTR {round(row.ctr, 3):.3f}" in row.text
    publishing.feed_daily_report(spark, sf001, outbox_path, str(tmp_path / "c"))
    box = outbox.read_outbox(spark, outbox_path)
    assert box.count() == history + 1
    week = publishing.latest_run(spark, str(tmp_path / "c"), "feed_kpis_week")
    assert_same_rows(week, reports.feed_kpis_week(spark, sf001).toPandas())
    # Each run wrote its own series; the earlier one is still there.
    assert spark.read.parquet(str(tmp_path / "c" / "feed_kpis_week")).count() == 14


def test_services_daily_report(spark, sf001, outbox_path, tmp_path):
    rows = publishing.services_daily_report(spark, sf001, outbox_path, str(tmp_path / "c"),
                                            str(tmp_path / "csv")).collect()
    assert {r.service for r in rows} == {"feed", "messenger"}
    assert len({r.text for r in rows}) == 1 and "28-03-2022" in rows[0].text
    publishing.services_daily_report(spark, sf001, outbox_path, str(tmp_path / "c"),
                                     str(tmp_path / "csv"))
    assert outbox.read_outbox(spark, outbox_path).where("kind = 'report'").count() == 3
    runs = os.listdir(tmp_path / "csv" / "top_posts")
    assert len(runs) == 2
    assert publishing.latest_top_posts_csv(spark, str(tmp_path / "csv")).count() == 100


def test_top_posts_csv_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "top")
    back = publishing.top_posts_csv_export(spark, sf001, folder)
    assert_same_rows(back, reports.top_posts(spark, sf001).toPandas())
    again = publishing.top_posts_csv_export(spark, sf001, folder, k=10)
    assert again.count() == 10
    latest = publishing.latest_top_posts_csv(spark, folder)
    assert [r["rank"] for r in latest.collect()] == list(range(1, 11))
    runs = sorted(os.listdir(os.path.join(folder, "top_posts")))
    assert len(runs) == 2
    for run in runs:
        files = [p for p in os.listdir(os.path.join(folder, "top_posts", run)) if p.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(folder, "top_posts", run, files[0])) as fh:
            assert fh.readline().strip() == "rank,post_id,views,likes,ctr,reach"
