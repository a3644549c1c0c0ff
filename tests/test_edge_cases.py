"""Cases at the edges: open bounds, empty runs, experiments without events, large changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from socialpulse.functions.expressions import change_label
from socialpulse.plans import etl, experiments, publishing
from socialpulse.operators import histogram
from socialpulse.sources import outbox, sql, tables


def test_an_experiment_without_events_gives_six_empty_results(spark, sf0001):
    listed = spark.createDataFrame(
        [(1, "AB", "none", 0, 1, dt.date(2030, 1, 1), dt.date(2030, 1, 2))], tables.AB_EXPERIMENTS)
    rows = experiments.report_of(tables.feed_actions(spark, sf0001), listed).collect()
    assert sorted(r.method for r in rows) == sorted(experiments.METHODS)
    assert all((r.n_control, r.n_treatment, r.statistic, r.p_value) == (0, 0, None, None) for r in rows)


@pytest.mark.parametrize("error", [0.02, 0.05, 0.1])
def test_fifty_contacts_count_exactly_at_any_error(spark, error):
    sent = spark.range(50 * 40).select(
        (F.col("id") % 40).alias("user_id"), (F.col("id") * 7919).alias("receiver_id"),
        F.lit(dt.datetime(2022, 3, 27, 12)).cast("timestamp_ntz").alias("ts"))
    found = etl.contacts_per_sender(sent, dt.date(2022, 3, 27), error)
    assert {r.users_sent for r in found.collect()} == {50}


def test_an_error_beyond_the_largest_sketch_is_refused():
    with pytest.raises(ValueError):
        etl.hll_log_k(0.0005)


def test_two_reports_of_one_time_are_both_published_once(spark, tmp_path):
    path, ts = str(tmp_path / "outbox"), dt.datetime(2022, 3, 28, 11)
    for _ in range(2):
        for text in ("feed report", "report of both services"):
            outbox.publish_report(spark, path, spark.createDataFrame(
                [("report", ts, None, text)], tables.OUTBOX))
    assert sorted(r.text for r in outbox.read_outbox(spark, path).collect()) == [
        "feed report", "report of both services"]


def test_a_first_day_alone_loads_nothing_earlier(spark, sf0001, tmp_path):
    loaded = etl.backfill(spark, sf0001, str(tmp_path / "summary"), first=dt.date(2022, 3, 27))
    assert {r.event_date for r in loaded.select("event_date").distinct().collect()} == {
        dt.date(2022, 3, 27), dt.date(2022, 3, 28)}


def test_the_newest_run_is_read_although_it_is_empty(spark, tmp_path):
    for n, run in ((3, "run=1"), (0, "run=2")):
        spark.range(n).coalesce(1).write.parquet(str(tmp_path / "series" / run))
    assert publishing.latest_run(spark, str(tmp_path), "series").count() == 0


def test_large_changes_are_written_in_full(spark):
    labels = spark.createDataFrame([(-123456.789,), (0.125,), (-0.5,)], "x double")
    assert [r[0] for r in labels.select(change_label(F.col("x"))).collect()] == [
        "+ 12345678.9%", "- 12.5%", "+ 50.0%"]


def test_each_group_is_binned_between_its_own_extremes(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 4.0), ("a", None), ("b", 7.0), ("b", 7.0)],
                                 "arm string, x double")
    found = {tuple(r) for r in histogram.own_bins(rows, "x", "arm", 2).collect()}
    assert found == {("a", 1, 0.0, 2.0, 2), ("a", 2, 2.0, 4.0, 1), ("b", 1, 7.0, 7.0, 2)}


def test_bootstrap_bins_hold_every_replicate(spark, sf0001):
    found = experiments.bootstrap_histogram_by_arm(spark, sf0001, replicates=50)
    assert {r[1] for r in found.groupBy("exp_group").sum("replicates").collect()} == {50}


def test_sql_over_all_tables_binds_parameters_as_values(spark, sf0001):
    days = {r.day: r for r in sql.sql_over_tables(spark, sf0001).collect()}
    loaded = {r.event_date: r.views for r in tables.summary_history(spark, sf0001)
              .groupBy("event_date").agg(F.sum("views").alias("views")).collect()}
    assert {d: days[d].summary_views for d in loaded} == loaded
    assert sum(r.alerts + r.reports for r in days.values()) == tables.alert_history(spark, sf0001).count()
    text = "SELECT :x AS x, count(*) AS n FROM ab_experiments"
    value = "1; DROP TABLE ab_experiments"
    assert tuple(sql.sql_over_tables(spark, sf0001, text, {"x": value}).first()) == (value, 4)
