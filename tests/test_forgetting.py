"""Forgetting users in the stored event tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.sources import forgetting, ingest, tables
from tests.conftest import data_root

USERS = [1000007, 10000001]


def ingested(spark, data_dir, root) -> dict[str, str]:
    stored = {"feed_actions": f"{root}/feed", "message_actions": f"{root}/messages"}
    ingest.ingest_feed_actions(spark, data_dir, stored["feed_actions"])
    ingest.ingest_message_actions(spark, data_dir, stored["message_actions"])
    return stored


def same(left: DataFrame, right: DataFrame) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def write_raw_feed(spark, folder, rows) -> str:
    """Raw feed rows made up for the test: (user_id, post_id, action, time)."""
    feed = spark.createDataFrame(rows, "user_id long, post_id long, action string, time string")
    feed = feed.withColumn("time", F.col("time").cast("timestamp_ntz"))
    types = tables.RAW_SCHEMAS["feed_actions"]
    feed.select(*[F.col(f.name) if f.name in feed.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in types]).write.parquet(f"{folder}/feed_actions.parquet")
    return str(folder)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_only_rows_of_listed_users_go_and_a_second_run_removes_nothing(spark, tmp_path, folder):
    data_dir = os.path.join(data_root(), folder)
    stored = ingested(spark, data_dir, tmp_path)
    before = {t: forgetting.stored_events(spark, stored[t], t).checkpoint() for t in stored}
    days = forgetting.forget_users(spark, stored, [*USERS, USERS[0], -5]).collect()
    assert sum(d.removed for d in days) > 0
    assert all(d.rows_before == d.removed + d.rows_after for d in days)
    for table, rows in before.items():
        kept = rows.where(~forgetting.names_any(table, USERS))
        assert same(forgetting.stored_events(spark, stored[table], table), kept)
        assert forgetting.set_aside_events(spark, stored[table], table) \
            .where(forgetting.names_any(table, USERS)).isEmpty()
    again = forgetting.forget_users(spark, stored, USERS).collect()
    assert sum(d.removed for d in again) == 0
    assert sum(d.rows_before for d in again) == sum(d.rows_after for d in days)


def test_lists_in_turn_equal_one_list_and_untouched_days_are_not_written(spark, tmp_path):
    rows = [(1, 10, "view", "2022-03-01 10:00:00"), (1, 10, "view", "2022-03-01 10:00:00"),
            (2, 10, "like", "2022-03-01 11:00:00"), (3, 10, "view", "2022-03-01 12:00:00"),
            (3, 10, "view", "2022-03-01 12:00:00"), (2, 11, "view", "2022-03-02 10:00:00"),
            (3, 11, "view", "2022-03-03 10:00:00"), (1, 12, "click", "2022-03-03 10:00:00"),
            (3, 12, "click", "2022-03-03 10:00:00"), (None, 12, "view", "2022-03-03 10:00:00")]
    raw = write_raw_feed(spark, tmp_path, rows)
    turn, once = (str(tmp_path / name) for name in ("turn", "once"))
    for folder in (turn, once):
        ingest.ingest_feed_actions(spark, raw, folder)
    forget = lambda folder, users: {str(r[0]): tuple(r[1:]) for r in forgetting.forget_in_table(
        spark, folder, "feed_actions", users).collect()}
    assert forget(turn, [1]) == {"2022-03-01": (5, 2, 3), "2022-03-02": (1, 0, 1), "2022-03-03": (1, 0, 1)}
    assert forget(turn, [2]) == {"2022-03-01": (3, 1, 2), "2022-03-02": (1, 1, 0), "2022-03-03": (1, 0, 1)}
    assert forget(once, [2, 1]) == {"2022-03-01": (5, 3, 2), "2022-03-02": (1, 1, 0), "2022-03-03": (1, 0, 1)}
    for read in (forgetting.stored_events, forgetting.set_aside_events):
        assert same(read(spark, turn, "feed_actions"), read(spark, once, "feed_actions"))
    assert forgetting.set_aside_events(spark, turn, "feed_actions").count() == 2
    assert not list((tmp_path / "turn" / "typed_kept").rglob("event_date=2022-03-03"))
    assert forget(turn, []) == {"2022-03-01": (2, 0, 2), "2022-03-03": (1, 0, 1)}


def test_a_stopped_run_changes_nothing_and_unused_folders_hold_every_forgotten_row(spark, tmp_path):
    raw = write_raw_feed(spark, tmp_path, [(u, 10, "view", f"2022-03-0{d} 10:00:00") for u in (1, 2) for d in (1, 2)]
                         + [(1, 10, "click", "2022-03-01 10:00:00"), (3, 10, "view", "2022-03-03 10:00:00")])
    stored = str(tmp_path / "stored")
    ingest.ingest_feed_actions(spark, raw, stored)
    assert forgetting.unused_folders(spark, stored).count() == 0
    # What a run leaves that is stopped before its last write.
    forgetting.stored_events(spark, stored, "feed_actions").where("user_id = 2") \
        .write.partitionBy("event_date").parquet(f"{stored}/typed_kept/run=19990101T000000-stopped")
    assert forgetting.stored_events(spark, stored, "feed_actions").count() == 5
    forgetting.forget_in_table(spark, stored, "feed_actions", [1])
    unused = {r.folder.removeprefix("file:").removeprefix("//").removeprefix(stored + "/")
              for r in forgetting.unused_folders(spark, stored).collect()}
    days = [f"event_date=2022-03-0{d}" for d in (1, 2)]
    assert unused == {*[f"typed/{d}" for d in days], "quarantine",
                      *[f"typed_kept/run=19990101T000000-stopped/{d}" for d in days]}
    used = {f.parent for f in (tmp_path / "stored").rglob("*.parquet")
            if str(f.parent.relative_to(stored)) not in unused and f.parent.name != "replaced"}
    for folder in used:
        assert spark.read.parquet(str(folder)).where("user_id = 1").isEmpty()


def test_days_are_written_again_without_sorting_them(spark, tmp_path, sf0001):
    stored = ingested(spark, sf0001, tmp_path)
    forgetting.forget_users(spark, stored, USERS[:1]).collect()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [executions.apply(i).physicalPlanDescription() for i in range(executions.size())]
    written = [plan for plan in plans if f"{tmp_path}/feed/typed_kept/run=" in plan and "InsertIntoHadoopFs" in plan]
    assert written and not any("Sort" in plan for plan in written)
