"""Forget users: stored event tables without the rows that name them.

Works on the folders that ingest writes: ``typed``, split by event date, and ``quarantine``.
Only the days that name a listed user are written again, without those rows, into a new run
folder.  One last write to the log ``replaced`` then makes readers take these days from there.
A run that is stopped before leaves the tables as they were, and can simply be started again.

No file is removed, so the forgotten rows stay on disk until whoever owns the storage deletes
the folders that ``unused_folders`` lists.  Read the tables with ``stored_events`` and
``set_aside_events``; other readers of the folders still see the old days until then.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.session import run_folder
from socialpulse.sources import tables

#: The run that holds a day's rows now; the day is null for the rows set aside.
REPLACED = "run string, event_date date"
#: So many days are written at the same time.
DAYS_AT_ONCE = 8
#: The columns of each stored table that name users.
NAMED_BY = {"feed_actions": ("user_id",), "message_actions": ("user_id", "receiver_id")}


def stored_schema(spark: SparkSession, table: str, *more: T.StructField) -> T.StructType:
    """The typed columns of an event table, and ``more``."""
    typed = {"feed_actions": tables.typed_feed, "message_actions": tables.typed_messages}[table]
    return T.StructType([*typed(spark.createDataFrame([], tables.RAW_SCHEMAS[table])).schema, *more])


def newest_runs(spark: SparkSession, stored: str) -> dict:
    """The run that holds each replaced day: a row per day, whatever the number of events."""
    try:
        log = spark.read.schema(REPLACED).parquet(f"{stored}/replaced")
    except AnalysisException as missing:
        # Nobody has been forgotten yet.
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return dict(log.groupBy("event_date").agg(F.max("run")).collect())


def stored_events(spark: SparkSession, stored: str, table: str) -> DataFrame:
    """The valid events of ``table`` stored under ``stored``, with their ``event_date``."""
    day = F.col("event_date")
    schema = stored_schema(spark, table, T.StructField("event_date", T.DateType()))
    runs = newest_runs(spark, stored)
    runs.pop(None, None)
    first = spark.read.schema(schema).parquet(f"{stored}/typed")
    if not runs:
        return first
    # Both conditions are on partition columns: files of other runs and days are not opened.
    held = reduce(or_, [(F.col("run") == run) & day.isin([d for d in runs if runs[d] == run])
                        for run in sorted(set(runs.values()))])
    later = spark.read.schema(schema.add("run", T.StringType())).parquet(f"{stored}/typed_kept")
    return first.where(~day.isin(list(runs))).unionByName(later.where(held).drop("run"))


def set_aside_events(spark: SparkSession, stored: str, table: str) -> DataFrame:
    """The events of ``table`` that ingest set aside, with the reason."""
    run = newest_runs(spark, stored).get(None)
    schema = stored_schema(spark, table, T.StructField("reason", T.StringType()))
    return spark.read.schema(schema).parquet(f"{stored}/quarantine_kept/run={run}" if run else f"{stored}/quarantine")


def names_any(table: str, users: Iterable[int]) -> Column:
    """Whether a row names one of ``users``; false for null ids."""
    users = sorted(set(users))
    return F.coalesce(reduce(or_, [F.coalesce(F.col(c).isin(users), F.lit(False)) for c in NAMED_BY[table]]),
                      F.lit(False))


def forget_in_table(spark: SparkSession, stored: str, table: str, users: Iterable[int]) -> DataFrame:
    """Take the rows naming ``users`` out of one stored table and out of its rows set aside.

    Returns a row for each day present before: event_date, rows_before, removed, rows_after.
    Ids that are listed twice or not found change nothing.
    """
    stored, named = stored.rstrip("/"), names_any(table, users)
    events, aside = stored_events(spark, stored, table), set_aside_events(spark, stored, table)
    # One row per day: bounded by the time the table covers.
    counts = events.groupBy("event_date").agg(F.count("*"), F.count_if(named)).collect()
    replaced = [day for day, _, removed in counts if removed]
    folder = run_folder(stored, "typed_kept")
    run = folder.rpartition("run=")[2]
    # Each day goes straight to its folder, a few days at a time: nothing to shuffle or to sort by date.
    with ThreadPoolExecutor(DAYS_AT_ONCE) as writers:
        list(writers.map(lambda day: events.where((F.col("event_date") == F.lit(day)) & ~named).drop("event_date")
                         .write.parquet(f"{folder}/event_date={day}"), replaced))
    if not aside.where(named).isEmpty():
        aside.where(~named).write.parquet(f"{stored}/quarantine_kept/run={run}")
        replaced.append(None)
    if replaced:
        # One file, written last: readers see all of the run's days or none.
        (spark.createDataFrame([(run, day) for day in replaced], REPLACED).coalesce(1)
         .write.mode("append").parquet(f"{stored}/replaced"))
    after = stored_events(spark, stored, table).groupBy("event_date").agg(F.count("*").alias("rows_after"))
    return (spark.createDataFrame(counts, "event_date date, rows_before long, removed long")
            .join(after, "event_date", "left")
            .select("event_date", "rows_before", "removed", F.coalesce("rows_after", F.lit(0)).alias("rows_after")))


def forget_users(spark: SparkSession, stored: dict[str, str], users: Iterable[int]) -> DataFrame:
    """Take the rows naming ``users`` out of every stored table, by table and day.

    ``stored`` maps ``feed_actions`` and ``message_actions`` to the folders of their ingest.
    """
    users = list(users)
    return reduce(DataFrame.unionByName, [
        forget_in_table(spark, folder, table, users).select(F.lit(table).alias("stored_table"), "*")
        for table, folder in sorted(stored.items())])


def unused_folders(spark: SparkSession, stored: str) -> DataFrame:
    """Folders under ``stored`` that readers no longer use, for the storage's owner to delete.

    They hold the days as they were before users were forgotten, and what stopped runs left.
    Run it while no users are being forgotten, as the folders of a running job are not in use yet.
    """
    stored = stored.rstrip("/")
    now = spark.createDataFrame([(str(day or ""), run) for day, run in newest_runs(spark, stored).items()],
                                "day string, newest string")
    files = reduce(DataFrame.union, [
        spark.read.format("binaryFile").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet").load(f"{stored}/{part}*").select("path")
        for part in ("typed", "quarantine")])
    part = lambda name: F.regexp_extract("path", f"/{name}=([^/]+)/", 1)
    return (files.select(F.regexp_extract("path", "^(.*)/[^/]+$", 1).alias("folder"),
                         part("event_date").alias("day"), part("run").alias("run")).distinct()
            .join(now, "day", "left").where(F.col("run") != F.coalesce("newest", F.lit("")))
            .select("folder"))
