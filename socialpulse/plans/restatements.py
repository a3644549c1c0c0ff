"""Corrected daily feed KPIs: a new version of a day whenever late events arrive for it.

Each load takes the deliveries of all dates that no earlier load took.  It keeps the events that
are new, then adds a version for every day they belong to; earlier versions stay as they are.
A load counts once its dates are recorded, which happens last.  After a stop the next load has
the same number and repeats the work, and readers see only its rows.  Events are stored by day,
and a load reads only the days that it has events for, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.functions.expressions import count_action, ratio
from socialpulse.session import job_folder
from socialpulse.sources import ingest, tables
from socialpulse.streaming import microbatch as mb

#: The dates that each finished load took, and the run that holds its events.
LOADS = T.StructType([T.StructField("load_date", T.DateType()), T.StructField("run", T.StringType())])
_TYPES = {f.name: f.dataType for f in tables.FEED_ACTIONS_RAW}
EVENTS = T.StructType([*[T.StructField(c, _TYPES["time" if c == "ts" else c]) for c in tables.FEED_COLUMNS], LOADS["load_date"]])
QUARANTINE = T.StructType([*EVENTS, T.StructField("reason", T.StringType())])
DELIVERIES_RAW = T.StructType([T.StructField("arrived", T.TimestampNTZType()), *tables.FEED_ACTIONS_RAW])
VERSIONS = T.StructType([T.StructField("day", T.DateType()), T.StructField("load_date", T.DateType()),
                         T.StructField("version", T.IntegerType()),
                         *[T.StructField(c, T.LongType()) for c in ("new_events", "dau", "views", "likes")],
                         T.StructField("ctr", T.DoubleType())])


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows as files delivered them, with the date of their arrival."""
    raw = spark.read.schema(DELIVERIES_RAW).parquet(tables.table_path(data_dir, "feed_deliveries"))
    return raw.withColumns({"ts": F.col("time"), "load_date": F.to_date("arrived")}).select(*EVENTS.fieldNames())


def first_seen(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """The distinct events of ``rows`` that ``earlier`` doesn't hold, each in its first load; nulls are equal."""
    both = rows.withColumn("known", F.lit(False)).unionByName(earlier.select(*EVENTS.fieldNames()).withColumn("known", F.lit(True)))
    return (both.groupBy(*tables.FEED_COLUMNS).agg(F.min("load_date").alias("load_date"), F.bool_or("known").alias("known"))
            .where(~F.col("known")).drop("known"))


def versions_of(events: DataFrame) -> DataFrame:
    """All versions of all days: KPIs over the events of each load and those before it.

    A user counts from the first load that brought the day one of the user's events, so distinct
    users, like the other counts, are running sums over a few rows per day.
    """
    dated = events.withColumn("day", F.to_date("ts"))
    counts = dated.groupBy("day", "load_date").agg(F.count("*").alias("new_events"), count_action("view").alias("views"),
                                                   count_action("like").alias("likes"))
    users = (dated.groupBy("day", "user_id").agg(F.min("load_date").alias("load_date"))
             .groupBy("day", "load_date").agg(F.count("*").alias("dau")))
    order = Window.partitionBy("day").orderBy("load_date")
    so_far = {c: F.sum(F.coalesce(c, F.lit(0))).over(order) for c in ("dau", "views", "likes")}
    return (counts.join(users, ["day", "load_date"], "left")
            .withColumns(so_far | {"version": F.row_number().over(order)})
            .withColumn("ctr", ratio("likes", "views")).select(*VERSIONS.fieldNames()))


def events_of(spark: SparkSession, state: str, days: list[dt.date] | None = None, running: str | None = None) -> DataFrame:
    """The stored events of finished loads and of the run ``running``, of all days or of ``days`` only."""
    loads = mb.read_batches(spark, f"{state}/loads", LOADS).select("run").distinct().collect()
    runs = [run for (run,) in loads] + [running] * (running is not None)
    if not runs:
        return spark.createDataFrame([], EVENTS)
    stored_by = T.StructType([*EVENTS, T.StructField("event_date", T.DateType()), T.StructField("run", T.StringType())])
    # Both conditions are on partition columns: files of other days are not opened.
    events = spark.read.schema(stored_by).parquet(f"{state}/events").where(F.col("run").isin(runs))
    return (events if days is None else events.where(F.col("event_date").isin(days))).select(*EVENTS.fieldNames())


def load_restatements(spark: SparkSession, data_dir: str, state: str, until: dt.date | None = None) -> DataFrame:
    """Take the deliveries up to ``until`` that were not taken yet; return all versions stored so far.

    Invalid rows are set aside with a reason (``set_aside``).  Without new dates nothing is written.
    """
    loads = mb.read_batches(spark, f"{state}/loads", LOADS)
    number = (loads.agg(F.max("batch_id")).first()[0] or 0) + 1
    rows = deliveries(spark, data_dir).join(loads.select("load_date"), "load_date", "left_anti").select(*EVENTS.fieldNames())
    rows = rows if until is None else rows.where(F.col("load_date") <= F.lit(until))
    dates, run = rows.select("load_date").distinct().coalesce(1), mb.new_attempt()
    if not dates.isEmpty():
        valid, bad = ingest.split_valid(rows, ingest.feed_checks(rows))
        mb.write_batch(bad.select(*QUARANTINE.fieldNames()), f"{state}/quarantine", number)
        days = [day for (day,) in valid.select(F.to_date("ts")).distinct().collect()]
        new = first_seen(valid, events_of(spark, state, days)).withColumns({"event_date": F.to_date("ts"), "run": F.lit(run)})
        # Most events are of the latest day: Spark splits it over several files and merges small days.
        (new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date", "run")
         .parquet(f"{state}/events"))
        fresh = versions_of(events_of(spark, state, days, run)).join(dates, "load_date", "left_semi")
        mb.write_batch(fresh.select(*VERSIONS.fieldNames()), f"{state}/versions", number)
        mb.write_batch(dates.withColumn("run", F.lit(run)), f"{state}/loads", number)
    return stored(spark, state, "versions", VERSIONS)


def stored(spark: SparkSession, state: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` from finished loads."""
    last = mb.read_batches(spark, f"{state}/loads", LOADS).agg(F.max("batch_id")).first()[0]
    return mb.read_batches(spark, f"{state}/{table}", schema, before=(last or 0) + 1).select(*schema.fieldNames())


def set_aside(spark: SparkSession, state: str) -> DataFrame:
    """Deliveries that are no valid events, with the reason."""
    return stored(spark, state, "quarantine", QUARANTINE)


def feed_kpi_restatements(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every version of every day's feed KPIs; ``state`` defaults to a fresh folder in the shared one."""
    return load_restatements(spark, data_dir, state or job_folder(spark, "feed_kpi_restatements"))


FEED_KPI_RESTATEMENTS_SQL = """
WITH e AS (SELECT user_id, post_id, action, time, gender, age, country, city, os, source, exp_group,
                  min(CAST(arrived AS DATE)) AS load_date
           FROM feed_deliveries
           WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
           GROUP BY ALL),
k AS (SELECT CAST(time AS DATE) AS day, load_date, count(*) AS new_events FROM e GROUP BY 1, 2)
SELECT k.day, k.load_date, CAST(row_number() OVER (PARTITION BY k.day ORDER BY k.load_date) AS INTEGER) AS version,
       k.new_events, count(DISTINCT e.user_id) AS dau, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM k JOIN e ON CAST(e.time AS DATE) = k.day AND e.load_date <= k.load_date
GROUP BY k.day, k.load_date, k.new_events
"""
