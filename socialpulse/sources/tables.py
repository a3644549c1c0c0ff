"""Declared schemas and readers of the event tables and their side tables.

Raw tables keep the column names of the source system (``time``,
``reciever_id``).  The typed readers rename them to ``ts`` and
``receiver_id``; every job downstream works on the typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_ACTIONS_RAW = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_ACTIONS_RAW = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("reciever_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
])

SUMMARY = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("gender", T.LongType()),
    T.StructField("age", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("messages_received", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("users_received", T.LongType()),
    T.StructField("users_sent", T.LongType()),
])

OUTBOX = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("metric", T.StringType()),
    T.StructField("text", T.StringType()),
])

AB_EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

RAW_SCHEMAS = {
    "feed_actions": FEED_ACTIONS_RAW,
    "message_actions": MESSAGE_ACTIONS_RAW,
    "summary_history": SUMMARY,
    "alert_history": OUTBOX,
    "ab_experiments": AB_EXPERIMENTS,
}

FEED_COLUMNS = ("user_id", "post_id", "action", "ts", "gender", "age", "country",
                "city", "os", "source", "exp_group")
MESSAGE_COLUMNS = ("user_id", "receiver_id", "ts", "source", "exp_group", "gender",
                   "age", "country", "city", "os")
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY.fields)
OUTBOX_COLUMNS = tuple(f.name for f in OUTBOX.fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` read with its declared schema (no inference)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def typed_feed(raw: DataFrame) -> DataFrame:
    """Raw feed rows with ``time`` renamed to ``ts``."""
    return raw.select(*[F.col("time").alias("ts") if c == "ts" else F.col(c)
                        for c in FEED_COLUMNS])


def typed_messages(raw: DataFrame) -> DataFrame:
    """Raw message rows with ``reciever_id`` and ``time`` renamed."""
    rename = {"receiver_id": "reciever_id", "ts": "time"}
    return raw.select(*[F.col(rename.get(c, c)).alias(c) for c in MESSAGE_COLUMNS])


def feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed events: one row per view or like."""
    return typed_feed(read_raw(spark, data_dir, "feed_actions"))


def message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed message events: one row per message sent."""
    return typed_messages(read_raw(spark, data_dir, "message_actions"))


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "summary_history").select(*SUMMARY_COLUMNS)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "alert_history").select(*OUTBOX_COLUMNS)


def ab_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "ab_experiments")
