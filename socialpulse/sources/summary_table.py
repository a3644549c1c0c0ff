"""The daily demographic summary table: a Parquet folder partitioned by event_date.

Loads are idempotent by day: a day that already has any row (even a partial
load) is skipped, so a rerun or a resumed backfill adds nothing twice.
Repairs replace whole days and leave the other days untouched.

The table only grows: every write adds its rows under a newer ``revision``, and readers
see each day's newest one.  A repair that is stopped half-way leaves each day either as it
was or repaired, and no file is ever removed.  Read the folder with ``read_summary_table``.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.sources.tables import SUMMARY, SUMMARY_COLUMNS


#: Files without the column, from loads by other jobs, hold a day's first revision.
STORED = T.StructType([*SUMMARY.fields, T.StructField("revision", T.LongType())])


def create_summary_table(spark: SparkSession, path: str) -> None:
    """Create the empty, typed table at ``path`` unless it already exists."""
    (spark.createDataFrame([], STORED).write.mode("ignore")
     .partitionBy("event_date").parquet(path))


def read_summary_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of each day's newest revision."""
    revision = F.coalesce("revision", F.lit(0))
    newest = F.max(revision).over(Window.partitionBy("event_date"))
    # A replaced day also has a row without counters, which marks it even if nothing is left.
    return (spark.read.schema(STORED).parquet(path).withColumn("is_newest", revision == newest)
            .where(F.col("is_newest") & F.col("views").isNotNull()).select(*SUMMARY_COLUMNS))


def _append(rows: DataFrame, path: str) -> None:
    """Add ``rows`` as the newest revision of their days: one file per day, a few dozen rows."""
    (rows.withColumn("revision", F.lit(time.time_ns() // 1000)).repartition("event_date")
     .write.mode("append").partitionBy("event_date").parquet(path))


def loaded_days(summary: DataFrame) -> DataFrame:
    """One row per day present: its row count and summed views."""
    return summary.groupBy("event_date").agg(F.count("*").alias("rows"),
                                             F.sum("views").cast("long").alias("views"))


def missing_ranges(spark: SparkSession, path: str, first: dt.date, last: dt.date
                   ) -> list[tuple[dt.date, dt.date]]:
    """The runs of days in [first, last] without any row."""
    present = (read_summary_table(spark, path).where(F.col("event_date").between(first, last))
               .select("event_date").distinct().orderBy("event_date").collect())
    gaps, day = [], dt.timedelta(days=1)
    for (loaded,) in present:
        if first < loaded:
            gaps.append((first, loaded - day))
        first = loaded + day
    return gaps + [(first, last)] if first <= last else gaps


def append_missing_days(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append the rows of every day the table does not hold yet, in one commit."""
    create_summary_table(spark, path)
    present = read_summary_table(spark, path).select("event_date").distinct()
    _append(rows.join(present, "event_date", "left_anti").select(*SUMMARY_COLUMNS), path)


def replace_days(spark: SparkSession, path: str, rows: DataFrame,
                 days: Iterable[dt.date]) -> None:
    """Replace every listed day by its rows in ``rows`` (no rows empties the day)."""
    days = sorted(set(days))
    create_summary_table(spark, path)
    marks = spark.createDataFrame([(day,) for day in days], "event_date date")
    fresh = rows.where(F.col("event_date").isin(days)).select(*SUMMARY_COLUMNS)
    _append(fresh.unionByName(marks, allowMissingColumns=True), path)
