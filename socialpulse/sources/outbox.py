"""The outbox: report and alert messages published so far, as a Parquet folder.

A message is keyed by (kind, ts, metric), nulls comparing equal; reports have no metric
and are keyed by their text too.  Publishing
appends only candidates whose key is not in the outbox yet (and only the first
candidate of a key within one set), so publishing the same set twice equals
publishing it once.  Existing rows, repeated ones included, are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.sources.tables import OUTBOX, OUTBOX_COLUMNS

KEY = ("kind", "ts", "metric")


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OUTBOX).parquet(path).select(*OUTBOX_COLUMNS)


def new_messages(outbox: DataFrame, candidates: DataFrame, order: str | None = None,
                 key: Sequence[str] = KEY) -> DataFrame:
    """Candidates to append: one per key (the first by ``order``, else least text), key not in outbox."""
    first_text = F.min_by("text", order) if order else F.min("text")
    unique = candidates.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(
        *[F.first(c).alias(c) for c in KEY], first_text.alias("text"))
    known = outbox.select(*key).distinct()
    cond = [unique[f"_{c}"].eqNullSafe(known[c]) for c in key]
    return unique.join(known, cond, "left_anti").select(*OUTBOX_COLUMNS)


def publish(spark: SparkSession, path: str, candidates: DataFrame, order: str | None = None,
            key: Sequence[str] = KEY) -> DataFrame:
    """Append the new candidates to the outbox at ``path``; return the outbox after it."""
    spark.createDataFrame([], OUTBOX).write.mode("ignore").parquet(path)
    fresh = new_messages(read_outbox(spark, path), candidates, order, key)
    # A run publishes a handful of messages: write them as one file, after a parallel match.
    fresh.repartition(1).write.mode("append").parquet(path)
    return read_outbox(spark, path)


def publish_report(spark: SparkSession, path: str, report: DataFrame) -> DataFrame:
    """Append a report unless an identical row is there; other reports of its time don't count."""
    return publish(spark, path, report, key=OUTBOX_COLUMNS)
