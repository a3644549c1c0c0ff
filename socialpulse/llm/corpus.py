"""What the corpus operators share: the tables they read, folds, samples and written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.session import job_folder
from socialpulse.sources.tables import read_raw


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document with ``doc_id``, ``text``, ``lang`` and ``source``."""
    return read_raw(spark, data_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    Cuts the lineage, so that a lost executor costs a reread, and gives Spark the
    table's true size, from which it decides by itself whether a join broadcasts.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The fold 0 to ``folds`` - 1 of a row: crc32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` distinct keys of each label, those with the smallest hashes.

    One label may hold most rows, so each label is first thinned to about twice its limit
    by hash; only what remains is ranked.  The counts are broadcast, one row per label, so
    that rows are thinned before they are dealt by label.
    """
    keys = (rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
            .groupBy(key).agg(F.max(label).alias(label)))
    counts = keys.groupBy(label).agg(F.count("*").alias("_count"))
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    first = Window.partitionBy(label).orderBy("_place", key)
    return (keys.join(F.broadcast(counts), label).withColumn("_place", place)
            .filter(F.col("_place") * F.col("_count") <= 2.0 * max(per_label, 50) * (1 << 30))
            .withColumn("_rank", F.row_number().over(first))
            .filter(F.col("_rank") <= per_label).select(key, label))


def sampled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Text and label of the sampled documents.

    The sample is broadcast: it holds at most its bound of keys for each label.
    """
    return (docs.select("doc_id", "text").filter(F.col("text").isNotNull())
            .join(F.broadcast(sample), "doc_id"))
