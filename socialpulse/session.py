"""Session helpers: a configured SparkSession and job folders.

Jobs that write (the summary table, the outbox, CSV exports, stream state)
place their output under the cluster's shared ``spark.checkpoint.dir``.  The
library never picks a machine-local folder by itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "socialpulse",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the cluster names none: writing jobs need a folder every
    executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/socialpulse/{job}-{uuid.uuid4().hex[:12]}"


def run_folder(base: str, name: str) -> str:
    """A new folder ``<base>/<name>/run=<UTC time>-<random>`` for one write.

    Jobs that rewrite an output (a chart series, the CSV attachment) write a
    new run folder each time instead of deleting the earlier one; run names
    sort by time, so the newest is the largest.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{name}/run={stamp}-{uuid.uuid4().hex[:8]}"


def reliable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, cutting its lineage.

    Used where one intermediate result feeds several jobs: a lost executor
    then costs a re-read of the checkpoint, not a recomputation from events.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/socialpulse-rdd")
    return df.checkpoint(eager=True)
