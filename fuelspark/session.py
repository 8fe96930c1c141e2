"""Spark session settings and the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

NEW_YORK = "America/New_York"

_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def build_session(app_name: str = "fuelspark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Timestamps are kept in UTC and converted to New York time explicitly, adaptive
    execution re-plans joins and shuffle sizes at runtime, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; snapshot names convert to New York time explicitly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own; a cluster session must name one,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fuelspark-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job, under the shared work folder."""
    return os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the stage tables that ``checkpoint`` writes inside the block when it ends.

    For work that writes its results elsewhere, such as a stream's batches; DataFrames that
    read a stage must not outlive the block.
    """
    written: list[str] = []
    token = _stages.set(written)
    try:
        yield
    finally:
        _stages.reset(token)
        for stage in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df):
    """Materialize a DataFrame as a Parquet table in the shared work folder and read it back.

    Used where one result feeds several branches (so a Python stage runs once) and before
    overwriting a table the plan also reads. Unlike an RDD checkpoint, which computes its
    input a second time to save it unless it is cached, the write computes the plan once;
    the read-back keeps column pruning and filter pushdown for the branches that follow.
    Executors lost after the write cost nothing: the stage files are in the shared folder.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark), "stages", uuid.uuid4().hex)
    if (written := _stages.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
