"""Table sinks: the snapshot history, the per-region latest view and published CSV files.

History is plain Parquet with one folder per write and, in it, one per day. Within a day the
rows are split by ranges of region and time, so each snapshot lies whole in one file and the
number of files follows the amount of data, not the number of snapshots. A write adds its own
folder and touches no other; readers take each snapshot from the write that holds its newest
version. A crash in the middle can therefore only harm snapshots that a repeat of the write
restores. An empty snapshot has no rows and so replaces nothing. Plain Parquet has no
transactions: one writer per table is assumed.

Retained history, with one snapshot per region and day, is written by day instead, in files
of a useful size (``write_days``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.schemas import HISTORY_STORED, SNAPSHOT_KEY
from fuelspark.session import checkpoint

PARTITIONS = ["snapshot_date", "region_slug", "snapshot_time"]
ROW_ORDER = ["zip_pos", "node_pos", "line_no"]


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _writes(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the writes that a history table holds; none in a table kept by day."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(hadoop_path)]
    return sorted(int(name.removeprefix("write=")) for name in names if name.startswith("write="))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a history table, each snapshot in its newest version (see write_snapshots)."""
    columns = [f.name for f in HISTORY_STORED.fields]
    if not table_exists(spark, path):
        return spark.createDataFrame([], HISTORY_STORED)
    if len(_writes(spark, path)) < 2:  # one write holds each snapshot once
        return spark.read.schema(HISTORY_STORED).parquet(path).select(*columns)
    stored = (spark.read.schema(f"{HISTORY_STORED.toDDL()}, write BIGINT").parquet(path)
              .withColumn("_v", F.struct(_version(), "write")))
    newest = stored.groupBy(*SNAPSHOT_KEY).agg(F.max("_v").alias("_v"))
    return stored.join(newest, [*SNAPSHOT_KEY, "_v"], "left_semi").select(*columns)


def value_range(keys: DataFrame, column: str = "snapshot_date"):
    """A predicate selecting the range of ``column`` values present in ``keys``.

    Added ahead of a semi join to those keys, it reaches the scan: with the history
    partitioned by snapshot_date only the day folders in range are listed and read, and
    on an unpartitioned table Parquet row groups outside the range are skipped. Only the
    two bounds come back to the driver.
    """
    low, high = keys.agg(F.min(column), F.max(column)).first()
    if low is None:
        return F.lit(False)
    return F.col(column).between(F.lit(low), F.lit(high))


def as_stored(rows: DataFrame) -> DataFrame:
    """Fill the stored history columns a source lacks with nulls."""
    present = set(rows.columns)
    return rows.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in HISTORY_STORED.fields])


def _version():
    """Which of two versions of a snapshot is newer; archived files are older than captures."""
    return F.coalesce(F.unix_micros("snapshot_ts"), F.lit(-(2 ** 62)))


def newest_versions(snapshots: DataFrame) -> DataFrame:
    """Each region's newest snapshot in its newest version, from SNAPSHOT_KEY and snapshot_ts
    (repeats allowed)."""
    return (snapshots.groupBy("region_slug")
            .agg(F.max(F.struct("snapshot_date", "snapshot_time", _version().alias("_v"))).alias("_n"))
            .select("region_slug", "_n.*"))


def of_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """The stored form of those ``rows`` that belong to ``versions`` (see newest_versions)."""
    return as_stored(rows).withColumn("_v", _version()).join(versions, [*SNAPSHOT_KEY, "_v"], "left_semi").drop("_v")


def write_snapshots(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add snapshots to the history table at ``path``, each replacing the stored one of the
    same region, date and time.

    Of two versions the one with the later snapshot_ts stays, whatever the order of writing,
    and on a tie the one written last. Archived files have no snapshot_ts, so they never
    replace a capture.

    The rows are worked out once, as a stage table: the versions, the ranges and the files are
    all taken from it. Replaced versions are few, so the rows need no shuffle to lose them.
    """
    new = checkpoint(as_stored(rows).dropna(subset=SNAPSHOT_KEY)).withColumn("_v", _version())
    replaced = checkpoint(new.groupBy(*SNAPSHOT_KEY).agg(F.max("_v").alias("_newest"), F.min("_v").alias("_oldest"))
                          .where("_oldest < _newest").drop("_oldest"))
    older = [new[c] == replaced[c] for c in SNAPSHOT_KEY] + [new["_v"] < replaced["_newest"]]
    kept = new.join(replaced, older, "left_anti").drop("_v")
    number = max(_writes(spark, path), default=0) + 1 if table_exists(spark, path) else 1
    (kept.repartitionByRange(*PARTITIONS).sortWithinPartitions(*PARTITIONS, *ROW_ORDER)
     .write.mode("errorifexists").partitionBy("snapshot_date").parquet(subpath(path, f"write={number}")))


def write_days(rows: DataFrame, path: str) -> None:
    """Replace whole days of a history table that has one folder per day.

    ``rows`` holds all rows of its days. Small days share a task and large ones are split.
    """
    (as_stored(rows).hint("rebalance", "snapshot_date")
     .sortWithinPartitions(*PARTITIONS, *ROW_ORDER)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))


def write_latest(spark: SparkSession, history_path: str, latest_path: str,
                 candidates: DataFrame | None = None) -> None:
    """Replace each region's latest view with its newest non-empty snapshot.

    ``candidates`` (region_slug, snapshot_date, snapshot_time) limits the regions
    considered, such as those just written; by default all regions of the history. A
    region is rewritten when its candidate is its current latest snapshot or a newer one: a
    rerun within the same minute reaches the latest view, a late snapshot never replaces a
    newer one, and other regions stay untouched.
    """
    history = read_history(spark, history_path)
    newest = history.groupBy("region_slug").agg(
        F.max(F.struct("snapshot_date", "snapshot_time")).alias("_n"))
    if candidates is not None:
        newest = candidates.groupBy("region_slug").agg(
            F.max(F.struct("snapshot_date", "snapshot_time")).alias("_n"))
    if table_exists(spark, latest_path):
        current = (spark.read.schema(HISTORY_STORED).parquet(latest_path)
                   .groupBy("region_slug")
                   .agg(F.max(F.struct("snapshot_date", "snapshot_time")).alias("_c")))
        newest = (newest.join(current, "region_slug", "left")
                  .where(F.col("_c").isNull() | (F.col("_n") >= F.col("_c"))).drop("_c"))
    chosen = newest.select("region_slug", F.col("_n.snapshot_date").alias("snapshot_date"),
                           F.col("_n.snapshot_time").alias("snapshot_time"))
    # The choice reads the latest table that is about to be overwritten: materializing it
    # cuts that lineage, and the rows then come from history alone.
    chosen = checkpoint(chosen)
    rows = (history.where(value_range(chosen)).join(chosen, SNAPSHOT_KEY, "left_semi")
            .repartition("region_slug"))
    (rows.sortWithinPartitions("region_slug", "zip_pos", "node_pos", "line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("region_slug").parquet(latest_path))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], HISTORY_STORED)
    return spark.read.schema(HISTORY_STORED).parquet(path)


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write (file_name, line_no, line) rows as one text file per file_name, lines in
    order, under ``path/file_name=<name>/``."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("overwrite").partitionBy("file_name")
     .option("lineSep", "\n").text(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def subpath(root: str, name: str) -> str:
    return os.path.join(root, name)
