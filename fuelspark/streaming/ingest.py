"""Structured Streaming over capture manifests.

A capture's pages can land over a long time, so the stream carries *manifests*: one row
written once a capture is complete. Each micro-batch loads the pages of its manifests
and runs the batch capture pipeline inside ``foreachBatch``; there is no watermark or
state store to lose. Writes replace whole snapshots and every batch's output is a pure
function of its input, so a replayed batch after a restart rewrites the same rows.

    manifests --ingest--> history (+ one written-snapshot row per written snapshot)
    written snapshots --> latest view | daily cheapest per city | retained history

Each consumer keeps its own checkpoint and can be stopped and restarted independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelspark.operators.retention import compact
from fuelspark.plans.capture import CapturePlan
from fuelspark.schemas import SNAPSHOT_KEY, TABLES
from fuelspark.session import checkpoint, prepare, temporary_stages
from fuelspark.sources.sinks import (
    read_history, table_exists, value_range, write_days, write_latest, write_snapshots,
    write_table,
)
from fuelspark.sources.tables import Tables

WRITTEN_SNAPSHOTS = T.StructType([
    T.StructField("region_slug", T.StringType()),
    T.StructField("snapshot_date", T.StringType()),
    T.StructField("snapshot_time", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

CITY_DAILY_MIN = T.StructType([
    T.StructField("region_slug", T.StringType()),
    T.StructField("snapshot_date", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("min_net", T.DecimalType(6, 2)),
    T.StructField("snapshots", T.LongType()),
])

DAY = ["region_slug", "snapshot_date"]


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _run(query, timeout_s: float | None) -> None:
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def manifest_stream(spark: SparkSession, manifests_path: str,
                    max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Manifest files landing in a folder; ``file_glob`` limits which file names count."""
    reader = spark.readStream.schema(TABLES["capture_manifests"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(manifests_path)


def written_stream(spark: SparkSession, written_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    _mkdirs(spark, written_path)
    reader = spark.readStream.schema(WRITTEN_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(written_path)


def capture_plan(tables: Tables, manifests: DataFrame) -> CapturePlan:
    """The capture pipeline over the captures named by a batch of manifests."""
    snapshots = checkpoint(manifests.select("region_name", "snapshot_ts").distinct())
    pages = (tables.capture_pages.where(value_range(snapshots, "snapshot_ts"))
             .join(snapshots, ["region_name", "snapshot_ts"], "left_semi"))
    return CapturePlan(pages, tables.region_zips, tables.blocked_terms, tables.discount_rules,
                       tables.geo_cache, tables.geo_structured, tables.geo_freeform)


def capture_batch(tables: Tables, manifests: DataFrame) -> DataFrame:
    """Observations (stored columns) of the captures named by a batch of manifests."""
    return capture_plan(tables, manifests).observations_full


def stream_ingest(spark: SparkSession, manifests_path: str, tables_dir: str,
                  history_path: str, written_path: str, checkpoint_path: str, *,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  timeout_s: float | None = None, file_glob: str | None = None):
    """Process each newly completed capture and add its snapshot to history.

    Repeated manifests count once. After writing, one row per written (non-empty)
    snapshot is appended to ``written_path`` for downstream consumers.
    """
    prepare(spark)
    tables = Tables(spark, tables_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        observations = checkpoint(capture_batch(tables, batch.dropDuplicates()))
        write_snapshots(spark, observations, history_path)
        written = (observations.groupBy(*SNAPSHOT_KEY, "snapshot_ts")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        written.select(*[f.name for f in WRITTEN_SNAPSHOTS.fields]) \
            .write.mode("append").parquet(written_path)

    return start_batches(manifest_stream(spark, manifests_path, max_files_per_trigger, file_glob), process,
                  checkpoint_path, available_now, timeout_s)


def start_batches(stream: DataFrame, process, checkpoint_path: str, available_now: bool,
                  timeout_s: float | None):
    """Run ``process(batch, batch_id)`` on every micro-batch; its stage tables go with the batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch.sparkSession):
            process(batch, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        _run(query, timeout_s)
    return query


def stream_latest(spark: SparkSession, written_path: str, history_path: str,
                  latest_path: str, checkpoint_path: str, *,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  timeout_s: float | None = None):
    """Keep each region's latest view current; a late snapshot never replaces a newer one."""
    prepare(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        candidates = checkpoint(batch.select(*SNAPSHOT_KEY).distinct())
        write_latest(spark, history_path, latest_path, candidates)

    return start_batches(written_stream(spark, written_path, max_files_per_trigger), process,
                  checkpoint_path, available_now, timeout_s)


def city_daily_min(rows: DataFrame) -> DataFrame:
    """Per region, day and city: the least net and the number of snapshots."""
    return rows.groupBy("region_slug", "snapshot_date", "city").agg(
        F.min("net").alias("min_net"),
        F.countDistinct("snapshot_time").cast("bigint").alias("snapshots"))


def stream_city_daily_min(spark: SparkSession, written_path: str, history_path: str,
                          out_path: str, checkpoint_path: str, *,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          timeout_s: float | None = None):
    """Maintain the day's cheapest net per region and city: every batch recomputes the
    days it touches from history, so a late snapshot updates its day when it arrives."""
    prepare(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        days = checkpoint(batch.select(*DAY).distinct())
        rows = (read_history(spark, history_path).where(value_range(days))
                .join(days, DAY, "left_semi"))
        daily = checkpoint(city_daily_min(rows).repartition("snapshot_date", "region_slug"))
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date", "region_slug").parquet(out_path))

    return start_batches(written_stream(spark, written_path, max_files_per_trigger), process,
                  checkpoint_path, available_now, timeout_s)


def retain_days(spark: SparkSession, history_path: str, retained_path: str,
                written: DataFrame) -> None:
    """Restate the retained history for the days of the ``written`` snapshots."""
    days = checkpoint(written.select("snapshot_date").distinct())
    rows = (read_history(spark, history_path).where(value_range(days))
            .join(days, "snapshot_date", "left_semi"))
    write_days(compact(rows), retained_path)


def stream_daily_retention(spark: SparkSession, written_path: str, history_path: str,
                           retained_path: str, checkpoint_path: str, *,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, timeout_s: float | None = None):
    """Keep only each region's last snapshot per local day: every batch restates the days it
    touches from history, so late snapshots and replays give the same table."""
    prepare(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        retain_days(spark, history_path, retained_path, batch)

    return start_batches(written_stream(spark, written_path, max_files_per_trigger), process,
                  checkpoint_path, available_now, timeout_s)


def read_city_daily_min(spark: SparkSession, path: str) -> DataFrame:
    """The daily cheapest-per-city table, with partition values read as declared strings."""
    return read_table_or_empty(spark, path, CITY_DAILY_MIN).select(
        *[f.name for f in CITY_DAILY_MIN.fields])


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


__all__ = [
    "CITY_DAILY_MIN", "WRITTEN_SNAPSHOTS", "capture_batch", "city_daily_min",
    "read_city_daily_min", "read_table_or_empty",
    "stream_city_daily_min", "stream_daily_retention", "stream_ingest", "stream_latest",
    "write_table",
]
