"""A geocode cache that capture snapshots keep current as they stream in.

The cache is a table of keys that every batch reads and adds to, misses included. A batch
writes the keys it looked up to a folder of its own, named by its number. A batch that runs
again after a crash finds its folder complete and looks nothing up, or incomplete and writes
it anew; either way no key is in the table twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.operators.geocode import current_cache, geocode
from fuelspark.session import checkpoint, prepare
from fuelspark.sources.sinks import subpath, table_exists
from fuelspark.sources.tables import Tables
from fuelspark.streaming.ingest import capture_plan, manifest_stream, read_table_or_empty, start_batches

CACHE_COLUMNS = "geo_key string, lat double, lon double, status string, batch long"
SEED = -1  # the batch number of the keys the cache starts with


def read_geocode_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """The cache table: geo_key, lat, lon, status ('hit' or 'miss') and the batch that added it."""
    return read_table_or_empty(spark, cache_path, CACHE_COLUMNS)


def _complete(spark: SparkSession, folder: str) -> bool:
    return table_exists(spark, subpath(folder, "_SUCCESS"))


def new_keys(requests: DataFrame, cache: DataFrame, structured: DataFrame, freeform: DataFrame) -> DataFrame:
    """Look up the requests whose key is not in ``cache``: (geo_key, lat, lon, status).

    The cached keys among the requests are picked first, so it is the few requests that move,
    not the cache.
    """
    seen = cache.join(requests.select("geo_key"), "geo_key", "left_semi").select("geo_key")
    unknown = checkpoint(requests.join(seen, "geo_key", "left_anti"))
    nothing = requests.sparkSession.createDataFrame([], "geo_key string, lat double, lon double, status string, cached_ts timestamp")
    return geocode(unknown, nothing, structured, freeform).select(
        "geo_key", "lat", "lon", F.when(F.col("tier") == "none", "miss").otherwise("hit").alias("status"))


def stream_geocode_cache(spark: SparkSession, manifests_path: str, tables_dir: str, cache_path: str,
                         checkpoint_path: str, *, max_files_per_trigger: int | None = None,
                         available_now: bool = True, timeout_s: float | None = None,
                         file_glob: str | None = None):
    """Add the geocode keys of each completed capture to the cache at ``cache_path``.

    A new cache starts with the current rows of the geo_cache table. Keys in the cache are
    never looked up again.
    """
    prepare(spark)
    tables = Tables(spark, tables_dir)

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            subpath(cache_path, f"batch={batch_id}"))

    def process(batch: DataFrame, batch_id: int) -> None:
        if _complete(spark, subpath(cache_path, f"batch={batch_id}")):
            return
        earlier = read_geocode_cache(spark, cache_path).where(F.col("batch") < batch_id)
        requests = checkpoint(capture_plan(tables, batch).geo_requests)
        found = checkpoint(new_keys(requests, earlier, tables.geo_structured, tables.geo_freeform))
        if not found.isEmpty():
            write(found, batch_id)

    if not _complete(spark, subpath(cache_path, f"batch={SEED}")):
        write(current_cache(tables.geo_cache).select("geo_key", "lat", "lon", "status"), SEED)
    return start_batches(manifest_stream(spark, manifests_path, max_files_per_trigger, file_glob), process,
                         checkpoint_path, available_now, timeout_s)
