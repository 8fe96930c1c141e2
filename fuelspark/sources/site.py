"""Publishing a website's data folder: plain CSV files under their own names.

Every publication fills a new folder and is complete by itself, so readers never see half of
it, superseded files are simply not in it, and publishing again gives the same files. Point
the website to the new folder once the job is done; nothing published earlier is touched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.operators.csv_export import latest_lines, snapshot_lines
from fuelspark.operators.retention import compact
from fuelspark.session import checkpoint
from fuelspark.sources.history_files import history_listing
from fuelspark.sources.sinks import ROW_ORDER, subpath, table_exists, write_csv_lines

RENAMES_AT_ONCE = 32
OPEN_COST = "spark.sql.files.openCostInBytes"


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's listing as a table. No file is opened for it, so thousands of files may share
    a task; at Spark's usual cost of opening a file, four megabytes, a few dozen would."""
    usual = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, "16384")
    try:
        return checkpoint(history_listing(spark, folder))
    finally:
        spark.conf.set(OPEN_COST, usual)


def publish_site(history: DataFrame, folder: str) -> DataFrame:
    """Fill the new ``folder`` with each region's last snapshot file of every day and a copy of
    its newest one as latest_{slug}.csv. One row per file: file_name, rows and size_bytes.

    Spark's writers name files themselves, so each file is written in a staging folder beside
    its final place and then renamed, many at a time; a rename moves no data.
    """
    spark = history.sparkSession
    if table_exists(spark, folder):
        raise ValueError(f"{folder} exists; publish to a new folder")
    files = snapshot_lines(compact(history), ROW_ORDER)
    lines = checkpoint(files.select("file_name", "line_no", "line").unionByName(latest_lines(files)))
    staging = subpath(folder, "_staging")
    write_csv_lines(lines, staging)

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName

    def publish(source: str) -> None:
        name = unescape(path(source).getParent().getName().split("=", 1)[1])
        if not fs.rename(path(source), path(folder, name)):
            raise OSError(f"could not publish {name}")

    written = [f.getPath().toString() for f in fs.globStatus(path(staging, "file_name=*/part-*")) or []]
    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(publish, written))
    fs.delete(path(staging), True)

    rows = lines.groupBy("file_name").agg((F.count("*") - 1).alias("rows"))
    return _listed(spark, folder).join(rows, "file_name", "left").select("file_name", "rows", "size_bytes")
