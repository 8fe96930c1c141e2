"""Archived snapshot rows: import into one typed history table, and file-level checks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.naming import SNAPSHOT_NAME_PATTERN as SNAPSHOT_NAME_REGEX
from fuelspark.functions.naming import parse_snapshot_name
from fuelspark.functions.prices import exact_cents
from fuelspark.schemas import HISTORY_COLUMNS, SNAPSHOT_KEY
from fuelspark.session import checkpoint

# A ZIP that lost its leading zeros: 1 to 4 ASCII digits.
SHORT_ZIP = r"^[0-9]{1,4}$"

ROWS_PER_TASK = 250_000


def repaired_zip(zip_code):
    return F.when(zip_code.rlike(SHORT_ZIP), F.lpad(zip_code, 5, "0")).otherwise(zip_code)


def _distinct_lines(archive: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file loaded twice counts once.

    The rows are dealt out first. Otherwise every scan task would sort its whole split before
    the shuffle, and the archive packs millions of rows into one split.
    """
    line = ["file_name", "line_no"]
    return archive.repartition(*line).dropDuplicates(line)


def archived_files(archive: DataFrame) -> DataFrame:
    """file_name and the snapshot identity of every archived file whose name parses.

    The distinct names are written first, or the check of a name would be planned ahead of
    that step and run for every archived row."""
    return (checkpoint(archive.select("file_name").distinct()).withColumn("_id", parse_snapshot_name(F.col("file_name")))
            .where(F.col("_id").isNotNull()).select("file_name", "_id.*"))


def history_import(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed history rows and rejected rows from archived snapshot lines.

    Snapshot identity comes from the file name; rows whose name does not parse are
    returned in the second frame with a reason. Short ZIPs are left-padded to 5 digits,
    prices become exact cents, and text is kept exactly, empty strings included.

    Rows are dealt out by snapshot, ROWS_PER_TASK to a task, so a task's memory does not grow
    with the archive, and steps that group or rank by snapshot need no further shuffle.
    """
    tasks = max(archive.sparkSession.sparkContext.defaultParallelism, math.ceil(archive.count() / ROWS_PER_TASK))
    name = parse_snapshot_name(F.col("file_name"))
    lines = (archive.withColumn("_id", name).where(F.col("_id").isNotNull()).select("_id.*", *archive.columns)
             .repartition(tasks, *SNAPSHOT_KEY).dropDuplicates([*SNAPSHOT_KEY, "file_name", "line_no"]))
    rows = lines.select(
        *SNAPSHOT_KEY, "line_no", "city", repaired_zip(F.col("zip")).alias("zip"), "station", "address",
        exact_cents(F.col("base")).alias("base"), exact_cents(F.col("net")).alias("net"),
        F.col("discount").alias("discount_rule"), "lat", "lon")
    rejects = _distinct_lines(archive.where(name.isNull())).withColumn("reason", F.lit("unparsable_file_name"))
    return rows.select(*HISTORY_COLUMNS), rejects


def duplicate_history_files(archive: DataFrame) -> DataFrame:
    """Files in which some line occurs more than once: lines is the number of distinct
    lines, copies the most rows sharing one line."""
    per_line = archive.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return (per_line.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.max("n").alias("copies"))
            .where(F.col("copies") > 1)
            .select("file_name", F.col("lines").cast("bigint"), F.col("copies").cast("bigint")))


def zip_repair_report(archive: DataFrame) -> DataFrame:
    """Rows whose ZIP lost its leading zeros, the repaired ZIP, and whether it agrees with
    the ZIP at the end of the address."""
    lines = _distinct_lines(archive.select("file_name", "line_no", "zip", "address"))
    address_zip = F.substring_index(F.col("address"), ", ", -1)
    repaired = F.lpad(F.col("zip"), 5, "0")
    return (lines.where(F.col("zip").rlike(SHORT_ZIP))
            .select("file_name", "line_no", "zip", repaired.alias("repaired"),
                    address_zip.alias("address_zip"),
                    (repaired == address_zip).alias("agrees")))


# Reference SQL (DuckDB) for tests: what history_import returns.
HISTORY_IMPORT_SQL = f"""
SELECT
  regexp_extract(file_name, '{SNAPSHOT_NAME_REGEX}', 1) AS region_slug,
  regexp_extract(file_name, '{SNAPSHOT_NAME_REGEX}', 2) AS snapshot_date,
  regexp_extract(file_name, '{SNAPSHOT_NAME_REGEX}', 3) AS snapshot_time,
  line_no, city,
  CASE WHEN regexp_full_match(zip, '[0-9]{{1,4}}') THEN lpad(zip, 5, '0') ELSE zip END AS zip,
  station, address,
  CAST(base AS DECIMAL(6,2)) AS base, CAST(net AS DECIMAL(6,2)) AS net,
  discount AS discount_rule, lat, lon
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM price_history)
WHERE regexp_matches(file_name, '{SNAPSHOT_NAME_REGEX}')
"""

DUPLICATE_HISTORY_FILES_SQL = """
SELECT file_name, count(*)::BIGINT AS lines, max(n)::BIGINT AS copies
FROM (SELECT file_name, line_no, count(*) AS n FROM price_history GROUP BY ALL)
GROUP BY file_name HAVING max(n) > 1
"""

ZIP_REPAIR_REPORT_SQL = """
SELECT file_name, line_no, zip, lpad(zip, 5, '0') AS repaired,
       string_split(address, ', ')[-1] AS address_zip,
       lpad(zip, 5, '0') = string_split(address, ', ')[-1] AS agrees
FROM (SELECT DISTINCT file_name, line_no, zip, address FROM price_history)
WHERE regexp_full_match(zip, '[0-9]{1,4}')
"""
