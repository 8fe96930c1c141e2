"""Daily retention: each region keeps only its last snapshot of each New York day.

Snapshot times are compared as the strings in the names; dates are not validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.naming import SNAPSHOT_NAME_PATTERN as SNAPSHOT_NAME_REGEX
from fuelspark.functions.naming import parse_snapshot_name
from fuelspark.operators.history import HISTORY_IMPORT_SQL

DAY = ["region_slug", "snapshot_date"]
SNAPSHOT = ["region_slug", "snapshot_date", "snapshot_time"]


def snapshot_catalog(listing: DataFrame) -> DataFrame:
    """History folder entries whose name ends in '.csv' (case-sensitive), with the
    region, date and time parsed from the name (all null when it does not parse)."""
    csv = listing.where(F.col("file_name").endswith(".csv")) \
        .withColumn("_id", parse_snapshot_name(F.col("file_name")))
    return csv.select("file_name", F.col("_id.region_slug").alias("region_slug"),
                      F.col("_id.snapshot_date").alias("snapshot_date"),
                      F.col("_id.snapshot_time").alias("snapshot_time"), "size_bytes")


def history_retention(catalog: DataFrame) -> DataFrame:
    """keep for the latest snapshot_time of each region and day, remove for the others,
    unparsed for names that do not parse."""
    parsed = catalog.where(F.col("region_slug").isNotNull())
    last = parsed.groupBy(*DAY).agg(F.max("snapshot_time").alias("_kept"))
    action = (F.when(F.col("region_slug").isNull(), "unparsed")
              .when(F.col("snapshot_time") == F.col("_kept"), "keep")
              .otherwise("remove"))
    return (catalog.join(last, DAY, "left")
            .select("file_name", "region_slug", "snapshot_date", "snapshot_time",
                    action.alias("action")))


def retention_summary(decisions: DataFrame) -> DataFrame:
    """Per region and day: files found, the kept time and files removed; plus one total
    row (null region, day and time) over all considered files."""
    per_day = (decisions.where(F.col("region_slug").isNotNull()).groupBy(*DAY)
               .agg(F.count(F.lit(1)).alias("found"),
                    F.max(F.when(F.col("action") == "keep", F.col("snapshot_time"))).alias("kept_time"),
                    F.count(F.when(F.col("action") == "remove", 1)).alias("removed")))
    total = decisions.agg(
        F.lit(None).cast("string").alias("region_slug"),
        F.lit(None).cast("string").alias("snapshot_date"),
        F.count(F.lit(1)).alias("found"),
        F.lit(None).cast("string").alias("kept_time"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("removed"))
    cols = ["region_slug", "snapshot_date", "found", "kept_time", "removed"]
    return per_day.select(*cols).unionByName(total.select(*cols)) \
        .withColumn("found", F.col("found").cast("bigint")) \
        .withColumn("removed", F.col("removed").cast("bigint"))


def kept_times(rows: DataFrame) -> DataFrame:
    """The kept snapshot_time of each region and day."""
    return rows.groupBy(*DAY).agg(F.max("snapshot_time").alias("kept_time"))


def daily_latest(rows: DataFrame) -> DataFrame:
    """Distinct snapshots with their row count, marked kept (last of its region and day)
    or superseded."""
    snapshots = rows.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return (snapshots.join(kept_times(snapshots), DAY)
            .select(*SNAPSHOT, (F.col("snapshot_time") == F.col("kept_time")).alias("kept"),
                    "rows"))


def compact(rows: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Rows of the kept snapshots only; whole snapshots are kept or dropped. ``snapshots``
    lists those of ``rows`` where that is known, so that the rows are worked out once."""
    kept = kept_times(rows if snapshots is None else snapshots).withColumnRenamed("kept_time", "snapshot_time")
    return rows.join(kept, SNAPSHOT, "left_semi")


def retention_loss(rows: DataFrame) -> DataFrame:
    """Stations (with address) of a region and day seen only in superseded snapshots:
    the last superseded time containing them and their least net there."""
    marked = rows.join(kept_times(rows), DAY).withColumn(
        "_kept", F.col("snapshot_time") == F.col("kept_time"))
    per_station = marked.groupBy(*DAY, "station", "address").agg(
        F.max(F.col("_kept").cast("int")).alias("_in_kept"),
        F.max(F.when(~F.col("_kept"), F.struct(F.col("snapshot_time").alias("t"),
                                               (-F.col("net")).alias("neg_net")))).alias("_last"))
    return (per_station.where(F.col("_in_kept") == 0)
            .select(*DAY, "station", "address", F.col("_last.t").alias("last_time"),
                    (-F.col("_last.neg_net")).cast("decimal(6,2)").alias("net")))


# Reference SQL (DuckDB) for tests.

SNAPSHOT_CATALOG_SQL = f"""
SELECT file_name,
  CASE WHEN regexp_matches(file_name, '{SNAPSHOT_NAME_REGEX}')
       THEN regexp_extract(file_name, '{SNAPSHOT_NAME_REGEX}', 1) END AS region_slug,
  CASE WHEN regexp_matches(file_name, '{SNAPSHOT_NAME_REGEX}')
       THEN regexp_extract(file_name, '{SNAPSHOT_NAME_REGEX}', 2) END AS snapshot_date,
  CASE WHEN regexp_matches(file_name, '{SNAPSHOT_NAME_REGEX}')
       THEN regexp_extract(file_name, '{SNAPSHOT_NAME_REGEX}', 3) END AS snapshot_time,
  size_bytes
FROM history_files WHERE suffix(file_name, '.csv')
"""

HISTORY_RETENTION_SQL = f"""
WITH c AS ({SNAPSHOT_CATALOG_SQL}),
k AS (SELECT region_slug, snapshot_date, max(snapshot_time) AS kept
      FROM c WHERE region_slug IS NOT NULL GROUP BY ALL)
SELECT c.file_name, c.region_slug, c.snapshot_date, c.snapshot_time,
  CASE WHEN c.region_slug IS NULL THEN 'unparsed'
       WHEN c.snapshot_time = k.kept THEN 'keep' ELSE 'remove' END AS action
FROM c LEFT JOIN k USING (region_slug, snapshot_date)
"""

RETENTION_SUMMARY_SQL = f"""
WITH r AS ({HISTORY_RETENTION_SQL})
SELECT region_slug, snapshot_date, count(*)::BIGINT AS found,
       max(snapshot_time) FILTER (WHERE action = 'keep') AS kept_time,
       count(*) FILTER (WHERE action = 'remove')::BIGINT AS removed
FROM r WHERE region_slug IS NOT NULL GROUP BY ALL
UNION ALL
SELECT NULL, NULL, count(*)::BIGINT, NULL, count(*) FILTER (WHERE action = 'remove')::BIGINT FROM r
"""

DAILY_LATEST_SQL = f"""
WITH s AS (SELECT region_slug, snapshot_date, snapshot_time, count(*)::BIGINT AS rows
           FROM ({HISTORY_IMPORT_SQL}) GROUP BY ALL)
SELECT region_slug, snapshot_date, snapshot_time,
  snapshot_time = max(snapshot_time) OVER (PARTITION BY region_slug, snapshot_date) AS kept, rows
FROM s
"""

HISTORY_COMPACTION_SQL = f"""
WITH h AS ({HISTORY_IMPORT_SQL})
SELECT * FROM h
WHERE snapshot_time = (SELECT max(k.snapshot_time) FROM h k
                       WHERE k.region_slug = h.region_slug AND k.snapshot_date = h.snapshot_date)
"""

RETENTION_LOSS_SQL = f"""
WITH h AS ({HISTORY_IMPORT_SQL}),
m AS (SELECT *, snapshot_time = max(snapshot_time) OVER (PARTITION BY region_slug, snapshot_date) AS kept FROM h),
lost AS (SELECT region_slug, snapshot_date, station, address FROM m GROUP BY ALL HAVING NOT bool_or(kept)),
last AS (SELECT m.region_slug, m.snapshot_date, m.station, m.address, max(m.snapshot_time) AS last_time
         FROM m JOIN lost USING (region_slug, snapshot_date, station, address) GROUP BY ALL)
SELECT l.region_slug, l.snapshot_date, l.station, l.address, l.last_time, min(m.net) AS net
FROM last l JOIN m ON m.region_slug = l.region_slug AND m.snapshot_date = l.snapshot_date
  AND m.station = l.station AND m.address = l.address AND m.snapshot_time = l.last_time
GROUP BY ALL
"""
