"""Capture snapshots: names, manifest completeness and per-snapshot counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.naming import (
    latest_file_name, region_slug, snapshot_date, snapshot_file_name, snapshot_time,
)

CAPTURE = ["region_name", "snapshot_ts"]


def snapshot_names(snapshots: DataFrame) -> DataFrame:
    """History and latest file names of each distinct (region_name, snapshot_ts)."""
    distinct = snapshots.select(*CAPTURE).distinct()
    slug = region_slug(F.col("region_name"))
    ts = F.col("snapshot_ts")
    return distinct.select(
        *CAPTURE,
        snapshot_file_name(slug, snapshot_date(ts), snapshot_time(ts)).alias("file_name"),
        latest_file_name(slug).alias("latest_name"))


def capture_completeness(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Each capture (from manifests or pages) against its stored pages: manifest rows,
    the announced page count (greatest if they differ), distinct stored ZIP positions,
    completeness and the lag from capture start to the first completion in minutes."""
    announced = manifests.groupBy(*CAPTURE).agg(
        F.count(F.lit(1)).alias("manifests"), F.max("page_count").alias("page_count"),
        F.min("completed_ts").alias("_done"))
    stored = pages.groupBy(*CAPTURE).agg(F.countDistinct("zip_pos").alias("pages"))
    joined = announced.join(stored, CAPTURE, "full_outer")
    lag = F.floor((F.unix_micros("_done") - F.unix_micros("snapshot_ts")) / F.lit(60_000_000))
    manifests_n = F.coalesce("manifests", F.lit(0)).cast("bigint")
    pages_n = F.coalesce("pages", F.lit(0)).cast("bigint")
    return joined.select(
        *CAPTURE, manifests_n.alias("manifests"), F.col("page_count").cast("int"),
        pages_n.alias("pages"),
        ((manifests_n > 0) & (pages_n == F.col("page_count"))).alias("complete"),
        lag.cast("bigint").alias("lag_minutes"))


def snapshot_row_counts(pages: DataFrame, kept: DataFrame, quarantined: DataFrame,
                        deduped: DataFrame) -> DataFrame:
    """Per captured snapshot: kept pages, quarantined pages and observations (before any
    same-name replacement); empty marks runs that write nothing."""
    base = pages.select(*CAPTURE).distinct()
    counts = [
        kept.groupBy(*CAPTURE).agg(F.count(F.lit(1)).alias("pages")),
        quarantined.groupBy(*CAPTURE).agg(F.count(F.lit(1)).alias("quarantined")),
        deduped.groupBy(*CAPTURE).agg(F.count(F.lit(1)).alias("observations")),
    ]
    out = base
    for c in counts:
        out = out.join(c, CAPTURE, "left")
    return out.select(
        *CAPTURE,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("pages", "quarantined", "observations")],
        (F.coalesce("observations", F.lit(0)) == 0).alias("empty"))


def capture_rejects(kept: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per region, New York capture day and rejection reason: how many of the day's kept
    pages were set aside, their share, and how many runs were hit.

    ``runs`` counts the day's snapshots with at least one page rejected for the reason and
    ``whole_runs`` those in which every page was rejected for it, the sign of a blocked
    or broken capture. Reasons that do not occur give no row.
    """
    day = snapshot_date(F.col("snapshot_ts")).alias("snapshot_date")
    per_run = kept.groupBy(*CAPTURE).agg(F.count(F.lit(1)).alias("_run_pages"))
    rejected = (quarantined.groupBy(*CAPTURE, "reason").agg(F.count(F.lit(1)).alias("_n"))
                .join(per_run, CAPTURE))
    by_reason = rejected.groupBy("region_name", day, "reason").agg(
        F.sum("_n").alias("rejected"), F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("_n") == F.col("_run_pages"), 1)).alias("whole_runs"))
    pages = per_run.groupBy("region_name", day).agg(F.sum("_run_pages").alias("pages"))
    return (by_reason.join(pages, ["region_name", "snapshot_date"])
            .select("region_name", "snapshot_date", "reason",
                    F.col("pages").cast("bigint"), F.col("rejected").cast("bigint"),
                    (F.col("rejected") / F.col("pages")).cast("double").alias("share"),
                    F.col("runs").cast("bigint"), F.col("whole_runs").cast("bigint")))


# Reference SQL (DuckDB) for tests.
_SLUG = "regexp_replace(translate(region_name, '/ ', '__'), '[^\\p{L}\\p{Nd}_\\-]', '', 'g')"
_LOCAL = "strftime(timezone('America/New_York', snapshot_ts), '%Y-%m-%d_%H-%M')"

REGION_SLUG_SQL = f"""
SELECT DISTINCT region_name, {_SLUG} AS region_slug FROM region_zips
"""

SNAPSHOT_NAME_SQL = f"""
SELECT region_name, snapshot_ts,
  'gas_' || {_SLUG} || '_' || {_LOCAL} || '.csv' AS file_name,
  'latest_' || {_SLUG} || '.csv' AS latest_name
FROM (SELECT DISTINCT region_name, snapshot_ts FROM capture_manifests)
"""

CAPTURE_COMPLETENESS_SQL = """
WITH m AS (SELECT region_name, snapshot_ts, count(*) AS manifests, max(page_count) AS page_count,
                  min(completed_ts) AS done FROM capture_manifests GROUP BY ALL),
p AS (SELECT region_name, snapshot_ts, count(DISTINCT zip_pos) AS pages FROM capture_pages GROUP BY ALL)
SELECT region_name, snapshot_ts, coalesce(m.manifests, 0)::BIGINT AS manifests,
  m.page_count::INTEGER AS page_count, coalesce(p.pages, 0)::BIGINT AS pages,
  coalesce(m.manifests, 0) > 0 AND coalesce(p.pages, 0) = m.page_count AS complete,
  floor((epoch_us(m.done) - epoch_us(snapshot_ts)) / 60000000)::BIGINT AS lag_minutes
FROM m FULL OUTER JOIN p USING (region_name, snapshot_ts)
"""

STATE_HINT_SQL = """
SELECT zip, CASE left(zip, 2) WHEN '20' THEN 'Maryland' WHEN '21' THEN 'Maryland'
  WHEN '11' THEN 'New York' WHEN '01' THEN 'Massachusetts' END AS state_hint
FROM zip_directory
"""
