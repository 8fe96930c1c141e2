"""Stations across history: sightings, spelling variants, physical clusters and cheap
distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.text import norm_name
from fuelspark.operators.audits import _NORM
from fuelspark.operators.history import HISTORY_IMPORT_SQL
from fuelspark.session import checkpoint

STATION = ["region_slug", "station", "address"]


def station_presence(rows: DataFrame) -> DataFrame:
    """First and last sighting, snapshots seen, net price range and ZIPs per station."""
    seen = F.concat_ws("_", "snapshot_date", "snapshot_time")
    return rows.groupBy(*STATION).agg(
        F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen"),
        F.countDistinct("snapshot_date", "snapshot_time").cast("bigint").alias("snapshots"),
        F.min("net").alias("min_net"), F.max("net").alias("max_net"),
        F.countDistinct("zip").cast("bigint").alias("zips"))


def name_spelling_variants(rows: DataFrame) -> DataFrame:
    """Station names that share a non-empty spelling-insensitive form with another name."""
    counts = rows.groupBy("station").agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
        .withColumn("norm_name", norm_name(F.col("station"))).where(F.col("norm_name") != "")
    variants = counts.groupBy("norm_name").agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
    return (counts.join(variants.where(F.col("variants") >= 2), "norm_name")
            .select("norm_name", "station", "rows", "variants"))


def _star_edges(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Link every node of a group to the group's least node: a star keeps the group
    connected with one edge per node instead of all pairs."""
    hub = nodes.groupBy(*group).agg(F.min("node").alias("hub"))
    return nodes.join(hub, group).where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("a"), F.col("hub").alias("b"))


def station_clusters(rows: DataFrame) -> DataFrame:
    """Connected components of (station, address) pairs linked by a shared exact
    (lat, lon) or by an equal address with an equal non-empty spelling-insensitive name.

    Components come from min-label propagation over star-shaped edges with pointer
    jumping: each round every node takes the least label among itself and its neighbors,
    and then the label its new label took, which shortens label chains geometrically.
    Rounds repeat until nothing changes; labels only ever move to smaller nodes of the
    same component, so the fixpoint labels each component with its least (address,
    station). Each round is written as a stage table so the lineage stays one round long.
    """
    node = F.struct("address", "station")
    pairs = rows.select(node.alias("node"), "lat", "lon", "address", "station")
    nodes = pairs.select("node").distinct()
    by_coord = _star_edges(pairs.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                           .select("node", "lat", "lon").distinct(), ["lat", "lon"])
    named = pairs.select("node", "address", norm_name(F.col("station")).alias("norm")) \
        .where(F.col("norm") != "").distinct()
    by_name = _star_edges(named, ["address", "norm"])
    edges = by_coord.unionByName(by_name)
    edges = checkpoint(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct())
    labels = checkpoint(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy("a").agg(F.min("label").alias("offer")))
        hooked = checkpoint(
            labels.join(offered.withColumnRenamed("a", "node"), "node", "left")
            .select("node", "label", F.least("label", F.coalesce("offer", "label")).alias("_hook")))
        jumps = hooked.select(F.col("node").alias("_hook"), F.col("_hook").alias("_jump"))
        updated = checkpoint(
            hooked.join(jumps, "_hook", "left")
            .select("node", F.least("_hook", F.coalesce("_jump", "_hook")).alias("_next"),
                    "label")
            .select("node", F.col("_next").alias("label"),
                    (F.col("_next") < F.col("label")).alias("_changed")))
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node.station").alias("station"), F.col("node.address").alias("address"),
        F.col("label.station").alias("cluster_station"),
        F.col("label.address").alias("cluster_address"), "size")


def approx_distinct_stations(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per region and month: estimated distinct (station, address) pairs from a mergeable
    HyperLogLog sketch (exact while a group is small) and the exact row count."""
    key = F.xxhash64("station", "address")
    month = F.substring("snapshot_date", 1, 7)
    return rows.groupBy("region_slug", month.alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double").alias("stations"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def approx_price_quantiles(kept_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region and day over retained snapshots: approximate 10th, 50th and 90th
    percentile net price from a bounded-size quantile sketch, and the exact count."""
    q = F.percentile_approx(F.col("net").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (kept_rows.groupBy("region_slug", "snapshot_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("region_slug", "snapshot_date", "n", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


# Reference SQL (DuckDB) for tests.
STATION_PRESENCE_SQL = f"""
SELECT region_slug, station, address,
  min(snapshot_date || '_' || snapshot_time) AS first_seen,
  max(snapshot_date || '_' || snapshot_time) AS last_seen,
  count(DISTINCT (snapshot_date, snapshot_time))::BIGINT AS snapshots,
  min(net) AS min_net, max(net) AS max_net, count(DISTINCT zip)::BIGINT AS zips
FROM ({HISTORY_IMPORT_SQL}) GROUP BY ALL
"""

NAME_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT station, count(*)::BIGINT AS rows, {_NORM.format("station")} AS norm_name
           FROM ({HISTORY_IMPORT_SQL}) GROUP BY station)
SELECT norm_name, station, rows, count(*) OVER (PARTITION BY norm_name)::BIGINT AS variants
FROM s WHERE norm_name <> ''
QUALIFY count(*) OVER (PARTITION BY norm_name) >= 2
"""
