"""Regions, ZIP labels, search URLs and the radius search around a center ZIP.

The radius search is an equi-join on grid cells, not a cross join: every directory ZIP
falls in one cell of CELL_DEGREES, and every center expands to the few cells its bounding
box touches (wider in longitude away from the equator, wrapping at 180 degrees). Only
pairs sharing a cell have their great-circle distance computed. Centers are made
distinct first, so a ZIP asked for by many requests is searched once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelspark.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from fuelspark.functions.text import strip_ws

RADIUS_MILES = 15.0
NEIGHBOR_CAP = 50
POPULOUS_K = 4
DEFAULT_REGION_ID = 1
RADIUS_CHOICE = "4"
CELL_DEGREES = 0.25
LON_CELLS = int(round(360 / CELL_DEGREES))
SEARCH_URL_TEMPLATE = "https://fuelfinder.example/search?zip={zip}&fuel=1"


def zip_labels(region_zips: DataFrame) -> DataFrame:
    """One label per ZIP: the last region writing it wins (greatest region_id, then
    greatest zip_pos). Labels are kept exactly, case included."""
    return (region_zips.groupBy("zip")
            .agg(F.max(F.struct("region_id", "zip_pos", "city")).alias("_w"))
            .select("zip", F.col("_w.city").alias("city")))


def city_label(rows: DataFrame, labels: DataFrame, zip_col: str = "zip") -> DataFrame:
    """Add ``city``: the merged label of the ZIP, falling back to the ZIP itself."""
    named = labels.select(F.col("zip").alias("_lzip"), F.col("city").alias("_label"))
    return (rows.join(named, F.col(zip_col) == F.col("_lzip"), "left")
            .withColumn("city", F.coalesce(F.col("_label"), F.col(zip_col)))
            .drop("_lzip", "_label"))


def search_targets(region_zips: DataFrame, template: str = SEARCH_URL_TEMPLATE) -> DataFrame:
    """One search URL per region ZIP (fuel code 1), the ZIP inserted as stored."""
    url = F.replace(F.lit(template), F.lit("{zip}"), F.col("zip"))
    return region_zips.select("region_name", "zip_pos", "zip", url.alias("url"))


def radius_requests(requests: DataFrame) -> DataFrame:
    """Radius requests: choice '4' (after trimming) with a non-empty trimmed center."""
    center = strip_ws(F.col("center_zip"))
    return (requests.where((strip_ws(F.col("choice")) == RADIUS_CHOICE)
                           & center.isNotNull() & (center != ""))
            .select("request_id", center.alias("center")))


def _cell(coord: Column, offset: float = 0.0) -> Column:
    return F.floor((coord + F.lit(offset)) / F.lit(CELL_DEGREES)).cast("int")


def _center_cells(lat: Column, lon: Column, miles: float) -> tuple[Column, Column]:
    """Arrays of latitude and longitude cell indexes covering a center's bounding box."""
    dlat = math.degrees(miles / EARTH_RADIUS_MILES) * 1.01
    lat_cells = F.sequence(_cell(lat - F.lit(dlat)), _cell(lat + F.lit(dlat)))
    edge = F.least(F.lit(89.999), F.abs(lat) + F.lit(dlat))
    dlon = F.lit(dlat) / F.cos(F.radians(edge))
    lon_lo = _cell(lon - dlon, 180.0)
    lon_hi = _cell(lon + dlon, 180.0)
    spans_all = (lon_hi - lon_lo + 1 >= F.lit(LON_CELLS)) | (F.abs(lat) + F.lit(dlat) >= 89.999)
    lon_cells = F.when(spans_all, F.sequence(F.lit(0), F.lit(LON_CELLS - 1))).otherwise(
        F.transform(F.sequence(lon_lo, lon_hi), lambda c: F.pmod(c, F.lit(LON_CELLS))))
    return lat_cells, F.array_distinct(lon_cells)


def center_neighbors(centers: DataFrame, directory: DataFrame, miles: float = RADIUS_MILES,
                     cap: int = NEIGHBOR_CAP) -> DataFrame:
    """For distinct center ZIPs: the ``cap`` nearest directory ZIPs within ``miles``
    (boundary included), ranked by distance then ZIP; the center itself is among them.
    Rows without coordinates never match."""
    located = directory.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = located.select(
        F.col("zip").alias("n_zip"), F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
        _cell(F.col("lat")).alias("cell_lat"),
        F.pmod(_cell(F.col("lon"), 180.0), F.lit(LON_CELLS)).alias("cell_lon"))
    anchored = (centers.select("center").distinct()
                .join(located.select(F.col("zip").alias("center"),
                                     F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")),
                      "center"))
    lat_cells, lon_cells = _center_cells(F.col("c_lat"), F.col("c_lon"), miles)
    probes = (anchored
              .withColumn("cell_lat", F.explode(lat_cells))
              .withColumn("cell_lon", F.explode(lon_cells)))
    distance = haversine_miles(F.col("c_lat"), F.col("c_lon"), F.col("n_lat"), F.col("n_lon"))
    pairs = (probes.join(points, ["cell_lat", "cell_lon"])
             .withColumn("distance_miles", distance)
             .where(F.col("distance_miles") <= F.lit(miles)))
    nearest = Window.partitionBy("center").orderBy("distance_miles", "n_zip")
    return (pairs.withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= cap)
            .select("center", F.col("rank").cast("int").alias("rank"),
                    F.col("n_zip").alias("zip"), "distance_miles"))


def radius_neighbors(requests: DataFrame, directory: DataFrame, miles: float = RADIUS_MILES,
                     cap: int = NEIGHBOR_CAP) -> DataFrame:
    """Per radius request: up to ``cap`` nearest directory ZIPs within ``miles`` of its
    center, center included; rank from 1 by distance, ties by lower ZIP."""
    radius = radius_requests(requests)
    found = center_neighbors(radius, directory, miles, cap)
    return (radius.join(found, "center")
            .select("request_id", "rank", "zip", "distance_miles", "center"))


def populous_neighbors(neighbors: DataFrame, directory: DataFrame,
                       k: int = POPULOUS_K) -> DataFrame:
    """Per request: the ``k`` most populous neighbors other than the center (null
    population counts as 0; ties nearer, then lower ZIP), ranked 1 to k."""
    pops = directory.select("zip", "population")
    candidates = neighbors.where(F.col("zip") != F.col("center")).join(pops, "zip", "left")
    order = Window.partitionBy("request_id").orderBy(
        F.coalesce(F.col("population"), F.lit(0)).desc(), F.col("distance_miles"), F.col("zip"))
    return (candidates.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("request_id", F.col("rank").cast("int").alias("rank"), "zip",
                    "population", "distance_miles"))


def radius_region_build(requests: DataFrame, directory: DataFrame,
                        miles: float = RADIUS_MILES, cap: int = NEIGHBOR_CAP,
                        k: int = POPULOUS_K) -> DataFrame:
    """The custom region of each radius request: the center at zip_pos 0, then its k
    most populous neighbors. A center unknown to the directory gives only itself."""
    radius = radius_requests(requests)
    neighbors = radius.join(center_neighbors(radius, directory, miles, cap), "center")
    top = populous_neighbors(neighbors, directory, k)
    name = F.concat(F.lit("Custom_Radius_"), F.col("center"))
    centers = radius.select("request_id", name.alias("region_name"),
                            F.lit(0).alias("zip_pos"), F.col("center").alias("zip"))
    around = (top.join(radius, "request_id")
              .select("request_id", name.alias("region_name"),
                      F.col("rank").alias("zip_pos"), "zip"))
    return centers.unionByName(around)


def radius_zip_labels(requests: DataFrame, directory: DataFrame, region_zips: DataFrame,
                      miles: float = RADIUS_MILES, cap: int = NEIGHBOR_CAP) -> DataFrame:
    """Labels of each radius region's ZIPs, per request: the directory city for ZIPs among
    the request's capped neighbors (when not null), else the merged label, else the ZIP."""
    region = radius_region_build(requests, directory, miles, cap)
    near = radius_neighbors(requests, directory, miles, cap).select(
        "request_id", "zip", F.lit(True).alias("_near"))
    cities = directory.select("zip", F.col("major_city").alias("_dir_city"))
    labels = zip_labels(region_zips).select("zip", F.col("city").alias("_label"))
    city = F.coalesce(F.when(F.col("_near"), F.col("_dir_city")), F.col("_label"), F.col("zip"))
    return (region.join(near, ["request_id", "zip"], "left")
            .join(cities, "zip", "left")
            .join(labels, "zip", "left")
            .select("request_id", "zip_pos", "zip", city.alias("city")))


def request_region_zips(requests: DataFrame, region_zips: DataFrame, directory: DataFrame,
                        default_region: int = DEFAULT_REGION_ID) -> DataFrame:
    """Each request's ordered ZIP list. Choice '4' takes the radius region (no rows without
    a center); a choice equal to a region_id in decimal takes that region; anything else,
    null included, takes the default region."""
    choice = strip_ws(F.col("choice"))
    preset = requests.where(choice.isNull() | (choice != RADIUS_CHOICE)).select(
        "request_id", choice.alias("_choice"))
    ids = region_zips.select(F.col("region_id").cast("string").alias("_choice"),
                             F.col("region_id").alias("_id")).distinct()
    chosen = (preset.join(ids, "_choice", "left")
              .select("request_id",
                      F.coalesce(F.col("_id"), F.lit(default_region).cast("bigint")).alias("region_id")))
    zips = region_zips.select("region_id", "region_name", "zip_pos", "zip") \
        .dropDuplicates(["region_id", "zip_pos"])
    named = chosen.join(zips, "region_id").select("request_id", "region_name", "zip_pos", "zip")
    return named.unionByName(radius_region_build(requests, directory))


# Reference SQL (DuckDB) for tests. Trimming is of Unicode white space.
_TRIM = "regexp_replace({0}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

ZIP_LABELS_SQL = """
SELECT zip, arg_max(city, (region_id, zip_pos)) AS city FROM region_zips GROUP BY zip
"""

CITY_LABEL_SQL = f"""
SELECT r.region_id, r.zip_pos, r.zip, coalesce(l.city, r.zip) AS city
FROM region_zips r LEFT JOIN ({ZIP_LABELS_SQL}) l USING (zip)
"""

SEARCH_TARGETS_SQL = """
SELECT region_name, zip_pos, zip,
  'https://fuelfinder.example/search?zip=' || zip || '&fuel=1' AS url
FROM region_zips
"""

_RADIUS_REQUESTS_SQL = f"""
SELECT request_id, {_TRIM.format("center_zip")} AS center FROM search_requests
WHERE {_TRIM.format("choice")} = '4' AND {_TRIM.format("center_zip")} <> ''
"""

_DISTANCES_SQL = f"""
SELECT q.request_id, q.center, d.zip,
  2 * 3958.8 * asin(least(1, sqrt(
    pow(sin(radians(d.lat - c.lat) / 2), 2)
    + cos(radians(c.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - c.lon) / 2), 2)))) AS distance_miles
FROM ({_RADIUS_REQUESTS_SQL}) q
JOIN zip_directory c ON c.zip = q.center AND c.lat IS NOT NULL AND c.lon IS NOT NULL
JOIN zip_directory d ON d.lat IS NOT NULL AND d.lon IS NOT NULL
"""

_NEIGHBORS_SQL = f"""
SELECT request_id, center, zip, distance_miles,
  row_number() OVER (PARTITION BY request_id ORDER BY distance_miles, zip)::INTEGER AS rank
FROM ({_DISTANCES_SQL}) WHERE distance_miles <= 15
QUALIFY rank <= 50
"""

RADIUS_NEIGHBORS_SQL = f"""
SELECT request_id, rank, zip, distance_miles FROM ({_NEIGHBORS_SQL})
"""

POPULOUS_NEIGHBORS_SQL = f"""
SELECT request_id, pop_rank AS rank, zip, population, distance_miles FROM (
  SELECT n.request_id,
    row_number() OVER (PARTITION BY n.request_id
                       ORDER BY coalesce(d.population, 0) DESC, n.distance_miles, n.zip)::INTEGER AS pop_rank,
    n.zip, d.population, n.distance_miles
  FROM ({_NEIGHBORS_SQL}) n LEFT JOIN zip_directory d USING (zip)
  WHERE n.zip <> n.center)
WHERE pop_rank <= 4
"""

RADIUS_REGION_BUILD_SQL = f"""
SELECT request_id, 'Custom_Radius_' || center AS region_name, 0 AS zip_pos, center AS zip
FROM ({_RADIUS_REQUESTS_SQL})
UNION ALL
SELECT p.request_id, 'Custom_Radius_' || q.center, p.rank, p.zip
FROM ({POPULOUS_NEIGHBORS_SQL}) p JOIN ({_RADIUS_REQUESTS_SQL}) q USING (request_id)
"""

RADIUS_ZIP_LABELS_SQL = f"""
SELECT b.request_id, b.zip_pos, b.zip,
  coalesce(CASE WHEN n.zip IS NOT NULL THEN d.major_city END, l.city, b.zip) AS city
FROM ({RADIUS_REGION_BUILD_SQL}) b
LEFT JOIN ({_NEIGHBORS_SQL}) n ON n.request_id = b.request_id AND n.zip = b.zip
LEFT JOIN zip_directory d ON d.zip = b.zip
LEFT JOIN ({ZIP_LABELS_SQL}) l ON l.zip = b.zip
"""

REQUEST_REGION_ZIPS_SQL = f"""
WITH q AS (SELECT request_id, {_TRIM.format("choice")} AS choice FROM search_requests),
ids AS (SELECT DISTINCT region_id FROM region_zips),
chosen AS (
  SELECT q.request_id, coalesce(ids.region_id, 1) AS region_id
  FROM q LEFT JOIN ids ON q.choice = CAST(ids.region_id AS VARCHAR)
  WHERE q.choice IS NULL OR q.choice <> '4')
SELECT c.request_id, r.region_name, r.zip_pos, r.zip
FROM chosen c JOIN region_zips r USING (region_id)
UNION ALL
SELECT request_id, region_name, zip_pos, zip FROM ({RADIUS_REGION_BUILD_SQL})
"""
