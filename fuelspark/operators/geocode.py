"""Geocoding as joins: cache first, then a structured gazetteer, then a free-form one.

Each key is resolved once: requests are distinct keys, and every gazetteer is reduced to
one row per lookup key before the joins. The gazetteers grow with the data, so they are
joined by key and left for adaptive execution to broadcast when they turn out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.geo import (
    freeform_query, geocode_key, haversine_miles, state_hint, structured_street,
)
from fuelspark.operators.dedup import pick_min


def geocode_requests(rows: DataFrame) -> DataFrame:
    """One request per distinct geo_key from rows with station, street and zip.

    geo_key is '{place}, {zip}' where place is the street, or the station when the street
    is unknown; s_street is null (no structured request) for an unknown street; query is
    the free-form text. A key seen with and without a known street keeps the known street.
    """
    built = rows.select(
        geocode_key(F.col("street"), F.col("station"), F.col("zip")).alias("geo_key"),
        structured_street(F.col("street")).alias("s_street"),
        F.col("zip"),
        state_hint(F.col("zip")).alias("state"),
        freeform_query(F.col("street"), F.col("station"), F.col("zip")).alias("query"),
    )
    return built.groupBy("geo_key").agg(
        F.max("s_street").alias("s_street"), F.max("zip").alias("zip"),
        F.max("state").alias("state"), F.max("query").alias("query"))


def current_cache(cache: DataFrame) -> DataFrame:
    """One cache row per key: the latest cached_ts, ties by smallest lat, nulls last."""
    return pick_min(cache, ["geo_key"], [
        -F.unix_micros("cached_ts"), F.col("lat").isNull(), F.col("lat"), F.col("lon").isNull(),
        F.col("lon"), F.col("status")])


def geocode(requests: DataFrame, cache: DataFrame, structured: DataFrame,
            freeform: DataFrame) -> DataFrame:
    """Resolve each request to (lat, lon, tier); tier is cache, cache_miss, structured,
    freeform or none. Several matching gazetteer rows: the smallest (lat, lon)."""
    cached = current_cache(cache).select(
        "geo_key", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
        F.col("status").alias("c_status"))
    best_structured = pick_min(structured, ["street", "zip", "state"],
                               [F.col("lat"), F.col("lon")]).select(
        F.col("street").alias("g_street"), F.col("zip").alias("g_zip"),
        F.col("state").alias("g_state"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    best_freeform = pick_min(freeform, ["query"], [F.col("lat"), F.col("lon")]).select(
        F.col("query").alias("f_query"), F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"))

    joined = (requests
              .join(cached, "geo_key", "left")
              .join(best_structured,
                    (F.col("s_street") == F.col("g_street")) & (F.col("zip") == F.col("g_zip"))
                    & F.col("state").eqNullSafe(F.col("g_state")), "left")
              .join(best_freeform, F.col("query") == F.col("f_query"), "left"))
    tier = (F.when(F.col("c_status") == "hit", "cache")
            .when(F.col("c_status").isNotNull(), "cache_miss")
            .when(F.col("g_street").isNotNull(), "structured")
            .when(F.col("f_query").isNotNull(), "freeform")
            .otherwise("none"))
    lat = (F.when(F.col("c_status") == "hit", F.col("c_lat"))
           .when(F.col("c_status").isNotNull(), F.lit(None))
           .when(F.col("g_street").isNotNull(), F.col("s_lat"))
           .otherwise(F.col("f_lat")))
    lon = (F.when(F.col("c_status") == "hit", F.col("c_lon"))
           .when(F.col("c_status").isNotNull(), F.lit(None))
           .when(F.col("g_street").isNotNull(), F.col("s_lon"))
           .otherwise(F.col("f_lon")))
    return joined.select("geo_key", lat.cast("double").alias("lat"),
                         lon.cast("double").alias("lon"), tier.alias("tier"))


def refreshed_cache(cache: DataFrame, resolved: DataFrame, cached_ts=None) -> DataFrame:
    """The cache after a run: every old key with its current row, plus each newly resolved
    key, misses included ('hit' for gazetteer tiers, 'miss' for none). One row per key."""
    old = current_cache(cache).select("geo_key", "lat", "lon", "status", "cached_ts")
    stamp = cached_ts if cached_ts is not None else F.current_timestamp()
    new = (resolved.where(F.col("tier").isin("structured", "freeform", "none"))
           .join(old.select("geo_key"), "geo_key", "left_anti")
           .select("geo_key", "lat", "lon",
                   F.when(F.col("tier") == "none", "miss").otherwise("hit").alias("status"),
                   stamp.alias("cached_ts")))
    return old.unionByName(new)


def geocode_drift(cache: DataFrame, structured: DataFrame, freeform: DataFrame) -> DataFrame:
    """Cached hits against what the gazetteers answer for the same key today.

    A key '{place}, {zip}' is looked up again as a structured request (street = place,
    the ZIP and its state hint) and as a free-form query; the best row of each gazetteer
    is the smallest (lat, lon). One row per current cache hit with at least one answer:
    the great-circle miles from the cached point to each answer (null without one) and
    the larger of the two, so stale or wrong cache entries stand out.
    """
    hits = current_cache(cache).where(F.col("status") == "hit").select("geo_key", "lat", "lon")
    zip_code = F.substring_index(F.col("geo_key"), ", ", -1)
    place = F.expr("substring(geo_key, 1, greatest(length(geo_key) - length(substring_index("
                   "geo_key, ', ', -1)) - 2, 0))")
    keyed = hits.select("geo_key", "lat", "lon", place.alias("place"), zip_code.alias("zip"),
                        state_hint(zip_code).alias("state"))
    keyed = keyed.withColumn("query", F.concat_ws(", ", "place", "zip", "state", F.lit("USA")))
    best_structured = pick_min(structured, ["street", "zip", "state"],
                               [F.col("lat"), F.col("lon")]).select(
        F.col("street").alias("g_street"), F.col("zip").alias("g_zip"),
        F.col("state").alias("g_state"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    best_freeform = pick_min(freeform, ["query"], [F.col("lat"), F.col("lon")]).select(
        F.col("query").alias("f_query"), F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"))
    joined = (keyed
              .join(best_structured,
                    (F.col("place") == F.col("g_street")) & (F.col("zip") == F.col("g_zip"))
                    & F.col("state").eqNullSafe(F.col("g_state")), "left")
              .join(best_freeform, F.col("query") == F.col("f_query"), "left")
              .where(F.col("g_street").isNotNull() | F.col("f_query").isNotNull()))
    s_miles = haversine_miles(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    f_miles = haversine_miles(F.col("lat"), F.col("lon"), F.col("f_lat"), F.col("f_lon"))
    return (joined.select("geo_key", "lat", "lon", s_miles.alias("structured_miles"),
                          f_miles.alias("freeform_miles"))
            .withColumn("max_miles", F.greatest("structured_miles", "freeform_miles")))


_MILES_SQL = ("2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians({lat} - lat) / 2), 2)"
              " + cos(radians(lat)) * cos(radians({lat})) * pow(sin(radians({lon} - lon) / 2), 2))))")

# Reference SQL (DuckDB) for tests: the drift of current cache hits.
GEOCODE_DRIFT_SQL = f"""
WITH cur AS (
  SELECT geo_key, lat, lon, status FROM geo_cache
  QUALIFY row_number() OVER (PARTITION BY geo_key
                             ORDER BY cached_ts DESC, lat ASC NULLS LAST, lon, status) = 1),
c AS (
  SELECT geo_key, lat, lon, string_split(geo_key, ', ')[-1] AS zip,
    CASE WHEN position(', ' IN geo_key) > 0
         THEN geo_key[1:length(geo_key) - length(string_split(geo_key, ', ')[-1]) - 2]
         ELSE '' END AS place
  FROM cur WHERE status = 'hit'),
k AS (
  SELECT *, CASE WHEN zip[1:2] IN ('20', '21') THEN 'Maryland' WHEN zip[1:2] = '11' THEN 'New York'
                 WHEN zip[1:2] = '01' THEN 'Massachusetts' END AS state FROM c),
q AS (SELECT *, concat_ws(', ', place, zip, state, 'USA') AS query FROM k),
s AS (SELECT street, zip, state, min(struct_pack(lat := lat, lon := lon)) AS p FROM geo_structured GROUP BY ALL),
f AS (SELECT query, min(struct_pack(lat := lat, lon := lon)) AS p FROM geo_freeform GROUP BY ALL),
j AS (
  SELECT c.geo_key, c.lat, c.lon, s.p.lat AS s_lat, s.p.lon AS s_lon, f.p.lat AS f_lat,
    f.p.lon AS f_lon, s.street IS NOT NULL AS s_found, f.query IS NOT NULL AS f_found
  FROM q c
  LEFT JOIN s ON s.street = c.place AND s.zip = c.zip AND s.state IS NOT DISTINCT FROM c.state
  LEFT JOIN f ON f.query = c.query)
SELECT geo_key, lat, lon,
  {_MILES_SQL.format(lat="s_lat", lon="s_lon")} AS structured_miles,
  {_MILES_SQL.format(lat="f_lat", lon="f_lon")} AS freeform_miles,
  greatest(structured_miles, freeform_miles) AS max_miles
FROM j WHERE s_found OR f_found
"""
