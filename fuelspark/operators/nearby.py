"""The cheapest station within driving distance of every station.

Stations are points on the globe, dealt into cubes half the search distance wide, so there
are no seams at the poles or the date line. Every station can reach its whole cube, and so
pays no more than the cube's least price. That price is a ceiling: of the cubes around, only
stations at or below it can be somebody's best, and only those are compared. Where many
stations lie close together the ceiling is low, so dense places do not pair up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from fuelspark.session import checkpoint


def located_stations(latest: DataFrame) -> DataFrame:
    """One row per (station, address) with coordinates: its newest snapshot's, ties by least
    net, then lat, then lon."""
    rank = F.struct("snapshot_date", "snapshot_time", -F.col("net"), -F.col("lat"), -F.col("lon"))
    return (latest.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
            .groupBy("station", "address")
            .agg(F.max_by(F.struct("snapshot_date", "net", "lat", "lon"), rank).alias("_s"))
            .select("station", "address", "_s.*"))


def _with_cube(points: DataFrame, width: float) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.withColumn("cube", F.array(*[F.floor(a * (EARTH_RADIUS_MILES / width)) for a in axes]))


def cheaper_nearby(latest: DataFrame, miles: float = 15.0) -> DataFrame:
    """Every station of the latest prices with the cheapest one within ``miles`` of it, across
    regions: best_station, best_address, best_net and best_date, its distance in miles and the
    saving. Ties go to the nearest, then by name and address; a station that nothing undercuts
    is its own best."""
    chord = 2 * EARTH_RADIUS_MILES * math.sin(miles / (2 * EARTH_RADIUS_MILES))
    stations = checkpoint(_with_cube(located_stations(latest), chord / 2 * (1 + 1e-6)))

    cubes = stations.groupBy("cube").agg(F.min("net").alias("least"))
    steps = F.array(*[F.array(*[F.lit(d).cast("long") for d in (x, y, z)])
                      for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3)])
    around = (cubes.withColumnRenamed("least", "ceiling").withColumn("step", F.explode(steps))
              .withColumn("near", F.zip_with("cube", "step", lambda a, b: a + b)))
    reach = (around.join(cubes.withColumnRenamed("cube", "near"), "near").where("least <= ceiling")
             .select("cube", "near", "ceiling"))
    found = stations.select(F.col("cube").alias("near"), *[F.col(c).alias(f"best_{c}") for c in (
        "station", "address", "snapshot_date", "net", "lat", "lon")])
    offers = reach.join(found, "near").where("best_net <= ceiling").drop("near", "ceiling")

    distance = haversine_miles(F.col("lat"), F.col("lon"), F.col("best_lat"), F.col("best_lon"))
    better = (stations.join(offers, "cube").where("best_net < net").withColumn("miles", distance)
              .where(F.col("miles") <= miles).groupBy("station", "address")
              .agg(F.min(F.struct("best_net", "miles", "best_station", "best_address",
                                  "best_snapshot_date")).alias("b")))
    own = {"best_station": "station", "best_address": "address", "best_snapshot_date": "snapshot_date",
           "best_net": "net"}
    rows = stations.join(better, ["station", "address"], "left").select(
        "station", "address", "snapshot_date", "net",
        *[F.when(F.col("b").isNull(), F.col(mine)).otherwise(F.col(f"b.{best}")).alias(best)
          for best, mine in own.items()], F.coalesce("b.miles", F.lit(0.0)).alias("miles"))
    return rows.select("station", "address", "snapshot_date", "net", "best_station", "best_address",
                       F.col("best_snapshot_date").alias("best_date"), "best_net", "miles",
                       (F.col("net") - F.col("best_net")).cast("decimal(7,2)").alias("saving"))
