"""Declared schemas of the input tables and of the stored history.

Schemas are always declared, never inferred: inference would read the ZIP ``01104`` as
the number 1104.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(6, 2)
CHANGE = T.DecimalType(7, 2)

TABLES: dict[str, T.StructType] = {
    "zip_directory": T.StructType([
        T.StructField("zip", T.StringType()),
        T.StructField("major_city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "discount_rules": T.StructType([
        T.StructField("priority", T.IntegerType()),
        T.StructField("brand", T.StringType()),
        T.StructField("amount", PRICE),
    ]),
    "blocked_terms": T.StructType([
        T.StructField("term", T.StringType()),
    ]),
    "region_zips": T.StructType([
        T.StructField("region_name", T.StringType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("zip_pos", T.IntegerType()),
        T.StructField("zip", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "search_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("choice", T.StringType()),
        T.StructField("center_zip", T.StringType()),
        T.StructField("requested_ts", T.TimestampType()),
    ]),
    "capture_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("zip_pos", T.IntegerType()),
        T.StructField("zip", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_ts", T.TimestampType()),
    ]),
    "capture_manifests": T.StructType([
        T.StructField("region_name", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("page_count", T.IntegerType()),
        T.StructField("completed_ts", T.TimestampType()),
    ]),
    "price_history": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("net", T.DoubleType()),
        T.StructField("discount", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "history_files": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ts", T.TimestampType()),
    ]),
    "geo_structured": T.StructType([
        T.StructField("street", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "geo_freeform": T.StructType([
        T.StructField("query", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "geo_cache": T.StructType([
        T.StructField("geo_key", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("cached_ts", T.TimestampType()),
    ]),
}

# The published snapshot CSV: 7 columns in old files, 9 once coordinates were added.
SNAPSHOT_CSV = T.StructType([
    T.StructField("City", T.StringType()),
    T.StructField("Zip", T.StringType()),
    T.StructField("Station", T.StringType()),
    T.StructField("Address", T.StringType()),
    T.StructField("Base", PRICE),
    T.StructField("Net", PRICE),
    T.StructField("Discount", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Long", T.DoubleType()),
])

SNAPSHOT_KEY = ["region_slug", "snapshot_date", "snapshot_time"]

# Columns of an observation row as published.
OBSERVATION_COLUMNS = [
    "region_slug", "snapshot_date", "snapshot_time", "city", "zip", "station", "address",
    "base", "net", "discount_rule", "lat", "lon",
]

HISTORY_COLUMNS = [
    "region_slug", "snapshot_date", "snapshot_time", "line_no", "city", "zip", "station",
    "address", "base", "net", "discount_rule", "lat", "lon",
]

# The stored history also keeps the capture instant and the encounter order, which decide
# which of two same-minute snapshots wins and the line order of a published file.
HISTORY_STORED = T.StructType([
    T.StructField("region_slug", T.StringType()),
    T.StructField("snapshot_date", T.StringType()),
    T.StructField("snapshot_time", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("zip_pos", T.IntegerType()),
    T.StructField("node_pos", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("base", PRICE),
    T.StructField("net", PRICE),
    T.StructField("discount_rule", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
