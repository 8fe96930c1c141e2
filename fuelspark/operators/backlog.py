"""Captures that search requests still wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.operators.regions import search_targets


def capture_backlog(requests: DataFrame, request_zips: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """One row per ZIP that a request waits for: the page to fetch, the number of requests
    waiting, the oldest one's time, and the ZIP's last usable fetch.

    A request (request_id, requested_ts) waits for each of its ZIPs until a usable page of
    that ZIP (zip, fetched_ts) is fetched at or after it. Only a ZIP's last fetch matters, so
    pages are reduced to one row per ZIP before they meet the requests.
    """
    last = usable_pages.groupBy("zip").agg(F.max("fetched_ts").alias("last_fetch"))
    needed = request_zips.select("request_id", "zip").distinct().join(
        requests.select("request_id", "requested_ts"), "request_id")
    waiting = needed.join(last, "zip", "left").where("last_fetch IS NULL OR last_fetch < requested_ts")
    found = waiting.groupBy("zip").agg(F.count("*").alias("requests"), F.min("requested_ts").alias("oldest_ts"),
                                       F.max("last_fetch").alias("last_fetch"))
    targets = search_targets(found.select("zip", F.lit("").alias("region_name"), F.lit(0).alias("zip_pos")))
    return found.join(targets.select("zip", "url"), "zip").select("zip", "url", "requests", "oldest_ts", "last_fetch")
