"""The published website folder, and the geocode cache that a stream keeps current."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fuelspark.plans import jobs
from fuelspark.sources import sinks, site
from fuelspark.sources.site import publish_site
from fuelspark.streaming import geocode_cache, ingest


def snapshot(slug, date, time, prices, coordinates=(None, None)):
    """Rows made up for the test: one snapshot, by line number."""
    return [(slug, date, time, i + 2, "Town", "01002", f"S{i}", f'{i} "Main", 01002', Decimal(p), Decimal(p), "-",
             *coordinates) for i, p in enumerate(prices)]


def folder(path):
    files = {}
    for name in os.listdir(path):
        if not name.startswith("."):
            with open(os.path.join(path, name), "rb") as file:
                files[name] = file.read()
    return files


def test_published_files(spark, scratch):
    def published(rows, name):
        table = spark.createDataFrame(rows, "region_slug string, snapshot_date string, snapshot_time string, line_no int, "
                                            "city string, zip string, station string, address string, base decimal(6,2), "
                                            "net decimal(6,2), discount_rule string, lat double, lon double")
        listed = publish_site(sinks.as_stored(table.repartition(5)), os.path.join(scratch, name)).collect()
        files = folder(os.path.join(scratch, name))
        assert {r.file_name: (r.rows, r.size_bytes) for r in listed} == {
            n: (text.count(b"\n") - 1, len(text)) for n, text in files.items()}
        return files

    first = (snapshot("A", "2026-01-02", "07-00", ["3.00"]) + snapshot("A", "2026-01-02", "19-00", ["2.90", "3.10", "2.5"])
             + snapshot("A", "2026-01-03", "07-00", ["3.20"], (1.5, -2.0)) + snapshot("B-é", "2025-12-31", "23-59", ["2.00"]))
    files = published(first, "one")
    assert set(files) == {"gas_A_2026-01-02_19-00.csv", "gas_A_2026-01-03_07-00.csv", "latest_A.csv",
                          "gas_B-é_2025-12-31_23-59.csv", "latest_B-é.csv"}
    assert files["latest_A.csv"] == files["gas_A_2026-01-03_07-00.csv"] == (
        b'City,Zip,Station,Address,Base,Net,Discount,Lat,Long\nTown,01002,S0,"0 ""Main"", 01002",3.2,3.2,-,1.5,-2.0\n')
    assert [line.split(b",")[2] for line in files["gas_A_2026-01-02_19-00.csv"].splitlines()[1:]] == [b"S0", b"S1", b"S2"]
    assert published(first, "two") == files
    rerun = [r for r in first if r[1] != "2026-01-03"] + snapshot("A", "2026-01-03", "07-00", ["2.22", "2.23"])
    again = published(rerun, "three")
    assert {n for n in files if again[n] != files[n]} == {"latest_A.csv", "gas_A_2026-01-03_07-00.csv"}
    assert again["latest_A.csv"] == again["gas_A_2026-01-03_07-00.csv"] and b"2.22" in again["latest_A.csv"]


def test_listed_files_share_tasks(spark, scratch):
    for i in range(1000):
        with open(os.path.join(scratch, f"{i}.csv"), "w") as file:
            file.write("x" * i)
    usual = spark.conf.get(site.OPEN_COST)
    listed = site._listed(spark, scratch)
    assert listed.where("length(file_name) > 4").agg(F.sum("size_bytes")).first()[0] == sum(range(1000))
    assert len(listed.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get(site.OPEN_COST) == usual


def test_no_key_is_looked_up_twice(spark, data_dir, scratch, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    manifests = pq.read_table(os.path.join(tables, "capture_manifests.parquet"))
    landing, cache = os.path.join(scratch, "landing"), os.path.join(scratch, "cache")
    os.makedirs(landing)
    looked_up = []
    plain = geocode_cache.new_keys

    def counted(*args):
        found = plain(*args).persist()
        looked_up.extend(r.geo_key for r in found.collect())
        return found

    monkeypatch.setattr(geocode_cache, "new_keys", counted)

    def run(progress):
        geocode_cache.stream_geocode_cache(spark, landing, tables, cache, os.path.join(scratch, progress),
                                           max_files_per_trigger=1)

    cut = manifests.num_rows // 2
    for i, part in enumerate((manifests.slice(cut), manifests.slice(0, cut), manifests.slice(3, 4))):
        pq.write_table(part, os.path.join(landing, f"{i}.parquet"))
        run("progress")
    once = len(looked_up)
    run("lost progress")  # a stream that has lost its progress runs every batch again
    assert once == len(looked_up) == len(set(looked_up)) > 0

    rows = {r.geo_key: (r.lat, r.lon, r.status) for r in geocode_cache.read_geocode_cache(spark, cache).collect()}
    t = jobs._tables(spark, tables)
    current = {r.geo_key: (r.lat, r.lon, r.status) for r in geocode_cache.current_cache(t.geo_cache).collect()}
    wanted = ingest.capture_plan(t, t.capture_manifests).resolved.where("tier NOT IN ('cache', 'cache_miss')")
    new = {r.geo_key: (r.lat, r.lon, "miss" if r.tier == "none" else "hit") for r in wanted.collect()}
    assert set(looked_up) == set(new) and rows == current | new
    assert geocode_cache.read_geocode_cache(spark, cache).groupBy("geo_key").count().where(F.col("count") > 1).isEmpty()
