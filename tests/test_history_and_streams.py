"""History sinks, streams with restarts and replays, and the approximate and graph queries."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fuelspark.operators import history, retention, stations
from fuelspark.plans import jobs
from fuelspark.schemas import OBSERVATION_COLUMNS
from fuelspark.session import checkpoint, temporary_stages
from fuelspark.sources import sinks
from fuelspark.sources.tables import Tables
from fuelspark.streaming import ingest
from tests.compare import normalize


def snapshot_rows(spark, slug, date, time, ts, stations_and_prices):
    """Observation rows made up for the test: one snapshot of (station, net) pairs."""
    return spark.createDataFrame(
        [(slug, date, time, ts, i, 0, i, "Town", "01002", s, f"{i} Main St, 01002",
          Decimal(p), Decimal(p), "-", None, None) for i, (s, p) in enumerate(stations_and_prices)],
        "region_slug string, snapshot_date string, snapshot_time string, snapshot_ts timestamp, "
        "line_no int, zip_pos int, node_pos int, city string, zip string, station string, "
        "address string, base decimal(6,2), net decimal(6,2), discount_rule string, "
        "lat double, lon double")


def table(spark, path):
    return normalize(sinks.read_history(spark, path).select(
        "region_slug", "snapshot_date", "snapshot_time", "station", "net").collect())


def test_snapshot_writes_replace_whole_snapshots(spark, scratch):
    path = os.path.join(scratch, "history")
    morning = snapshot_rows(spark, "A", "2026-01-02", "07-00", None, [("Shell", "3.00"), ("BP", "3.10")])
    evening = snapshot_rows(spark, "A", "2026-01-02", "19-00", None, [("Shell", "2.90")])
    other = snapshot_rows(spark, "B", "2026-01-02", "07-00", None, [("Gulf", "3.20")])
    sinks.write_snapshots(spark, morning.unionByName(other), path)
    sinks.write_snapshots(spark, evening, path)
    first = table(spark, path)
    assert len(first) == 4
    rerun = snapshot_rows(spark, "A", "2026-01-02", "07-00", None, [("Mobil", "3.05")])
    sinks.write_snapshots(spark, rerun, path)
    assert ("A", "2026-01-02", "07-00", "Mobil", 3.05) in table(spark, path)
    assert ("A", "2026-01-02", "07-00", "BP", 3.1) not in table(spark, path)
    before = table(spark, path)
    sinks.write_snapshots(spark, rerun.limit(0), path)
    sinks.write_snapshots(spark, rerun, path)
    assert table(spark, path) == before


def test_later_capture_of_a_minute_wins_in_any_order(spark, scratch):
    early = datetime(2026, 1, 2, 12, 0, 5, tzinfo=timezone.utc)
    late = datetime(2026, 1, 2, 12, 0, 40, tzinfo=timezone.utc)
    a = snapshot_rows(spark, "A", "2026-01-02", "07-00", early, [("Shell", "3.00")])
    b = snapshot_rows(spark, "A", "2026-01-02", "07-00", late, [("BP", "3.10")])
    for order, name in (((a, b), "ab"), ((b, a), "ba")):
        path = os.path.join(scratch, name)
        for rows in order:
            sinks.write_snapshots(spark, rows, path)
        assert [r[3] for r in table(spark, path)] == ["BP"]


def test_a_repeated_write_restores_its_lost_snapshots(spark, scratch):
    path = os.path.join(scratch, "history")
    morning = snapshot_rows(spark, "A", "2026-01-02", "07-00", None, [("Shell", "3.00")])
    evening = snapshot_rows(spark, "A", "2026-01-02", "19-00", None, [("BP", "2.90")])
    for rows in (morning, evening):
        sinks.write_snapshots(spark, rows, path)
    before = table(spark, path)
    # As after a crash in the middle of the second write.
    os.rename(os.path.join(path, "write=2"), os.path.join(scratch, "lost"))
    assert len(table(spark, path)) == 1
    sinks.write_snapshots(spark, evening, path)
    assert table(spark, path) == before


def test_files_follow_the_data_not_the_number_of_snapshots(spark, scratch):
    path = os.path.join(scratch, "history")
    rows = spark.range(6000).selectExpr(
        "concat('R', id % 50) AS region_slug", "concat('2026-01-0', 1 + id % 3) AS snapshot_date",
        "concat(lpad(id % 20, 2, '0'), '-00') AS snapshot_time", "cast(id AS int) AS line_no",
        "concat('S', id) AS station")
    sinks.write_snapshots(spark, rows, path)
    stored = sinks.read_history(spark, path)
    assert stored.count() == 6000
    per_snapshot = (stored.withColumn("file", F.input_file_name())
                    .groupBy("region_slug", "snapshot_date", "snapshot_time")
                    .agg(F.countDistinct("file").alias("files")).collect())
    assert len(per_snapshot) == 300 and {r.files for r in per_snapshot} == {1}
    assert len(stored.inputFiles()) < 30


def test_an_archived_file_never_replaces_a_capture(spark, scratch):
    path = os.path.join(scratch, "history")
    taken = datetime(2026, 1, 2, 12, 0, 5, tzinfo=timezone.utc)
    sinks.write_snapshots(spark, snapshot_rows(spark, "A", "2026-01-02", "07-00", taken, [("BP", "3.10")]), path)
    sinks.write_snapshots(spark, snapshot_rows(spark, "A", "2026-01-02", "07-00", None, [("Shell", "3.00")]), path)
    assert [r[3] for r in table(spark, path)] == ["BP"]


def test_temporary_stages_are_removed(spark):
    with temporary_stages(spark):
        stage = checkpoint(spark.range(3))
        path = stage.inputFiles()[0].removeprefix("file://")
        assert stage.count() == 3 and os.path.exists(path)
    assert not os.path.exists(os.path.dirname(path))


def test_daily_last_keeps_the_last_snapshot_of_each_day(spark, scratch):
    path, full = os.path.join(scratch, "retained"), os.path.join(scratch, "history")
    evening = snapshot_rows(spark, "A", "2026-01-02", "19-00", None, [("Shell", "2.90")])
    morning = snapshot_rows(spark, "A", "2026-01-02", "07-00", None, [("BP", "3.10")])
    night = snapshot_rows(spark, "A", "2026-01-03", "00-14", None, [("Gulf", "3.00")])
    for rows in (evening, morning, night):
        sinks.write_snapshots(spark, rows, full)
        ingest.retain_days(spark, full, path, rows)
    assert [(r[2], r[3]) for r in table(spark, path)] == [("19-00", "Shell"), ("00-14", "Gulf")]


def manifest_chunks(tables_dir, parts):
    """The manifest table in completion order, cut into ``parts`` arrival batches."""
    rows = pq.read_table(os.path.join(tables_dir, "capture_manifests.parquet")).to_pylist()
    rows.sort(key=lambda r: r["completed_ts"])
    size = max(1, math.ceil(len(rows) / parts))
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def land(spark, tables_dir, landing, chunks, first, last):
    """Write arrival batches first..last-1 into the landing folder, one file each."""
    schema = Tables(spark, tables_dir).capture_manifests.schema
    for n in range(first, last):
        spark.createDataFrame(chunks[n], schema).coalesce(1).write.parquet(
            os.path.join(landing, f"arrival{n:03d}"))


def run_ingest(spark, landing, tables_dir, root, files_at_once=2, suffix=""):
    ingest.stream_ingest(spark, os.path.join(landing, "*"), tables_dir,
                         os.path.join(root, "history"), os.path.join(root, "written" + suffix),
                         os.path.join(root, "ckpt" + suffix), max_files_per_trigger=files_at_once)


def captured(spark, path):
    return normalize(sinks.read_history(spark, path).select(*OBSERVATION_COLUMNS).collect())


def test_stream_ingest_equals_batch_and_survives_replay(spark, data_dir, scratch):
    tables_dir = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch, "landing")
    chunks = manifest_chunks(tables_dir, parts=6)
    land(spark, tables_dir, landing, chunks, 0, len(chunks))
    root = os.path.join(scratch, "stream")
    run_ingest(spark, landing, tables_dir, root)
    history_path = os.path.join(root, "history")
    expected = normalize(jobs.capture_observations(spark, tables_dir).collect())
    assert captured(spark, history_path) == expected
    # A fresh checkpoint replays every batch into the same history: nothing changes.
    run_ingest(spark, landing, tables_dir, root, files_at_once=3, suffix="_replay")
    assert captured(spark, history_path) == expected


def test_stream_restart_midway_and_consumers(spark, data_dir, scratch):
    tables_dir = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch, "landing")
    chunks = manifest_chunks(tables_dir, parts=5)
    root = os.path.join(scratch, "stream")
    land(spark, tables_dir, landing, chunks, 0, 2)
    run_ingest(spark, landing, tables_dir, root, files_at_once=1)
    land(spark, tables_dir, landing, chunks, 2, len(chunks))
    run_ingest(spark, landing, tables_dir, root, files_at_once=1)
    history_path = os.path.join(root, "history")
    obs = jobs.capture_observations(spark, tables_dir)
    assert captured(spark, history_path) == normalize(obs.collect())

    written = os.path.join(root, "written")
    latest_path = os.path.join(root, "latest")
    ingest.stream_latest(spark, written, history_path, latest_path, os.path.join(root, "l_ckpt"),
                         max_files_per_trigger=1)
    newest = obs.groupBy("region_slug").agg(F.max(F.struct("snapshot_date", "snapshot_time")).alias("n"))
    want = obs.join(newest, "region_slug").where(
        (F.col("snapshot_date") == F.col("n.snapshot_date"))
        & (F.col("snapshot_time") == F.col("n.snapshot_time")))
    assert normalize(sinks.read_latest(spark, latest_path).select(*OBSERVATION_COLUMNS).collect()) == \
        normalize(want.select(*OBSERVATION_COLUMNS).collect())

    daily = os.path.join(root, "daily")
    ingest.stream_city_daily_min(spark, written, history_path, daily, os.path.join(root, "d_ckpt"),
                                 max_files_per_trigger=1)
    assert normalize(ingest.read_city_daily_min(spark, daily).collect()) == \
        normalize(ingest.city_daily_min(obs).collect())

    retained = os.path.join(root, "retained")
    ingest.stream_daily_retention(spark, written, history_path, retained,
                                  os.path.join(root, "r_ckpt"), max_files_per_trigger=1)
    assert captured(spark, retained) == normalize(retention.compact(obs).select(*OBSERVATION_COLUMNS).collect())


def history_rows(spark, data_dir, folder="sf0.01"):
    rows, _ = history.history_import(Tables(spark, os.path.join(data_dir, folder)).price_history)
    return rows


def test_approx_distinct_stations_within_bounds(spark, data_dir):
    rows = history_rows(spark, data_dir)
    est = {(r.region_slug, r.month): r.stations for r in stations.approx_distinct_stations(rows).collect()}
    exact = {(r.region_slug, r.month): r.n for r in rows.groupBy(
        "region_slug", F.substring("snapshot_date", 1, 7).alias("month")).agg(
        F.countDistinct("station", "address").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert est[key] == n
        else:
            assert abs(est[key] - n) <= 0.05 * n


def test_approx_distinct_is_exact_for_small_groups(spark):
    # Station names made up for the test: groups of 1 to 150 distinct pairs.
    data = [("R", f"2026-{m:02d}-01", f"S{i}", f"{i} Main St") for m in range(1, 13)
            for i in range(m * 12)]
    rows = spark.createDataFrame(data, "region_slug string, snapshot_date string, station string, address string")
    for r in stations.approx_distinct_stations(rows).collect():
        n = int(r.month[5:]) * 12
        assert r.stations == n or (n > 100 and abs(r.stations - n) <= 0.05 * n)


def test_approx_price_quantiles_within_two_percent(spark, data_dir):
    kept = retention.compact(history_rows(spark, data_dir))
    by_day = defaultdict(list)
    for r in kept.select("region_slug", "snapshot_date", "net").collect():
        by_day[(r.region_slug, r.snapshot_date)].append(float(r.net))
    for r in stations.approx_price_quantiles(kept).collect():
        values = sorted(by_day[(r.region_slug, r.snapshot_date)])
        assert r.n == len(values)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            want = values[max(1, math.ceil(q * len(values))) - 1]
            assert abs(got - want) <= 0.02 * want


def test_station_clusters_equal_union_find(spark, data_dir):
    rows = history_rows(spark, data_dir)
    got = {(r.station, r.address): (r.cluster_station, r.cluster_address, r.size)
           for r in stations.station_clusters(rows).collect()}
    import unicodedata

    def norm(s):
        s = s.lower().replace("&", " and ")
        return "".join(c for c in s if unicodedata.category(c).startswith("L") or unicodedata.category(c) == "Nd")

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_coord, by_name = defaultdict(list), defaultdict(list)
    for r in rows.select("station", "address", "lat", "lon").collect():
        node = (r.address, r.station)
        parent.setdefault(node, node)
        if r.lat is not None and r.lon is not None:
            by_coord[(r.lat, r.lon)].append(node)
        if norm(r.station):
            by_name[(r.address, norm(r.station))].append(node)
    for group in list(by_coord.values()) + list(by_name.values()):
        for node in group[1:]:
            union(group[0], node)
    sizes = defaultdict(int)
    for node in parent:
        sizes[find(node)] += 1
    want = {(s, a): (find((a, s))[1], find((a, s))[0], sizes[find((a, s))]) for (a, s) in parent}
    assert got == want


def test_station_clusters_follow_a_long_chain(spark):
    # Made-up stations: neighbors in the list share one coordinate, so the only cluster is
    # a chain as long as the list.
    n = 300
    data = []
    for i in range(n):
        for lat in (float(i), float(i + 1)):
            data.append((f"Station {i:03d}", f"{i:03d} Main St, 20794", lat, 0.0))
    rows = spark.createDataFrame(data, "station string, address string, lat double, lon double")
    got = stations.station_clusters(rows).collect()
    assert len(got) == n
    assert {(r.cluster_station, r.cluster_address, r.size) for r in got} == {
        ("Station 000", "000 Main St, 20794", n)}
