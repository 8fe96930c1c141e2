"""Each stage of the capture pipeline, and the files and tables built from it, against the
row-by-row Python version."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date

import pytest

from fuelspark.operators.geocode import geocode, refreshed_cache
from fuelspark.operators.history import HISTORY_IMPORT_SQL
from fuelspark.operators.regions import REQUEST_REGION_ZIPS_SQL
from fuelspark.plans import jobs
from fuelspark.plans.capture import capture_plan_from
from fuelspark.sources.tables import Tables
from tests import brute_force
from tests.compare import duck, normalize, spark_rows

FOLDERS = ["sf0.001", "odd"]
STAGES = ["page_scan", "page_price_counts", "page_quarantine", "card_fields",
          "blocklist_filter", "loyalty_match", "dedup_first", "geocode_request", "geocode",
          "geocode_cache_refresh", "snapshot_row_counts"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    tables = os.path.join(data_dir, request.param)
    return tables, brute_force.capture_stages(tables)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_matches_brute_force(spark, folder, stage):
    tables, expected = folder
    result = getattr(jobs, stage)(spark, tables)
    actual = normalize(spark_rows(result))
    assert actual == normalize(expected[stage])
    assert len(actual) > 0


def _lines(df):
    files = defaultdict(list)
    for name, line_no, line in df.orderBy("file_name", "line_no").collect():
        files[name].append((line_no, line))
    return files


@pytest.mark.parametrize("name", FOLDERS)
def test_snapshot_csv_lines_match_python_csv(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    expected = brute_force.snapshot_files(tables)
    actual = _lines(jobs.snapshot_csv_export(spark, tables))
    assert set(actual) == set(expected)
    for file_name, lines in actual.items():
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        assert [text for _, text in lines] == expected[file_name]


@pytest.mark.parametrize("name", FOLDERS)
def test_latest_csv_copies_newest_snapshot_file(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    files = brute_force.snapshot_files(tables)
    newest = {}
    for file_name in files:
        slug, date, time = file_name[4:-4].rsplit("_", 2)
        if slug not in newest or (date, time) > newest[slug][0]:
            newest[slug] = ((date, time), file_name)
    expected = {f"latest_{slug}.csv": files[f] for slug, (_, f) in newest.items()}
    actual = _lines(jobs.latest_csv_export(spark, tables))
    assert {k: [t for _, t in v] for k, v in actual.items()} == expected


def _history_after_ingest(tables: str) -> list[tuple]:
    """Archived rows, then captured snapshots replacing archived ones of the same name."""
    captured = brute_force.capture_observations(tables)
    names = {r[:3] for r in captured}
    archived = duck(tables).execute(HISTORY_IMPORT_SQL).fetchall()
    kept = [r for r in archived if tuple(r[:3]) not in names]
    return kept + [r[:3] + (None,) + r[3:] for r in captured]


@pytest.mark.parametrize("name", FOLDERS)
def test_history_ingest_latest_and_staleness(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    expected = _history_after_ingest(tables)
    assert normalize(spark_rows(jobs.history_ingest(spark, tables))) == normalize(expected)

    newest = {}
    for r in expected:
        newest[r[0]] = max(newest.get(r[0], ("", "")), (r[1], r[2]))
    latest = [r[:3] + r[4:] for r in expected if (r[1], r[2]) == newest[r[0]]]
    assert normalize(spark_rows(jobs.latest_refresh(spark, tables))) == normalize(latest)

    top = max(date.fromisoformat(d) for d, _ in newest.values())
    stale = [(slug, d, (top - date.fromisoformat(d)).days, (top - date.fromisoformat(d)).days >= 3)
             for slug, (d, _) in newest.items()]
    assert normalize(spark_rows(jobs.stale_latest(spark, tables))) == normalize(stale)


@pytest.mark.parametrize("name", FOLDERS)
def test_request_run_report_ranks_the_newest_run(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    observations = brute_force.capture_observations(tables)
    newest, own = {}, {}
    for r in observations:
        newest[r[4]] = max(newest.get(r[4], ("", "", "")), (r[1], r[2], r[0]))
        own[r[0]] = max(own.get(r[0], ("", "")), (r[1], r[2]))
    by_zip, by_region = defaultdict(list), defaultdict(list)
    for r in observations:
        if (r[1], r[2], r[0]) == newest[r[4]]:
            by_zip[r[4]].append(r)
        if (r[1], r[2]) == own[r[0]]:
            by_region[r[0], r[4]].append(r)
    slugs = dict(tuple(r) for r in jobs.region_slug(spark, tables).collect())
    requests = defaultdict(set)
    for request_id, region_name, _, zip_code in duck(tables).execute(REQUEST_REGION_ZIPS_SQL).fetchall():
        requests[(request_id, region_name)].add(zip_code)
    expected = []
    for (request_id, region_name), zips in requests.items():
        radius = region_name.startswith("Custom_Radius_")
        found = sorted((r for z in zips for r in (
            by_zip[z] if radius else by_region[slugs[region_name], z])),
                       key=lambda r: (r[8], r[5], r[6], r[4]))
        city_rank = defaultdict(int)
        for rank, r in enumerate(found, start=1):
            city_rank[r[3]] += 1
            expected.append((request_id, region_name, rank, city_rank[r[3]], r[3], r[5], r[8],
                             r[7], r[9], r[6], r[4], r[1], r[2]))
    result = jobs.request_run_report(spark, tables)
    assert normalize(spark_rows(result)) == normalize(expected)


def test_refreshed_cache_resolves_nothing_anew(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    plan = capture_plan_from(t, materialize=False)
    first = refreshed_cache(t.geo_cache, plan.resolved)
    path = os.path.join(scratch, "cache")
    first.write.parquet(path)
    cache = spark.read.parquet(path)
    again = geocode(plan.geo_requests, cache, t.geo_structured, t.geo_freeform)
    assert {r.tier for r in again.select("tier").distinct().collect()} <= {"cache", "cache_miss"}
    second = refreshed_cache(cache, again)
    cols = ["geo_key", "lat", "lon", "status"]
    assert normalize(second.select(*cols).collect()) == normalize(cache.select(*cols).collect())
    assert cache.count() == cache.select("geo_key").distinct().count()
