"""Each query against its reference SQL, on the regular and on the odd tables."""

from __future__ import annotations

import os

import pytest

from fuelspark.operators import (
    audits, geocode, history, regions, reports, retention, snapshots, stations,
)
from fuelspark.plans import jobs
from tests.compare import assert_same, duck

CASES = {
    "history_import": (jobs.history_import, history.HISTORY_IMPORT_SQL),
    "duplicate_history_files": (jobs.duplicate_history_files, history.DUPLICATE_HISTORY_FILES_SQL),
    "zip_repair_report": (jobs.zip_repair_report, history.ZIP_REPAIR_REPORT_SQL),
    "snapshot_catalog": (jobs.snapshot_catalog, retention.SNAPSHOT_CATALOG_SQL),
    "history_retention": (jobs.history_retention, retention.HISTORY_RETENTION_SQL),
    "retention_summary": (jobs.retention_summary, retention.RETENTION_SUMMARY_SQL),
    "daily_latest": (jobs.daily_latest, retention.DAILY_LATEST_SQL),
    "history_compaction": (jobs.history_compaction, retention.HISTORY_COMPACTION_SQL),
    "retention_loss": (jobs.retention_loss, retention.RETENTION_LOSS_SQL),
    "city_report": (jobs.city_report, reports.CITY_REPORT_SQL),
    "cheapest_overall": (jobs.cheapest_overall, reports.CHEAPEST_OVERALL_SQL),
    "loyalty_value": (jobs.loyalty_value, reports.LOYALTY_VALUE_SQL),
    "loyalty_win_rate": (jobs.loyalty_win_rate, reports.LOYALTY_WIN_RATE_SQL),
    "daily_city_min_price": (jobs.daily_city_min_price, reports.DAILY_CITY_MIN_PRICE_SQL),
    "brand_price_index": (jobs.brand_price_index, reports.BRAND_PRICE_INDEX_SQL),
    "loyalty_savings_by_brand": (jobs.loyalty_savings_by_brand,
                                 reports.LOYALTY_SAVINGS_BY_BRAND_SQL),
    "price_spread_by_city": (jobs.price_spread_by_city, reports.PRICE_SPREAD_BY_CITY_SQL),
    "station_price_changes": (jobs.station_price_changes, reports.STATION_PRICE_CHANGES_SQL),
    "station_price_alerts": (jobs.station_price_alerts, reports.STATION_PRICE_ALERTS_SQL),
    "discount_audit": (jobs.discount_audit, audits.DISCOUNT_AUDIT_SQL),
    "discount_amount_history": (jobs.discount_amount_history,
                                audits.DISCOUNT_AMOUNT_HISTORY_SQL),
    "geocode_drift": (jobs.geocode_drift, geocode.GEOCODE_DRIFT_SQL),
    "blocklist_audit": (jobs.blocklist_audit, audits.BLOCKLIST_AUDIT_SQL),
    "near_miss_brands": (jobs.near_miss_brands, audits.NEAR_MISS_BRANDS_SQL),
    "discount_rule_usage": (jobs.discount_rule_usage, audits.DISCOUNT_RULE_USAGE_SQL),
    "geocode_coverage": (jobs.geocode_coverage, audits.GEOCODE_COVERAGE_SQL),
    "coordinate_collisions": (jobs.coordinate_collisions, audits.COORDINATE_COLLISIONS_SQL),
    "station_presence": (jobs.station_presence, stations.STATION_PRESENCE_SQL),
    "name_spelling_variants": (jobs.name_spelling_variants, stations.NAME_SPELLING_VARIANTS_SQL),
    "zip_labels": (jobs.zip_labels, regions.ZIP_LABELS_SQL),
    "city_label": (jobs.city_label, regions.CITY_LABEL_SQL),
    "search_targets": (jobs.search_targets, regions.SEARCH_TARGETS_SQL),
    "radius_neighbors": (jobs.radius_neighbors, regions.RADIUS_NEIGHBORS_SQL),
    "populous_neighbors": (jobs.populous_neighbors, regions.POPULOUS_NEIGHBORS_SQL),
    "radius_region_build": (jobs.radius_region_build, regions.RADIUS_REGION_BUILD_SQL),
    "radius_zip_labels": (jobs.radius_zip_labels, regions.RADIUS_ZIP_LABELS_SQL),
    "request_region_zips": (jobs.request_region_zips, regions.REQUEST_REGION_ZIPS_SQL),
    "region_slug": (jobs.region_slug, snapshots.REGION_SLUG_SQL),
    "snapshot_name": (jobs.snapshot_name, snapshots.SNAPSHOT_NAME_SQL),
    "capture_completeness": (jobs.capture_completeness, snapshots.CAPTURE_COMPLETENESS_SQL),
    "state_hint": (jobs.state_hint, snapshots.STATE_HINT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)
