"""Jobs over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that publish tables or files write them to a fresh run folder under the shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back, so the result is
computed once. Library functions underneath take paths and DataFrames as arguments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelspark.functions.geo import state_hint as state_hint_expr
from fuelspark.functions.naming import region_slug as region_slug_expr
from fuelspark.operators import audits, csv_export, history, regions, reports, retention, stations
from fuelspark.operators.backlog import capture_backlog as backlog_op
from fuelspark.operators.forecast import city_price_forecast as forecast_op
from fuelspark.operators.geocode import geocode_drift as geocode_drift_op
from fuelspark.operators.geocode import refreshed_cache
from fuelspark.operators.nearby import cheaper_nearby as cheaper_nearby_op
from fuelspark.operators.pages import page_scan as page_scan_op
from fuelspark.operators.signup import signup_order
from fuelspark.operators.snapshots import (
    capture_completeness as capture_completeness_op, capture_rejects, snapshot_names,
    snapshot_row_counts as row_counts_op,
)
from fuelspark.plans.capture import CapturePlan, capture_plan_from
from fuelspark.schemas import HISTORY_COLUMNS, OBSERVATION_COLUMNS, SNAPSHOT_KEY
from fuelspark.session import checkpoint, prepare, run_dir
from fuelspark.sources import sinks
from fuelspark.sources.site import publish_site
from fuelspark.sources.tables import Tables, table_path
from fuelspark.streaming import geocode_cache as geocode_stream
from fuelspark.streaming import ingest as streams

LATEST_COLUMNS = list(OBSERVATION_COLUMNS)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def _history_rows(t: Tables) -> DataFrame:
    rows, _ = history.history_import(t.price_history)
    return rows


def _plan(t: Tables, materialize: bool = False) -> CapturePlan:
    """``materialize`` writes the parsed cards first: for plans that read them more than once,
    as all do that match names against the blocklist or the loyalty rules."""
    return capture_plan_from(t, materialize=materialize)


# ---- captured pages ------------------------------------------------------------------

def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages, one fetch per snapshot and ZIP position (earliest fetch wins)."""
    return page_scan_op(_tables(spark, tables_dir).capture_pages)


def card_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per price text node of each kept page, with its card's heading and text."""
    cards = _plan(_tables(spark, tables_dir)).cards
    return cards.select("page_id", "node_pos", "price_text", "price", "heading", "card_text",
                        "has_card", "is_trend")


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pages that yield no usable price card, with the reason."""
    return _plan(_tables(spark, tables_dir)).quarantine


def page_price_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price nodes and usable cards per kept page; pages with none count zero."""
    counts = _plan(_tables(spark, tables_dir)).price_counts
    return counts.select("page_id", "region_name", "snapshot_ts", "zip_pos", "zip",
                         "price_nodes", "kept_cards")


def card_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station name, street and full address of each usable card."""
    return _plan(_tables(spark, tables_dir)).fields.select(
        "page_id", "node_pos", "zip", "station", "street", "address", "price")


def blocklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable cards whose station and address contain no blocked term."""
    return _plan(_tables(spark, tables_dir), materialize=True).unblocked.select(
        "page_id", "node_pos", "zip", "station", "street", "address", "price")


def loyalty_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with their first matching loyalty rule and net price."""
    return _plan(_tables(spark, tables_dir), materialize=True).priced.select(
        "page_id", "node_pos", "station", "address", "price", "discount_rule", "amount", "net")


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen card per snapshot, station and address."""
    return _plan(_tables(spark, tables_dir), materialize=True).deduped.select(
        "region_name", "snapshot_ts", "zip_pos", "node_pos", "station", "address", "price",
        "discount_rule", "net")


def geocode_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One geocoding request per distinct key of the stations to locate."""
    return _plan(_tables(spark, tables_dir), materialize=True).geo_requests.select(
        "geo_key", "s_street", "zip", "state", "query")


def geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates and resolving tier per geocode key."""
    return _plan(_tables(spark, tables_dir), materialize=True).resolved


def geocode_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles between each cached hit and today's gazetteer answers for its key."""
    t = _tables(spark, tables_dir)
    return geocode_drift_op(t.geo_cache, t.geo_structured, t.geo_freeform)


def geocode_cache_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocode cache after a run, written as a new cache table."""
    t = _tables(spark, tables_dir)
    out = sinks.subpath(run_dir(spark, "geocode_cache"), "geo_cache")
    sinks.write_table(refreshed_cache(t.geo_cache, _plan(t, materialize=True).resolved), out)
    return spark.read.parquet(out).select("geo_key", "lat", "lon", "status")


def _observations(spark: SparkSession, t: Tables) -> tuple[CapturePlan, DataFrame]:
    plan = _plan(t, materialize=True)
    return plan, checkpoint(plan.observations_full)


def capture_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, discounted, geocoded, deduplicated station prices per capture snapshot.

    Also sets aside rejected pages with their reason, adds the snapshots to a history
    table and refreshes the latest view, all under a new run folder.
    """
    t = _tables(spark, tables_dir)
    plan, observations = _observations(spark, t)
    root = run_dir(spark, "capture")
    sinks.write_table(plan.quarantine, sinks.subpath(root, "quarantine"))
    history_path = sinks.subpath(root, "history")
    sinks.write_snapshots(spark, observations, history_path)
    sinks.write_latest(spark, history_path, sinks.subpath(root, "latest"))
    return observations.select(*OBSERVATION_COLUMNS)


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, quarantined pages and observations per captured snapshot."""
    t = _tables(spark, tables_dir)
    plan = _plan(t, materialize=True)
    return row_counts_op(t.capture_pages, plan.winners, plan.quarantine, plan.deduped)


def capture_rejects_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of kept pages set aside per region, capture day and reason, with the runs hit
    and the runs rejected whole, to spot blocked or broken captures."""
    plan = _plan(_tables(spark, tables_dir), materialize=True)
    return capture_rejects(plan.winners, plan.quarantine)


def capture_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture manifests against the pages actually stored."""
    t = _tables(spark, tables_dir)
    return capture_completeness_op(t.capture_manifests, t.capture_pages)


def snapshot_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and latest file names of each capture snapshot."""
    return snapshot_names(_tables(spark, tables_dir).capture_manifests)


def _published_lines(spark: SparkSession, t: Tables) -> DataFrame:
    _, observations = _observations(spark, t)
    return checkpoint(csv_export.snapshot_lines(observations))


def snapshot_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each captured snapshot as its CSV file, one file per snapshot."""
    t = _tables(spark, tables_dir)
    lines = _published_lines(spark, t).select("file_name", "line_no", "line")
    sinks.write_csv_lines(lines, sinks.subpath(run_dir(spark, "snapshot_csv"), "files"))
    return lines


def latest_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's newest captured snapshot as latest_{slug}.csv."""
    t = _tables(spark, tables_dir)
    lines = checkpoint(csv_export.latest_lines(_published_lines(spark, t)))
    sinks.write_csv_lines(lines, sinks.subpath(run_dir(spark, "latest_csv"), "files"))
    return lines


def site_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The website's data folder: the last file of every region and day, and latest files."""
    t = _tables(spark, tables_dir)
    _, observations = _observations(spark, t)
    return publish_site(_all_snapshots(t, observations), sinks.subpath(run_dir(spark, "site"), "files"))


# ---- history table -------------------------------------------------------------------

def history_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows of both schemas as one typed history table, written partitioned by
    snapshot identity; rows with unparsable file names are quarantined."""
    t = _tables(spark, tables_dir)
    rows, rejects = history.history_import(t.price_history)
    root = run_dir(spark, "history_import")
    sinks.write_table(rejects, sinks.subpath(root, "rejects"))
    path = sinks.subpath(root, "history")
    sinks.write_snapshots(spark, rows, path)
    return sinks.read_history(spark, path).select(*HISTORY_COLUMNS)


def _all_snapshots(t: Tables, observations: DataFrame) -> DataFrame:
    """Stored rows of the archived and the captured snapshots."""
    return sinks.as_stored(_history_rows(t)).unionByName(sinks.as_stored(observations))


def _ingested(spark: SparkSession, t: Tables, root: str) -> str:
    path = sinks.subpath(root, "history")
    _, observations = _observations(spark, t)
    sinks.write_snapshots(spark, _all_snapshots(t, observations), path)
    return path


def history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table of the archived and the captured snapshots; captures replace files."""
    t = _tables(spark, tables_dir)
    path = _ingested(spark, t, run_dir(spark, "history_ingest"))
    return sinks.read_history(spark, path).select(*HISTORY_COLUMNS)


def _latest(spark: SparkSession, t: Tables) -> DataFrame:
    """The latest view of the archived and the captured snapshots. The newest snapshots are
    chosen by name first, so that of the archive only their files are imported. The view is
    written whole, so its files follow the amount of data, not the number of regions."""
    _, observations = _observations(spark, t)
    files = checkpoint(history.archived_files(t.price_history))
    archived = files.select(*SNAPSHOT_KEY, F.lit(None).cast("timestamp").alias("snapshot_ts"))
    newest = checkpoint(sinks.newest_versions(archived.unionByName(observations.select(*SNAPSHOT_KEY, "snapshot_ts"))))
    chosen = checkpoint(files.join(newest, SNAPSHOT_KEY, "left_semi").select("file_name"))
    imported, _ = history.history_import(checkpoint(t.price_history.join(chosen, "file_name", "left_semi")))
    rows = sinks.of_versions(sinks.as_stored(imported).unionByName(sinks.as_stored(observations)), newest)
    path = sinks.subpath(run_dir(spark, "latest"), "latest")
    sinks.write_table(rows.repartition("region_slug").sortWithinPartitions("region_slug", *sinks.ROW_ORDER), path)
    return sinks.read_latest(spark, path)


def latest_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, a full copy of its newest non-empty snapshot."""
    return _latest(spark, _tables(spark, tables_dir)).select(*LATEST_COLUMNS)


def stale_latest(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Regions whose latest snapshot is ``days`` or more behind the newest anywhere.

    Archived file names can carry impossible dates; their age and staleness are null.
    """
    latest = _latest(spark, _tables(spark, tables_dir))
    per_region = checkpoint(
        latest.groupBy("region_slug").agg(F.max("snapshot_date").alias("latest_date")))
    day = F.col("latest_date").try_cast("date")
    newest = per_region.agg(F.max(day)).first()[0]
    age = F.datediff(F.lit(newest).cast("date"), day).cast("int")
    return (per_region.select("region_slug", "latest_date", age.alias("age_days"))
            .withColumn("stale", F.col("age_days") >= days))


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files of the history folder with their parsed identity."""
    return retention.snapshot_catalog(_tables(spark, tables_dir).history_files)


def history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep, remove or unparsed for each snapshot file of the history folder.

    The decisions and the counts scanned and removed are written to a run folder; files
    are not deleted here. The rewrite without superseded snapshots is history_compaction.
    """
    t = _tables(spark, tables_dir)
    decisions = checkpoint(retention.history_retention(retention.snapshot_catalog(t.history_files)))
    root = run_dir(spark, "retention")
    sinks.write_table(decisions, sinks.subpath(root, "decisions"))
    sinks.write_table(retention.retention_summary(decisions), sinks.subpath(root, "summary"))
    return decisions


def retention_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files found, kept time and files removed per region and day, plus totals."""
    t = _tables(spark, tables_dir)
    return retention.retention_summary(
        retention.history_retention(retention.snapshot_catalog(t.history_files)))


def daily_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived snapshots marked kept (last of region and day) or superseded."""
    return retention.daily_latest(_history_rows(_tables(spark, tables_dir)))


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without superseded snapshots, written to a new location."""
    t = _tables(spark, tables_dir)
    out = sinks.subpath(run_dir(spark, "compaction"), "history")
    sinks.write_days(_kept_rows(t), out)
    return sinks.read_history(spark, out).select(*HISTORY_COLUMNS)


def retention_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations daily retention loses because they appear only in superseded snapshots."""
    return retention.retention_loss(_history_rows(_tables(spark, tables_dir)))


def duplicate_history_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived files that were loaded more than once."""
    return history.duplicate_history_files(_tables(spark, tables_dir).price_history)


def zip_repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows whose ZIP lost its leading zeros, with the repaired ZIP."""
    return history.zip_repair_report(_tables(spark, tables_dir).price_history)


# ---- reports over history ------------------------------------------------------------

def city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stations of each snapshot by city and ascending net price."""
    return reports.city_report(_history_rows(_tables(spark, tables_dir)))


def cheapest_overall(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """All stations of each snapshot ranked by net price; optionally the top k."""
    return reports.cheapest_overall(_history_rows(_tables(spark, tables_dir)), k)


def loyalty_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and city: whether the best discounted price beats the best plain one."""
    return reports.loyalty_value(_history_rows(_tables(spark, tables_dir)))


def loyalty_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and by how much loyalty discounts win, per region and city."""
    return reports.loyalty_win_rate(reports.loyalty_value(_history_rows(_tables(spark, tables_dir))))


def _kept_rows(t: Tables) -> DataFrame:
    return retention.compact(_history_rows(t), history.archived_files(t.price_history))


def daily_city_min_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cheapest base and net price per city over retained snapshots."""
    return reports.daily_city_min_price(_kept_rows(_tables(spark, tables_dir)))


def brand_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average posted and net price per loyalty label and day over retained snapshots."""
    return reports.brand_price_index(_kept_rows(_tables(spark, tables_dir)))


def loyalty_savings_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loyalty label and month: how often its discount makes a station the city's
    cheapest in a retained snapshot, how often the discount decided it, and the saving."""
    return reports.loyalty_savings_by_brand(_kept_rows(_tables(spark, tables_dir)))


def station_price_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.10) -> DataFrame:
    """Retained appearances where a station's net moved by ``threshold`` dollars or more,
    with the city's cheapest net that day."""
    return reports.station_price_alerts(_kept_rows(_tables(spark, tables_dir)), threshold)


def price_spread_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread between cheapest and dearest net price per snapshot and city."""
    return reports.price_spread_by_city(_history_rows(_tables(spark, tables_dir)))


def station_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's net price against its previous retained appearance."""
    return reports.station_price_changes(_kept_rows(_tables(spark, tables_dir)))


def loyalty_signup_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which loyalty programs to join in each region, in order, and what each further one saves."""
    return signup_order(_kept_rows(_tables(spark, tables_dir)))


def city_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's next daily cheapest price, with past forecasts beside what followed."""
    return forecast_op(reports.daily_city_min_price(_kept_rows(_tables(spark, tables_dir))))


def cheaper_nearby(spark: SparkSession, tables_dir: str, miles: float = 15.0) -> DataFrame:
    """For every station of the latest prices, the cheapest one within driving distance."""
    return cheaper_nearby_op(_latest(spark, _tables(spark, tables_dir)), miles)


# ---- audits and stations -------------------------------------------------------------

def discount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows whose discount label or net disagrees with today's rules."""
    t = _tables(spark, tables_dir)
    return audits.discount_audit(_history_rows(t), t.discount_rules)


def discount_amount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount amounts archived rows show per loyalty label and day, with changes."""
    return audits.discount_amount_history(_history_rows(_tables(spark, tables_dir)))


def blocklist_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows today's blocklist would drop, with the first matching term."""
    t = _tables(spark, tables_dir)
    return audits.blocklist_audit(_history_rows(t), t.blocked_terms)


def near_miss_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations without a rule that match one when spelling differences are ignored."""
    t = _tables(spark, tables_dir)
    return audits.near_miss_brands(_history_rows(t), t.discount_rules)


def discount_rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each loyalty rule applies per region, unused rules included."""
    t = _tables(spark, tables_dir)
    return audits.discount_rule_usage(_history_rows(t), t.discount_rules)


def geocode_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without coordinates per region and day."""
    return audits.geocode_coverage(_history_rows(_tables(spark, tables_dir)))


def coordinate_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates shared by several different addresses."""
    return audits.coordinate_collisions(_history_rows(_tables(spark, tables_dir)))


def station_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, snapshots and price range per station."""
    return stations.station_presence(_history_rows(_tables(spark, tables_dir)))


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names that differ only in case, punctuation, '&'/'and', spacing or
    apostrophes."""
    return stations.name_spelling_variants(_history_rows(_tables(spark, tables_dir)))


def station_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical stations across spellings, as connected name-address pairs."""
    return stations.station_clusters(_history_rows(_tables(spark, tables_dir)))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stations per region and month."""
    return stations.approx_distinct_stations(_history_rows(_tables(spark, tables_dir)))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile net price per region and day."""
    return stations.approx_price_quantiles(_kept_rows(_tables(spark, tables_dir)))


# ---- regions and requests ------------------------------------------------------------

def zip_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged label per ZIP; the last region writing it wins."""
    return regions.zip_labels(_tables(spark, tables_dir).region_zips)


def city_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region ZIP with its merged city label."""
    rz = _tables(spark, tables_dir).region_zips
    return regions.city_label(rz.select("region_id", "zip_pos", "zip"), regions.zip_labels(rz))


def search_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search URLs, one per region ZIP."""
    return regions.search_targets(_tables(spark, tables_dir).region_zips)


def region_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-safe name of each region."""
    names = _tables(spark, tables_dir).region_zips.select("region_name").distinct()
    return names.select("region_name", region_slug_expr(F.col("region_name")).alias("region_slug"))


def state_hint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoding state hint of each directory ZIP."""
    d = _tables(spark, tables_dir).zip_directory
    return d.select("zip", state_hint_expr(F.col("zip")).alias("state_hint"))


def radius_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 50 nearest directory ZIPs within 15 miles of each radius request's center."""
    t = _tables(spark, tables_dir)
    return regions.radius_neighbors(t.search_requests, t.zip_directory).select(
        "request_id", "rank", "zip", "distance_miles")


def populous_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four most populous neighbors of each radius center."""
    t = _tables(spark, tables_dir)
    neighbors = regions.radius_neighbors(t.search_requests, t.zip_directory)
    return regions.populous_neighbors(neighbors, t.zip_directory)


def radius_region_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The custom region of each radius request."""
    t = _tables(spark, tables_dir)
    return regions.radius_region_build(t.search_requests, t.zip_directory)


def radius_zip_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City labels of each radius region's ZIPs, relabelled per request."""
    t = _tables(spark, tables_dir)
    return regions.radius_zip_labels(t.search_requests, t.zip_directory, t.region_zips)


def request_region_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search request's ordered ZIP list."""
    t = _tables(spark, tables_dir)
    return regions.request_region_zips(t.search_requests, t.region_zips, t.zip_directory)


def capture_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIPs that search requests still wait for, with the page to fetch."""
    t = _tables(spark, tables_dir)
    plan = _plan(t, materialize=True)
    kept = plan.winners.join(plan.quarantine, "page_id", "left_anti").select("page_id")
    usable = t.capture_pages.select("page_id", "zip", "fetched_ts").join(kept, "page_id", "left_semi")
    zips = regions.request_region_zips(t.search_requests, t.region_zips, t.zip_directory)
    return backlog_op(t.search_requests, zips, usable)


def request_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search request answered end to end, as the run report prints it.

    The request resolves to its region's ZIPs. A configured region is answered from its own
    newest non-empty snapshot; a radius region has no snapshots, so the newest capture that
    searched a ZIP supplies that ZIP's stations. Stations are ranked by net price (ties:
    station, address), overall and within the city, once for each region however many
    requests ask for it.
    """
    t = _tables(spark, tables_dir)
    zips = checkpoint(regions.request_region_zips(t.search_requests, t.region_zips, t.zip_directory)
                      .select("request_id", F.col("region_name").alias("request_region"), "zip").distinct())
    _, observations = _observations(spark, t)
    areas = zips.select("request_region", "zip").distinct()
    radius = F.col("request_region").startswith("Custom_Radius_")
    run = ["region_slug", "snapshot_date", "snapshot_time"]

    own_run = observations.groupBy("region_slug").agg(
        F.max(F.struct("snapshot_date", "snapshot_time")).alias("_n")).select("region_slug", "_n.*")
    configured = (areas.where(~radius)
                  .withColumn("region_slug", region_slug_expr(F.col("request_region")))
                  .join(own_run, "region_slug").join(observations, [*run, "zip"]))
    # The newest run per ZIP is an aggregate (combined before the shuffle), and rows are then
    # matched on ZIP and run together, so a busy ZIP is spread over its runs.
    zip_run = observations.groupBy("zip").agg(F.max(F.struct(
        "snapshot_date", "snapshot_time", "region_slug")).alias("_n")).select("zip", "_n.*")
    around = areas.where(radius).join(zip_run, "zip").join(observations, [*run, "zip"])

    order = ["net", "station", "address", "zip"]
    overall = Window.partitionBy("request_region").orderBy(*order)
    by_city = Window.partitionBy("request_region", "city").orderBy(*order)
    ranked = (configured.unionByName(around)
              .withColumn("rank", F.row_number().over(overall).cast("int"))
              .withColumn("city_rank", F.row_number().over(by_city).cast("int")).drop("request_id"))
    return zips.select("request_id", "request_region").distinct().join(ranked, "request_region").select(
        "request_id", "request_region", "rank", "city_rank", "city", "station", "net",
        "base", "discount_rule", "address", "zip", "snapshot_date", "snapshot_time")


# ---- streams -------------------------------------------------------------------------

def _stream_root(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, dict]:
    root = run_dir(spark, job)
    paths = {name: sinks.subpath(root, name) for name in (
        "history", "written", "ingest_ckpt", "consumer_ckpt", "out")}
    streams.stream_ingest(spark, tables_dir, tables_dir, paths["history"], paths["written"],
                          paths["ingest_ckpt"],
                          file_glob=os.path.basename(table_path(tables_dir, "capture_manifests")))
    return root, paths


def stream_capture_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History built by the manifest stream: captured snapshots that have a manifest."""
    prepare(spark)
    _, paths = _stream_root(spark, tables_dir, "stream_ingest")
    return sinks.read_history(spark, paths["history"]).select(*OBSERVATION_COLUMNS)


def stream_latest_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest view kept current from the stream of written snapshots."""
    prepare(spark)
    _, paths = _stream_root(spark, tables_dir, "stream_latest")
    streams.stream_latest(spark, paths["written"], paths["history"], paths["out"],
                          paths["consumer_ckpt"])
    return sinks.read_latest(spark, paths["out"]).select(*OBSERVATION_COLUMNS)


def stream_city_daily_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's cheapest net per region and city, maintained as snapshots stream in."""
    prepare(spark)
    _, paths = _stream_root(spark, tables_dir, "stream_city_min")
    streams.stream_city_daily_min(spark, paths["written"], paths["history"], paths["out"],
                                  paths["consumer_ckpt"])
    return streams.read_city_daily_min(spark, paths["out"])


def stream_geocode_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocode cache kept current by the manifest stream: each key looked up once."""
    prepare(spark)
    root = run_dir(spark, "stream_geocode_cache")
    cache_path = sinks.subpath(root, "cache")
    geocode_stream.stream_geocode_cache(
        spark, tables_dir, tables_dir, cache_path, sinks.subpath(root, "progress"),
        file_glob=os.path.basename(table_path(tables_dir, "capture_manifests")))
    return geocode_stream.read_geocode_cache(spark, cache_path).drop("batch")


def stream_daily_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with daily retention applied continuously as snapshots stream in."""
    prepare(spark)
    _, paths = _stream_root(spark, tables_dir, "stream_retention")
    streams.stream_daily_retention(spark, paths["written"], paths["history"], paths["out"],
                                   paths["consumer_ckpt"])
    return sinks.read_history(spark, paths["out"]).select(*OBSERVATION_COLUMNS)

