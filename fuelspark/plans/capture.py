"""From captured pages to clean, discounted, geocoded, deduplicated station prices.

    pages -> kept fetch per snapshot and ZIP -> cards (Python, per partition)
          -> station, street, address -> blocklist -> loyalty rule, net price
          -> first seen per snapshot, station and address -> snapshot names
          -> geocode (distinct keys; cache, structured, free-form) -> observations

Any number of regions and snapshots run in one job. Steps that several branches read are
written once as stage tables: the cards with their station and address in place of their
text, so that neither the parse nor the cleaning is repeated, the choice of fetches, and the
deduplicated prices.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.geo import geocode_key
from fuelspark.functions.naming import region_slug, snapshot_date, snapshot_time
from fuelspark.operators.dedup import dedup_first
from fuelspark.operators.geocode import geocode, geocode_requests
from fuelspark.operators.pages import (
    cleaned_cards, kept_cards, page_card_counts, page_quarantine, page_winners, scanned_cards,
)
from fuelspark.operators.pricing import blocklist_filter, loyalty_match
from fuelspark.operators.regions import zip_labels
from fuelspark.schemas import OBSERVATION_COLUMNS
from fuelspark.session import checkpoint


def name_snapshots(rows: DataFrame) -> DataFrame:
    """Add region_slug, snapshot_date and snapshot_time (New York local) from region_name
    and snapshot_ts. If two snapshots of a region get one name, the later snapshot_ts wins
    and the other's rows are dropped."""
    named = (rows.withColumn("region_slug", region_slug(F.col("region_name")))
             .withColumn("snapshot_date", snapshot_date(F.col("snapshot_ts")))
             .withColumn("snapshot_time", snapshot_time(F.col("snapshot_ts"))))
    snapshots = named.select("region_slug", "snapshot_date", "snapshot_time", "snapshot_ts",
                             "region_name").distinct()
    winners = (snapshots.groupBy("region_slug", "snapshot_date", "snapshot_time")
               .agg(F.max(F.struct("snapshot_ts", "region_name")).alias("_w"))
               .select(F.col("_w.snapshot_ts").alias("snapshot_ts"),
                       F.col("_w.region_name").alias("region_name")))
    return named.join(winners, ["region_name", "snapshot_ts"], "left_semi")


class CapturePlan:
    """The capture pipeline over one set of input tables, with every stage addressable."""

    def __init__(self, pages: DataFrame, region_zips: DataFrame, terms: DataFrame,
                 rules: DataFrame, cache: DataFrame, structured: DataFrame,
                 freeform: DataFrame, materialize: bool = True):
        self.pages = pages
        self.region_zips = region_zips
        self.terms = terms
        self.rules = rules
        self.cache = cache
        self.structured = structured
        self.freeform = freeform
        self.materialize = materialize

    def _stage(self, rows: DataFrame) -> DataFrame:
        return checkpoint(rows) if self.materialize else rows

    @cached_property
    def winners(self) -> DataFrame:
        return self._stage(page_winners(self.pages))

    @cached_property
    def cards(self) -> DataFrame:
        """Cards as they are parsed; reading them parses the pages."""
        return scanned_cards(self.pages)

    @cached_property
    def cleaned(self) -> DataFrame:
        return self._stage(cleaned_cards(self.cards))

    @cached_property
    def fields(self) -> DataFrame:
        return kept_cards(self.cleaned)

    @cached_property
    def unblocked(self) -> DataFrame:
        return blocklist_filter(self.fields, self.terms)

    @cached_property
    def priced(self) -> DataFrame:
        return loyalty_match(self.unblocked, self.rules)

    @cached_property
    def deduped(self) -> DataFrame:
        return self._stage(dedup_first(self.priced.select(
            "region_name", "snapshot_ts", "zip_pos", "node_pos", "page_id", "zip", "station",
            "street", "address", "price", "discount_rule", "net")))

    @cached_property
    def quarantine(self) -> DataFrame:
        return page_quarantine(self.winners, self.cleaned)

    @cached_property
    def price_counts(self) -> DataFrame:
        return page_card_counts(self.winners, self.cleaned)

    @cached_property
    def geo_requests(self) -> DataFrame:
        return geocode_requests(self.deduped)

    @cached_property
    def resolved(self) -> DataFrame:
        return geocode(self.geo_requests, self.cache, self.structured, self.freeform)

    @cached_property
    def named(self) -> DataFrame:
        return name_snapshots(self.deduped)

    @cached_property
    def observations_full(self) -> DataFrame:
        """Observations with snapshot_ts and the encounter order (zip_pos, node_pos)."""
        labels = zip_labels(self.region_zips).withColumnRenamed("city", "label")
        rows = (self.named
                .withColumn("geo_key", geocode_key(F.col("street"), F.col("station"), F.col("zip")))
                .join(self.resolved.select("geo_key", "lat", "lon"), "geo_key", "left")
                .join(labels, "zip", "left")
                .withColumn("city", F.coalesce(F.col("label"), F.col("zip")))
                .withColumn("base", F.col("price")))
        return rows.select(*OBSERVATION_COLUMNS, "region_name", "snapshot_ts", "zip_pos",
                           "node_pos")

    @cached_property
    def observations(self) -> DataFrame:
        return self.observations_full.select(*OBSERVATION_COLUMNS)


def capture_plan_from(tables, materialize: bool = True) -> CapturePlan:
    """A CapturePlan over a :class:`fuelspark.sources.tables.Tables` folder."""
    return CapturePlan(tables.capture_pages, tables.region_zips, tables.blocked_terms,
                       tables.discount_rules, tables.geo_cache, tables.geo_structured,
                       tables.geo_freeform, materialize=materialize)
