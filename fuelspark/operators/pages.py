"""Captured pages: one fetch per snapshot and ZIP, card fields, and pages without cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.cleaning import full_address, station_name, street_address
from fuelspark.operators.dedup import pick_min
from fuelspark.operators.extract import card_extract
from fuelspark.session import checkpoint

PAGE_SLOT = ["region_name", "snapshot_ts", "zip_pos"]
PAGE_ATTRS = ["page_id", "region_name", "snapshot_ts", "zip_pos", "zip"]


def page_scan(pages: DataFrame) -> DataFrame:
    """One page per (region_name, snapshot_ts, zip_pos): of repeated fetches, the earliest
    fetched_ts wins, ties by lower page_id. html is kept byte for byte, null included.

    The choice is made on narrow columns, and the losing fetches are written as a table of
    ids first. Its size is therefore known when the join is planned: while that list fits
    the broadcast threshold, as rare repeats do, the pages, html included, stay where they
    are.
    """
    narrow = pages.select("page_id", *PAGE_SLOT, "fetched_ts")
    repeated = (narrow.groupBy(*PAGE_SLOT)
                .agg(F.count(F.lit(1)).alias("_fetches"),
                     F.min(F.struct("fetched_ts", "page_id")).alias("_keep"))
                .where(F.col("_fetches") > 1))
    losers = (narrow.join(repeated, PAGE_SLOT)
              .where(F.col("page_id") != F.col("_keep.page_id")).select("page_id"))
    return pages.join(checkpoint(losers), "page_id", "left_anti").select(
        "page_id", "region_name", "snapshot_ts", "zip_pos", "zip", "url", "html", "fetched_ts")


def page_winners(pages: DataFrame) -> DataFrame:
    """The page_scan choice on narrow columns only: the page attributes of each kept fetch
    and the state of its html ('null_html', 'empty_html' when empty or only white space,
    else null), worked out before the shuffle so html never moves through it."""
    html = F.col("html")
    state = (F.when(html.isNull(), "null_html")
             .when(~html.rlike(r"(?U)\S"), "empty_html"))  # stops at the first visible character
    narrow = pages.select("page_id", "region_name", "snapshot_ts", "zip_pos", "zip", "fetched_ts",
                          state.alias("html_state"))
    return pick_min(narrow, PAGE_SLOT, [F.col("fetched_ts"), F.col("page_id")]).select(
        *PAGE_ATTRS, "html_state")


def scanned_cards(pages: DataFrame) -> DataFrame:
    """card_extract rows of the kept fetches, with their page attributes.

    Only the kept fetches are parsed (see :func:`page_scan`), and the page attributes ride
    along through the parse, so no join is needed afterwards. Pages are counted on the plain
    table, whose files know their rows.
    """
    return card_extract(page_scan(pages), carry=PAGE_ATTRS[1:], expected=pages.count())


def kept_cards(cards: DataFrame) -> DataFrame:
    return cards.where(F.col("has_card") & ~F.col("is_trend"))


def cleaned_cards(cards: DataFrame) -> DataFrame:
    """Every card with its station name, street and full address in place of its heading and
    text; null where there is no usable card (cards need ``zip``)."""
    kept = F.col("has_card") & ~F.col("is_trend")
    return (cards.withColumn("station", F.when(kept, station_name(F.col("heading"))))
            .withColumn("street", F.when(kept, street_address(F.col("card_text"))))
            .withColumn("address", full_address(F.col("street"), F.col("zip")))
            .drop("heading", "card_text", "price_text"))


def page_card_counts(winners: DataFrame, cards: DataFrame) -> DataFrame:
    """Per kept page: price_nodes (all price text nodes) and kept_cards (in a card, not in a
    trend panel); 0 for pages without any."""
    counts = cards.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("price_nodes"),
        F.count(F.when(F.col("has_card") & ~F.col("is_trend"), 1)).alias("kept_cards"))
    return (winners.join(counts, "page_id", "left")
            .withColumn("price_nodes", F.coalesce("price_nodes", F.lit(0)).cast("bigint"))
            .withColumn("kept_cards", F.coalesce("kept_cards", F.lit(0)).cast("bigint")))


def page_quarantine(winners: DataFrame, cards: DataFrame) -> DataFrame:
    """Kept pages (from :func:`page_winners`) that give no usable card, with the first
    reason that applies: null_html, empty_html (empty or only white space), no_price or
    no_card."""
    counts = page_card_counts(winners, cards)
    reason = F.coalesce(F.col("html_state"),
                        F.when(F.col("price_nodes") == 0, "no_price").otherwise("no_card"))
    return (counts.where(F.col("kept_cards") == 0)
            .select(*PAGE_ATTRS, reason.alias("reason")))
