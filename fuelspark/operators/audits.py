"""Checks of archived rows against today's rules, and data-quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelspark.functions.cleaning import UNKNOWN_STREET
from fuelspark.operators.history import HISTORY_IMPORT_SQL
from fuelspark.operators.pricing import NO_RULE, blocked_term, loyalty_match, near_miss_rules
from fuelspark.schemas import PRICE

GRID_GROUPS = 16
HISTORY_KEY = ["region_slug", "snapshot_date", "snapshot_time", "line_no"]


def discount_audit(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows whose recorded label or net price disagrees with today's loyalty rules
    applied to their station and posted price."""
    expected = loyalty_match(
        rows.select(*HISTORY_KEY, "station", "base", "net", "discount_rule")
        .withColumnRenamed("net", "recorded_net")
        .withColumnRenamed("discount_rule", "recorded_rule"),
        rules, price="base")
    return (expected
            .where((F.col("recorded_rule") != F.col("discount_rule"))
                   | (F.col("recorded_net") != F.col("net")))
            .select(*HISTORY_KEY, "station", "base", F.col("recorded_net").alias("net"),
                    F.col("recorded_rule").alias("discount_rule"),
                    F.col("discount_rule").alias("expected_rule"),
                    F.col("net").alias("expected_net")))


def blocklist_audit(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows today's blocklist would drop, with the first matching term in string order."""
    flagged = blocked_term(rows.select(*HISTORY_KEY, "station", "address"), terms,
                           [F.col("station"), F.col("address")], "term")
    return flagged.where(F.col("term").isNotNull())


def near_miss_brands(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Stations without a loyalty rule that would match one if '&', punctuation, spacing
    and apostrophes were ignored; rows counts the history rows of the station."""
    counts = rows.groupBy("station").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    unmatched = loyalty_match(counts.withColumn("price", F.lit(0).cast("decimal(6,2)")), rules).where(
        F.col("discount_rule") == NO_RULE)
    near = near_miss_rules(unmatched.select("station", "rows"), rules)
    return near.select("station", F.explode("near_brands").alias("_b"), "rows") \
        .select("station", F.col("_b.brand").alias("brand"), "rows")


def discount_rule_usage(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Per region: how many rows each rule applies to (today's rules, by station),
    including rules that never match and '-' for rows without a rule.

    The result has one row for every region and every brand. Brands are dealt to a fixed
    number of groups and every region is listed in each group, so an equi-join on the group
    builds the grid in parallel, whatever the length of either list.
    """
    labelled = loyalty_match(rows.select(*HISTORY_KEY, "station").withColumn(
        "price", F.lit(0).cast("decimal(6,2)")), rules)
    counts = labelled.groupBy("region_slug", F.col("discount_rule").alias("brand")).agg(
        F.count(F.lit(1)).alias("rows"))
    totals = rows.groupBy("region_slug").agg(F.count(F.lit(1)).alias("_total"))
    brands = rules.select("brand").union(rules.sparkSession.range(1).select(
        F.lit(NO_RULE).alias("brand"))).distinct()
    groups = F.pmod(F.xxhash64("brand"), F.lit(GRID_GROUPS))
    grid = (totals.withColumn("_group", F.explode(F.expr(f"sequence(0L, {GRID_GROUPS - 1}L)")))
            .join(brands.withColumn("_group", groups), "_group").drop("_group"))
    return (grid.join(counts, ["region_slug", "brand"], "left")
            .select("region_slug", "brand",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    (F.coalesce("rows", F.lit(0)) / F.col("_total")).cast("double").alias("share")))


def geocode_coverage(rows: DataFrame) -> DataFrame:
    """Per region and day: rows, located and unlocated rows, rows with an unknown street,
    and snapshot files in which no row has coordinates."""
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    per_file = rows.groupBy("region_slug", "snapshot_date", "snapshot_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(located, 1)).alias("located"),
        F.count(F.when(F.col("address").startswith(UNKNOWN_STREET + ", "), 1)).alias("unknown"))
    return (per_file.groupBy("region_slug", "snapshot_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("located").cast("bigint").alias("located"),
        F.sum("unknown").cast("bigint").alias("unknown_street"),
        F.count(F.when(F.col("located") == 0, 1)).cast("bigint").alias("no_coord_files"))
        .withColumn("unlocated", F.col("rows") - F.col("located"))
        .select("region_slug", "snapshot_date", "rows", "located", "unlocated",
                "unknown_street", "no_coord_files"))


def coordinate_collisions(rows: DataFrame) -> DataFrame:
    """Coordinates shared by two or more different addresses."""
    located = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (located.groupBy("lat", "lon").agg(
        F.countDistinct("address").cast("bigint").alias("addresses"),
        F.countDistinct("station").cast("bigint").alias("stations"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
        .where(F.col("addresses") >= 2))


def discount_amount_history(rows: DataFrame) -> DataFrame:
    """Per loyalty label and day: the discounts (base - net) that archived rows carrying
    the label show, and whether they differ from the label's previous day with rows.

    ``changed`` is null on a label's first day. The window runs over one row per label
    and day, so its partitions grow with the number of days, not of rows.
    """
    amount = (F.col("base") - F.col("net")).cast(PRICE)
    daily = (rows.where(F.col("discount_rule") != NO_RULE)
             .groupBy("discount_rule", "snapshot_date").agg(
                 F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.min(amount).alias("min_amount"), F.max(amount).alias("max_amount"),
                 F.countDistinct(amount).cast("bigint").alias("amounts")))
    order = Window.partitionBy("discount_rule").orderBy("snapshot_date")
    previous = F.lag(F.struct("snapshot_date", "min_amount", "max_amount")).over(order)
    return (daily.withColumn("_prev", previous)
            .select("discount_rule", "snapshot_date", "rows", "min_amount", "max_amount",
                    "amounts", F.col("_prev.snapshot_date").alias("prev_date"),
                    F.when(F.col("_prev").isNotNull(),
                           (F.col("min_amount") != F.col("_prev.min_amount"))
                           | (F.col("max_amount") != F.col("_prev.max_amount")))
                    .alias("changed")))


# Reference SQL (DuckDB) for tests. The rule of a station: the lowest priority whose brand,
# lowercased, occurs in the lowercased station.
_RULED_SQL = f"""
SELECT h.*, coalesce(r.brand, '-') AS expected_rule,
  CAST(h.base - coalesce(r.amount, 0) AS DECIMAL(6,2)) AS expected_net
FROM ({HISTORY_IMPORT_SQL}) h
LEFT JOIN (
  SELECT h2.region_slug, h2.snapshot_date, h2.snapshot_time, h2.line_no,
         arg_min(d.brand, d.priority) AS brand, arg_min(d.amount, d.priority) AS amount
  FROM ({HISTORY_IMPORT_SQL}) h2 JOIN discount_rules d
    ON contains(lower(h2.station), lower(d.brand))
  GROUP BY ALL) r USING (region_slug, snapshot_date, snapshot_time, line_no)
"""

DISCOUNT_AUDIT_SQL = f"""
SELECT region_slug, snapshot_date, snapshot_time, line_no, station, base, net, discount_rule,
  expected_rule, expected_net
FROM ({_RULED_SQL})
WHERE discount_rule <> expected_rule OR net <> expected_net
"""

BLOCKLIST_AUDIT_SQL = f"""
SELECT h.region_slug, h.snapshot_date, h.snapshot_time, h.line_no, h.station, h.address,
  min(t.term) AS term
FROM ({HISTORY_IMPORT_SQL}) h JOIN blocked_terms t
  ON contains(lower(h.station), lower(t.term)) OR contains(lower(h.address), lower(t.term))
GROUP BY ALL
"""

_NORM = "regexp_replace(replace(lower({0}), '&', ' and '), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"

NEAR_MISS_BRANDS_SQL = f"""
WITH s AS (SELECT station, count(*)::BIGINT AS rows, any_value(expected_rule) AS rule
           FROM ({_RULED_SQL}) GROUP BY station)
SELECT DISTINCT s.station, d.brand, s.rows
FROM s JOIN discount_rules d
  ON {_NORM.format("d.brand")} <> ''
 AND contains({_NORM.format("s.station")}, {_NORM.format("d.brand")})
WHERE s.rule = '-'
"""

DISCOUNT_RULE_USAGE_SQL = f"""
WITH r AS (SELECT region_slug, expected_rule AS brand FROM ({_RULED_SQL})),
regions AS (SELECT region_slug, count(*) AS total FROM r GROUP BY ALL),
brands AS (SELECT DISTINCT brand FROM discount_rules UNION SELECT '-'),
c AS (SELECT region_slug, brand, count(*) AS n FROM r GROUP BY ALL)
SELECT g.region_slug, b.brand, coalesce(c.n, 0)::BIGINT AS rows,
  (coalesce(c.n, 0) / g.total)::DOUBLE AS share
FROM regions g, brands b LEFT JOIN c ON c.region_slug = g.region_slug AND c.brand = b.brand
"""

GEOCODE_COVERAGE_SQL = f"""
WITH f AS (
  SELECT region_slug, snapshot_date, snapshot_time, count(*) AS rows,
    count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS located,
    count(*) FILTER (WHERE starts_with(address, 'Unknown Address, ')) AS unknown
  FROM ({HISTORY_IMPORT_SQL}) GROUP BY ALL)
SELECT region_slug, snapshot_date, sum(rows)::BIGINT AS rows, sum(located)::BIGINT AS located,
  (sum(rows) - sum(located))::BIGINT AS unlocated, sum(unknown)::BIGINT AS unknown_street,
  count(*) FILTER (WHERE located = 0)::BIGINT AS no_coord_files
FROM f GROUP BY ALL
"""

COORDINATE_COLLISIONS_SQL = f"""
SELECT lat, lon, count(DISTINCT address)::BIGINT AS addresses,
  count(DISTINCT station)::BIGINT AS stations, count(*)::BIGINT AS rows
FROM ({HISTORY_IMPORT_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT address) >= 2
"""

DISCOUNT_AMOUNT_HISTORY_SQL = f"""
WITH d AS (
  SELECT discount_rule, snapshot_date, count(*)::BIGINT AS rows,
    min(CAST(base - net AS DECIMAL(6,2))) AS min_amount,
    max(CAST(base - net AS DECIMAL(6,2))) AS max_amount,
    count(DISTINCT CAST(base - net AS DECIMAL(6,2)))::BIGINT AS amounts
  FROM ({HISTORY_IMPORT_SQL}) WHERE discount_rule <> '-' GROUP BY ALL)
SELECT discount_rule, snapshot_date, rows, min_amount, max_amount, amounts,
  lag(snapshot_date) OVER w AS prev_date,
  CASE WHEN lag(snapshot_date) OVER w IS NULL THEN NULL
       ELSE min_amount <> lag(min_amount) OVER w OR max_amount <> lag(max_amount) OVER w END
    AS changed
FROM d WINDOW w AS (PARTITION BY discount_rule ORDER BY snapshot_date)
"""
