"""Run reports and price comparisons over history rows.

Rankings are windows per snapshot (and city): a snapshot is one region's run, so every
window partition stays the size of one published file however large the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelspark.operators.history import HISTORY_IMPORT_SQL
from fuelspark.operators.retention import HISTORY_COMPACTION_SQL
from fuelspark.schemas import CHANGE, PRICE

SNAPSHOT = ["region_slug", "snapshot_date", "snapshot_time"]


def city_report(rows: DataFrame) -> DataFrame:
    """All stations of each snapshot by city, then by ascending net price (ties: station,
    then address); rank counts from 1 within each city."""
    order = Window.partitionBy(*SNAPSHOT, "city").orderBy(
        "net", "station", "address", F.col("line_no").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).select(
        *SNAPSHOT, "city", "rank", "station", "net", "base", "discount_rule", "address")


def cheapest_overall(rows: DataFrame, k: int | None = None) -> DataFrame:
    """All stations of each snapshot ranked by what a driver pays (net, then station,
    address, line_no); with ``k``, only the first k of each snapshot."""
    order = Window.partitionBy(*SNAPSHOT).orderBy(
        "net", "station", "address", F.col("line_no").asc_nulls_last())
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(*SNAPSHOT, "rank", "station", "net", "base", "discount_rule",
                         "address", "city")


def loyalty_value(rows: DataFrame) -> DataFrame:
    """Per snapshot and city: does the best discounted price (net < base) beat the best
    undiscounted one, by how much, and was the discount decisive (the discounted
    station's posted price would not have won by itself)?"""
    discounted = F.col("net") < F.col("base")
    stats = rows.groupBy(*SNAPSHOT, "city").agg(
        F.min(F.when(discounted, F.col("net"))).alias("best_discounted"),
        F.min(F.when(~discounted, F.col("net"))).alias("best_plain"),
        F.min(F.when(discounted, F.col("base"))).alias("best_discounted_base"))
    saving = (F.col("best_plain") - F.col("best_discounted")).cast(CHANGE)
    wins = F.col("saving") > 0
    return (stats.withColumn("saving", saving)
            .withColumn("wins", wins)
            .withColumn("decisive", F.col("wins") & (F.col("best_discounted_base") >= F.col("best_plain")))
            .select(*SNAPSHOT, "city", "best_discounted", "best_plain", "saving", "wins",
                    "decisive"))


def loyalty_win_rate(values: DataFrame) -> DataFrame:
    """Over loyalty_value rows, per region and city: how often loyalty wins, how often it
    is decisive, and the mean saving when it wins."""
    return values.groupBy("region_slug", "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.count("saving").cast("bigint").alias("comparable"),
        F.count(F.when(F.col("wins"), 1)).cast("bigint").alias("wins"),
        F.count(F.when(F.col("decisive"), 1)).cast("bigint").alias("decisive"),
        F.avg(F.when(F.col("wins"), F.col("saving").cast("double"))).alias("avg_saving"))


def daily_city_min_price(kept_rows: DataFrame) -> DataFrame:
    """Per region, day and city over retained snapshots: stations, least base and net,
    and the station of the least net (ties: station, then address)."""
    return kept_rows.groupBy("region_slug", "snapshot_date", "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        F.min("base").alias("min_base"), F.min("net").alias("min_net"),
        F.min(F.struct("net", "station", "address")).alias("_c")) \
        .withColumn("cheapest_station", F.col("_c.station")).drop("_c")


def brand_price_index(kept_rows: DataFrame) -> DataFrame:
    """Per day and loyalty label ('-' without rule): rows, mean posted and net price, and
    the mean discount they imply."""
    return (kept_rows.groupBy("snapshot_date", "discount_rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.col("base").cast("double")).alias("avg_base"),
        F.avg(F.col("net").cast("double")).alias("avg_net"))
        .withColumn("avg_discount", F.col("avg_base") - F.col("avg_net")))


def price_spread_by_city(rows: DataFrame) -> DataFrame:
    """Per snapshot and city: stations, cheapest and dearest net and their spread."""
    return (rows.groupBy(*SNAPSHOT, "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        F.min("net").alias("min_net"), F.max("net").alias("max_net"))
        .withColumn("spread", (F.col("max_net") - F.col("min_net")).cast(CHANGE)))


def station_price_changes(kept_rows: DataFrame) -> DataFrame:
    """Each station's (region, station, address) least net per retained snapshot, against
    its previous appearance: prev_date, prev_net and the change."""
    per_snapshot = kept_rows.groupBy("region_slug", "station", "address", "snapshot_date",
                                     "snapshot_time").agg(F.min("net").alias("net"))
    order = Window.partitionBy("region_slug", "station", "address").orderBy(
        "snapshot_date", "snapshot_time")
    return (per_snapshot
            .withColumn("prev_date", F.lag("snapshot_date").over(order))
            .withColumn("prev_net", F.lag("net").over(order))
            .where(F.col("prev_net").isNotNull() | F.col("prev_date").isNotNull())
            .withColumn("change", (F.col("net") - F.col("prev_net")).cast(CHANGE))
            .select("region_slug", "station", "address", "snapshot_date", "snapshot_time",
                    F.col("net").cast(PRICE).alias("net"), "prev_date",
                    F.col("prev_net").cast(PRICE).alias("prev_net"), "change"))


def loyalty_savings_by_brand(kept_rows: DataFrame) -> DataFrame:
    """Per loyalty label and month, over retained snapshots: how often the label's
    discount makes a station its city's cheapest, and what that saves a driver.

    In each snapshot and city the cheapest row is the least (net, station, address,
    line_no) and the runner-up price is the least net of the other rows. The label is
    credited (``cheapest``) when that cheapest row carries it and is discounted (net <
    base). The discount *decided* it when the posted price alone would have lost, that
    is base > runner-up net; the saving is then runner-up net - net. ``groups`` counts the
    snapshot-city groups in which the label occurs at all, ``decided_share`` is decided /
    groups and ``avg_saving`` the mean saving over decided groups (null if none).
    Both windows share one partitioning by snapshot and city, the size of one city's
    stations in one published file.
    """
    group = [*SNAPSHOT, "city"]
    order = Window.partitionBy(*group).orderBy(
        "net", "station", "address", F.col("line_no").asc_nulls_last())
    ranked = (kept_rows.select(*group, "line_no", "station", "address", "base", "net",
                               "discount_rule")
              .withColumn("_rank", F.row_number().over(order))
              .withColumn("_runner_up", F.min(F.when(F.col("_rank") > 1, F.col("net")))
                          .over(Window.partitionBy(*group))))
    month = F.substring("snapshot_date", 1, 7).alias("month")
    labelled = ranked.where(F.col("discount_rule") != "-")
    presence = (labelled.select(F.col("discount_rule").alias("brand"), month, *group).distinct()
                .groupBy("brand", "month").agg(F.count(F.lit(1)).alias("groups")))
    decided = (F.col("base") > F.col("_runner_up")).alias("_decided")
    saving = (F.col("_runner_up") - F.col("net")).cast("double").alias("_saving")
    wins = (labelled.where((F.col("_rank") == 1) & (F.col("net") < F.col("base")))
            .select(F.col("discount_rule").alias("brand"), month, decided, saving)
            .groupBy("brand", "month").agg(
                F.count(F.lit(1)).alias("cheapest"),
                F.count(F.when(F.col("_decided"), 1)).alias("decided"),
                F.avg(F.when(F.col("_decided"), F.col("_saving"))).alias("avg_saving")))
    return (presence.join(wins, ["brand", "month"], "left")
            .select("brand", "month", F.col("groups").cast("bigint"),
                    F.coalesce("cheapest", F.lit(0)).cast("bigint").alias("cheapest"),
                    F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided"),
                    (F.coalesce("decided", F.lit(0)) / F.col("groups")).cast("double")
                    .alias("decided_share"),
                    F.col("avg_saving").cast("double")))


def station_price_alerts(kept_rows: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Retained appearances where a station's net price moved by at least ``threshold``
    dollars since its previous appearance, with the city's cheapest net that day.

    A station is (region_slug, station, address), compared exactly; per snapshot it has
    the least net of its rows and the least city label. direction is 'up' or 'down';
    city_min_net is the least net of the city over the day's retained rows, so an alert
    shows whether the move left the station above the cheapest option.
    """
    station = ["region_slug", "station", "address"]
    per_snapshot = kept_rows.groupBy(*station, "snapshot_date", "snapshot_time").agg(
        F.min("net").alias("net"), F.min("city").alias("city"))
    order = Window.partitionBy(*station).orderBy("snapshot_date", "snapshot_time")
    previous = F.lag(F.struct("snapshot_date", "net")).over(order)
    moves = (per_snapshot.withColumn("_prev", previous)
             .where(F.col("_prev").isNotNull())
             .withColumn("change", (F.col("net") - F.col("_prev.net")).cast(CHANGE))
             .where(F.abs(F.col("change")) >= F.lit(threshold)))
    city_min = kept_rows.groupBy("region_slug", "snapshot_date", "city").agg(
        F.min("net").alias("city_min_net"))
    return (moves.join(city_min, ["region_slug", "snapshot_date", "city"], "left")
            .select(*station, "city", "snapshot_date", "snapshot_time",
                    F.col("net").cast(PRICE).alias("net"),
                    F.col("_prev.snapshot_date").alias("prev_date"),
                    F.col("_prev.net").cast(PRICE).alias("prev_net"), "change",
                    F.when(F.col("change") > 0, "up").otherwise("down").alias("direction"),
                    F.col("city_min_net").cast(PRICE).alias("city_min_net")))


# Reference SQL (DuckDB) for tests.
CITY_REPORT_SQL = f"""
SELECT region_slug, snapshot_date, snapshot_time, city,
  row_number() OVER (PARTITION BY region_slug, snapshot_date, snapshot_time, city
                     ORDER BY net, station, address, line_no)::INTEGER AS rank,
  station, net, base, discount_rule, address
FROM ({HISTORY_IMPORT_SQL})
"""

CHEAPEST_OVERALL_SQL = f"""
SELECT region_slug, snapshot_date, snapshot_time,
  row_number() OVER (PARTITION BY region_slug, snapshot_date, snapshot_time
                     ORDER BY net, station, address, line_no)::INTEGER AS rank,
  station, net, base, discount_rule, address, city
FROM ({HISTORY_IMPORT_SQL})
"""

LOYALTY_VALUE_SQL = f"""
WITH g AS (
  SELECT region_slug, snapshot_date, snapshot_time, city,
    min(net) FILTER (WHERE net < base) AS best_discounted,
    min(net) FILTER (WHERE NOT (net < base)) AS best_plain,
    min(base) FILTER (WHERE net < base) AS best_discounted_base
  FROM ({HISTORY_IMPORT_SQL}) GROUP BY ALL)
SELECT region_slug, snapshot_date, snapshot_time, city, best_discounted, best_plain,
  CAST(best_plain - best_discounted AS DECIMAL(7,2)) AS saving,
  (best_plain - best_discounted) > 0 AS wins,
  ((best_plain - best_discounted) > 0) AND best_discounted_base >= best_plain AS decisive
FROM g
"""

LOYALTY_WIN_RATE_SQL = f"""
SELECT region_slug, city, count(*)::BIGINT AS snapshots, count(saving)::BIGINT AS comparable,
  count(*) FILTER (WHERE wins)::BIGINT AS wins, count(*) FILTER (WHERE decisive)::BIGINT AS decisive,
  avg(saving::DOUBLE) FILTER (WHERE wins) AS avg_saving
FROM ({LOYALTY_VALUE_SQL}) GROUP BY ALL
"""

DAILY_CITY_MIN_PRICE_SQL = f"""
SELECT region_slug, snapshot_date, city, count(*)::BIGINT AS stations, min(base) AS min_base,
  min(net) AS min_net, arg_min(station, (net, station, address)) AS cheapest_station
FROM ({HISTORY_COMPACTION_SQL}) GROUP BY ALL
"""

BRAND_PRICE_INDEX_SQL = f"""
SELECT snapshot_date, discount_rule, count(*)::BIGINT AS rows, avg(base::DOUBLE) AS avg_base,
  avg(net::DOUBLE) AS avg_net, avg(base::DOUBLE) - avg(net::DOUBLE) AS avg_discount
FROM ({HISTORY_COMPACTION_SQL}) GROUP BY ALL
"""

PRICE_SPREAD_BY_CITY_SQL = f"""
SELECT region_slug, snapshot_date, snapshot_time, city, count(*)::BIGINT AS stations,
  min(net) AS min_net, max(net) AS max_net, CAST(max(net) - min(net) AS DECIMAL(7,2)) AS spread
FROM ({HISTORY_IMPORT_SQL}) GROUP BY ALL
"""

STATION_PRICE_CHANGES_SQL = f"""
WITH s AS (SELECT region_slug, station, address, snapshot_date, snapshot_time, min(net) AS net
           FROM ({HISTORY_COMPACTION_SQL}) GROUP BY ALL),
l AS (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(net) OVER w AS prev_net FROM s
      WINDOW w AS (PARTITION BY region_slug, station, address ORDER BY snapshot_date, snapshot_time))
SELECT region_slug, station, address, snapshot_date, snapshot_time, net, prev_date, prev_net,
  CAST(net - prev_net AS DECIMAL(7,2)) AS change
FROM l WHERE prev_date IS NOT NULL
"""

LOYALTY_SAVINGS_BY_BRAND_SQL = f"""
WITH r AS (
  SELECT *, substr(snapshot_date, 1, 7) AS month,
    row_number() OVER (PARTITION BY region_slug, snapshot_date, snapshot_time, city
                       ORDER BY net, station, address, line_no) AS rk
  FROM ({HISTORY_COMPACTION_SQL})),
u AS (
  SELECT *, min(CASE WHEN rk > 1 THEN net END)
              OVER (PARTITION BY region_slug, snapshot_date, snapshot_time, city) AS runner_up
  FROM r),
p AS (
  SELECT discount_rule AS brand, month,
    count(DISTINCT (region_slug, snapshot_date, snapshot_time, city)) AS groups
  FROM u WHERE discount_rule <> '-' GROUP BY ALL),
w AS (
  SELECT discount_rule AS brand, month, count(*) AS cheapest,
    count(*) FILTER (WHERE base > runner_up) AS decided,
    avg((runner_up - net)::DOUBLE) FILTER (WHERE base > runner_up) AS avg_saving
  FROM u WHERE rk = 1 AND discount_rule <> '-' AND net < base GROUP BY ALL)
SELECT p.brand, p.month, p.groups::BIGINT AS groups, coalesce(w.cheapest, 0)::BIGINT AS cheapest,
  coalesce(w.decided, 0)::BIGINT AS decided,
  (coalesce(w.decided, 0) / p.groups)::DOUBLE AS decided_share, w.avg_saving::DOUBLE AS avg_saving
FROM p LEFT JOIN w USING (brand, month)
"""

STATION_PRICE_ALERTS_SQL = f"""
WITH s AS (SELECT region_slug, station, address, snapshot_date, snapshot_time, min(net) AS net,
                  min(city) AS city
           FROM ({HISTORY_COMPACTION_SQL}) GROUP BY ALL),
l AS (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(net) OVER w AS prev_net,
             row_number() OVER w AS n FROM s
      WINDOW w AS (PARTITION BY region_slug, station, address ORDER BY snapshot_date, snapshot_time)),
c AS (SELECT region_slug, snapshot_date, city, min(net) AS city_min_net
      FROM ({HISTORY_COMPACTION_SQL}) GROUP BY ALL)
SELECT l.region_slug, station, address, l.city, l.snapshot_date, snapshot_time, net, prev_date,
  prev_net, CAST(net - prev_net AS DECIMAL(7,2)) AS change,
  CASE WHEN net - prev_net > 0 THEN 'up' ELSE 'down' END AS direction, c.city_min_net
FROM l LEFT JOIN c USING (region_slug, snapshot_date, city)
WHERE n > 1 AND abs(net - prev_net) >= 0.10
"""
