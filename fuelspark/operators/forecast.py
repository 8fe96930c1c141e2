"""Forecasts of each city's next daily cheapest price.

The cheapest price of a day is noisy: one misread or missing station moves it. So besides
today's price, the averages over the last few days are candidates, and blends of both. Each
day uses the candidate that has been closest so far, over all cities and only over forecasts
whose outcome was known by that day. Today's price is used until another one is better.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelspark.session import checkpoint

SPANS = [2, 3, 5, 8, 14, 30]  # days averaged, today included


def city_price_forecast(daily: DataFrame) -> DataFrame:
    """``daily`` (region_slug, city, snapshot_date, min_net) with a forecast of the city's next
    min_net, and next_min_net, the value that followed (null on the last day).

    A forecast rests on days up to its own only, so later days never change it.
    """
    city = Window.partitionBy("region_slug", "city").orderBy("snapshot_date")
    today = F.col("min_net").cast("double")
    means = [F.avg(today).over(city.rowsBetween(1 - span, 0)) for span in SPANS]
    candidates = F.array(today, *means, *[(today + mean) / 2 for mean in means])
    rows = checkpoint(daily.select(
        "region_slug", "city", "snapshot_date", "min_net", candidates.alias("candidates"),
        F.lead("min_net").over(city).alias("next_min_net"),
        F.lead("snapshot_date").over(city).alias("next_date")))

    # One small row per day: the summed errors of every candidate, known once the day is over.
    count = 1 + 2 * len(SPANS)
    errors = [F.coalesce(F.sum(F.abs(F.get("candidates", F.lit(i)) - F.col("next_min_net"))), F.lit(0.0)).alias(f"e{i}")
              for i in range(count)]
    known = rows.where("next_date IS NOT NULL").groupBy(F.col("next_date").alias("snapshot_date")).agg(*errors)
    so_far = Window.partitionBy(F.lit(0)).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = (rows.select("snapshot_date").distinct().join(known, "snapshot_date", "left")
              .select("snapshot_date", *[F.coalesce(F.sum(f"e{i}").over(so_far), F.lit(0.0)).alias(f"e{i}")
                                         for i in range(count)]))
    best = reduce(F.least, [F.struct(F.col(f"e{i}").alias("error"), F.lit(i).alias("i")) for i in range(count)])
    return rows.join(totals.select("snapshot_date", best["i"].alias("best")), "snapshot_date").select(
        "region_slug", "city", "snapshot_date", "min_net",
        F.get("candidates", F.col("best")).alias("forecast"), "next_min_net")
