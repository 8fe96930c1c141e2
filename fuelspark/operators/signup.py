"""Which loyalty programs to join in a region, in which order.

A driver pays the net price where they have joined the row's program, else the posted one,
and fills up at the city's cheapest station each day. The history is first reduced to one row
per region, day and city with each program's least posted and net price. Every step then is
one aggregate over those rows: what would each program save on top of those already joined?
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelspark.operators.pricing import NO_RULE
from fuelspark.session import checkpoint


def _least(joined: Column) -> Column:
    """The least price of a row's offers for a driver who has joined these programs."""
    return F.array_min(F.transform("offers", lambda o: F.when(
        F.array_contains(joined, o["program"]), o["net"]).otherwise(o["base"])))


def signup_order(kept_rows: DataFrame) -> DataFrame:
    """One row per region and step: the program whose joining lowers the mean of the city's
    daily cheapest prices most (ties by name), with the cost in dollars before and after.

    Ends when no further program lowers the cost. Costs are sums of exact prices.
    """
    offers = (kept_rows.groupBy("region_slug", "snapshot_date", "city", F.col("discount_rule").alias("program"))
              .agg(F.min("base").alias("base"), F.min("net").alias("net")))
    days = checkpoint(offers.groupBy("region_slug", "snapshot_date", "city").agg(
        F.collect_list(F.struct("program", "base", "net")).alias("offers")))
    none = F.array().cast("array<string>")
    costs = days.groupBy("region_slug").agg(F.sum(_least(none)).alias("cost"), F.count("*").alias("days"))
    state = checkpoint(costs.withColumn("joined", none))
    steps = []
    while True:
        open_to = F.filter("offers", lambda o: (o["program"] != NO_RULE)
                           & ~F.array_contains("joined", o["program"]))
        saved = (days.join(state.select("region_slug", "joined"), "region_slug")
                 .withColumn("program", F.explode(F.transform(open_to, lambda o: o["program"])))
                 .withColumn("saved", _least(F.col("joined")) - _least(F.array_append("joined", F.col("program"))))
                 .groupBy("region_slug", "program").agg(F.sum("saved").alias("saved")).where("saved > 0"))
        best = saved.groupBy("region_slug").agg(F.min(F.struct(-F.col("saved"), "program")).alias("b"))
        step = checkpoint(best.join(state, "region_slug").select(
            "region_slug", F.lit(len(steps) + 1).alias("step"), F.col("b.program").alias("discount_rule"),
            F.col("cost").alias("before"), (F.col("cost") + F.col("b.col1")).alias("after"), "days",
            F.array_append("joined", F.col("b.program")).alias("joined")))
        steps.append(step)
        if step.isEmpty():
            break
        state = step.select("region_slug", F.col("after").alias("cost"), "days", "joined")
    found = steps[0]
    for step in steps[1:]:
        found = found.unionByName(step)

    def dollars(total: Column) -> Column:
        return total.cast("double") / F.col("days")

    return found.select("region_slug", "step", "discount_rule", dollars(F.col("before")).alias("cost_before"),
                        dollars(F.col("after")).alias("cost_after"),
                        dollars(F.col("before") - F.col("after")).alias("saving"))
