"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelspark.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the least node
    of the same component.

    Every node keeps a link to the least node it has met. A round hands each node the
    least link among its neighbours, then follows that node's own link, so chains shorten
    geometrically. Each round is written as a table, which keeps the lineage one round
    long; the rounds end when nothing changes. Its joins are sort-merge joins by name, as the
    tables shrink well on disk and Spark would take them for small enough to broadcast.
    """
    pairs = edges.where("a <> b").select("a", "b")
    both = checkpoint(pairs.union(pairs.select("b", "a")).distinct())
    links = checkpoint(both.groupBy("a").agg(F.min("b").alias("least"))
                       .select(F.col("a").alias("node"), F.least("a", "least").alias("link")))
    while True:
        offers = (both.join(links.withColumnRenamed("node", "b").hint("merge"), "b")
                  .groupBy("a").agg(F.min("link").alias("offer")))
        hooked = (links.join(offers.hint("merge"), links["node"] == offers["a"])
                  .select("node", "link", F.least("link", "offer").alias("next")))
        target = links.select(F.col("node").alias("next"), F.col("link").alias("further"))
        moved = checkpoint(hooked.join(target.hint("merge"), "next", "left")
                           .select("node", "link", F.least("next", "further").alias("new")))
        links = moved.select("node", F.col("new").alias("link"))
        if moved.where("new < link").isEmpty():
            return links.withColumnRenamed("link", "component")
