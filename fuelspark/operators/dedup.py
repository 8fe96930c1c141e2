"""First-seen deduplication and other pick-one-row-per-key helpers.

They are aggregations of a struct rather than ranking windows: Spark combines rows per
key before the shuffle, so a key holding a large share of all rows is reduced on the map
side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_min(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple (ascending, nulls first
    within each field). Make the order total for a deterministic pick."""
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*others).alias("_row"))
    return (df.groupBy(*keys).agg(F.min(ranked).alias("_m"))
            .select(*keys, *[F.col("_m._row")[c].alias(c) for c in others]))


def dedup_first(df: DataFrame, snapshot: list[str] | None = None,
                order: list[str] | None = None) -> DataFrame:
    """Keep the first-seen row per snapshot, station and address, even if a later one is
    cheaper. Names compare exactly; the address holds the searched ZIP, so one station
    found under two ZIPs stays twice. Applying it twice changes nothing."""
    snapshot = snapshot or ["region_name", "snapshot_ts"]
    order = order or ["zip_pos", "node_pos"]
    return pick_min(df, snapshot + ["station", "address"], [F.col(c) for c in order])
