"""Sharding: the curve's neighbours, even shards, gapless slots and narrow ranges."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from fuelspark.llm.sharding import hilbert_place, shard_documents


def test_curve_visits_every_cell_and_moves_one_step_at_a_time():
    for dims, bits in ((2, 1), (2, 4), (3, 3), (4, 2)):
        cells = {hilbert_place(cell, bits): cell for cell in product(range(1 << bits), repeat=dims)}
        assert sorted(cells) == list(range(1 << dims * bits))
        for i in range(len(cells) - 1):
            assert sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1


def test_shards_hold_every_row_once(spark, scratch):
    rows = [(i % 250, f"t{i % 50}", "en" if i % 3 else None, i) for i in range(500)]
    rows += [(1, "same", "de", 0)] * 200 + [(None, None, None, None), (3, "", "fr", 1), (4, "x" * 200_000, "fr", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, slot int")
    found = shard_documents(docs, os.path.join(scratch, "a"), [F.col("lang"), F.length("text").cast("long")]).collect()
    assert sorted(str((r.doc_id, r.text, r.lang)) for r in found) == sorted(str(r[:3]) for r in rows)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(40))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    empty = shard_documents(docs.limit(0), os.path.join(scratch, "b"), [F.col("lang")])
    assert empty.collect() == []


def test_shards_cover_narrow_ranges(spark, data_dir, scratch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    axes = [F.col("lang"), F.col("source"), F.length("text").cast("long")]
    rows = shard_documents(docs, os.path.join(scratch, "c"), axes)
    seen = rows.groupBy("shard").agg(F.countDistinct("lang").alias("langs"), F.countDistinct("source").alias("sources"))
    langs, sources = seen.agg(F.avg("langs"), F.avg("sources")).first()
    assert langs < 2.5 and sources < 12
