"""Mixing: targets against a plain loop, and drawn words near them."""

from __future__ import annotations

import os
from collections import defaultdict

from fuelspark.llm import mixing
from fuelspark.llm.queries import mixed_sources


def plain_targets(sizes, weights=(5, 2, 1), limit=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), sum(sizes.values())
    while True:
        level = rest / max(1, sum(weight[s] for s in free))
        over = {s for s in free if level * weight[s] > limit * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = limit * sizes[s]
            rest -= target[s]
        free -= over


def test_targets_match_a_plain_loop(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 1000, None: 5, "É": 70, "z": 0}, {"x": 5}, {None: 0}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        want = plain_targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in sizes)


def test_taken_words_come_near_their_targets(spark, data_dir):
    rows = mixed_sources(spark, os.path.join(data_dir, "sf0.01")).collect()
    groups = defaultdict(list)
    for row in rows:
        assert row.taken <= 3 * row.size
        groups[row.target, row.source_size].append(row)
    assert len(rows) == 1000
    for (target, size), members in groups.items():
        assert abs(sum(r.taken for r in members) - target) < 0.01 * size


def test_odd_rows_and_repeatable_mix(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", None][i % 3], 1) for i in range(300)]
    rows += [(7, "w", "a", 1)] * 5 + [(None, None, "a", 1), (None, "", None, 1), (900, "w " * 30_000, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = [tuple(r) for r in mixing.mixed_documents(docs).collect()]
    again = [tuple(r) for r in mixing.mixed_documents(docs.repartition(7)).collect()]
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and set(mixed) <= set(rows)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).collect() == []


def test_every_draw_reaches_one_shard_and_shards_are_even(spark):
    draws = spark.range(1000).selectExpr("'s' source", "id div 3 block", "id % 3 draw")
    counts = {r["shard"]: r["count"] for r in mixing._split(draws, 4, 1).groupBy("shard").count().collect()}
    assert sum(counts.values()) == 1000 and set(counts) == set(range(16))
    assert max(counts.values()) - min(counts.values()) <= 1
