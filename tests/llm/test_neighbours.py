"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np

from fuelspark.llm.neighbours import nearest


def brute_force(rows, query, k):
    """(distance, id) of the k nearest; rows: (id, vector)."""
    vector = np.array(dict(rows)[query])
    return sorted((float(np.sqrt(((np.array(v) - vector) ** 2).sum())), i) for i, v in rows if i != query)[:k]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 16))
    points = centers[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 16))
    points[100:140] = points[100]  # one vector many times
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16),
           (2004, [1.0, 2.0]), (2005, []), (None, [1.0] * 16), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for row in nearest(table, table.where("vec_id % 20 = 0"), 10, shard_rows=300).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, got in found.items():
        want = brute_force(rows, query, 10)
        assert [r for r, *_ in sorted(got)] == list(range(1, 11))
        distances = dict((i, d) for d, i in brute_force(rows, query, 900))
        assert all(abs(distances[i] - score) < 1e-12 for _, i, score in got)
        hits += len({i for _, i in want} & {i for _, i, _ in got})
    assert hits >= 0.95 * 10 * len(found)
    assert [i for _, i, _ in sorted(found[100])] == list(range(101, 111))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [5.0])], "vec_id long, embedding array<double>")
    rows = nearest(table, table, 10).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in rows) == [(1, 1, 2), (2, 1, 1)]
    assert nearest(table.limit(0), table, 10).collect() == []


def test_ties_between_different_vectors_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    points = np.unique(rng.integers(0, 2, (44, 8)), axis=0).astype(float)
    rows = [(int(i), p.tolist()) for i, p in zip(rng.permutation(len(points)), points) if p.any()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest(vectors, vectors, 3).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.score, row.vec_id))
    assert found == {i: brute_force(rows, i, 3) for i, _ in rows}
