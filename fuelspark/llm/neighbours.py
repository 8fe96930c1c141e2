"""Approximate nearest neighbours with a robust-pruned graph per shard.

Vectors are dealt into shards of a bounded size. In each shard a directed graph is built:
starting from random edges, every vector searches the graph for itself, and the vectors met
on the way are proposed as neighbours. Pruning goes through them from near to far and drops
those that an already chosen neighbour is clearly closer to, so few edges lead in many
directions. A query then runs a beam search in every shard, and its best results are merged.

Equal vectors are one node of the graph. Results are ranked by exact distances in double
precision; of equal vectors only the smallest ids can be among the nearest, and those travel
with the node, so a vector that is repeated any number of times costs one node.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelspark.session import checkpoint

SHARD_ROWS = 4000
QUERY_BLOCK = 20_000
DEGREE = 24
BEAM = 48
RELAX = 1.2
BATCH = 256


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, squared distances) of the ``beam`` best nodes met per query, nearest first.

    Each step expands the nearest node of every query's beam that was not expanded yet, until
    all are. edges: (nodes, degree), -1 for none; missing results are -1 at infinity.
    """
    n = len(queries)
    nodes = np.full((n, beam), -1)
    dist = np.full((n, beam), np.inf)
    done = np.ones((n, beam), dtype=bool)
    met = np.zeros((n, len(vectors)), dtype=bool)
    nodes[:, 0], done[:, 0], met[:, start] = start, False, True
    dist[:, 0] = ((queries - vectors[start]) ** 2).sum(axis=1)
    active = np.arange(n)
    while len(active):
        place = np.where(done[active], np.inf, dist[active]).argmin(axis=1)
        done[active, place] = True
        near = edges[nodes[active, place]]
        fresh = (near >= 0) & ~met[active[:, None], near]
        met[active[:, None], np.where(fresh, near, nodes[active, place][:, None])] = True
        gap = ((vectors[near] - queries[active][:, None, :]) ** 2).sum(axis=2)
        all_nodes = np.concatenate((nodes[active], np.where(fresh, near, -1)), axis=1)
        all_dist = np.concatenate((dist[active], np.where(fresh, gap, np.inf)), axis=1)
        all_done = np.concatenate((done[active], ~fresh), axis=1)
        order = np.argsort(all_dist, axis=1, kind="stable")[:, :beam]
        nodes[active] = np.take_along_axis(all_nodes, order, axis=1)
        dist[active] = np.take_along_axis(all_dist, order, axis=1)
        done[active] = np.take_along_axis(all_done, order, axis=1)
        active = active[~done[active].all(axis=1)]
    return nodes, dist


def prune(vectors: np.ndarray, node: int, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours: the nearest one is kept, and whatever is more than
    ``relax`` times closer to it than to the node is dropped; then the next."""
    proposed = np.unique(proposed[(proposed >= 0) & (proposed != node)])
    dist = ((vectors[proposed] - vectors[node]) ** 2).sum(axis=1)
    order = np.argsort(dist, kind="stable")
    proposed, dist = proposed[order], dist[order]
    between = ((vectors[proposed][:, None, :] - vectors[proposed][None, :, :]) ** 2).sum(axis=2)
    left, kept = np.ones(len(proposed), dtype=bool), []
    for i in range(len(proposed)):
        if left[i]:
            kept.append(proposed[i])
            if len(kept) == degree:
                break
            left &= relax ** 2 * between[i] > dist
    return np.array(kept, dtype=np.int64)


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX,
                seed: int = 3) -> tuple[np.ndarray, int]:
    """(edges, start node) of a robust-pruned graph over distinct vectors."""
    n = len(vectors)
    rng = np.random.default_rng(seed)
    edges = np.full((n, degree), -1)
    if n > 1:
        edges[:, :min(degree, 8)] = rng.integers(0, n, (n, min(degree, 8)))
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())

    def connect(node, near):
        chosen = prune(vectors, node, near, degree, relax)
        edges[node] = -1
        edges[node, :len(chosen)] = chosen
        return chosen

    order = rng.permutation(n)
    for first in range(0, n, BATCH):
        batch = order[first:first + BATCH]
        found, _ = beam_search(vectors, edges, vectors[batch], start, beam)
        back: dict[int, list[int]] = {}
        for node, near in zip(batch, found):
            for other in connect(node, np.concatenate((near, edges[node]))):
                back.setdefault(int(other), []).append(int(node))
        for node, more in back.items():
            free = np.flatnonzero(edges[node] < 0)
            new = [m for m in more if m not in edges[node]]
            if len(new) <= len(free):
                edges[node, free[:len(new)]] = new
            else:
                connect(node, np.concatenate((edges[node], new)))
    return edges, start


def _usable(vectors: DataFrame) -> DataFrame:
    """(id, vector) without vectors that are null, empty, zero, or not finite throughout."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()
                      & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each row of ``queries``
    (same columns), other than the row with the query's own id.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero or not finite take
    no part, only vectors of equal length are compared, and repeated rows count once.
    """
    same = Window.partitionBy("vector").orderBy("id")
    nodes = (_usable(vectors).distinct().withColumn("nth", F.row_number().over(same))
             .where(F.col("nth") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    nodes = checkpoint(nodes.withColumn("length", F.size("vector")))
    sizes = checkpoint(nodes.groupBy("length").agg(F.ceil(F.count("*") / shard_rows).alias("shards")))
    dealt = nodes.join(sizes, "length").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda ids: ids.map(lambda i: i[0]), ignore_index=True)
        edges, start = build_graph(np.stack(rows["vector"]))
        return rows.assign(node=np.arange(len(rows)), edges=list(edges), start=start)

    graph = checkpoint(dealt.select("length", "shard", "vector", "ids").groupBy("length", "shard").applyInPandas(
        build, "length int, shard long, vector array<double>, ids array<long>, node long, "
               "edges array<long>, start long"))

    asked = _usable(queries).distinct().withColumn("length", F.size("vector"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).join(sizes, "length")
             .withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1)")))
             .select("length", "shard", "block", "id", "vector"))
    copies = graph.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(wanted):
            part = part.sort_values("node", ignore_index=True)
            points, edges, ids = np.stack(part["vector"]), np.stack(part["edges"]), part["ids"].tolist()
            for first in range(0, len(wanted), BATCH):
                some = wanted.iloc[first:first + BATCH]
                met, dist = beam_search(points, edges, np.stack(some["vector"]), int(part["start"][0]),
                                        max(BEAM, 4 * k))
                for query, near, gaps in zip(some["id"], met, dist):
                    rows = sorted((math.sqrt(gap), i) for node, gap in zip(near, gaps) if node >= 0
                                  for i in ids[node] if i != query)[:k]
                    found += [(query, i, score) for score, i in rows]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["length", "shard", "block"]
    found = copies.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
