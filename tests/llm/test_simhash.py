"""SimHash near-duplicates against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash

from fuelspark.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, words=3):
    tokens = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(tokens[i:i + words]) for i in range(len(tokens) - words + 1)]
    shingles = shingles or ([" ".join(tokens)] if tokens else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """prints: (id, fingerprint); the least id reachable from each row."""
    parent = list(range(len(prints)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if bin(a ^ b).count("1") <= max_bits:
                parent[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(prints):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return [least[find(i)] for i in range(len(prints))]


def made_up_texts():
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 60, 400])))
            for _ in range(25)]
    near = [t.replace("w1", "W1", 2) + rng.choice(["", " end", " more"]) for t in base * 4]
    odd = [None, "", "  \n\t", "one", "ONE", "one two", "Été là déjà vu\x0bencore", "a " * 5000]
    return base + near + odd + ["one", ""]


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fp string").repartition(5)
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    want = dict(zip(range(len(texts)), plain_components(prints, 2)))
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == dict(prints)
    assert {r.doc_id: r.component_id for r in got} == want

    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want.values()))
    assert all(r.text == texts[r.doc_id] and r.fp == "x" for r in kept)


def test_links_connect_the_same_groups_in_crowded_cells(spark):
    rng = random.Random(9)
    centers = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
              for c in centers for _ in range(120)}
    values |= {rng.getrandbits(64) for _ in range(60)} | {0, 1, 3, (1 << 64) - 1}
    ordered = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in ordered], "fp long")
    for max_bits in (2, 4):
        want = plain_components([(v, v % (1 << 64)) for v in ordered], max_bits)
        for crowded in (1, 8, 10_000):
            links = [(r.a, r.b) for r in
                     simhash.close_fingerprints(prints, max_bits, crowded).collect()]
            assert all(bin((a ^ b) % (1 << 64)).count("1") <= max_bits for a, b in links)
            found = {v: v for v in ordered}
            for _ in range(len(ordered)):
                before = dict(found)
                for a, b in links:
                    found[a] = found[b] = min(found[a], found[b])
                if found == before:
                    break
            assert [found[v] for v in ordered] == want


def test_cells_are_never_broadcast(spark, monkeypatch, capsys):
    plans = []

    def keep(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return df

    monkeypatch.setattr(simhash, "checkpoint", keep)
    keep(simhash.close_fingerprints(spark.range(100).selectExpr("id AS fp")))
    assert len(plans) == 2
    assert all("SortMergeJoin" in plan and "BroadcastHashJoin" not in plan for plan in plans)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == {(None, 7): 2, (7, 7): 2, (None, None): 1}
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "x y z"), (7, "a b c d")]
