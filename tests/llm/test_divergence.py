"""Source divergence against a plain count of the whole definition."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np

from fuelspark.llm import divergence, queries

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(docs, min_docs=10, top=10):
    """docs: (text, lang, source); the same rows by plain loops over all terms."""
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        groups.add((lang, source))
        counts[lang, source].update(words)
        counts[lang].update(words)
        held[lang].update(set(words))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(key):
            total = sum(counts[key][t] for t in kept)
            return {t: 1 + 10**9 * (counts[key][t] + 2) // (total + 2 * len(kept)) for t in kept}

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        own, whole = shares((lang, source)), shares(lang)
        pairs = []
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                theirs = shares((lang, other))
                pairs.append((-sum(value(own[t], theirs[t]) for t in kept), other.encode(), other))
        found = [(-value(own[t], whole[t]), t.encode(), t) for t in kept
                 if counts[lang, source][t] and own[t] > whole[t]]
        for part, rows in (("pair", sorted(pairs)), ("term", sorted(found)[:top])):
            out |= {(lang, source, part, item, -v, i) for i, (v, _, item) in enumerate(rows, 1)}
    return out


def made_up_docs():
    rng, words = random.Random(8), [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Été", "漢字", "ÉTÉ", "ZE"]
    docs = []
    for i in range(600):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "a", "b", "c", "", None, "é"])
        start = 40 * (sum(map(ord, source or "")) % 5)
        docs.append((" ".join(rng.choice(words[start:]) for _ in range(rng.randrange(40))) + "|x-1_Y", lang, source))
    docs += [(None, "en", "silent"), ("", "de", "a"), ("only here", "de", "b"), ("?!", "xx", "alone")]
    return docs + docs[:5]


def test_every_row_equals_the_plain_count(spark, scratch):
    docs = made_up_docs()
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int")
    table.repartition(4).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = [tuple(r) for r in queries.source_divergence(spark, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(docs)
    assert divergence.source_divergence(table.limit(0)).collect() == []


def test_small_buckets_change_nothing(spark):
    table = spark.createDataFrame(made_up_docs(), "text string, lang string, source string")
    kept = divergence.kept_terms(divergence.term_counts(table.na.fill("")), 10).persist()
    groups = table.na.fill("").select("lang", "source").distinct()
    rows = [sorted(map(tuple, divergence.pair_divergence(groups, kept, size).collect())) for size in (20, 50_000)]
    assert rows[0] == rows[1] and rows[0]


def test_galloping_finds_all_shared_values():
    rng = np.random.default_rng(1)
    for few, many in ((0, 5), (5, 0), (1, 9000), (700, 9000), (3000, 3000)):
        a, b = (np.sort(rng.choice(20_000, n, replace=False)) for n in (few, many))
        at_a, at_b = divergence.gallop(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_shares_stay_exact_for_large_counts():
    count, total, terms = 987_654_321_012_345, 1_987_654_321_012_345, 77
    expected = 1 + 10**9 * (count + 2) // (total + 2 * terms)
    assert divergence.share(np.array([count]), total, terms).tolist() == [expected]
