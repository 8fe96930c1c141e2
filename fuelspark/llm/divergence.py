"""How far the sources of each language differ in their words.

Terms are counted per language and source; a language keeps the terms that enough of its
documents hold. Each source, and each language as a whole, gives every kept term a smoothed
share in parts per billion, so that terms it never uses have one too. Two sources differ by
the sum of (p - q)^2 / (p + q) over all kept terms. All arithmetic is exact.

The sum is worked out by *pair tasks*: the kept terms of a language are dealt into buckets
of bounded size, each source has one sorted array of (term number, count) per bucket, and the
two arrays of each pair are merged where the bucket lies. A galloping intersection finds the terms both use;
what is left over is used by one side only, and the rest of the bucket by neither, which
all have the same price. So the work follows the terms in use, not the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelspark.session import checkpoint

BILLION = 1_000_000_000
BUCKET_TERMS = 10_000
HELD_TERMS = 600_000  # distinct terms a task holds before it hands its counts on
# Letters (any byte outside ASCII counts as one) in lower case; everything else cuts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text in order: runs of letters and non-ASCII signs, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, held): occurrences of each term and the documents holding it,
    in partial counts per task.

    Null languages, sources and texts count as empty strings.
    """
    def count(batches):
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def hand_on():
            for (lang, source), (n, held) in found.items():
                names = list(n)
                for first in range(0, len(names), 100_000):
                    part = names[first:first + 100_000]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(part)), "source": pa.array([source] * len(part)),
                        "term": pa.array(part, pa.binary()).cast(pa.string()),
                        "n": pa.array([n[t] for t in part], pa.int64()),
                        "held": pa.array([held[t] for t in part], pa.int64())})
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                n, held = found.setdefault((lang, source), (Counter(), Counter()))
                words = terms(text)
                n.update(words)
                held.update(set(words))
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from hand_on()
        yield from hand_on()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return rows.mapInArrow(count, "lang string, source string, term string, n long, held long")


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, n, sources) of the terms that ``min_docs`` documents of their language
    hold; ``sources`` lists (source, n) and n counts them all."""
    dealt = counts.repartition("lang", "term")  # serves both groupings
    return (dealt.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("held").alias("held"),
                                         F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("held") >= min_docs).drop("held"))


def _by_source(kept: DataFrame) -> DataFrame:
    """``kept`` with one row per source of a term; n counts the source, lang_n the language."""
    return (kept.withColumnRenamed("n", "lang_n").withColumn("s", F.explode("sources"))
            .drop("sources").select("*", "s.source", "s.n").drop("s"))


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), by long division in three steps so
    that no product leaves 64 bits."""
    rest, whole = np.asarray(count, dtype=np.int64) + 2, total + 2 * terms
    out = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)) of shares in parts per billion."""
    return (p - q) * (p - q) // (p + q)


def gallop(few: np.ndarray, many: np.ndarray, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both sorted arrays of the values they share.

    Goes through ``few`` block by block: steps of doubling length find where the block ends
    in ``many``, and only that stretch is searched.
    """
    here, there, low = [], [], 0
    for first in range(0, len(few), block):
        part, step = few[first:first + block], block
        while low + step < len(many) and many[low + step] <= part[-1]:
            step *= 2
        window = many[low:low + step + 1]
        at = np.searchsorted(window, part)
        hit = np.flatnonzero(at < len(window))
        hit = hit[window[at[hit]] == part[hit]]
        here.append(hit + first)
        there.append(at[hit] + low)
        low += int(at[-1])
    if not here:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(here), np.concatenate(there)


def merged_price(a: tuple, b: tuple, vocabulary: int, size: int) -> int:
    """The summed price of one bucket of ``size`` terms between two sources, each given as
    (term numbers, counts, total count); ``vocabulary`` counts the language's kept terms."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (ids_a, n_a, total_a), (ids_b, n_b, total_b) = a, b
    at_a, at_b = gallop(ids_a, ids_b)
    p, q = share(n_a, total_a, vocabulary), share(n_b, total_b, vocabulary)
    p0, q0 = share(np.zeros(1), total_a, vocabulary), share(np.zeros(1), total_b, vocabulary)
    absent = size - len(ids_a) - len(ids_b) + len(at_a)
    return int(price(p[at_a], q[at_b]).sum() + price(np.delete(p, at_a), q0).sum()
               + price(p0, np.delete(q, at_b)).sum() + absent * price(p0, q0)[0])


def _pair_tasks(rows: pa.Table) -> pa.Table:
    """The price of every pair of sources in one bucket; each source's array comes once."""
    def side(cell, total):
        if not cell.is_valid:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), total
        return cell.values.field("id").to_numpy(), cell.values.field("n").to_numpy(), total

    rows = rows.sort_by("source").combine_chunks()
    names = rows.column("source").to_pylist()
    sides = [side(cell, total) for cell, total in zip(rows.column("terms"), rows.column("total").to_pylist())]
    vocabulary, size = rows.column("vocabulary")[0].as_py(), rows.column("size")[0].as_py()
    pairs = list(combinations(range(len(names)), 2))
    return pa.table({
        "lang": pa.array([rows.column("lang")[0].as_py()] * len(pairs), pa.string()),
        "a": pa.array([names[i] for i, _ in pairs], pa.string()),
        "b": pa.array([names[j] for _, j in pairs], pa.string()),
        "value": pa.array([merged_price(sides[i], sides[j], vocabulary, size) for i, j in pairs], pa.int64())})


def _ranked(rows: DataFrame, top: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top) if top else ranked


def pair_divergence(groups: DataFrame, kept: DataFrame, bucket_terms: int = BUCKET_TERMS) -> DataFrame:
    """(lang, source, item, value, rank): every other source of the language by divergence.

    ``groups`` has every (lang, source), with or without kept terms.
    """
    languages = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    buckets = (languages.agg(F.max("vocabulary")).first()[0] or 0) // bucket_terms + 1
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets))
    order = Window.partitionBy("lang", "bucket").orderBy("term")
    numbered = kept.withColumn("bucket", bucket).withColumn("id", F.row_number().over(order).cast("long"))
    sizes = kept.groupBy("lang", bucket.alias("bucket")).agg(F.count("*").alias("size"))
    arrays = checkpoint(_by_source(numbered).groupBy("lang", "source", "bucket").agg(
        F.sum("n").alias("part"), F.sort_array(F.collect_list(F.struct("id", "n"))).alias("terms")))
    totals = arrays.groupBy("lang", "source").agg(F.sum("part").alias("total"))
    sides = checkpoint(groups.join(totals, ["lang", "source"], "left").join(sizes, "lang")
                       .join(languages, "lang").join(arrays.drop("part"), ["lang", "source", "bucket"], "left")
                       .withColumn("total", F.coalesce("total", F.lit(0))))
    priced = (sides.groupBy("lang", "bucket").applyInArrow(_pair_tasks, "lang string, a string, b string, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = groups.select("lang", F.col("source").alias("a")).join(
        groups.select("lang", F.col("source").alias("b")), "lang").where("a < b")
    summed = checkpoint(pairs.join(priced, ["lang", "a", "b"], "left")
                        .withColumn("value", F.coalesce("value", F.lit(0))))
    both = summed.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(
        summed.select("lang", "b", "a", "value"))
    return _ranked(both)


def _share(count: str, total: str) -> Column:
    """The share of ``share``, for columns; decimals keep the products exact."""
    return F.expr(f"1 + ({BILLION} * CAST({count} + 2 AS DECIMAL(28,0))) DIV ({total} + 2 * vocabulary)")


def telling_terms(kept: DataFrame, top: int = 10) -> DataFrame:
    """(lang, source, item, value, rank): the terms a source uses far more than its language."""
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("lang_total"))
    used = _by_source(kept)
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    shares = (used.join(totals.join(of_lang, "lang"), ["lang", "source"])
              .withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}).where("p > q"))
    return _ranked(shares.select("lang", "source", F.col("term").alias("item"),
                                 F.expr("(p - q) * (p - q) DIV (p + q)").alias("value")), top)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """One row (lang, source, part, item, value, rank) per finding over ``docs`` (text, lang,
    source), ranked from 1 by descending value, ties by item.

    Part ``pair`` ranks all other sources of the language by how far their words differ, 0
    if the language keeps no terms. Part ``term`` gives at most ``top`` terms that the source
    uses more than its language does. Null languages, sources and texts count as empty
    strings, repeated rows count each, other columns are ignored, and an empty table gives
    no rows.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = checkpoint(docs.select(*names).distinct())
    kept = checkpoint(kept_terms(term_counts(docs), min_docs))
    columns = ("lang", "source", "part", "item", "value", "rank")
    pairs = pair_divergence(groups, kept).withColumn("part", F.lit("pair"))
    return pairs.select(*columns).union(
        telling_terms(kept, top).withColumn("part", F.lit("term")).select(*columns))
