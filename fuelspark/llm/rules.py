"""Quality rules: repetition and length counts, and n-gram perplexity within bands.

The language model is a modified Kneser-Ney model over the bytes of the text in UTF-8, with
A-Z read as a-z, all digits as one and all white space as one. Every other character of any
script counts as itself. An n-gram of order 4 is a 32-bit number, and few of them occur in
UTF-8: the model's size is bounded by the characters in use, not by the corpus, and it can be
shared with every executor. Spark counts the n-grams of all documents; each order is kept as a
sorted array of n-gram codes with the probability beside each code, and a second array for the
weight of unseen continuations.

A document's perplexity is compared with its own language: documents far below the lower
quartile (boilerplate, loops) or far above the upper one (noise) are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.llm.text_arrays import (
    code_points, hash_runs, is_space, mix, owners, runs, slabs,
)
from fuelspark.session import checkpoint

ORDER = 4
BITS = 8
WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
SPREAD = 2.0
LEAST_WIDTH = 0.02
NOISE = 1.5  # of one character's log probability, about


def _classes() -> np.ndarray:
    """The class of every byte: 0 is white space."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[48:58] = 48
    table[[32, *range(9, 14)]] = 0
    table[0] = 32
    return table


def gram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(codes, starts): the n-gram ending at each byte; texts begin after white space."""
    parts = [text.encode("utf-8", "surrogatepass") + b"\n" for text in texts]
    starts = np.concatenate(([0], np.cumsum([len(part) for part in parts], dtype=np.int64)))
    classes = _classes()[np.frombuffer(b"".join(parts), dtype=np.uint8)]
    grams = classes.copy()
    position = np.arange(len(classes)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, ORDER):
        grams[back:] |= np.where(position[back:] >= back, classes[:-back], 0) << np.uint32(BITS * back)
    return grams, starts


def count_grams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(sorted codes, counts) of the n-grams of all texts."""
    def count(batches):
        codes, counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for _, part in slabs(batch.column("text").to_pylist()):
                new, times = np.unique(gram_codes(part)[0], return_counts=True)
                codes, place = np.unique(np.concatenate((codes, new)), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate((counts, times))).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"code": pa.array(codes.astype(np.int32)), "n": pa.array(counts)})

    table = (docs.where("text IS NOT NULL").select("text").mapInArrow(count, "code int, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    codes, counts = table.column("code").to_numpy().astype(np.uint32), table.column("n").to_numpy()
    order = np.argsort(codes)
    return codes[order], counts[order]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, and 3 or more."""
    n = np.array([max(1, (counts == i).sum()) for i in range(1, 5)], dtype=float)
    share = n[0] / (n[0] + 2 * n[1])
    found = [i + 1 - (i + 2) * share * n[i + 1] / n[i] for i in range(3)]
    return np.array([0.0, *(np.clip(d, 0.05, i + 0.95) for i, d in enumerate(found))])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The model by order, lowest first: (codes, log probability, contexts, log weight of
    what the context has not seen). All arrays are sorted by their codes.

    The highest order uses counts; lower orders count the different bytes that precede
    an n-gram. The lowest order is mixed with equal chances for all classes.
    """
    levels = [(codes, counts)]
    for order in range(ORDER - 1, 0, -1):
        levels.insert(0, np.unique(levels[0][0] & np.uint32((1 << BITS * order) - 1), return_counts=True))
    model, lower = [], None
    for order, (grams, seen) in enumerate(levels, 1):
        off = _discounts(seen)[np.minimum(seen, 3)]
        contexts, place = np.unique(grams >> np.uint32(BITS), return_inverse=True)
        total = np.bincount(place, weights=seen)
        weight = np.bincount(place, weights=off) / total
        if lower is None:
            below = np.full(len(grams), 1 / (1 << BITS))
        else:
            shorter = grams & np.uint32((1 << BITS * (order - 1)) - 1)
            below = np.exp(lower[1][np.searchsorted(lower[0], shorter)])
        chance = (seen - off) / total[place] + weight[place] * below
        lower = (grams, np.log(chance).astype(np.float32), contexts, np.log(weight).astype(np.float32))
        model.append(lower)
    return model


def log_chances(model: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> np.ndarray:
    """Log probability of the last byte of each n-gram given those before it."""
    out, unseen = np.zeros(len(grams), dtype=np.float32), np.arange(len(grams))
    for order in range(ORDER, 0, -1):
        codes, chance, contexts, weight = model[order - 1]
        mine = grams[unseen] & np.uint32((1 << BITS * order) - 1)
        at = np.minimum(np.searchsorted(codes, mine), len(codes) - 1)
        seen = codes[at] == mine
        out[unseen[seen]] += chance[at[seen]]
        unseen, mine = unseen[~seen], mine[~seen] >> np.uint32(BITS)
        at = np.minimum(np.searchsorted(contexts, mine), len(contexts) - 1)
        out[unseen] += np.where(contexts[at] == mine, weight[at], 0.0)
    out[unseen] -= np.log(1 << BITS)
    return out


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    running = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return running[starts[1:]] - running[starts[:-1]]


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def repeated_words(words: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Words of each text that lie in a window of five words found twice or more in it."""
    if len(words) < WINDOW:
        return np.zeros(texts, dtype=np.int64)
    at = np.flatnonzero(text[WINDOW - 1:] == text[:1 - WINDOW])
    window = text[at].astype(np.uint64)
    for i in range(WINDOW):
        window = mix(window * np.uint64(31) + words[at + i])
    order = np.argsort(window)
    equal = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + WINDOW] -= 1
    return np.bincount(text[np.cumsum(edges)[:-1] > 0], minlength=texts)


def measure(model: list[tuple[np.ndarray, ...]], texts: list[str]) -> dict[str, np.ndarray]:
    """Counts and perplexity of each text."""
    parts = []
    for _, part in slabs(texts):
        codes, starts = code_points(part)
        first, last = runs(~is_space(codes))
        text = owners(first, starts)
        n = len(part)
        symbol = np.isin(codes, np.array([ord(s) for s in SYMBOLS], dtype=np.uint32))
        grams, ends = gram_codes(part)
        surprise = -_sums(log_chances(model, grams), ends)
        parts.append({
            "n_words": np.bincount(text, minlength=n),
            "word_chars": np.bincount(text, weights=last - first, minlength=n).astype(np.int64),
            "n_symbols": _sums(symbol, starts).astype(np.int64),
            "n_dup_lines": np.array([duplicate_lines(t) for t in part], dtype=np.int64),
            "n_repeat_words": repeated_words(hash_runs(codes, first, last), text, n),
            "perplexity": np.exp(surprise / np.diff(starts))})
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judged_documents(spark: SparkSession, docs: DataFrame, spread: float = SPREAD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): doc_id, the counts, base_failed,
    perplexity, and kept.

    base_failed: under 10 words, or over a fifth of the words in repeated windows. Other
    documents are kept if the logarithm of their perplexity lies at most ``spread`` widths
    outside the quartiles of their language. The width is the distance of the quartiles plus
    the noise of a mean over so few characters. Null is a language like any other.
    Null texts count as empty, repeated rows are judged each, other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                       F.coalesce("text", F.lit("")).alias("text"))
    codes, counts = count_grams(rows)
    if not len(codes):
        codes, counts = np.zeros(1, dtype=np.uint32), np.ones(1, dtype=np.int64)
    shared = spark.sparkContext.broadcast(kneser_ney(codes, counts))

    def run(batches):
        for batch in batches:
            found = measure(shared.value, batch.column("text").to_pylist())
            if found:
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id"), "lang": batch.column("lang")}
                    | {name: pa.array(values) for name, values in found.items()})

    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", perplexity double"
    measured = checkpoint(rows.mapInArrow(run, schema).withColumn("base_failed", F.expr(
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words")))
    bands = (measured.where("NOT base_failed").groupBy("lang")
             .agg(F.percentile_approx(F.log("perplexity"), [0.25, 0.75], 10_000).alias("q"))
             .select(F.col("lang").alias("of"), F.expr("q[0]").alias("low"), F.expr("q[1]").alias("high"),
                     F.greatest(F.expr("q[1] - q[0]"), F.lit(LEAST_WIDTH)).alias("width")))
    width = F.col("width") + NOISE / F.sqrt(F.col("word_chars") + 1)
    inside = F.log("perplexity").between(F.col("low") - spread * width,
                                         F.col("high") + spread * width)
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", *COUNTS, "base_failed", "perplexity",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")))
