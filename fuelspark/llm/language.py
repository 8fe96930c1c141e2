"""Language identification by words first, character n-grams second.

Each language has a log frequency for every word of the training texts. A text's words vote
with these; a word that no training text has falls back to its longest character n-grams that
are known, from four characters down to one. Word ends count as characters of an n-gram.

The model is fitted on about ``docs_per_language`` documents of each language, picked by a
hash of the text, so its size does not depend on the corpus; every document is then labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.llm.text_arrays import code_points, hash_runs, mix, owners, per_worker, runs, slabs
from fuelspark.session import checkpoint

UNKNOWN = "und"
LONGEST = 4
DOCS_PER_LANGUAGE = 2000


@dataclass
class LanguageModel:
    """keys: sorted hashes of words and n-grams; scores: log frequency per key and language."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray


def _letters() -> np.ndarray:
    return per_worker("letters", lambda: np.fromiter(
        (c.isalpha() for c in map(chr, range(0x110000))), dtype=bool, count=0x110000))


class Words:
    """The distinct words of some texts, and which text has which."""

    def __init__(self, texts: list[str]):
        codes, starts = code_points([t.lower() for t in texts])
        inside = _letters()[codes]
        first, last = runs(inside)
        self.text = owners(first, starts)
        self.keys, one, self.word = np.unique(hash_runs(codes, first, last), return_index=True,
                                              return_inverse=True)
        self.first, self.last = first[one], last[one]
        # What is no letter is 0 and stands for a word's end.
        self.codes = np.concatenate(([0], np.where(inside, codes, 0), [0])).astype(np.uint64)

    def grams(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, position in ``words``) of every n-gram of ``size`` characters."""
        ends = 2 if size > 1 else 0  # a single character is never just a word's end
        counts = np.maximum(self.last[words] - self.first[words] + ends - size + 1, 0)
        owner = np.repeat(np.arange(len(words)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = self.first[words][owner] + within + (0 if ends else 1)
        hashed = np.full(len(at), size, dtype=np.uint64)
        for i in range(size):
            hashed = hashed * np.uint64(0x100000001B3) + self.codes[at + i]
        return mix(hashed), owner


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit on rows of ``docs`` (text, lang) that have both; other columns are ignored.

    About ``docs_per_language`` different texts of each language take part, each once.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    # One row a language, written first: its size is known when the join is planned, so texts stay put.
    counts = checkpoint(known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(counts, "lang").where(chance * F.col("n") < docs_per_language)
    sample = sample.select("text", "lang").distinct()

    def count(batches):
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                for _, part in slabs([texts[i] for i in np.flatnonzero(langs == lang)]):
                    words = Words(part)
                    times = np.bincount(words.word, minlength=len(words.keys))
                    keys, seen = [words.keys], [times]
                    everyone = np.arange(len(words.keys))
                    for size in range(1, LONGEST + 1):
                        grams, owner = words.grams(everyone, size)
                        found, place = np.unique(grams, return_inverse=True)
                        keys.append(found)
                        seen.append(np.bincount(place, weights=times[owner], minlength=len(found)))
                    keys = np.concatenate(keys).view(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([str(lang)] * len(keys)), "key": pa.array(keys),
                        "n": pa.array(np.concatenate(seen).astype(np.int64))})

    table = (sample.mapInArrow(count, "lang string, key long, n long")
             .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table.column("lang").to_pylist()))
    keys, row = np.unique(table.column("key").to_numpy().view(np.uint64), return_inverse=True)
    column = np.searchsorted(np.array(languages, dtype=str), np.array(table.column("lang").to_pylist(), dtype=str))
    seen = np.zeros((len(keys), max(1, len(languages))))
    seen[row, column] = table.column("n").to_numpy()
    return LanguageModel(languages, keys, np.log((seen + 0.1) / (seen.sum(axis=0) + 1)).astype(np.float32))


def _look_up(model: LanguageModel, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row in the model, whether the key is there)."""
    at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
    return at, model.keys[at] == keys


def label_texts(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """(language, share of the likelihood) of each text; und and 0 without letters."""
    labels, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return labels, shares
    for first, part in slabs(texts):
        words = Words(part)
        if not len(words.keys):
            continue
        at, known = _look_up(model, words.keys)
        votes = np.where(known[:, None], model.scores[at], 0.0)
        unknown = np.flatnonzero(~known)
        for size in range(LONGEST, 0, -1):
            grams, owner = words.grams(unknown, size)
            at, there = _look_up(model, grams)
            at, owner = at[there], owner[there]
            times = np.bincount(owner, minlength=len(unknown))
            for k in range(len(model.languages)):
                total = np.bincount(owner, weights=model.scores[at, k], minlength=len(unknown))
                votes[unknown, k] = total / np.maximum(times, 1)
            unknown = unknown[times == 0]
        totals = np.stack([np.bincount(words.text, weights=votes[words.word, k], minlength=len(part))
                           for k in range(len(model.languages))], axis=1)
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        for i in np.flatnonzero(np.bincount(words.text, minlength=len(part))):
            labels[first + i], shares[first + i] = model.languages[best[i]], share[i]
    return labels, shares


def languages(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row (doc_id, lang_pred, score) per row of ``docs`` (doc_id, text).

    Null texts and texts without letters get ``und`` and 0. Ties go to the language that
    sorts first; repeated rows are labelled each and other columns are ignored.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.keys, model.scores))

    def run(batches):
        for batch in batches:
            labels, shares = label_texts(LanguageModel(*shared.value), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(labels, pa.string()), pa.array(shares)],
                names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
