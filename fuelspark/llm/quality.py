"""Document quality: logistic regression over hashed word n-grams.

A token is a run of letters and digits or a run of other signs, ignoring the case of A-Z;
a token equal to the one before it becomes a repeat mark. Tokens and pairs of neighbours
are hashed into a fixed number of buckets, and a text is the vector of its n-gram counts
divided by their sum. Weights are learned online with follow-the-regularised-leader
updates; a score is the logistic of one sparse dot product, so scoring is a gather and a
sum over whole batches of texts.

The model is fitted on at most ``max_rows`` labelled documents, those with the smallest
hashed ids, whatever the size of the corpus: one task streams them, and the model is one
array of 2**bits weights. Scores cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.llm.text_arrays import (
    code_points, hash_runs, letter_table, mix, owners, slabs,
)

BITS = 18
SCALE = 10.0  # of the n-gram shares, so that steps of the learner suit them
REPEAT = 0x52455045415431
MAX_ROWS = 10_000


@dataclass
class QualityModel:
    """weights[bucket] and the intercept; ``weights`` has 2**BITS entries."""

    weights: np.ndarray
    intercept: float


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, index of the text) of every token and token pair of the texts."""
    codes, starts = code_points(texts)
    kind = letter_table()[codes]
    cuts = np.flatnonzero(np.diff(np.concatenate(([0], kind, [0])).astype(np.int8)))
    first, last = cuts[:-1], cuts[1:]
    tokens = kind[first] > 0
    first, last = first[tokens], last[tokens]
    lower = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
    words, text = hash_runs(lower, first, last), owners(first, starts)
    follows = text[1:] == text[:-1]
    repeated = np.concatenate(([False], follows & (words[1:] == words[:-1])))[: len(words)]
    words = np.where(repeated, np.uint64(REPEAT), words)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[follows]
    grams = np.concatenate((words, pairs)) >> np.uint64(64 - BITS)
    return grams.astype(np.int64), np.concatenate((text, text[1:][follows]))


def _sparse_rows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, values) of each text."""
    for _, part in slabs(texts):
        grams, text = ngram_buckets(part)
        cells, counts = np.unique(text << BITS | grams, return_counts=True)
        ends = np.searchsorted(cells >> BITS, np.arange(len(part) + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            values = counts[a:b] * (SCALE / max(1, counts[a:b].sum()))
            yield (cells[a:b] & ((1 << BITS) - 1)).astype(np.int32), values.astype(np.float32)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 3,
             rate: float = 0.3, smooth: float = 1.0, l1: float = 0.02,
             l2: float = 0.1) -> QualityModel:
    """Follow-the-regularised-leader with a learning rate per coordinate.

    The intercept is one more coordinate whose value is always 1 and which is not
    regularised. Without rows of both labels the intercept alone carries the result.
    """
    pull, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z, n):
        step = (smooth + np.sqrt(n)) / rate + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / step)

    base_pull = base_squares = 0.0
    for _ in range(epochs):
        for (index, value), label in zip(rows, labels):
            z, n = pull[index], squares[index]
            w = weights(z, n)
            base = -base_pull * rate / (smooth + base_squares ** 0.5)
            error = _logistic((w * value).sum() + base) - label
            gradient = error * value
            grown = n + gradient * gradient
            pull[index] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[index] = grown
            base_grown = base_squares + error * error
            base_pull += error - (base_grown ** 0.5 - base_squares ** 0.5) / rate * base
            base_squares = base_grown
    return QualityModel(weights(pull, squares).astype(np.float32),
                        float(-base_pull * rate / (smooth + base_squares ** 0.5)))


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def score_texts(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Score of each text, 0 to 1; a text without tokens gets the intercept's score."""
    out = np.empty(len(texts))
    for first, part in slabs(texts):
        grams, text = ngram_buckets(part)
        dots = np.bincount(text, weights=model.weights[grams], minlength=len(part))
        total = np.maximum(np.bincount(text, minlength=len(part)), 1)
        out[first:first + len(part)] = _logistic(SCALE * dots / total + model.intercept)
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, quality 0 or 1).

    Labels that are null or of other values are left out, null texts count as empty, and
    an id with several rows takes part with each. At most ``max_rows`` labelled ids are
    used; without any, every score is 0.5. Other columns are ignored.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_y"))
              .where("_id IS NOT NULL AND _y IN (0, 1)")
              .orderBy(F.xxhash64("_id"), "_id", "_y").limit(max_rows))
    sample = (docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("_t"))
              .join(F.broadcast(chosen), "_id").select("_id", "_t", "_y")
              .repartition(1).sortWithinPartitions(F.xxhash64("_id"), "_t", "_y"))

    def train(batches):
        rows, labels = [], []
        for batch in batches:
            rows += _sparse_rows(batch.column("_t").to_pylist())
            labels += batch.column("_y").to_pylist()
        model = fit_ftrl(rows, np.array(labels))
        yield pa.RecordBatch.from_pydict({
            "weights": pa.array([model.weights.tobytes()], pa.binary()),
            "intercept": [model.intercept]})

    fitted = sample.mapInArrow(train, "weights binary, intercept double").first()
    if fitted is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(bytes(fitted["weights"]), np.float32), fitted["intercept"])


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The score of a text column; null scores as an empty text."""
    shared = spark.sparkContext.broadcast((model.weights, model.intercept))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(QualityModel(*shared.value), texts.tolist()))

    return score(F.coalesce(text, F.lit("")))
