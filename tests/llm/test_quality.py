"""Quality scores: held-out accuracy on labelled documents, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from fuelspark.llm import quality
from fuelspark.llm.queries import quality_scores


def test_held_out_accuracy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = (quality_scores(spark, tables).where("held_out").join(labels, "doc_id")
            .select("score", "predicted", "quality").toPandas())
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(bad) > 50
    assert (good.predicted == 1).mean() > 0.99
    assert (bad.predicted == 0).mean() > 0.9


def test_scores_equal_a_plain_dot_product():
    rng = np.random.default_rng(1)
    model = quality.QualityModel(rng.normal(size=1 << quality.BITS).astype(np.float32), 0.1)
    texts = ["a b a b", "", "Déjà vu %%% vu vu", "x"]
    for text, score in zip(texts, quality.score_texts(model, texts)):
        (index, value), = quality._sparse_rows([text])
        assert np.isclose(score, 1 / (1 + np.exp(-(model.weights[index] @ value + 0.1))), atol=1e-5)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "good words here", 9), (1, "good words here", 9), (2, None, 9), (None, "bad ### ###", 9),
         (3, "", 9), (4, "bad ### " * 40_000, 9)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (3, None), (2, 7)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = docs.select("text", quality.quality_score(spark, model, F.col("text")).alias("s")).collect()
    assert len(scores) == 6 and all(0 <= r.s <= 1 for r in scores)
    assert len({r.s for r in scores if not r.text}) == 1

    nothing = quality.fit_quality(docs.limit(0), labels)
    assert docs.select(quality.quality_score(spark, nothing, F.col("text"))).first()[0] == 0.5
