"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; ``run`` writes every
result as Parquet and reads it again for the next stage, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.llm import mixing, packing, pii, quality, simhash
from fuelspark.session import checkpoint


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_score(spark, model, F.col("text")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts; n_chars follows the new text."""
    clean = docs.withColumn("text", pii.redacted(spark, pii.fit_pii(), F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, keep_ids=True)


STAGES = [
    ("keep good documents", keep_good),
    ("drop near-duplicates", drop_near_duplicates),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces with their token ids."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, tables_dir))
    return docs
