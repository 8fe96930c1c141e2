"""The corpus jobs over a folder of tables: each takes (spark, tables_dir).

They apply the operators of this package to whole tables with production settings and
return compact results: ids, counts and digests instead of texts.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelspark.llm import (
    alignment, bpe, divergence, language, mixing, neighbours, packing, pii, quality, rules, sharding, simhash,
)
from fuelspark.session import checkpoint, run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold from 0 to folds - 1 of each document, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the model never sees labels of fold 0."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         quality.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def _joined(column: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    text = F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def _count_of(column: str, kind: str) -> Column:
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per exact format, and all spans."""
    found = pii.pii_spans(spark, _table(spark, tables_dir, "documents"), pii.fit_pii())
    counts = [_count_of("exact", kind).alias(f"n_{kind}") for kind in pii.KINDS]
    exact, added = _joined("exact"), _joined("added")
    both = F.when(exact == "", added).when(added == "", exact).otherwise(F.concat_ws(",", exact, added))
    return found.select("doc_id", *counts, F.sha2(exact, 256).alias("base_sha256"), both.alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, one row per piece.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(_table(spark, tables_dir, "documents"),
                                  os.path.join(folder, "byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    drawn = mixing.drawn_documents(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return drawn.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, read back from 40 written shards that follow a
    Hilbert curve over language, source and length."""
    docs = _table(spark, tables_dir, "documents")
    axes = [F.col("lang"), F.col("source"), F.length("text").cast("long")]
    rows = sharding.shard_documents(docs, os.path.join(run_dir(spark, "shards"), "documents"), axes)
    text = F.coalesce("text", F.lit(""))
    return rows.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                       "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the model never sees fold 2 of 4."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(_fold(F.col("doc_id"), 4) != 2))
    return language.languages(spark, docs, model).select(
        "doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and length counts of every document, and whether the rules keep it."""
    return rules.judged_documents(spark, _table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def _digest(ids: str) -> Column:
    """SHA-256 of the ids of an array column as decimals, comma-joined."""
    return F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")), 256)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again: the number of tokens, and
    digests of the ids and of the decoded text.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Written first, so that the encoders' workers are free to take the decoding over.
    ids = checkpoint(_table(spark, tables_dir, "documents").select(
        "doc_id", bpe.encoded(spark, file, F.col("text")).alias("ids")))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest("ids").alias("ids_sha256"),
                      F.sha2(bpe.decoded(spark, file, F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the telling terms."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens by two tokenizers, grouped and linked where they overlap, and
    how many documents of the corpus support its links.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def groups_sha256(rows: pa.RecordBatch) -> list[str]:
        return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in alignment.group_texts(rows)]

    aligned = alignment.aligned_documents(
        _table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))
    counted = aligned.withColumns({"n_a": F.size("a_ids").cast("long"), "n_b": F.size("b_ids").cast("long"),
                                   "n_links": F.size("links").cast("long")})
    found = alignment.link_support(counted, ["doc_id", "n_a", "n_b", "n_links"], {"groups_sha256": groups_sha256})
    # Within a group every link but the first moves on by one token.
    return found.select("doc_id", "n_a", "n_b", (F.col("n_a") + F.col("n_b") - F.col("n_links")).alias("n_groups"),
                        "n_links", "n_best", "count_sum", "groups_sha256")
