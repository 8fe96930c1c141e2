"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut at the sequence length; every full piece is a sequence of
its own. What is left of each document is sized in steps of a few tokens, which turns the
corpus into a short histogram of lengths. A cutting-stock plan over that histogram says how
many sequences to fill with which mix of lengths, and the documents of each length, ranked
from 0 on, take the places of the plan in order.

Only the histogram and the plan pass through the driver; both are bounded by the sequence
length. Ranks come from counts per task, so one length may hold any share of the rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelspark.llm.bpe import BLOCK_CHARS, worker_tokenizer
from fuelspark.llm.cutting_stock import cutting_plan
from fuelspark.llm.text_arrays import slabs
from fuelspark.session import checkpoint

GRAIN = 4


def _pieces(docs: DataFrame, definition: str, length: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece: its document, place, checksum, size class and its running number
    among the pieces of that class in the same task."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ends = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        tokenize = worker_tokenizer(shared.value).encode
        seen = np.zeros(length // GRAIN + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in slabs(batch.column("text").to_pylist(), BLOCK_CHARS):
                rows, starts, lengths, totals, sums, kept = [], [], [], [], [], []
                for i, tokens in enumerate(tokenize(texts), first):
                    tokens += ends
                    total = len(tokens) // 4
                    for start in range(0, total, length):
                        piece = tokens[4 * start:4 * (start + length)]
                        rows.append(i)
                        starts.append(start)
                        lengths.append(len(piece) // 4)
                        totals.append(total)
                        sums.append(zlib.crc32(piece))
                        if keep_ids:
                            kept.append(np.frombuffer(piece, dtype="<i4"))
                classes = -(-np.array(lengths) // GRAIN)
                order = np.argsort(classes, kind="stable")
                ranked = classes[order]
                nth = np.empty(len(order), dtype=np.int64)
                nth[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(classes, minlength=len(seen))
                columns = {
                    "doc_id": ids.take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                    "doc_tokens": pa.array(totals, pa.int64()), "size": pa.array(classes, pa.int32()),
                    "part": pa.array(np.full(len(rows), part), pa.int32()), "nth": pa.array(nth)}
                if keep_ids:
                    columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, "
              "part int, nth long" + (", ids array<int>" if keep_ids else ""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, schema)


def _places(spark: SparkSession, demand: np.ndarray, capacity: int) -> DataFrame:
    """The plan as ranges of ranks: pieces of ``size`` ranked ``low`` to ``high`` fill the
    ``times`` sequences from ``first`` on, round after round."""
    ranks, rows, first = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for times, pattern in cutting_plan(demand, capacity):
        for size, count in pattern.items():
            low = int(ranks[size])
            ranks[size] += times * count
            rows.append((size, low, int(ranks[size]) - 1, first, times))
        first += times
    return spark.createDataFrame(rows, "size int, low long, high long, first long, times long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    One row per piece: doc_id, start (tokens of its document before it), length, ids_crc32
    (of its ids as little-endian 32-bit integers), doc_tokens, sequence_id and offset (its
    place in the sequence, without gaps), and ids if ``keep_ids``. Each document ends with
    ``end_id``, so null and empty texts are one token. Repeated rows are packed each, other
    columns are ignored, and ``length`` is a multiple of four. Pad sequences at their end.
    The tokenizer file defines a byte-level BPE; other kinds are refused.
    """
    spark, capacity = docs.sparkSession, length // GRAIN
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = checkpoint(_pieces(docs, definition, length, end_id, keep_ids))
    counts = checkpoint(pieces.groupBy("size", "part").agg(F.count("*").alias("n")))
    demand = np.zeros(capacity, dtype=np.int64)
    for size, n in counts.groupBy("size").agg(F.sum("n")).collect():
        demand[size - 1] = n
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    places = F.broadcast(_places(spark, demand, capacity))
    placed = (pieces.join(offsets, ["size", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
              .join(places, "size").where("rank BETWEEN low AND high")
              .withColumn("sequence_id", F.expr("first + (rank - low) % times")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
        *(["ids"] if keep_ids else []))
