"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte,
the text falls into groups, and tokens of one group that overlap are linked. Most groups
pair one token with one token, so the search for common ends runs along a *diagonal*: while
the two arrays of ends agree at the current shift between their indexes, it compares
stretches of doubling length and jumps over them. Where they disagree, the shorter side moves on until
both end together, which closes an irregular group and sets the new shift.

How well a link is supported by the whole corpus is the number of documents that hold it.
Documents are reduced to blocks that list each id pair once; only these lists are counted
and joined with the totals, so hot pairs and long documents stay small.

A is a byte-level BPE (JSON definition), B a SentencePiece model with byte fallback.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelspark.llm.bpe import SMALL_MEMORY, BpeTokenizer, token_bytes
from fuelspark.llm.text_arrays import arrow_batches, per_worker, slabs
from fuelspark.llm.word_memory import WordMemory, split_words
from fuelspark.session import checkpoint

BLOCK_CHARS = 2_000_000  # encoded together
BLOCK_LINKS = 500_000  # handled together, or those of one longer text
ID_BITS = 21  # of each token id in a packed id pair
NEXT_A, NEXT_B, NEXT_BOTH = 1, 2, 3
GROUP = bytes([NEXT_BOTH])
# Marks on packed ids: first of a group; from tokenizer B; bytes not the text's.
FIRST, PIECE, BROKEN = 1 << 29, 1 << 30, 1 << 31
DOC_ROWS, BLOCK_ROWS = 600, 1  # sent to Python at once


def link_steps(a: list[int], b: list[int]) -> bytearray:
    """The links between two tokenizations, in order, from the increasing end offsets of their
    tokens (with the same last one).

    Each byte is one link and says how it follows from the one before: NEXT_A or NEXT_B moves
    on to the next token on that side, NEXT_BOTH on both, which starts a new group.
    """
    i = j = 0
    steps, n = bytearray(), len(a)
    while i < n:
        x, y = a[i], b[j]
        if x == y:
            start, length = i, 1
            while (same := a[i:i + length]) and same == b[j:j + length]:
                i, j, length = i + len(same), j + len(same), 2 * length
            while length > 1:
                length //= 2
                if (same := a[i:i + length]) == b[j:j + length]:
                    i, j = i + len(same), j + len(same)
            steps += GROUP * (i - start)
        else:
            steps += GROUP
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                    steps.append(NEXT_A)
                else:
                    j += 1
                    y = b[j]
                    steps.append(NEXT_B)
            i += 1
            j += 1
    return steps


class PairTokenizer:
    """Encodes texts by both tokenizers at once, with one word memory for both.

    Tokens of both sides end with each word, so links never leave a word, and the memory
    holds words that are aligned already.
    """

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.tokens_a = BpeTokenizer(definition, specials=False, memory_bytes=0)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i)
                            else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.space = self.pieces.piece_to_id("▁")
        self.lengths_a = np.array([len(t) for t in token_bytes(definition)])
        self.lengths_b = np.array([len(t) for t in self.piece_bytes])
        self.memory = WordMemory(lambda words: self._encode([" " + w for w in words]), SMALL_MEMORY)

    def _encode(self, strings: list[str]) -> list[bytes]:
        """Packed ids, in the order of their links, of strings that are empty or start with a
        space. In a group's first link the id of A comes before that of B."""
        found = self.pieces.encode([s[1:] for s in strings], num_threads=1)
        # The model puts a space before each string, but not before an empty one.
        found = [ids or [self.space] * len(s) for s, ids in zip(strings, found)]
        spelled = [b"".join([self.piece_bytes[i] for i in ids]) == s.encode("utf-8", "surrogatepass")
                   for s, ids in zip(strings, found)]
        packed_a = list(compress(self.tokens_a.encode_strings(strings), spelled))
        found = list(compress(found, spelled))
        ids_a = np.frombuffer(b"".join(packed_a), dtype="<u4")
        ids_b = np.fromiter(chain.from_iterable(found), dtype="<u4")
        steps = np.frombuffer(link_steps(np.cumsum(self.lengths_a[ids_a]).tolist(),
                                         np.cumsum(self.lengths_b[ids_b]).tolist()), dtype=np.int8)
        both = steps == NEXT_BOTH
        at = np.arange(len(steps)) + np.cumsum(both) - both
        new_a, new_b = steps & NEXT_A != 0, steps & NEXT_B != 0
        packed = np.empty(len(ids_a) + len(ids_b), dtype="<u4")
        packed[at[new_a]] = ids_a + both[new_a] * np.uint32(FIRST)
        packed[(at + both)[new_b]] = ids_b + np.uint32(PIECE)
        joined, end, out = packed.tobytes(), 0, []
        sizes = iter([len(a) + 4 * len(b) for a, b in zip(packed_a, found)])
        for good in spelled:
            start, end = end, end + (next(sizes) if good else 0)
            out.append(joined[start:end] if good else np.uint32(BROKEN).tobytes())
        return out

    def align(self, texts: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and the text by both tokenizers, and their links, as (values, offsets
        per text). Texts that are empty or that the pieces do not spell have none."""
        words = [split_words(" " + t) if t else [""] for t in texts]
        heads = self._encode([w.pop(0) for w in words])
        packed = [head + tail for head, tail in zip(heads, self.memory(words))]
        ids = np.frombuffer(b"".join(packed), dtype="<u4")
        text = np.repeat(np.arange(len(texts)), [len(p) // 4 for p in packed])
        if (broken := ids >= BROKEN).any():
            good = ~np.isin(text, text[broken])
            ids, text = ids[good], text[good]
        from_b, first = ids & PIECE != 0, ids & FIRST != 0
        steps = np.where(from_b, NEXT_B, NEXT_A).astype(np.int8)
        steps[first] = NEXT_BOTH
        new_link = np.append(True, ~first[:-1])[:len(ids)]  # not the id of B in a group's first link
        ids = (ids & np.uint32(FIRST - 1)).astype(np.int32)
        return {name: (values[kept], np.searchsorted(text[kept], np.arange(len(texts) + 1)))
                for name, values, kept in (("a_ids", ids, ~from_b), ("b_ids", ids, from_b), ("links", steps, new_link))}


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row (doc_id, a_ids, b_ids, links) per row of ``docs`` (doc_id, text).

    The ids are those of a space followed by the text, without special tokens; ``links`` has
    one step per link, as ``link_steps`` describes. Null and empty texts have no tokens, nor
    have texts that the tokens of B do not spell exactly. Repeated rows give repeated rows,
    other columns are ignored, and an empty table gives no rows.
    """
    sc = docs.sparkSession.sparkContext
    with open(byte_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        shared = sc.broadcast((definition.read(), model.read()))

    def run(batches):
        definition, model = shared.value
        tokenizer = per_worker(("pair", zlib.crc32(definition.encode()), zlib.crc32(model)),
                               lambda: PairTokenizer(definition, model))
        for batch in batches:
            for first, texts in slabs(batch.column("text").to_pylist(), BLOCK_CHARS):
                columns = {"doc_id": batch.column("doc_id").slice(first, len(texts))}
                for name, (values, ends) in tokenizer.align(texts).items():
                    columns[name] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Written at once, so that the tokenizers' workers are free to take the next step over.
    with arrow_batches(docs.sparkSession, DOC_ROWS):
        return checkpoint(rows.mapInArrow(run, T.StructType([
            rows.schema["doc_id"], T.StructField("a_ids", T.ArrayType(T.IntegerType())),
            T.StructField("b_ids", T.ArrayType(T.IntegerType())), T.StructField("links", T.ArrayType(T.ByteType()))])))


def _values(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets (from 0) of a list column that may be a slice."""
    ends = column.offsets.to_numpy()
    return column.values.to_numpy()[ends[0]:ends[-1]], ends - ends[0]


def link_blocks(links: pa.ListArray) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of runs of rows with about BLOCK_LINKS links."""
    ends, first = links.offsets.to_numpy(), 0
    while first < len(links):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_LINKS, "right")) - 1)
        yield first, last - first
        first = last


def group_texts(rows: pa.RecordBatch) -> list[str]:
    """Each row's groups as text: ids of A, a bar, ids of B; semicolons part the groups."""
    (ids_a, _), (ids_b, _), (steps, link_ends) = (_values(rows.column(c)) for c in ("a_ids", "b_ids", "links"))
    if not len(steps):
        return [""] * rows.num_rows
    starts = np.flatnonzero(steps == NEXT_BOTH)
    sizes_a, sizes_b = (np.add.reduceat(steps & side != 0, starts, dtype=np.int64) for side in (NEXT_A, NEXT_B))
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    ids = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    ids[np.arange(len(ids_a)) + np.repeat(ends_b - sizes_b, sizes_a)] = 3 * ids_a.astype(np.int64)
    ids[np.arange(len(ids_b)) + np.repeat(ends_a, sizes_b)] = 3 * ids_b.astype(np.int64)
    ids[ends_a + ends_b - sizes_b - 1] += 1
    ids[ends_a + ends_b - 1] += 2
    size = int(ids.max() // 3).bit_length()
    signed = per_worker(("signed ids", size), lambda: [f"{i}{s}" for i in range(1 << size) for s in ",|;"])
    parts = list(map(signed.__getitem__, ids.tolist()))
    cuts = np.concatenate(([0], ends_a + ends_b))[np.searchsorted(starts, link_ends)].tolist()
    return ["".join(parts[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]


def _link_block(block: int, rows: pa.RecordBatch, docs: pa.StructArray) -> dict[str, pa.Array]:
    """One row for these documents: what is kept of them, each id pair once with the number of
    documents that hold it, and every document's pairs as places in that list."""
    (ids_a, _), (ids_b, _), (steps, link_ends) = (_values(rows.column(c)) for c in ("a_ids", "b_ids", "links"))
    at_a, at_b = (np.cumsum(steps & side != 0) - 1 for side in (NEXT_A, NEXT_B))
    keys = np.repeat(np.arange(rows.num_rows, dtype=np.int64), np.diff(link_ends)) << 2 * ID_BITS
    keys |= (ids_a.astype(np.int64) << ID_BITS)[at_a] | ids_b[at_b]
    keys.sort()
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    once = keys[starts]
    found = once & ((1 << 2 * ID_BITS) - 1)
    pairs, held = np.unique(found, return_counts=True)
    lists = {"docs": docs, "pairs": pa.array(pairs), "held": pa.array(held, pa.int64())}
    packed = {"uses": np.searchsorted(pairs, found), "times": np.diff(np.append(starts, len(keys))),
              "ends": np.searchsorted(once >> 2 * ID_BITS, np.arange(1, rows.num_rows + 1))}
    return {"block": pa.array([block])} | {
        name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for name, values in lists.items()
    } | {name: pa.array([values.astype("<i4").tobytes()], pa.binary()) for name, values in packed.items()}


def link_support(aligned: DataFrame, keep: list[str],
                 texts: dict[str, Callable[[pa.RecordBatch], list[str]]] | None = None) -> DataFrame:
    """How the corpus supports each document's links: the ``keep`` columns, n_best (links
    whose count is the highest of their A id, ties included) and count_sum (over links).

    A link's count is the number of documents in ``aligned`` that hold its pair of ids.
    ``texts`` adds string columns, worked out from the aligned rows while they are at hand.
    """
    texts = texts or {}
    def blocks(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in link_blocks(batch.column("links")):
                part = batch.slice(*rows)
                docs = pa.StructArray.from_arrays(
                    [*(part.column(c) for c in keep), *(pa.array(f(part), pa.string()) for f in texts.values())],
                    [*keep, *texts])
                yield pa.RecordBatch.from_pydict(_link_block(block, part, docs))
                block += 1

    kept = T.StructType([*(aligned.schema[c] for c in keep), *(T.StructField(c, T.StringType()) for c in texts)])
    lists = {"docs": kept, "pairs": T.LongType(), "held": T.LongType()}
    packed = ["uses", "times", "ends"]  # 32-bit numbers that only Python reads
    spark, listed = aligned.sparkSession, aligned.select(*keep, "a_ids", "b_ids", "links")
    with arrow_batches(spark, DOC_ROWS):
        found = checkpoint(listed.mapInArrow(blocks, T.StructType(
            [T.StructField("block", T.LongType()), *[T.StructField(n, T.ArrayType(t)) for n, t in lists.items()],
             *[T.StructField(n, T.BinaryType()) for n in packed]])))

    listed = found.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "pair"))
    listed = listed.select("block", "at", F.col("pair.pairs").alias("pair"), F.col("pair.held").alias("held"))
    of_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = (listed.groupBy("pair").agg(F.sum("held").alias("n"))
              .withColumn("best", F.col("n") == F.max("n").over(of_a)))
    known = (listed.select("block", "at", "pair").join(counts, "pair").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("counts")))

    def settle(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                docs, counts = (batch.column(c)[row].values for c in ("docs", "counts"))
                uses, times, ends = (np.frombuffer(batch.column(c)[row].as_buffer(), "<i4") for c in packed)
                cuts = np.append(0, ends)
                columns = {c: docs.field(c) for c in kept.names}
                for name, value in (("n_best", counts.field("best").to_numpy(zero_copy_only=False)),
                                    ("count_sum", counts.field("n").to_numpy())):
                    total = np.append(0, np.cumsum(value[uses] * times.astype(np.int64)))
                    columns[name] = pa.array(np.diff(total[cuts]), pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    linked = found.select("block", "docs", *packed).join(known, "block", "left").select(
        "docs", *packed, F.coalesce("counts", F.array().cast(known.schema["counts"].dataType)).alias("counts"))
    with arrow_batches(spark, BLOCK_ROWS):
        return checkpoint(linked.mapInArrow(settle, T.StructType([
            *kept.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])))
