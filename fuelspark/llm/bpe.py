"""Byte-level BPE encoding and decoding over whole texts.

Encoding works on many words at a time. All their bytes lie in one array of symbols, and a
*pair occurrence index* maps each mergeable pair of neighbours to every position where it
stands. The pairs are taken by ascending rank: one step merges all positions of a pair, and
the pairs this makes with the neighbours join the index. A merge only ever makes pairs of
higher rank, so every word ends up as if it had been merged alone.

Texts are cut into words at single spaces, which the split pattern always allows, and each
worker remembers the words it has encoded.
"""

from __future__ import annotations

import heapq
import json
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fuelspark.llm.text_arrays import per_worker, slabs
from fuelspark.llm.word_memory import MEMORY_BYTES, WordMemory, split_words

# The split pattern of byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

BLOCK_CHARS = 3_000_000  # texts encoded together
SMALL_BLOCK, SMALL_MEMORY = 1_000_000, 64 << 20  # where the ids themselves fill the executor


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary: the byte's own
    Latin-1 character where that is visible, else the next unused one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {b: chr(b) for b in visible}
    others = (b for b in range(256) if b not in signs)
    signs.update({b: chr(256 + n) for n, b in enumerate(others)})
    return [signs[b] for b in range(256)]


class PairMerges:
    """The merges of a vocabulary as arrays, applied to many words at once."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.first = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self.second = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.width = max(vocab.values()) + 2
        rank_of = np.full(self.width, -1, dtype=np.int64)
        rank_of[self.made] = np.arange(len(merges))
        parts = np.maximum(rank_of[self.first], rank_of[self.second])
        if len(set(self.made.tolist())) < len(merges) or (parts >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that is made later or twice")
        keys = self.first * self.width + self.second
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def _index(self, index: dict, active: list, left: np.ndarray, symbols: np.ndarray,
               after: np.ndarray) -> None:
        """List the pairs that start at ``left`` under their ranks; new ranks become active."""
        keys = symbols[left] * self.width + symbols[after[left]]
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        known = np.flatnonzero(self.keys[at] == keys)
        if not len(known):
            return
        ranks, left = self.ranks[at[known]], left[known]
        if len(known) > 1:
            order = np.argsort(ranks, kind="stable")
            ranks, left = ranks[order], left[order]
            cuts = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        else:
            cuts = []
        for a, b in zip([0, *cuts], [*cuts, len(left)]):
            rank = int(ranks[a])
            if rank in index:
                index[rank].append(left[a:b])
            else:
                index[rank] = [left[a:b]]
                heapq.heappush(active, rank)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge ``symbols``, where -1 stands between words and at both ends. Returns the array
        with -2 at the places that merges have emptied."""
        symbols = symbols.astype(np.int64)
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        index, active = {}, []
        self._index(index, active, np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0)),
                    symbols, after)
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            left = lists[0] if len(lists) == 1 else np.concatenate(lists)
            a, b, made = self.first[rank], self.second[rank], self.made[rank]
            right = after[left]
            left = left[(symbols[left] == a) & (symbols[right] == b)]
            if not len(left):
                continue
            if a == b:
                left = _every_other(np.unique(left), after)
            right = after[left]
            end = after[right]
            symbols[left] = made
            symbols[right] = -2
            after[left] = end
            before[end] = left
            start = before[left]
            # A merged left neighbour lists the pair itself.
            start = start[(symbols[start] >= 0) & (symbols[start] != made)]
            self._index(index, active, np.concatenate((start, left[symbols[end] >= 0])), symbols, after)
        return symbols


def _every_other(left: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of equal symbols that overlap in runs, the first, third and so on of each run."""
    fresh = np.ones(len(left), dtype=bool)
    fresh[1:] = after[left[:-1]] != left[1:]
    starts = np.flatnonzero(fresh)
    nth = np.arange(len(left)) - np.repeat(starts, np.diff(np.append(starts, len(left))))
    return left[nth % 2 == 0]


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE tokenizer by id, added tokens included."""
    parts = json.loads(definition)
    value = {sign: b for b, sign in enumerate(byte_signs())}
    ids = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts.get("added_tokens") or []}
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        known = all(sign in value for sign in token)
        out[i] = bytes(value[s] for s in token) if known else token.encode()
    return out


def decode(tokens: list[bytes], ids: list[int]) -> str:
    """The text of the ids; broken UTF-8 gives U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


class BpeTokenizer:
    """Encodes texts by the definition of a byte-level BPE tokenizer.

    ``specials`` says whether the strings of added tokens inside texts become these tokens;
    otherwise they are ordinary text.
    """

    def __init__(self, definition: str, specials: bool = True, memory_bytes: int = MEMORY_BYTES):
        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"]
        added = parts.get("added_tokens") or []
        plain = (model["type"] == "BPE" and split["type"] == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and not parts.get("normalizer")
                 and not any(model.get(k) for k in ("dropout", "unk_token", "ignore_merges",
                                                    "continuing_subword_prefix", "end_of_word_suffix"))
                 and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")))
        if not plain:
            raise ValueError("only plain byte-level BPE definitions are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = PairMerges(model["vocab"], merges)
        self.byte_ids = np.array([model["vocab"][s] for s in byte_signs()], dtype=np.int64)
        self.special_ids = {t["content"]: t["id"] for t in added}
        self.split = regex.compile(SPLIT)
        self.special = None
        if specials and self.special_ids:
            names = sorted(self.special_ids, key=len, reverse=True)
            self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")")
        self.memory = WordMemory(lambda words: self.encode_strings([" " + w for w in words]), memory_bytes)

    def encode_strings(self, strings: list[str]) -> list[bytes]:
        """Ids of each string as little-endian 32-bit integers, without the memory."""
        pieces, counts = [], []
        for string in strings:
            found = self.split.findall(string)
            pieces += found
            counts.append(len(found))
        if not pieces:
            return [b""] * len(strings)
        # Byte 0xFF never occurs in UTF-8, so it can stand between the pieces.
        joined = b"\xff" + b"\xff".join(p.encode("utf-8", "surrogatepass") for p in pieces) + b"\xff"
        codes = np.frombuffer(joined, dtype=np.uint8)
        merged = self.merges.apply(np.where(codes == 255, -1, self.byte_ids[codes]))
        merged = merged[merged > -2]
        gaps = np.flatnonzero(merged < 0)
        ids = merged[merged >= 0].astype("<u4").tobytes()
        ends = 4 * (gaps - np.arange(len(gaps)))
        last = np.concatenate(([0], np.cumsum(counts)))
        cuts = ends[last].tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if self.special and any(self.special.search(t) for t in texts):
            return [self._encode_with_specials(t) if self.special.search(t) else ids
                    for t, ids in zip(texts, self._encode_plain(
                        ["" if self.special.search(t) else t for t in texts]))]
        return self._encode_plain(texts)

    def _encode_with_specials(self, text: str) -> bytes:
        parts = self.special.split(text)
        plain = self._encode_plain(parts[::2])
        marks = [np.array([self.special_ids[p]], dtype="<u4").tobytes() for p in parts[1::2]]
        return b"".join(x for pair in zip(plain, [*marks, b""]) for x in pair)

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        words = [split_words(t) for t in texts]
        heads = self.encode_strings([w.pop(0) for w in words])
        return [head + tail for head, tail in zip(heads, self.memory(words))]


def worker_tokenizer(definition: str, specials: bool = True, memory_bytes: int = MEMORY_BYTES) -> BpeTokenizer:
    """The tokenizer of this definition that the Python worker keeps, with its word memory."""
    return per_worker(("bpe", zlib.crc32(definition.encode()), specials, memory_bytes),
                      lambda: BpeTokenizer(definition, specials, memory_bytes))


def encoded(spark: SparkSession, tokenizer_file: str, text: Column, specials: bool = True) -> Column:
    """Token ids (array of int) of a text column, without a template's added ids.

    Null and empty texts have no ids. The file must be readable where the plan is built.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, ids = worker_tokenizer(shared.value, specials, SMALL_MEMORY), []
        for _, part in slabs(texts.to_pylist(), SMALL_BLOCK):
            ids += tokenizer.encode(part)
        offsets = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(F.coalesce(text, F.lit("")))


def decoded(spark: SparkSession, tokenizer_file: str, ids: Column) -> Column:
    """The text of a column of token ids, added tokens included; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        tokens = per_worker(("token bytes", zlib.crc32(shared.value.encode())), lambda: token_bytes(shared.value))
        ends = rows.offsets.to_numpy()
        values = rows.values.to_numpy(zero_copy_only=False)
        return pa.array([decode(tokens, values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return texts(F.coalesce(ids, F.array().cast("array<int>")))
