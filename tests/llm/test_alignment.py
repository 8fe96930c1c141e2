"""Token alignment against plain comparisons of the tokens' byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fuelspark.llm import alignment, queries
from fuelspark.llm.bpe import byte_signs


def test_links_are_the_overlapping_ranges():
    rng = random.Random(2)
    for _ in range(3000):
        size = rng.choice([1, 4, 30, 400])
        keep = rng.choice([0.1, 0.5, 0.97])
        a, b = (sorted({x for x in range(1, size) if rng.random() < keep} | {size}) for _ in range(2))
        if rng.random() < 0.3:
            b = a
        i = j = -1
        links = []
        for step in alignment.link_steps(a, b):
            i, j = i + step % 2, j + step // 2
            links.append((i, j))
        starts_a, starts_b = [0, *a], [0, *b]
        assert links == [(i, j) for i in range(len(a)) for j in range(len(b))
                         if max(starts_a[i], starts_b[j]) < min(a[i], b[j])]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain_rows(texts, folder):
    """The same columns from whole-text encodings and loops over byte ranges."""
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    signs = {s: b for b, s in enumerate(byte_signs())}
    out, links, documents = [], [], Counter()
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a = [bytes(signs[s] for s in a_side.id_to_token(i)) for i in a]
        names = [b_side.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if b_side.is_byte(i) else n.replace("▁", " ").encode()
                   for i, n in zip(b, names)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            out.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        ends = [[sum(map(len, side[:n])) for n in range(len(side) + 1)] for side in (bytes_a, bytes_b)]
        groups, cut = [], 0
        for end in sorted(set(ends[0][1:]) & set(ends[1][1:])):
            parts = [[str(i) for i, e in zip(ids, side[1:]) if cut < e <= end] for ids, side in zip((a, b), ends)]
            groups.append("|".join(map(",".join, parts)))
            cut = end
        found = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        documents.update(set(found))
        links.append(found)
        out.append((len(a), len(b), len(groups), len(found), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(*row[:4], sum(documents[p] == best[p[0]] for p in found), sum(documents[p] for p in found), row[4])
            for row, found in zip(out, links)]


def odd_texts():
    """Made-up texts of words, signs, spaces of several kinds, and control strings."""
    rng = random.Random(6)
    parts = ["the", "Thhawh", "eauouon", " ", "  ", "\n", "\t", "é", "漢字", "🙂", "12345", "<s>", "<|endoftext|>",
             "▁", "\x00", "\xa0", "'s", ".", "　", "of", "of", "the"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(40))) for _ in range(300)]
    return texts + [None, "", " ", " lead", "▁", "same text", "same text", "word " * 300]


def test_query_equals_plain_comparison(spark, folder, scratch, monkeypatch):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    docs.repartition(3).write.parquet(os.path.join(scratch, "documents.parquet"))
    expected = plain_rows(texts, folder)
    for block_links in (alignment.BLOCK_LINKS, 500):
        monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
        rows = {r[0]: tuple(r[1:]) for r in queries.aligned_tokenizers(spark, scratch).collect()}
        for i, row in enumerate(expected):
            assert rows[i] == row, (i, texts[i])
        assert len(rows) == len(texts)


def test_empty_tables_and_texts(spark, scratch):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    assert {tuple(r) for r in queries.aligned_tokenizers(spark, scratch).collect()} == {
        (i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)}
    docs.limit(0).write.parquet(os.path.join(scratch, "none", "documents.parquet"))
    assert queries.aligned_tokenizers(spark, os.path.join(scratch, "none")).collect() == []
