"""Packing: ids against whole-text encoding, gapless sequences, and little padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fuelspark.llm.cutting_stock import cutting_plan
from fuelspark.llm.packing import pack_documents

LENGTH = 1024


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(3)
    signs = list("ab Z9'.,\n\t\r\x0b\x1c\x85\xa0 　éß漢字🙂‍") + [" ", " ", "  ", " 's", "<|endoftext|>"]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]


def test_pack_and_read_back(spark, tokenizer_file):
    texts = odd_texts()[:400] + [None, "", "", "many words " * 4000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, size int").repartition(3)
    rows = pack_documents(docs, tokenizer_file, LENGTH, keep_ids=True).collect()
    whole = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(texts):
        ids = [x for row in sorted(by_doc[i], key=lambda r: r.start) for x in row.ids]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
    for pieces in by_sequence.values():
        end = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == end and row.length == len(row.ids)
            end += row.length
        assert end <= LENGTH
    total = sum(row.length for row in rows)
    assert len(by_sequence) <= total / LENGTH * 1.05 + 1


def test_empty_table_and_repeated_rows(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert pack_documents(docs.limit(0), tokenizer_file).collect() == []
    rows = pack_documents(docs, tokenizer_file).collect()
    assert len(rows) == 3 and len({(r.sequence_id, r.offset) for r in rows}) == 3


def test_plans_cover_all_items_with_few_bins():
    rng = np.random.default_rng(2)
    for items, slack in ((1, 1), (40, 5), (5000, 25), (200_000, 300)):
        for sizes in (rng.integers(1, 257, items), np.minimum(256, 1 + rng.exponential(50, items).astype(int)),
                      np.full(items, 100)):
            demand = np.bincount(sizes, minlength=257)[1:]
            covered, bins = np.zeros(256, dtype=np.int64), 0
            for times, pattern in cutting_plan(demand, 256):
                assert sum(size * count for size, count in pattern.items()) <= 256
                bins += times
                for size, count in pattern.items():
                    covered[size - 1] += times * count
            assert (covered == demand).all()
            least = -(-items // 2) if (sizes == 100).all() else sizes.sum() / 256
            assert bins <= least + slack
