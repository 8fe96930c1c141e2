"""Byte-level BPE against the tokenizers library, on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelspark.llm import bpe, queries
from fuelspark.llm.word_memory import WordMemory, split_words


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Made-up texts of spaces, signs, letters of several scripts and a control string."""
    rng = random.Random(3)
    signs = list("ab Z9'.,\n\t\r\x0b\x1c\x85\xa0 　éß漢字🙂‍") + [" ", " ", "  ", " 's", "<|endoftext|>"]
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    return made + ["", " ", "aaaa aaaaa aaa", "a" * 20_000, "word " * 3000]


@pytest.mark.parametrize("specials", [True, False])
def test_ids_and_texts_equal_the_library(tokenizer_file, specials):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    own, tokens = bpe.BpeTokenizer(definition, specials), bpe.token_bytes(definition)
    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = not specials
    texts = odd_texts()
    for text, found in zip(texts, own.encode(texts)):
        ids = np.frombuffer(found, "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text
        assert bpe.decode(tokens, ids) == whole.decode(ids, skip_special_tokens=False) == text


def test_broken_ids_decode_like_the_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = bpe.token_bytes(file.read())
    whole, rng = Tokenizer.from_file(tokenizer_file), random.Random(4)
    for _ in range(3000):
        ids = [rng.randrange(50_257) for _ in range(rng.randrange(12))]
        ids += [rng.randrange(94, 256) for _ in range(3)]  # single bytes, mostly broken UTF-8
        assert bpe.decode(tokens, ids) == whole.decode(ids, skip_special_tokens=False)


def test_definitions_of_other_kinds_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises((ValueError, KeyError)):
            bpe.BpeTokenizer(file.read())


def test_word_memory_keeps_words_in_use_and_stays_bounded():
    asked = []

    def make(words):
        asked.extend(words)
        return [w.encode() for w in words]

    memory = WordMemory(make, max_bytes=200_000)
    for n in range(200):
        text = ["often", *(f"w{n}-{i}" for i in range(50)), "often"]
        assert memory([text, []]) == ["".join(text).encode(), b""]
        assert len(memory.young) + len(memory.old) < 1100
    assert asked.count("often") == 1


def test_words_are_cut_at_clean_spaces_only():
    assert split_words("a b  c d") == ["a", "b  c", "d"]
    assert split_words("a b c") == ["a", "b", "c"]


def test_columns_and_query(spark, tokenizer_file, scratch):
    texts = odd_texts()[:300] + [None, "", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    docs.repartition(3).write.parquet(os.path.join(scratch, "documents.parquet"))
    rows = {r.doc_id: r for r in queries.encoded_documents(spark, scratch).collect()}
    whole = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    ids = docs.limit(0).select(bpe.encoded(spark, tokenizer_file, F.col("text")))
    assert ids.collect() == []
