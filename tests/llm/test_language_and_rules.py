"""Language labels by held-out accuracy; rule counts against plain loops; the n-gram model."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np

from fuelspark.llm import language, rules
from fuelspark.llm.queries import document_languages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_held_out_languages(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, tables).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_odd_texts_have_a_language_or_none(spark):
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "le chat et le chien", "fr", 0.5), (2, "le chat", "fr", 0.5),
            (3, None, "fr", 0.5), (4, "12 34 !?", None, 0.5), (5, "", "en", 0.5), (None, "thexyz", None, 0.5),
            (6, "漢字", None, 0.5), (7, "the " * 300_000, None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.fit_languages(docs)
    found = {(r.doc_id, r.lang_pred) for r in language.languages(spark, docs, model).collect()}
    assert {(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (7, "en")} <= found
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.languages(spark, docs, nothing).collect()} == {"und"}


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered)]


def test_counts_match_plain_loops(spark):
    rng = random.Random(8)
    parts = ["a", "b ", "\n", " ", "#", "é|", "\x0b", "\xa0", "x y z v w ", "\n\n", "line\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "word " * 60_000]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, kept boolean")
    rows = rules.judged_documents(spark, docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_counts(texts[row.doc_id] or "")
        assert [row[c] for c in rules.COUNTS] == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row.kept and row.base_failed)
    assert rules.judged_documents(spark, docs.limit(0)).collect() == []


def test_probabilities_sum_to_one_and_noise_is_surprising():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdeinorst") for _ in range(5)) for _ in range(40)]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(60)]
    codes, counts = np.unique(rules.gram_codes(texts)[0], return_counts=True)
    model = rules.kneser_ney(codes, counts)
    ends = np.arange(1 << rules.BITS, dtype=np.uint32)
    for context in [*(codes[:: len(codes) // 30] >> np.uint32(rules.BITS)), 0, 12345]:
        total = np.exp(rules.log_chances(model, np.uint32(context) << np.uint32(rules.BITS) | ends)).sum()
        assert 0.97 < total < 1.01
    noise = "".join(rng.choice("abcdeinorst ") for _ in range(400))
    usual, odd = rules.measure(model, [texts[0], noise])["perplexity"]
    assert odd > 2 * usual


def test_every_character_counts_as_itself():
    letters = [chr(c) for c in [*range(0xA1, 0xD800), *range(0x1F300, 0x1F600)]]
    codes, starts = rules.gram_codes(letters)
    assert len(np.unique(codes[starts[1:] - 2])) == len(letters)
    assert np.array_equal(rules.gram_codes(["Ab 1\t"])[0], rules.gram_codes(["aB\n7 "])[0])


def test_copies_of_a_text_do_not_change_the_language_model(spark):
    rows = [("the cat and the dog", "en"), ("a bird on a tree", "en"), ("le chat et le chien", "fr")]
    once = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    copied = language.fit_languages(spark.createDataFrame(rows + rows[:1] * 500, "text string, lang string"))
    assert np.array_equal(once.keys, copied.keys)
    assert all(np.array_equal(a, b) for a, b in zip(vars(once).values(), vars(copied).values()))
