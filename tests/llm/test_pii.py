"""Personal data: exact formats against the plain patterns, and what the trees add.

All names, numbers, addresses and credentials in these texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from fuelspark.llm import pii


def plain_spans(text):
    def digits(value):
        return [int(c) for c in value if c in "0123456789"]

    def luhn(d):
        return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0

    def find(kind, pattern, keep):
        return [(kind, *m.span()) for m in re.finditer(pattern, text) if keep(m[0])]

    return (find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True)
            + find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255)
            + find("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v)))
            + find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15))


def test_exact_formats_match_the_plain_patterns():
    rng = random.Random(11)
    parts = ["1.2.3.4", "a.b@c.de", "@", ".", "+1 (555) 010-9999", " ", "-", "7", "00", "256", "x_y", "é",
             "4111 1111 1111 1111", "0000000000000000", "+", "(", "x@y", "\n", "255.255.255.255", "٣", "at"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert pii.base_spans(text) == plain_spans(text), text


def test_long_runs_stay_fast():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "@" * 100_000, "1 " * 150_000,
                 "a-" * 150_000, "+1" * 100_000):
        pii.base_spans(text)
        pii.candidates(text)


def test_addresses_of_many_zeros():
    assert pii.base_spans("0" * 5000 + ".1.2.3 x") == [("ip", 0, 5006)]
    assert pii.base_spans("9" * 5000 + ".1.2.3") == []


def test_high_recall_and_clean_texts():
    """Made-up identifiers of every kind are found whole, and look-alikes are left alone."""
    model = pii.fit_pii()
    personal = ['password = "{correcthorsebatterystaple}"', "passport number {X1234567} of", "passport: {123456789}",
                "mail {JOHN AT SITE DOT COM} now", "iban {GB82 WEST 1234 5698 7654 32} please",
                "pay to {DE89370400440532013000}.", "call {5551234567} today", "tel: {020 7946 0958} or"]
    clean = ["the password policy changed again", "the secret ingredient is patience", "a key difference between them",
             "order 5551234567 shipped", "model AB123456 in stock", "he was at home. com", "token economies were studied"]
    for text in personal:
        start, end = text.index("{"), text.index("}") - 1
        exact, added = pii.find_spans(model, [text.replace("{", "").replace("}", "")])[0]
        assert any(a <= start and end <= b for _, a, b in exact + added), (text, exact, added)
    for text, (exact, added) in zip(clean, pii.find_spans(model, clean)):
        assert not exact + added, (text, exact, added)


def test_added_spans_and_redaction(spark):
    texts = ['key token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" end', "call (555) 010-4477 today",
             "Version 2.0 of 2024-10-12, pages 12 14 18 22", None, "", "mail jo@site.example or 10.0.0.1"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, exact string")
    model = pii.fit_pii()
    rows = {r.doc_id: r for r in pii.pii_spans(spark, docs, model).collect()}
    assert [s.kind for s in rows[0].added] == ["secret"] and [s.kind for s in rows[1].added] == ["number"]
    assert all(not rows[i].exact and not rows[i].added for i in (2, 3, 4))
    assert [s.kind for s in rows[5].exact] == ["email", "ip"]
    clean = {r.doc_id: r.t for r in docs.select("doc_id", pii.redacted(spark, model, F.col("text")).alias("t")).collect()}
    assert clean == {0: 'key token = "[secret]" end', 1: "call [number] today", 2: texts[2], 3: None, 4: "",
                     5: "mail [email] or [ip]"}
    assert pii.pii_spans(spark, docs.limit(0), model).collect() == []


def test_unseen_examples():
    model = pii.fit_pii()
    examples = pii.made_up_examples(random.Random(1234), 1500)
    found = pii.find_spans(model, [text for text, *_ in examples])
    hits = [any(min(b, end) - max(a, start) > (end - start) / 2 for _, a, b in exact + added)
            for (_, start, end, _), (exact, added) in zip(examples, found)]
    personal = [hit for hit, (*_, label) in zip(hits, examples) if label]
    harmless = [hit for hit, (*_, label) in zip(hits, examples) if not label]
    assert sum(personal) > 0.95 * len(personal) and sum(harmless) < 0.05 * len(harmless)


def test_neighbouring_numbers_dotted_names_and_long_secrets_are_found_whole():
    rng = random.Random(5)
    long_key = "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGH0123456789") for _ in range(700))
    late_digit = "q" * 45 + "7" * 5
    wanted = {"call 555-123-4567 555-987-6543 today": ["555-123-4567", "555-987-6543"],
              "call 555-123-4567 555-987-6543 555-222-7788 now": ["555-123-4567", "555-987-6543", "555-222-7788"],
              "mail john.doe at site dot com now": ["john.doe at site dot com"],
              f'token = "{long_key}" end': [long_key]}
    found = pii.find_spans(pii.fit_pii(), list(wanted))
    for (text, values), (exact, added) in zip(wanted.items(), found):
        assert [text[a:b] for _, a, b in exact + added] == values
    assert ("secret", 4, 54) in pii.candidates(f"key {late_digit}")
