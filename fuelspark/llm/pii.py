"""Personal data and credentials in texts: exact formats plus scored candidates.

Four formats are always reported: e-mail addresses, IP addresses, payment card numbers that
pass the Luhn check, and international phone numbers. On top of them, generators with high
recall propose further spans, which may overlap: number groups, spelled-out e-mail
addresses and long mixed strings. Boosted trees score each candidate by its format and its
context, and a threshold per generator, set on held-out examples for a required precision,
selects the spans to report. Of overlapping candidates the best score wins.

The trees are fitted when the job starts, on examples written from the rules below: the
formats of real identifiers, and of numbers and strings that are none.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelspark.llm.boosting import BoostedTrees, fit_boosted_trees

KINDS = ["email", "ip", "card", "phone"]
PRECISION = 0.99

KEYWORD = r"(?:token|key|secret|password|passwd|pwd|auth|bearer|credential)"
MAYBE = re.compile(rf"[0-9@]|(?i:\bat\b|{KEYWORD}s?\b)")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs give the same matches and keep long digit strings linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

GENERATORS = ["number", "contact", "secret", "identity"]
NUMBERS = re.compile(r"[0-9][0-9 ()./-]*+")
LONGEST_NUMBER = 31  # characters of one written number; longer rows of groups hold several
AT = re.compile(r" ?[(\[]?(?:@|\b(?i:at)\b)[)\]]? ?")
LABEL = re.compile(r"[A-Za-z0-9-]++")
NEXT_LABEL = re.compile(r" ?[(\[]?(?:\.|\b(?i:dot)\b)[)\]]? ?[A-Za-z0-9-]{2,}+")
SPELLED_DOT = re.compile(r"(?<=[A-Za-z0-9_%+-]) ?[(\[]?\b(?i:dot)\b[)\]]? ?$")
LONGEST_LOCAL, LONGEST_DOMAIN = 64, 253  # of a valid e-mail address
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+")
# What a credential word assigns, whatever it is made of.
ASSIGNED = re.compile(rf"(?i:\b{KEYWORD}s?)[\"']?(?: ?[=:] ?| is | )[\"']?(?P<value>[^\s\"']{{7,}}[^\s\"'.,;:!?*)\]])")
# Document numbers, and account numbers that start with a country and may be spaced.
DOCUMENT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{0,3}[0-9]{6,10}[A-Z]?(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?![A-Za-z0-9])")
SCORED_AT_ONCE = 20_000
CONTEXTS = [
    re.compile(r"\b(?:tel|phone|call|mobile|fax|mail|contact|reach)\b"),
    re.compile(rf"\b{KEYWORD}\b"),
    re.compile(r"\b(?:ssn|passport|iban|account|card|social|taxpayer|licence)\b"),
    re.compile(r"\b(?:version|isbn|page|pages|order|figure|year|build|dated|invoice|part|commit)\b"),
]


@dataclass
class PiiModel:
    trees: BoostedTrees
    thresholds: dict[str, float]


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping e-mail addresses, searched from their at signs."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start, end = at, None
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = free = domain.end()
            found.append((start, end))
        at = text.find("@", end or at + 1)
    return found


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the four exact formats, in the order of KINDS, then by start."""
    if not MAYBE.search(text):
        return []
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text)
              if 13 <= len(d := _digits(m[0]) if m.end() - m.start() <= 37 else "") <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Every span from the start of a group of digits to the end of the same or a later one."""
    for row in NUMBERS.finditer(text):
        groups = [m.span() for m in re.finditer("[0-9]+", row[0])]
        for i, (start, _) in enumerate(groups):
            start += row.start()
            before = text[start - 1:start]
            if before.isalnum() and before.isascii():
                continue
            if before and before in "(+":
                start -= 1
            for at in range(i, len(groups)):
                end = groups[at][1] + row.start()
                if end - start > LONGEST_NUMBER:
                    break
                if end - start >= 8 and not (text[end:end + 1].isalnum() and text[end:end + 1].isascii()):
                    yield start, end


def _contacts(text: str) -> Iterator[tuple[int, int]]:
    """Spelled-out addresses around each at: every start after a spelled dot, every end of a label."""
    free = 0
    for at in AT.finditer(text):
        label = LABEL.match(text, at.end())
        ends, end = [], label and label.end()
        while label and (label := NEXT_LABEL.match(text, end)) and label.end() - at.end() <= LONGEST_DOMAIN:
            end = label.end()
            ends.append(end)
        start, starts = at.start(), []
        while ends:
            last = start
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start == last:
                break
            starts.append(start)
            dot = SPELLED_DOT.search(text[max(free, start - 8):start])
            if not dot or at.start() - start >= LONGEST_LOCAL:
                break
            start -= len(dot[0])
        free = at.end()
        yield from ((start, end) for start in starts for end in ends)


def _secrets(text: str) -> set[tuple[int, int]]:
    """Long mixed strings, and what follows a credential word."""
    return {*(m.span() for m in SECRET.finditer(text)), *(m.span("value") for m in ASSIGNED.finditer(text))}


def _checked_account(value: str) -> bool:
    """Whether an account number's check digits hold: its letters count as 10 to 35, its first
    four signs move to the end, and the number leaves 1 when divided by 97."""
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans proposed by the generators; they may overlap."""
    if not MAYBE.search(text):
        return []
    return [*(("number", *span) for span in _numbers(text)), *(("contact", *span) for span in _contacts(text)),
            *(("secret", *span) for span in _secrets(text)),
            *(("identity", *m.span()) for kind in (DOCUMENT, ACCOUNT) for m in kind.finditer(text))]


def features(text: str, name: str, start: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    value = text[start:end]
    before, after = text[max(0, start - 32):start].lower(), text[end:end + 16].lower()
    digits = _digits(value)
    groups = re.findall(r"[A-Za-z0-9]+", value)
    letters = sum(c.isalpha() for c in value)
    last = before.rstrip()[-1:]
    return [
        GENERATORS.index(name), len(value), len(digits), letters,
        sum(c.isupper() for c in value), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), len(set(value)) / len(value),
        sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:])),
        value.count("-"), value.count("."), value.count("/"), value.count(" "),
        value.count("("), value[0] == "+", value[0] == "0", "@" in value,
        13 <= len(digits) <= 19 and luhn(digits),
        last in ('"', "'"), last in ("=", ":"), last in ("$", "€", "#"), after[:1] in ('"', "'"),
        re.search(r"[=:]\s*[\"']?$", before) is not None,
        re.search(r"[0-9][(]?[./-]?$|[0-9]\) ?$|\bdot\b\W*$", before) is not None,
        re.match(r"[./-][0-9]|\W{0,2}dot\b", after) is not None,
        len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        max(map(len, re.findall(r"[0-9]+", value)), default=0), value.count(")"),
        re.search(r"[0-9] [0-9]", value) is not None and "-" in value,
        re.search(r"\b(?i:dot)\b", value) is not None,
        name == "identity" and _checked_account(value), value.isalpha(), value.islower(),
        *(pattern.search(before) is not None for pattern in CONTEXTS),
    ]


def made_up_examples(rng: random.Random, n: int) -> list[tuple[str, int, int, int]]:
    """(text, start, end, label) of invented identifiers and of harmless look-alikes.

    All names, numbers and credentials here are made up by the random generator.
    """
    def some(chars, low, high=None):
        return "".join(rng.choice(chars) for _ in range(rng.randint(low, high or low)))

    number, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    upper = lower.upper()
    mixed = lower + upper + number

    def word():
        return some(lower, 2, 9)

    def password_like():
        return some(rng.choice(["0123456789abcdef", mixed, mixed + "-_", mixed + "+/"]), 20, rng.choice([64, 64, 64, 2000]))

    def account():
        body = some(upper, 2) + "00" + some(rng.choice([number, upper]), 4) + some(number, 8, 22)
        check = next(c for c in range(2, 99) if _checked_account(f"{body[:2]}{c:02}{body[4:]}"))
        value = f"{body[:2]}{check:02}{body[4:]}"
        return rng.choice([value, " ".join(value[i:i + 4] for i in range(0, len(value), 4))])

    personal = [
        (account, ["iban ", "account: ", "", "pay to "]),
        (lambda: account().replace(" ", ""), ["iban ", "transfer to ", "", "pay to "]),
        (lambda: some(upper, 0, 2) + some(number, 7, 9), ["passport ", "passport: ", "passport number "]),
        (lambda: some(number, 10, 11), ["call ", "tel: ", "phone ", "mobile: "]),
        (lambda: f"0{some(number, 2, 3)} {some(number, 3, 4)} {some(number, 4)}", ["call ", "tel: ", "phone "]),
        (lambda: "".join(word() for _ in range(rng.randint(3, 5))), ['password = "', "password: ", "secret='", 'pwd="']),
        (lambda: f"{word()} at {word()} dot com".upper(), ["mail ", "CONTACT ", ""]),
        (lambda: f"({some(number, 3)}) {some(number, 3)}-{some(number, 4)}", ["call ", "phone: ", "tel ", ""]),
        (lambda: f"{some(number, 3)}-{some(number, 3)}-{some(number, 4)}", ["call ", "mobile ", "fax: "]),
        (lambda: f"{some(number, 3)}-{some(number, 2)}-{some(number, 4)}", ["ssn ", "ssn: ", "social security ", ""]),
        (lambda: f"{word()}{rng.choice('._')}{word()} at {word()} dot {rng.choice(['com', 'org', 'net'])}", ["mail ", ""]),
        (lambda: f"{word()} at {word()} dot {rng.choice(['com', 'org', 'net'])}", ["mail ", "contact ", ""]),
        (lambda: f"{word()}[at]{word()}[dot]{rng.choice(['com', 'org', 'net'])}", ["mail ", "reach ", ""]),
        (password_like, ['token = "', "api_key=", 'secret: "', "password = '", "key: ", "bearer "]),
    ]
    harmless = [
        (lambda: f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1900, 2030)}", ["", "dated "]),
        (lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", ["", "on "]),
        (lambda: f"{rng.randint(1900, 1999)}-{rng.randint(2000, 2030)}", ["", "years "]),
        (lambda: f"{some(number, 1, 2)}.{some(number, 1, 2)}.{some(number, 4, 6)}", ["version ", "build "]),
        (lambda: f"978-{some(number, 1)}-{some(number, 4)}-{some(number, 4)}-{some(number, 1)}", ["isbn ", ""]),
        (lambda: some(number, 8, 20), ["", "order ", "invoice ", "part "]),
        (lambda: " ".join(some(number, 1, 4) for _ in range(rng.randint(4, 8))), ["", "pages "]),
        (lambda: f"{some(number, 3)} {some(number, 3)} {some(number, 3)}", ["$", "", "€"]),
        (lambda: f"{word()} at {word()}. {word()}", ["", "was "]),
        (lambda: f"{word()}-{word()}-{some(number, 1, 4)}-{word()}", ["", "see "]),
        (lambda: f"{word()}/{word()}/{word()}{some(number, 1, 3)}/{word()}", ["", "in "]),
        (lambda: some("0123456789abcdef", 40), ["commit ", "commit: "]),
        (lambda: some(lower, 8, 14), ["key ", "the secret ", "password ", "a token is ", "auth "]),
        (lambda: some(upper, 1, 3) + some(number, 6, 10), ["", "model ", "part ", "order "]),
        (lambda: " ".join([some(upper, 2) + some(number, 2), *(some(number, 4) for _ in range(4))]), ["", "part "]),
    ]
    examples = []
    for i in range(n):
        label = i % 2
        make, leads = rng.choice(personal if label else harmless)
        value = make()
        left = " ".join(word() for _ in range(rng.randint(0, 6)))
        start = left + (" " if left else "") + rng.choice(leads)
        closing = start[-1:] if start[-1:] in ('"', "'") else ""
        if label and value[-4:].isdigit() and len(value) < 15:  # often one of a row of numbers
            start += "".join(make() + " " for _ in range(rng.choice([0, 0, 1, 2])))
            closing = "".join(" " + make() for _ in range(rng.choice([0, 0, 1, 2])))
        text = start + value + closing + rng.choice([" ", ", ", ". ", "\n", "*** "]) + word()
        examples.append((text, len(start), len(start) + len(value), label))
    return examples


def fit_pii(examples: int = 7000, precision: float = PRECISION, seed: int = 7) -> PiiModel:
    """Fit the trees and set each generator's threshold on examples they have not seen.

    A candidate counts as personal if it is an example's identifier, not a part of it or more.
    """
    rows, labels, names = [], [], []
    for text, start, end, label in made_up_examples(random.Random(seed), examples):
        for name, a, b in candidates(text):
            if a < end and start < b:
                rows.append(features(text, name, a, b))
                labels.append(label and (a, b) == (start, end))
                names.append(name)
    rows, labels, names = np.array(rows, float), np.array(labels, float), np.array(names)
    held = np.arange(len(rows)) % 3 == 0
    trees = fit_boosted_trees(rows[~held], labels[~held])
    chance = trees.probability(rows)
    thresholds = {}
    for name in GENERATORS:
        mine = held & (names == name)
        order = np.argsort(-chance[mine], kind="stable")
        right = np.cumsum(labels[mine][order]) / np.arange(1, mine.sum() + 1)
        good = np.flatnonzero(right >= precision)
        lowest = chance[mine][order][good[-1]] if len(good) else 1.0
        thresholds[name] = float(max(lowest, 0.5))
    return PiiModel(trees, thresholds)


class SortedSpans:
    """Spans in order of their starts, to which only spans that overlap none are added."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        self.starts, self.ends = [], []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def add(self, start: int, end: int) -> bool:
        at = bisect_left(self.ends, start + 1)
        if at < len(self.starts) and self.starts[at] < end:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def find_spans(model: PiiModel, texts: list[str]) -> list[tuple[list, list]]:
    """For each text: (exact spans, added spans), each a list of (kind, start, end)."""
    exact = [base_spans(text) for text in texts]
    proposed = ((i, *c) for i, text in enumerate(texts) for c in candidates(text))
    likely: list[tuple] = []
    while part := list(islice(proposed, SCORED_AT_ONCE)):
        chance = model.trees.probability(np.array([features(texts[i], *c) for i, *c in part], float))
        likely += [(-p, *c) for p, c in zip(chance, part) if p >= model.thresholds[c[1]]]
    added: list[list] = [[] for _ in texts]
    taken = [SortedSpans(spans) for spans in exact]
    for _, i, name, start, end in sorted(likely, key=lambda c: (c[0], c[3] - c[4])):
        if taken[i].add(start, end):
            added[i].append((name, start, end))
    return [(e, sorted(a, key=lambda s: (GENERATORS.index(s[0]), s[1])))
            for e, a in zip(exact, added)]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
FOUND = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("exact", SPANS),
                      T.StructField("added", SPANS)])


def pii_spans(spark: SparkSession, docs: DataFrame, model: PiiModel) -> DataFrame:
    """One row (doc_id, exact, added) per row of ``docs`` (doc_id, text).

    Spans are (kind, start, end) in code points, end exclusive. Null and empty texts have
    none; repeated rows are reported each; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(_parts(model))

    def run(batches):
        known = _model(shared.value)
        for batch in batches:
            found = find_spans(known, batch.column("text").to_pylist())
            columns = [[[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in side]
                       for side in zip(*found)] or [[], []]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, kind) for c in columns)],
                names=["doc_id", "exact", "added"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, FOUND)


def _parts(model: PiiModel) -> tuple:
    """The model as plain arrays, which every worker can read without this package."""
    trees = model.trees
    return trees.feature, trees.threshold, trees.leaf, trees.base, model.thresholds


def _model(parts: tuple) -> PiiModel:
    return PiiModel(BoostedTrees(*parts[:4]), parts[4])


def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    pieces, free = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= free:
            pieces += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join([*pieces, text[free:]])


def redacted(spark: SparkSession, model: PiiModel, text: Column) -> Column:
    """The text with personal data replaced; null stays null."""
    shared = spark.sparkContext.broadcast(_parts(model))

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        whole = [t or "" for t in texts]
        found = find_spans(_model(shared.value), whole)
        return pd.Series([None if old is None else redact_text(t, exact + added) if exact or added else t
                          for old, t, (exact, added) in zip(texts, whole, found)], dtype=object)

    return run(text)
