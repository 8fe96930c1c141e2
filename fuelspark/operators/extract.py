"""Card extraction: one row per price text node of a captured listing page.

This is the one step that runs Python on the executors. Spark partitions the pages and
each task parses its pages with the standard library's lenient ``html.parser``: entities
are decoded, void tags get no children and unclosed tags are closed by their parent.

For every text node holding a price (script and comment text included), the card search
looks at up to 8 ancestors, nearest first:

1. an ancestor whose class contains ``PriceTrends`` marks a trend panel price;
2. otherwise a ``div`` with an ``h3`` below it is the card, and the search stops;
3. running past the document root leaves the price without a card;
4. if all 8 fail, the 9th ancestor is taken as the card without a check.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from decimal import Decimal
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelspark.functions.prices import PRICE_PATTERN
from fuelspark.schemas import PRICE

PRICE_RE = re.compile(PRICE_PATTERN)
SEARCH_DEPTH = 8
TREND_CLASS = "PriceTrends"

# Elements without children: the HTML standard's void elements, then the obsolete ones that
# it serializes like them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr "
    "basefont bgsound frame keygen param".split())

# Text below these elements is code or a reading aid, not part of the card text.
NON_TEXT_CONTAINERS = frozenset(["script", "style", "template", "rp", "rt"])

# The parser is shipped with each task by value, so executors need no installed copy of
# this package (the same effect as passing it with --py-files).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("node_pos", T.IntegerType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("price_digits", T.StringType()),
    T.StructField("heading", T.StringType()),
    T.StructField("card_text", T.StringType()),
    T.StructField("has_card", T.BooleanType()),
    T.StructField("is_trend", T.BooleanType()),
])

# Markup that needs no full parser: a tag with plain names and quoted values, up to its ">".
_NAME, _SPACE = r"[a-zA-Z][-a-zA-Z0-9_:.]*", r"[ \t\n\r\f]"
_PLAIN_TAG = re.compile(
    rf"""([a-zA-Z][-a-zA-Z0-9]*)((?:{_SPACE}+{_NAME}(?:="[^"]*"|='[^']*')?)*){_SPACE}*(/?)""")
_PLAIN_END = re.compile(r"/([a-zA-Z][-a-zA-Z0-9]*)")
_ATTRIBUTE = re.compile(rf"""{_SPACE}+({_NAME})(?:="([^"]*)"|='([^']*)')?""")
START, END, EMPTY, SPECIAL_START, END_OF_VOID = range(5)
CODE_TAGS = frozenset(["script", "style"])
# Python versions differ in how they read markup or entities inside these elements.
TEXT_ONLY_TAGS = frozenset("title textarea iframe noembed noframes xmp plaintext".split())
# Elements whose start needs more than a place on the way to the root.
SPECIAL_TAGS = NON_TEXT_CONTAINERS | CODE_TAGS | TEXT_ONLY_TAGS | {"h3"}
TAGS_KEPT = 1 << 14
_tags: dict[str, tuple[int, str, str]] = {}  # markup met before, as most tags come again


def _plain_tag(source: str) -> tuple[int, str, str] | None:
    """(event, tag, class) of the markup between "<" and ">"; None if it is not plain."""
    if end := _PLAIN_END.fullmatch(source):
        tag = end.group(1).lower()
        return (END_OF_VOID if tag in VOID_TAGS else END), tag, ""
    start = _PLAIN_TAG.fullmatch(source)
    if start is None:
        return None
    tag, cls = start.group(1).lower(), ""
    for name, double, single in _ATTRIBUTE.findall(start.group(2)):
        if name.lower() == "class":
            cls = double or single
    if "&" in cls or (start.group(3) and tag in CODE_TAGS | TEXT_ONLY_TAGS):
        return None
    if start.group(3) or tag in VOID_TAGS:
        return EMPTY, tag, cls
    return (SPECIAL_START if tag in SPECIAL_TAGS else START), tag, cls


class _Element:
    """An element, with the ranges that its content takes in the page's lists of visible text
    pieces and of h3 elements. Elements know only their parents, so a page is freed at once."""

    __slots__ = ("tag", "cls", "parent", "first_piece", "end_piece", "first_h3", "end_h3")

    def __init__(self, tag: str, cls: str, parent: _Element | None, first_piece: int, first_h3: int):
        self.tag = tag
        self.cls = cls
        self.parent = parent
        self.first_piece = first_piece
        self.first_h3 = first_h3


class _PageTree(HTMLParser):
    """Reads a page, keeping the innermost open element."""

    def __init__(self):
        self.top = _Element("", "", None, 0, 0)
        self.pending = ""
        self.hidden = 0  # open elements whose text is not card text
        self.pieces: list[str] = []  # stripped, non-empty visible text, in document order
        self.h3s: list[_Element] = []
        self.prices: list[tuple[str, str, _Element]] = []  # text, digits, parent

    def read_any(self, html: str):
        """Read a page of any markup."""
        super().__init__(convert_charrefs=True)
        self.feed(html)
        self.close()

    def _find_price(self, text: str):
        if "$" in text and (match := PRICE_RE.search(text)):
            self.prices.append((text, match.group(1), self.top))

    def _flush(self):
        text = self.pending
        if text:
            self.pending = ""
            self._find_price(text)
            if not self.hidden and (piece := text.strip()):
                self.pieces.append(piece)

    def _open(self, tag: str, cls: str):
        """Add an element; one that can have children stays open."""
        self._flush()
        if tag in VOID_TAGS:
            return
        element = self.top = _Element(tag, cls, self.top, len(self.pieces), len(self.h3s))
        if tag == "h3":
            self.h3s.append(element)
            element.first_h3 += 1
        elif tag in NON_TEXT_CONTAINERS:
            self.hidden += 1

    def _end(self):
        """Close the innermost element."""
        element = self.top
        element.end_piece, element.end_h3 = len(self.pieces), len(self.h3s)
        if element.tag in NON_TEXT_CONTAINERS:
            self.hidden -= 1
        self.top = element.parent

    def _close(self, tag: str):
        self._flush()
        element = self.top
        while element.parent is not None:
            if element.tag == tag:
                while self.top is not element:
                    self._end()
                self._end()
                return
            element = element.parent

    def handle_starttag(self, tag, attrs):
        cls = ""
        for name, value in attrs:
            if name == "class":
                cls = value or ""
        self._open(tag, cls)

    def handle_endtag(self, tag):
        if tag not in VOID_TAGS:  # void elements are never open
            self._close(tag)

    def handle_data(self, data):
        self.pending += data

    def handle_comment(self, data):
        self._flush()
        self._find_price(data)

    # Browsers read other markup declarations as comments, and so does this.
    handle_decl = handle_pi = unknown_decl = handle_comment

    def read_plain(self, html: str) -> bool:
        """Read a page of plain markup, far faster than ``read_any``. False if it holds anything
        else; the tree is then of no use.

        Ordinary elements, nearly all of a page, are opened and closed right in the loop, which
        keeps the state of the tree in local names between other elements."""
        pieces, h3s, known, find_price = self.pieces, self.h3s, _tags.get, PRICE_RE.search
        parts = iter(html.split("<"))
        text = next(parts)
        top, pending = self.top, unescape(text) if "&" in text else text
        for part in parts:
            found = known(part)  # a tag right before another one
            if found is not None:
                text = ""
            else:
                source, closed, text = part.partition(">")
                found = known(source + closed)
            if found is None:
                self.top, self.pending = top, pending
                if part.startswith("!--"):
                    part = part[3:]
                    while "-->" not in part:
                        if (more := next(parts, None)) is None:
                            return False
                        part += "<" + more
                    comment, _, text = part.partition("-->")
                    if "--" in comment or comment.startswith((">", "-")) or comment.endswith("-"):
                        return False
                    self.handle_comment(comment)
                    pending = unescape(text)
                    continue
                if closed and source[:8].lower() == "!doctype":
                    self.handle_decl(source[1:])
                    pending = unescape(text)
                    continue
                if not closed or (found := _plain_tag(source)) is None:
                    return False
                if len(_tags) >= TAGS_KEPT:
                    _tags.clear()
                _tags[source + closed] = found
            event, tag, cls = found
            if event <= END and not self.hidden:
                if pending:
                    if "$" in pending and (match := find_price(pending)):
                        self.prices.append((pending, match.group(1), top))
                    if piece := pending.strip():
                        pieces.append(piece)
                    pending = ""
                if event == START:
                    top = _Element(tag, cls, top, len(pieces), len(h3s))
                elif top.tag == tag:
                    top.end_piece = len(pieces)
                    top.end_h3 = len(h3s)
                    top = top.parent
                else:
                    self.top, self.pending = top, pending
                    self._close(tag)
                    top = self.top
            elif event != END_OF_VOID:
                self.top, self.pending = top, pending
                if event == END:
                    self._close(tag)
                else:
                    self._open(tag, cls)
                if event == EMPTY and tag not in VOID_TAGS:
                    self._close(tag)
                elif event == SPECIAL_START and tag in CODE_TAGS:
                    end = f"/{tag}>"
                    while not (part := next(parts, "")).lower().startswith(end):
                        if not part or tag in part.lower() or part.startswith("!--"):
                            return False
                        text += "<" + part
                    self.pending = text
                    self._close(tag)
                    text = part[len(end):]
                elif event == SPECIAL_START and tag in TEXT_ONLY_TAGS:
                    part = next(parts, "")
                    if not part.lower().startswith(f"/{tag}>") or ("&" in text and tag != "title"):
                        return False
                    self.pending = unescape(text)
                    self._close(tag)
                    text = part[len(tag) + 2:]
                top, pending = self.top, self.pending
            if text:
                pending += unescape(text) if "&" in text else text
        self.top, self.pending = top, pending
        return True

    def finish(self):
        self._flush()
        while self.top is not None:
            self._end()


def _read_page(html: str) -> _PageTree:
    tree = _PageTree()
    if not tree.read_plain(html):
        tree = _PageTree()
        tree.read_any(html)
    tree.finish()
    return tree


def _find_card(card: _Element | None) -> tuple[_Element | None, bool]:
    """The card search described in the module docstring, from a price's parent up: returns
    (card, is_trend)."""
    depth = 0
    while card is not None and depth < SEARCH_DEPTH:
        if card.parent is not None:
            if TREND_CLASS in card.cls:
                return None, True
            if card.tag == "div" and card.end_h3 > card.first_h3:
                return card, False
        card = card.parent
        depth += 1
    return card, False


def extract_cards(html: str) -> list[tuple]:
    """(node_pos, price_text, price_digits, heading, card_text, has_card, is_trend) for
    every price text node of one page, in document order."""
    tree = _read_page(html)
    pieces = tree.pieces
    rows, last, heading, card_text = [], None, None, None
    for text, digits, parent in tree.prices:
        card, is_trend = _find_card(parent)
        if card is not last:  # the prices of one card follow each other
            last, heading, card_text = card, None, None
            if card is not None:
                if card.end_h3 > card.first_h3:
                    h3 = tree.h3s[card.first_h3]
                    heading = "".join(pieces[h3.first_piece:h3.end_piece])
                card_text = "\n".join(pieces[card.first_piece:card.end_piece])
        rows.append((len(rows), text, digits if digits.isascii() else str(Decimal(digits)), heading, card_text, card is not None, is_trend))
    return rows


CARD_FIELDS = [f.name for f in CARD_SCHEMA.fields[1:]]
CARD_DTYPES = {"node_pos": "int32", "has_card": "bool", "is_trend": "bool"}  # others hold text
PAGES_AT_ONCE = 200
PAGES_PER_TASK = 4000


def _parse_pages(carry: list[str]):
    """A mapInPandas function: parse each page of a batch and repeat its page_id and
    ``carry`` columns on every card row, with their dtypes unchanged."""
    keep = ["page_id", *carry]

    def parsed(batch: pd.DataFrame) -> pd.DataFrame | None:
        source, rows = [], []
        for i, html in enumerate(batch["html"].tolist()):
            if html is None:
                continue
            cards = extract_cards(html)
            rows += cards
            source += [i] * len(cards)
        if not rows:
            return None
        columns = {c: batch[c].take(source).array for c in keep}
        for name, values in zip(CARD_FIELDS, zip(*rows)):
            columns[name] = pd.array(values, dtype=CARD_DTYPES.get(name, "object"))
        return pd.DataFrame(columns, copy=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A page gives many cards, so the cards of a whole batch would fill the worker's memory.
        for batch in batches:
            for first in range(0, len(batch), PAGES_AT_ONCE):
                cards = parsed(batch.iloc[first:first + PAGES_AT_ONCE])
                if cards is not None:
                    yield cards

    return run


def card_extract(pages: DataFrame, carry: list[str] | None = None,
                 expected: int | None = None) -> DataFrame:
    """One row per price text node of each page with html.

    Columns: page_id, the ``carry`` columns of the page, node_pos (0-based rank among the
    page's price nodes), price_text (the node's text), price, heading (first h3 of the
    card), card_text (visible card text, one stripped piece per line), has_card and
    is_trend. Only page_id, html and the carried columns cross into Python.

    Pages are dealt out first, PAGES_PER_TASK to a task: markup compresses so well that one
    split of a file can hold over a million pages, hours of work for one task. ``expected`` is
    their number, at least roughly, where the caller knows it; by default they are counted.
    """
    carry = list(carry or [])
    work = pages.select("page_id", *carry, "html").where(F.col("html").isNotNull())
    slots = pages.sparkSession.sparkContext.defaultParallelism
    if expected is None:
        expected = pages.count()
    work = work.repartition(max(slots * 2, math.ceil(expected / PAGES_PER_TASK)), "page_id")
    carried = [work.schema[c] for c in carry]
    schema = T.StructType([CARD_SCHEMA.fields[0], *carried, *CARD_SCHEMA.fields[1:]])
    raw = work.mapInPandas(_parse_pages(carry), schema)
    return raw.select(
        "page_id", *carry, "node_pos", "price_text",
        F.col("price_digits").cast(PRICE).alias("price"),
        "heading", "card_text", "has_card", "is_trend",
    )


class CardNodes:
    """SQL table function ``card_nodes(html)``: the card_extract rows of one page.

    For SQL callers, in a lateral join:
    ``SELECT p.page_id, c.* FROM pages p, LATERAL card_nodes(p.html) c``.
    The DataFrame function :func:`card_extract` is the faster path; this one parses a
    page per call.
    """

    def eval(self, html: str | None):
        if html is None:
            return
        for node_pos, text, digits, heading, card_text, has_card, is_trend in extract_cards(html):
            yield node_pos, text, Decimal(digits), heading, card_text, has_card, is_trend


CARD_NODES_TYPE = ("node_pos int, price_text string, price decimal(6,2), heading string, "
                   "card_text string, has_card boolean, is_trend boolean")


def register_sql_functions(spark) -> None:
    """Register ``card_nodes`` for use in ``spark.sql``."""
    spark.udtf.register("card_nodes", F.udtf(CardNodes, returnType=CARD_NODES_TYPE))
