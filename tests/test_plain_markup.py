"""Pages of plain markup take a short way through the parser, with the same cards."""

from __future__ import annotations

import pytest

from fuelspark.operators import extract

CARD = '<div class="card"><h3>Shell</h3><p>1 Main St</p><span>$3.05</span></div>'


@pytest.mark.parametrize("page", [
    f"<!DOCTYPE html><html><head><title>Gas &amp; more $2.99</title></head><body>{CARD}</body></html>",
    f"<script>if (a < b) show('$2.10 &amp;')</script>{CARD}<!-- <b>$4.44</b> -->",
    f"<div class='x PriceTrends'>$2.50<br/>a</br>b</div>{CARD}<p>$5.00 &#36;3.10",
])
def test_plain_pages_skip_the_full_parser(page, monkeypatch):
    assert extract._PageTree().read_plain(page)
    short = extract.extract_cards(page)
    monkeypatch.setattr(extract._PageTree, "read_plain", lambda self, html: False)
    assert short == extract.extract_cards(page) != []


@pytest.mark.parametrize("page", ["<a href='a>b'>x</a>", "a < b", "<!-- a --!> b -->", "<p class=x>", "<script>a"])
def test_other_markup_is_left_to_the_full_parser(page):
    assert not extract._PageTree().read_plain(page)


def test_ordinary_elements_are_read_without_a_call_each(monkeypatch):
    opened, plain = [], extract._PageTree._open
    monkeypatch.setattr(extract._PageTree, "_open", lambda self, tag, cls: (opened.append(tag), plain(self, tag, cls)))
    (_, text, _, heading, card, has_card, _), = extract.extract_cards(f"<main><p>Prices</p>{CARD}</main>")
    assert (text, heading, card, has_card) == ("$3.05", "Shell", "Shell\n1 Main St\n$3.05", True)
    assert opened == ["h3"]


def test_elements_in_hidden_text_keep_the_card_around_them():
    page = '<div><h3>Shell</h3><template><p>old</p></template><p>1 Main St</p><b>$3.05</b></div>'
    assert [row[4] for row in extract.extract_cards(page)] == ["Shell\n1 Main St\n$3.05"]
