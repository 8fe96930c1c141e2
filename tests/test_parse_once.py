"""The HTML parse is the costly step: a job runs it once, however many branches read it."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from fuelspark.operators import extract
from fuelspark.plans import jobs


@pytest.mark.parametrize("job", ["blocklist_filter", "loyalty_match", "dedup_first", "geocode_request",
                                 "geocode", "geocode_cache_refresh", "capture_observations"])
def test_each_page_is_parsed_once(spark, data_dir, monkeypatch, job):
    tables = os.path.join(data_dir, "sf0.001")
    parsed = spark.sparkContext.accumulator(0)
    plain = extract.extract_cards

    def counted(html):
        parsed.add(1)
        return plain(html)

    pages = jobs.page_scan(spark, tables).where("html IS NOT NULL").count()
    monkeypatch.setattr(extract, "extract_cards", counted)
    getattr(jobs, job)(spark, tables).count()
    assert parsed.value == pages > 0


def test_cards_leave_the_parser_a_few_pages_at_a_time():
    pages = pd.DataFrame({"page_id": range(1001), "html": ["<div><h3>Shell</h3><p>$3.05</p><p>$3.15</p></div>"] * 1000 + [None]})
    frames = list(extract._parse_pages([])(iter([pages, pages.tail(1)])))
    assert max(frame["page_id"].nunique() for frame in frames) <= extract.PAGES_AT_ONCE < 1000
    assert pd.concat(frames)["page_id"].tolist() == [i for i in range(1000) for _ in range(2)]
