"""Scalar expressions and the HTML card walker on small hand-made inputs."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fuelspark.functions.cleaning import station_name, street_address
from fuelspark.functions.geo import state_hint
from fuelspark.functions.naming import (
    parse_snapshot_name, region_slug, snapshot_date, snapshot_file_name, snapshot_time,
)
from fuelspark.functions.prices import price_from_text
from fuelspark.functions.text import norm_name
from fuelspark.operators.extract import card_extract, extract_cards, register_sql_functions
from fuelspark.operators.pricing import blocklist_filter, loyalty_match
from fuelspark.sources.tables import read_table


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("$2.00", Decimal("2.00")), ("$ 5.99", Decimal("5.99")), ("$3.499", Decimal("3.49")),
    ("$1.99 $6.00 $12.99 $3.5", None), ("$3.09 or $2.99", Decimal("3.09")),
    ("$ 4.10", Decimal("4.10")),
])
def test_price_from_text(spark, text, expected):
    assert one(spark, price_from_text, text) == expected


@pytest.mark.parametrize("heading, expected", [
    ("Shell1.2 mi away", "Shell"), ("76", "76"), ("760.5 mi", ""), ("Gulf 2 Mi", "Gulf 2 Mi"),
    (None, "Unknown"), (" Dale’s 3 mi", "Dale’s"),
])
def test_station_name(spark, heading, expected):
    assert one(spark, station_name, heading) == expected


@pytest.mark.parametrize("text, expected", [
    ("Shell\n12 Oak PKE\n$2.99", "12 Oak Pike"),
    ("3 Hours Ago\n45 Elm St  Town", "45 Elm St"),
    ("1 Day Ago\n45 Elm St", "1 Day Ago"),
    ("9 Chicago Ave", "Unknown Address"),
    ("7 Main St #4", "7 Main St"),
    ("123456 Long Rd\n12-34 Main St", "Unknown Address"),
    ("10 Pine Rd", "10 Pine Rd"),
    ("", "Unknown Address"),
])
def test_street_address(spark, text, expected):
    assert one(spark, street_address, text) == expected


@pytest.mark.parametrize("zip_code, expected", [
    ("21044", "Maryland"), ("20794", "Maryland"), ("11901", "New York"),
    ("01002", "Massachusetts"), ("10001", None), ("2", None),
])
def test_state_hint(spark, zip_code, expected):
    assert one(spark, state_hint, zip_code) == expected


@pytest.mark.parametrize("name, expected", [
    ("Maryland (ALL: Columbia, EC, Severn)", "Maryland_ALL_Columbia_EC_Severn"),
    ("North / I-91", "North___I-91"),
    ("Upper  Fairhaven Metro 0-2", "Upper__FairhavenMetro_0-2"),
    ("Straße #1.5", "Straße_15"),
])
def test_region_slug(spark, name, expected):
    assert one(spark, region_slug, name) == expected


@pytest.mark.parametrize("utc, expected", [
    (datetime(2025, 12, 7, 4, 59, 30, tzinfo=timezone.utc), "2025-12-06_23-59"),
    (datetime(2025, 7, 1, 4, 0, tzinfo=timezone.utc), "2025-07-01_00-00"),
])
def test_snapshot_local_name(spark, utc, expected):
    df = spark.createDataFrame([(utc,)], "ts timestamp")
    row = df.select(snapshot_date(F.col("ts")).alias("d"), snapshot_time(F.col("ts")).alias("t")).first()
    assert f"{row.d}_{row.t}" == expected


@pytest.mark.parametrize("name, expected", [
    ("gas_A_B_2026-01-02_07-30.csv", ("A_B", "2026-01-02", "07-30")),
    ("gas_A_2026-13-45_99-99.csv", ("A", "2026-13-45", "99-99")),
    ("latest_A.csv", None),
    ("gas_A_2026-01-02_07-30.csv.bak", None),
])
def test_parse_snapshot_name(spark, name, expected):
    parsed = one(spark, parse_snapshot_name, name)
    assert (tuple(parsed) if parsed else None) == expected


def test_snapshot_name_round_trip(spark):
    df = spark.createDataFrame([("A__b-c", "2026-01-02", "07-30")], "s string, d string, t string")
    name = df.select(snapshot_file_name(F.col("s"), F.col("d"), F.col("t")).alias("n"))
    assert tuple(name.select(parse_snapshot_name(F.col("n"))).first()[0]) == ("A__b-c", "2026-01-02", "07-30")


def test_norm_name(spark):
    assert one(spark, norm_name, "Stop & Shop") == one(spark, norm_name, "stop-and-shop")
    assert one(spark, norm_name, "Dale’s") == one(spark, norm_name, "Dale's") == "dales"


# Every rule, term and station below is made up for the test.
@pytest.mark.parametrize("more", [0, 3000])
def test_loyalty_match(spark, more):
    """The first matching rule wins, whatever its amount, length or place in the name."""
    rules = [(7, "Moss Fuel", "0.30"), (2, "moss", "0.01"), (5, "O'Dell", "0.20"), (9, "Zero Club", "0.00"), (4, "Rill & Son", "0.15")]
    rules += [(10 + i, f"Unseen Brand {i}", "0.50") for i in range(more)]
    table = spark.createDataFrame([(p, b, Decimal(a)) for p, b, a in rules],
                                  "priority int, brand string, amount decimal(6,2)")
    expected = {
        "The MOSS FUEL Stop": ("moss", "2.99"),       # the longer brand has a later priority
        "O'Dell and Rill & Son": ("Rill & Son", "2.85"),  # two matches in one name
        "O'DELL": ("O'Dell", "2.80"),
        "O’Dell": ("-", "3.00"),                      # a curly apostrophe is another character
        "Rill and Son": ("-", "3.00"),
        "zero club pump": ("Zero Club", "3.00"),      # a rule of no value still names itself
        "": ("-", "3.00"),
        None: ("-", "3.00"),
    }
    cards = spark.createDataFrame([(s,) for s in expected], "station string").withColumn(
        "price", F.lit(Decimal("3.00")).cast("decimal(6,2)"))
    got = {r.station: (r.discount_rule, str(r.net)) for r in loyalty_match(cards, table).collect()}
    assert got == expected


@pytest.mark.parametrize("more", [0, 3000])
def test_blocklist_filter(spark, more):
    """A term anywhere in the name or the address drops the row; only case is ignored."""
    terms = ["members only", "Pier 9", "L'Orme"] + [f"unseen term {i}" for i in range(more)]
    cards = [
        ("Depot (Members ONLY)", "4 Kiln Rd, 01001", False),
        ("Harbor Gas", "12 PIER 9 Way, 01001", False),
        ("Harbor Gas", "12 Pier\u00a09 Way, 01001", True),  # a no-break space is no space
        ("L’Orme", "4 Kiln Rd, 01001", True),
        ("xl'ormex", None, False),
        (None, "4 Kiln Rd, 01001", True),
    ]
    rows = spark.createDataFrame([(i, s, a) for i, (s, a, _) in enumerate(cards)],
                                 "id int, station string, address string")
    kept = blocklist_filter(rows, spark.createDataFrame([(t,) for t in terms], "term string"))
    assert {r.id for r in kept.collect()} == {i for i, card in enumerate(cards) if card[2]}


PAGES = {
    "plain": '<div><h3>Shell</h3><p>1 Oak St</p><b>$2.99</b></div>',
    "two": '<div><h3>Shell</h3><p>1 Oak St</p><b>$3.09</b><b>$2.99</b></div>',
    "trend": '<div class="xPriceTrends"><h3>Avg</h3><b>$2.99</b></div>',
    "card_in_trend": '<div class="PriceTrends"><div><h3>Shell</h3><b>$2.99</b></div></div>',
    "no_card": '<html><body><p>$2.99</p></body></html>',
    "split": '<div><h3>BP</h3><b>$</b><b>2.99</b></div>',
    "deep8": '<div><h3>Mobil</h3>' + '<span>' * 8 + '$2.99' + '</span>' * 8 + '</div>',
    "deep9": '<div><h3>Mobil</h3>' + '<span>' * 9 + '$2.99' + '</span>' * 9 + '</div>',
    "comment": '<div><h3>Gulf</h3><!-- was $3.10 --><p>$3.05</p></div>',
    "entities": '<div><h3>Dale&#8217;s &amp; Co</h3><p>5&nbsp;Elm St<br>Town</p><i>$2.50</i></div>',
    "unclosed": '<div><h3>Sunoco</h3><p>9 Ash Rd<p><b>$3.33</div>',
}


def test_card_walker_cases():
    got = {k: extract_cards(v) for k, v in PAGES.items()}
    assert got["plain"] == [(0, "$2.99", "2.99", "Shell", "Shell\n1 Oak St\n$2.99", True, False)]
    assert [r[2] for r in got["two"]] == ["3.09", "2.99"]
    assert got["trend"] == [(0, "$2.99", "2.99", None, None, False, True)]
    assert got["card_in_trend"][0][3:] == ("Shell", "Shell\n$2.99", True, False)
    assert got["no_card"] == [(0, "$2.99", "2.99", None, None, False, False)]
    assert got["split"] == []
    assert got["deep8"][0][3] == "Mobil" and got["deep8"][0][5]
    assert got["deep9"][0][3:] == (None, "$2.99", True, False)
    assert [(r[1], r[4]) for r in got["comment"]] == [(" was $3.10 ", "Gulf\n$3.05"), ("$3.05", "Gulf\n$3.05")]
    assert got["entities"][0][3:5] == ("Dale’s & Co", "Dale’s & Co\n5 Elm St\nTown\n$2.50")
    assert got["unclosed"][0][3:] == ("Sunoco", "Sunoco\n9 Ash Rd\n$3.33", True, False)


def test_card_extract_on_spark(spark):
    pages = spark.createDataFrame([(i, html) for i, html in enumerate(PAGES.values())] + [(99, None)],
                                  "page_id bigint, html string")
    rows = card_extract(pages).collect()
    expected = sum(len(extract_cards(v)) for v in PAGES.values())
    assert len(rows) == expected
    assert {r.price for r in rows} >= {Decimal("2.99"), Decimal("3.33")}


def test_sql_table_function_equals_card_extract(spark, data_dir):
    register_sql_functions(spark)
    pages = read_table(spark, os.path.join(data_dir, "odd"), "capture_pages")
    pages.createOrReplaceTempView("odd_pages")
    via_sql = spark.sql(
        "SELECT p.page_id, c.* FROM odd_pages p, LATERAL card_nodes(p.html) c").collect()
    via_frame = card_extract(pages).collect()
    assert sorted(map(tuple, via_sql)) == sorted(map(tuple, via_frame))
    assert len(via_sql) > 0
