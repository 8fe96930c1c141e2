"""Reruns within a minute, large history files, and void tags in deep cards."""

from __future__ import annotations

import os

from fuelspark.operators.extract import extract_cards
from fuelspark.schemas import HISTORY_STORED
from fuelspark.sources import sinks


def test_latest_follows_a_rerun_of_the_same_minute(spark, scratch):
    history, latest = os.path.join(scratch, "history"), os.path.join(scratch, "latest")
    for station in ("OLD", "NEW"):
        values = {"region_slug": "r", "snapshot_date": "2026-01-05", "snapshot_time": "10-00", "station": station}
        rows = spark.createDataFrame([tuple(values.get(f.name) for f in HISTORY_STORED.fields)], HISTORY_STORED)
        sinks.write_snapshots(spark, rows, history)
        sinks.write_latest(spark, history, latest)
        assert [r.station for r in sinks.read_latest(spark, latest).collect()] == [station]
        assert [r.station for r in sinks.read_history(spark, history).collect()] == [station]


def test_void_tags_never_take_children():
    for breaks in ("<br>", "<br/>", "<br></br>", "</br>", "<br><br/></br>", "<img src='a'/><br/>"):
        deep = "<span>" * 5 + breaks + "$3.19" + "</span>" * 5
        page = f"<body><br>{breaks}<div><h3>Invented Fuel</h3>{breaks}<p>1 Some St</p>{deep}</div></body>"
        (_, text, price, heading, card, has_card, is_trend), = extract_cards(page)
        assert (price, heading, has_card, is_trend) == ("3.19", "Invented Fuel", True, False)
        assert card.split("\n") == ["Invented Fuel", "1 Some St", "$3.19"]
