"""Where, when and with which cards to fill up: each job against plain loops over the same rows.

All stations, prices and programs are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from fuelspark.operators.backlog import capture_backlog
from fuelspark.operators.forecast import city_price_forecast
from fuelspark.operators.nearby import cheaper_nearby
from fuelspark.operators.signup import signup_order


def miles_between(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))


def made_up_stations():
    rng, rows = random.Random(4), []
    centers = [(42.1, -72.5), (0.0, 179.95), (89.9, 10.0), (39.2, -76.8)]
    for i in range(400):
        lat, lon = rng.choice(centers)
        lat = min(90.0, lat + rng.gauss(0, 0.15))
        lon = (lon + rng.gauss(0, 0.15) + 180) % 360 - 180
        rows.append((f"S{i % 150}", f"{i % 200} Elm", rng.choice(["2026-01-02", "2026-01-03"]),
                     rng.choice(["07-00", "19-00"]), Decimal(rng.randrange(250, 262)) / 100, lat, lon))
    rows += [("Twin", "1 Oak", "2026-01-03", "07-00", Decimal(p), 42.1, -72.5) for p in ("2.49", "2.55", "2.49")]
    dense = [("Row", f"{i} Dense", "2026-01-03", "07-00", Decimal("3.00"), 10.0, 10.0 + i / 1e5) for i in range(60)]
    return rows + dense + [("Lost", "1 Oak", "2026-01-03", "07-00", Decimal("1.00"), None, 1.0),
                           ("Lost", "2 Oak", "2026-01-03", "07-00", Decimal("1.00"), 42.1, math.nan)]


@pytest.mark.parametrize("miles", [15.0, 2.0])
def test_cheapest_in_range_equals_all_pairs(spark, miles):
    rows = made_up_stations()
    table = spark.createDataFrame(rows, "station string, address string, snapshot_date string, "
                                        "snapshot_time string, net decimal(6,2), lat double, lon double")
    stations = {}
    for s, a, day, time, net, lat, lon in rows:
        if lat is not None and not math.isnan(lon):
            rank = (day, time, -net, -lat, -lon)
            stations[s, a] = max(stations.get((s, a), (rank,)), (rank, day, net, lat, lon))
    found = cheaper_nearby(table, miles).collect()
    assert len(found) == len(stations)
    for row in found:
        _, day, net, lat, lon = stations[row.station, row.address]
        options = [(net, -1.0, row.station, row.address, day)]
        for (s, a), (_, d, n, y, x) in stations.items():
            if n < net and (far := miles_between((lat, lon), (y, x))) <= miles:
                options.append((n, far, s, a, d))
        best = min(options)
        assert (row.best_net, row.best_station, row.best_address, row.best_date) == (best[0], *best[2:])
        assert row.miles == pytest.approx(max(best[1], 0.0), abs=1e-6)
        assert (row.snapshot_date, row.net, row.saving) == (day, net, net - best[0])


def test_signup_order_equals_trying_every_program(spark):
    rng, rows = random.Random(9), []
    for region in ("A", "B", "C"):
        for day in range(12):
            for _ in range(8):
                program = rng.choice(["-", "Arc", "Bolt", "Bolt", "arc", "Dune"]) if region != "C" else "-"
                base = Decimal(rng.randrange(280, 300)) / 100
                off = Decimal(0) if program == "-" else Decimal(rng.choice(["0.00", "0.05", "0.10"]))
                rows.append((region, f"2026-01-{day + 1:02}", rng.choice(["X", "Y"]), program, base, base - off))
    table = spark.createDataFrame(rows, "region_slug string, snapshot_date string, city string, "
                                        "discount_rule string, base decimal(6,2), net decimal(6,2)")
    expected = []
    for region in ("A", "B", "C"):
        own = [r for r in rows if r[0] == region]

        def cost(joined):
            least = {}
            for _, day, city, program, base, net in own:
                price = Fraction(net if program in joined else base)
                least[day, city] = min(least.get((day, city), price), price)
            return sum(least.values()) / len(least)

        joined = []
        while True:
            tries = [(cost([*joined, p]), p) for p in {r[3] for r in own} - {"-", *joined}]
            if not tries or min(tries)[0] >= cost(joined):
                break
            expected.append((region, len(joined) + 1, min(tries)[1], float(cost(joined)), float(min(tries)[0])))
            joined.append(min(tries)[1])
    found = sorted(tuple(r) for r in signup_order(table).collect())
    assert [r[:3] for r in found] == [r[:3] for r in expected] and {r[0] for r in found} == {"A", "B"}
    for row, (*_, before, after) in zip(found, expected):
        assert row[3:] == pytest.approx((before, after, before - after))


def test_forecasts_use_the_past_only_and_beat_todays_price(spark):
    rng, rows = random.Random(2), []
    for city in range(30):
        for day in range(60):
            if rng.random() < 0.9:
                price = Decimal(round(280 + 10 * math.sin(day / 15) + rng.gauss(0, 4))) / 100
                rows.append(("R", f"C{city}", str(datetime(2026, 1, 1) + timedelta(day))[:10], price))
    schema = "region_slug string, city string, snapshot_date string, min_net decimal(6,2)"
    found = {r[:3]: r for r in map(tuple, city_price_forecast(spark.createDataFrame(rows, schema)).collect())}
    assert len(found) == len(rows) and all(r[4] is not None for r in found.values())
    series = defaultdict(list)
    for row in sorted(rows):
        series[row[1]].append(row)
    for days in series.values():
        for row, after in zip(days, [*days[1:], None]):
            assert found[row[:3]][5] == (after and after[3])
    known = [r for r in found.values() if r[5] is not None]
    errors = [sum(abs(float(r[i]) - float(r[5])) for r in known) for i in (4, 3)]
    assert errors[0] < errors[1]
    cut = "2026-01-25"
    early = [r if r[2] <= cut else (*r[:3], r[3] + 1) for r in rows if r[2] <= cut or r[1] != "C3"]
    for row in city_price_forecast(spark.createDataFrame(early, schema)).where(f"snapshot_date <= '{cut}'").collect():
        assert row.forecast == found[tuple(row[:3])][4]


def test_backlog_lists_what_requests_wait_for(spark):
    at = [datetime(2026, 1, day) for day in range(1, 8)]
    requests = spark.createDataFrame([(1, at[1]), (2, at[4]), (3, at[6])], "request_id long, requested_ts timestamp")
    zips = spark.createDataFrame([(1, "01001"), (1, "01001"), (2, "01001"), (1, "01002"), (2, "01003"), (3, "1003")],
                                 "request_id long, zip string")
    pages = spark.createDataFrame([("01001", at[0]), ("01001", at[2]), ("01002", at[1]), ("09999", at[5])],
                                  "zip string, fetched_ts timestamp")
    rows = {r.zip: (r.requests, r.oldest_ts, r.last_fetch) for r in capture_backlog(requests, zips, pages).collect()}
    assert rows == {"01001": (1, at[4], at[2]), "01003": (1, at[4], None), "1003": (1, at[6], None)}
