"""A plain-Python version of the capture pipeline, row by row, used to check the Spark jobs.

It reuses only the HTML card walker (checked on its own against hand-made pages); every
other step is written here again with Python's ``re``, ``zoneinfo`` and dictionaries.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from datetime import timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from fuelspark.operators.extract import extract_cards

NOISE = ["Regular", "Premium", "Diesel", "Midgrade", "UNL88", "Cash", "Credit", "Station Brand",
         "Payment", "Hours", "ago"]
NEW_YORK = ZoneInfo("America/New_York")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def station_name(heading):
    name = "Unknown" if heading is None else heading
    m = re.search(r"\d+(\.\d+)?\s*mi", name)
    if m:
        name = name[:m.start()]
    return name.strip()


def street_address(card_text):
    text = re.sub(r"\bPke\b", "Pike", card_text, flags=re.IGNORECASE)
    for line in re.split(r"\s{2,}|\n", text):
        line = line.strip()
        if any(w in line for w in NOISE):
            continue
        m = re.match(r"\d{1,5}\s+[A-Za-z0-9.\s\-,']+", line)
        if m:
            return m.group(0).strip()
    return "Unknown Address"


def region_slug(name):
    name = name.replace("/", "_").replace(" ", "_")
    return "".join(ch for ch in name if ch in "_-" or unicodedata.category(ch).startswith("L")
                   or unicodedata.category(ch) == "Nd")


def state_hint(zip_code):
    return {"20": "Maryland", "21": "Maryland", "11": "New York", "01": "Massachusetts"}.get(zip_code[:2])


def kept_pages(pages):
    best = {}
    for p in pages:
        key = (p["region_name"], p["snapshot_ts"], p["zip_pos"])
        if key not in best or (p["fetched_ts"], p["page_id"]) < (best[key]["fetched_ts"], best[key]["page_id"]):
            best[key] = p
    return list(best.values())


def first_rule(station, rules):
    for r in sorted(rules, key=lambda r: r["priority"]):
        if r["brand"].lower() in station.lower():
            return r["brand"], r["amount"]
    return "-", Decimal("0.00")


def geocode(requests, cache, structured, freeform):
    current = {}
    for c in cache:
        k = c["geo_key"]
        rank = (-c["cached_ts"].timestamp(), c["lat"] is None, c["lat"] or 0.0)
        if k not in current or rank < current[k][0]:
            current[k] = (rank, c)
    out = {}
    for key, req in requests.items():
        if key in current:
            c = current[key][1]
            out[key] = (c["lat"], c["lon"]) if c["status"] == "hit" else (None, None)
            continue
        found = sorted((g["lat"], g["lon"]) for g in structured
                       if req["s_street"] is not None and g["street"] == req["s_street"]
                       and g["zip"] == req["zip"] and g["state"] == req["state"])
        if not found:
            found = sorted((g["lat"], g["lon"]) for g in freeform if g["query"] == req["query"])
        out[key] = found[0] if found else (None, None)
    return out


def capture_observations(tables_dir: str, with_order: bool = False) -> list[tuple]:
    """Observation rows; ``with_order`` appends (zip_pos, node_pos)."""
    terms = [t["term"].lower() for t in rows(tables_dir, "blocked_terms")]
    rules = rows(tables_dir, "discount_rules")
    labels = {}
    for r in rows(tables_dir, "region_zips"):
        rank = (r["region_id"], r["zip_pos"])
        if r["zip"] not in labels or rank > labels[r["zip"]][0]:
            labels[r["zip"]] = (rank, r["city"])

    first_seen = {}
    for page in kept_pages(rows(tables_dir, "capture_pages")):
        if page["html"] is None:
            continue
        for node_pos, _, price, heading, card_text, has_card, is_trend in extract_cards(page["html"]):
            if not has_card or is_trend:
                continue
            station = station_name(heading)
            street = street_address(card_text)
            address = f"{street}, {page['zip']}"
            if any(t in station.lower() or t in address.lower() for t in terms):
                continue
            brand, amount = first_rule(station, rules)
            key = (page["region_name"], page["snapshot_ts"], station, address)
            order = (page["zip_pos"], node_pos)
            if key not in first_seen or order < first_seen[key][0]:
                first_seen[key] = (order, dict(
                    zip=page["zip"], street=street, base=Decimal(price),
                    net=Decimal(price) - amount, rule=brand, order=order))

    requests = {}
    for (region, ts, station, address), (_, row) in first_seen.items():
        known = row["street"] != "Unknown Address"
        place = row["street"] if known else station
        key = f"{place}, {row['zip']}"
        state = state_hint(row["zip"])
        query = ", ".join([place, row["zip"]] + ([state] if state else []) + ["USA"])
        if key not in requests or known:
            requests[key] = dict(s_street=row["street"] if known else None, zip=row["zip"],
                                 state=state, query=query)
    coords = geocode(requests, rows(tables_dir, "geo_cache"), rows(tables_dir, "geo_structured"),
                     rows(tables_dir, "geo_freeform"))

    named = defaultdict(list)
    for (region, ts, station, address), (_, row) in first_seen.items():
        local = ts.astimezone(timezone.utc).astimezone(NEW_YORK)
        ident = (region_slug(region), local.strftime("%Y-%m-%d"), local.strftime("%H-%M"))
        named[ident].append((ts, region, station, address, row))
    out = []
    for (slug, date, time), items in named.items():
        winner = max((ts, region) for ts, region, *_ in items)
        for ts, region, station, address, row in items:
            if (ts, region) != winner:
                continue
            known = row["street"] != "Unknown Address"
            lat, lon = coords[f"{row['street'] if known else station}, {row['zip']}"]
            city = labels[row["zip"]][1] if row["zip"] in labels else row["zip"]
            out.append((slug, date, time, city, row["zip"], station, address, row["base"],
                        row["net"], row["rule"], lat, lon) + (row["order"] if with_order else ()))
    return out


def capture_rejects(tables_dir: str) -> list[tuple]:
    """Per region, New York day and reason: pages, rejected, share, runs, whole_runs."""
    per_run = defaultdict(lambda: defaultdict(int))
    for page in kept_pages(rows(tables_dir, "capture_pages")):
        run = (page["region_name"], page["snapshot_ts"])
        per_run[run][None] += 1
        html = page["html"]
        if html is None:
            reason = "null_html"
        elif html.strip() == "":
            reason = "empty_html"
        else:
            cards = extract_cards(html)
            if any(has_card and not is_trend for *_, has_card, is_trend in cards):
                continue
            reason = "no_card" if cards else "no_price"
        per_run[run][reason] += 1
    pages = defaultdict(int)
    out = defaultdict(lambda: [0, 0, 0])
    for (region, ts), counts in per_run.items():
        day = ts.astimezone(timezone.utc).astimezone(NEW_YORK).strftime("%Y-%m-%d")
        pages[(region, day)] += counts[None]
        for reason, n in counts.items():
            if reason is None:
                continue
            entry = out[(region, day, reason)]
            entry[0] += n
            entry[1] += 1
            entry[2] += int(n == counts[None])
    return [(region, day, reason, pages[(region, day)], n, n / pages[(region, day)], runs, whole)
            for (region, day, reason), (n, runs, whole) in out.items()]


def geocode_tiers(requests, cache, structured, freeform):
    """(lat, lon, tier) per request key, with the tie rules of the geocode step."""
    current = {}
    for c in cache:
        rank = (-c["cached_ts"].timestamp(), c["lat"] is None, c["lat"] or 0.0,
                c["lon"] is None, c["lon"] or 0.0)
        if c["geo_key"] not in current or rank < current[c["geo_key"]][0]:
            current[c["geo_key"]] = (rank, c)
    out = {}
    for key, req in requests.items():
        if key in current:
            c = current[key][1]
            out[key] = (c["lat"], c["lon"], "cache") if c["status"] == "hit" else (None, None, "cache_miss")
            continue
        found = sorted((g["lat"], g["lon"]) for g in structured
                       if req["s_street"] is not None and g["street"] == req["s_street"]
                       and g["zip"] == req["zip"] and g["state"] == req["state"])
        if found:
            out[key] = (*found[0], "structured")
            continue
        found = sorted((g["lat"], g["lon"]) for g in freeform if g["query"] == req["query"])
        out[key] = (*found[0], "freeform") if found else (None, None, "none")
    return out, {k: v[1] for k, v in current.items()}


def capture_stages(tables_dir: str) -> dict[str, list[tuple]]:
    """Every intermediate step of the capture pipeline, row by row."""
    terms = [t["term"].lower() for t in rows(tables_dir, "blocked_terms")]
    rules = rows(tables_dir, "discount_rules")
    out = defaultdict(list)
    first_seen = {}
    for page in kept_pages(rows(tables_dir, "capture_pages")):
        attrs = (page["page_id"], page["region_name"], page["snapshot_ts"], page["zip_pos"],
                 page["zip"])
        out["page_scan"].append(attrs[:5] + (page["url"], page["html"], page["fetched_ts"]))
        html = page["html"]
        cards = extract_cards(html) if html is not None else []
        kept = [c for c in cards if c[5] and not c[6]]
        out["page_price_counts"].append(attrs + (len(cards), len(kept)))
        if not kept:
            reason = ("null_html" if html is None else "empty_html" if html.strip() == ""
                      else "no_price" if not cards else "no_card")
            out["page_quarantine"].append(attrs + (reason,))
        for node_pos, _, price, heading, card_text, _, _ in kept:
            station = station_name(heading)
            street = street_address(card_text)
            address = f"{street}, {page['zip']}"
            price = Decimal(price)
            fields = (page["page_id"], node_pos, page["zip"], station, street, address, price)
            out["card_fields"].append(fields)
            if any(t in station.lower() or t in address.lower() for t in terms):
                continue
            out["blocklist_filter"].append(fields)
            brand, amount = first_rule(station, rules)
            out["loyalty_match"].append((page["page_id"], node_pos, station, address, price,
                                         brand, amount, price - amount))
            key = (page["region_name"], page["snapshot_ts"], station, address)
            order = (page["zip_pos"], node_pos)
            if key not in first_seen or order < first_seen[key][0]:
                first_seen[key] = (order, (street, page["zip"], price, brand, price - amount))
    requests = {}
    for (region, ts, station, address), ((zip_pos, node_pos), row) in first_seen.items():
        street, zip_code, price, brand, net = row
        out["dedup_first"].append((region, ts, zip_pos, node_pos, station, address, price,
                                   brand, net))
        known = street != "Unknown Address"
        place = street if known else station
        state = state_hint(zip_code)
        query = ", ".join([place, zip_code] + ([state] if state else []) + ["USA"])
        key = f"{place}, {zip_code}"
        if key not in requests or known:
            requests[key] = dict(s_street=street if known else None, zip=zip_code, state=state,
                                 query=query)
    out["geocode_request"] = [(k, r["s_street"], r["zip"], r["state"], r["query"])
                              for k, r in requests.items()]
    resolved, current = geocode_tiers(requests, rows(tables_dir, "geo_cache"),
                                      rows(tables_dir, "geo_structured"),
                                      rows(tables_dir, "geo_freeform"))
    out["geocode"] = [(k, *v) for k, v in resolved.items()]
    refreshed = {k: (c["lat"], c["lon"], c["status"]) for k, c in current.items()}
    for k, (lat, lon, tier) in resolved.items():
        if k not in refreshed:
            refreshed[k] = (lat, lon, "miss" if tier == "none" else "hit")
    out["geocode_cache_refresh"] = [(k, *v) for k, v in refreshed.items()]
    per_snapshot = defaultdict(int)
    for region, ts, *_ in first_seen:
        per_snapshot[(region, ts)] += 1
    quarantined = defaultdict(int)
    for _, region, ts, *_ in out["page_quarantine"]:
        quarantined[(region, ts)] += 1
    pages = defaultdict(int)
    for _, region, ts, *_ in out["page_scan"]:
        pages[(region, ts)] += 1
    out["snapshot_row_counts"] = [
        (region, ts, pages[(region, ts)], quarantined[(region, ts)], per_snapshot[(region, ts)],
         per_snapshot[(region, ts)] == 0)
        for region, ts in {(p["region_name"], p["snapshot_ts"])
                           for p in rows(tables_dir, "capture_pages")}]
    return out


def _number(value):
    return "" if value is None else repr(float(value))


def snapshot_files(tables_dir: str) -> dict[str, list[str]]:
    """The published CSV lines of every captured snapshot, keyed by file name."""
    import csv
    import io

    ordered = capture_observations(tables_dir, with_order=True)
    files = defaultdict(list)
    for row in sorted(ordered, key=lambda r: r[-2:]):
        slug, date, time = row[:3]
        files[f"gas_{slug}_{date}_{time}.csv"].append(row)
    out = {}
    for name, items in files.items():
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        writer.writerow(["City", "Zip", "Station", "Address", "Base", "Net", "Discount", "Lat",
                         "Long"])
        for r in items:
            city, zip_code, station, address, base, net, rule, lat, lon = r[3:12]
            writer.writerow([city, zip_code, station, address, _number(base), _number(net), rule,
                             _number(lat), _number(lon)])
        out[name] = buffer.getvalue().split("\n")[:-1]
    return out
