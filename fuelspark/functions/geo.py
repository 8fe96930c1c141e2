"""Geocoding request expressions and great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelspark.functions.cleaning import UNKNOWN_STREET

EARTH_RADIUS_MILES = 3958.8

# State hints by the first two characters of a ZIP, used to steer geocoding.
STATE_BY_ZIP_PREFIX = {
    "20": "Maryland",
    "21": "Maryland",
    "11": "New York",
    "01": "Massachusetts",
}


def state_hint(zip_code: Column) -> Column:
    prefix = F.substring(zip_code, 1, 2)
    hint = F.lit(None).cast("string")
    for code, state in reversed(list(STATE_BY_ZIP_PREFIX.items())):
        hint = F.when(prefix == code, F.lit(state)).otherwise(hint)
    return hint


def geocode_place(street: Column, station: Column) -> Column:
    """What to look up: the street, or the station name when the street is unknown."""
    return F.when(street == UNKNOWN_STREET, station).otherwise(street)


def geocode_key(street: Column, station: Column, zip_code: Column) -> Column:
    return F.concat(geocode_place(street, station), F.lit(", "), zip_code)


def structured_street(street: Column) -> Column:
    """The street for a structured request; null (no structured request) when unknown."""
    return F.when(street != UNKNOWN_STREET, street)


def freeform_query(street: Column, station: Column, zip_code: Column) -> Column:
    """'{place}, {zip}[, {state}], USA'."""
    return F.concat_ws(", ", geocode_place(street, station), zip_code, state_hint(zip_code),
                       F.lit("USA"))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
