"""Station name and street address cleaning, as Column expressions over whole tables."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelspark.functions.text import strip_ws

# A distance suffix such as "1.2 mi away"; case-sensitive. Everything from the first match
# on is removed.
DISTANCE_SUFFIX = r"(?sU)\d+(\.\d+)?\s*mi.*"

# "Pke" as a whole word, in any case, is written out as "Pike".
PIKE_ABBREVIATION = r"(?iU)\bPke\b"

# Card text splits into lines at runs of two or more white space characters or at newlines.
LINE_BREAK = r"(?U)\s{2,}|\n"

# Lines containing one of these words (case-sensitive substrings) are fuel grades, payment
# labels or update times, never an address.
NOISE_WORDS = [
    "Regular", "Premium", "Diesel", "Midgrade", "UNL88", "Cash", "Credit", "Station Brand",
    "Payment", "Hours", "ago",
]

# A street: 1 to 5 digits, white space, then letters, digits, '.', white space, '-', ','
# or an apostrophe. The match ends at the first other character, such as '#'.
STREET_PATTERN = r"(?U)^\d{1,5}\s+[A-Za-z0-9.\s\-,']+"

LEADING_DIGIT = r"(?U)^\s*\d"

UNKNOWN_STATION = "Unknown"
UNKNOWN_STREET = "Unknown Address"


def station_name(heading: Column) -> Column:
    """Card heading without its distance suffix and outer white space; 'Unknown' without one.

    The brand '76' followed by '0.5 mi' reads '760.5 mi' and so becomes an empty name.
    """
    named = F.coalesce(heading, F.lit(UNKNOWN_STATION))
    return strip_ws(F.regexp_replace(named, DISTANCE_SUFFIX, ""))


def address_lines(card_text: Column) -> Column:
    """The card text as stripped lines, without lines holding a noise word."""
    return _address_lines(F.split(card_text, LINE_BREAK))


def _address_lines(lines: Column) -> Column:
    stripped = F.transform(lines, lambda line: strip_ws(F.regexp_replace(line, PIKE_ABBREVIATION, "Pike")))

    def is_noise(line: Column) -> Column:
        return reduce(lambda a, b: a | b, [F.instr(line, w) > 0 for w in NOISE_WORDS])

    return F.filter(stripped, lambda line: ~is_noise(line))


def street_address(card_text: Column) -> Column:
    """The street of the first line that starts like an address, else 'Unknown Address'.

    Most lines start with no digit and are left out before the costlier tests."""
    numbered = F.filter(F.split(card_text, LINE_BREAK), lambda line: line.rlike(LEADING_DIGIT))
    matches = F.transform(_address_lines(numbered),
                          lambda line: F.regexp_extract(line, STREET_PATTERN, 0))
    first = F.get(F.filter(matches, lambda m: m != ""), 0)
    return F.coalesce(strip_ws(first), F.lit(UNKNOWN_STREET))


def full_address(street: Column, zip_code: Column) -> Column:
    """'{street}, {zip}' with the searched ZIP."""
    return F.concat(street, F.lit(", "), zip_code)
