"""Text helpers shared by the cleaning, naming and matching functions.

Java's ``\\s`` and ``\\w`` are ASCII-only by default while station data holds no-break
spaces, so every pattern here turns on Unicode character classes with ``(?U)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


def norm_name(col: Column) -> Column:
    """Spelling-insensitive form of a name: lowercase, '&' read as 'and', then only Unicode
    letters and digits kept. 'Stop & Shop' and "stop-and-shop" share one form."""
    lowered = F.replace(F.lower(col), F.lit("&"), F.lit(" and "))
    return F.regexp_replace(lowered, r"[^\p{L}\p{Nd}]", "")
