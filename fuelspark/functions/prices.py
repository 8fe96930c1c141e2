"""Price expressions: the posted price in a text node and the price after a discount."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelspark.schemas import PRICE

# A dollar sign, optional white space and a price from 2.00 to 5.99. There is no right
# boundary, so "$3.499" reads as 3.49.
PRICE_PATTERN = r"\$\s*([2-5]\.\d{2})"


def price_from_text(text: Column) -> Column:
    """The first price in a text, as exact cents; null when the text holds none."""
    found = F.regexp_extract(text, "(?U)" + PRICE_PATTERN, 1)
    return F.when(found != "", found).try_cast(PRICE)


def net_price(base: Column, amount: Column) -> Column:
    """Posted price minus a discount, exact to the cent (decimals avoid binary rounding)."""
    return (base.cast(PRICE) - F.coalesce(amount, F.lit(0).cast(PRICE))).cast(PRICE)


def exact_cents(col: Column) -> Column:
    """A price stored as a double, read as exact cents."""
    return col.try_cast(PRICE)
