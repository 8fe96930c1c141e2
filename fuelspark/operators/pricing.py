"""Blocklist and loyalty-discount operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelspark.functions.prices import net_price
from fuelspark.functions.text import norm_name
from fuelspark.operators.matching import match_patterns
from fuelspark.schemas import PRICE

NO_RULE = "-"


def blocked_term(df: DataFrame, terms: DataFrame, texts: list[Column],
                 out: str = "blocked_by") -> DataFrame:
    """Add the first blocked term (ascending string order) found in any of ``texts``,
    ignoring case and nothing else; null when none matches."""
    matched = match_patterns(df, texts, terms.select("term").distinct(), F.lower("term"),
                             carry=["term"], order=["term"], out="_blocked")
    return matched.withColumn(out, F.col("_blocked.term")).drop("_blocked")


def blocklist_filter(df: DataFrame, terms: DataFrame, station: str = "station",
                     address: str = "address") -> DataFrame:
    """Drop rows whose station or full address contains a blocked term, ignoring case.

    Only lowercasing is applied: a curly apostrophe does not match a straight one and a
    no-break space does not match a space.
    """
    flagged = blocked_term(df, terms, [F.col(station), F.col(address)], "_blocked_by")
    return flagged.where(F.col("_blocked_by").isNull()).drop("_blocked_by")


def loyalty_rule(df: DataFrame, rules: DataFrame, station: str = "station",
                 out: str = "rule") -> DataFrame:
    """Add struct ``out`` (brand, amount) of the lowest-priority rule whose brand occurs in
    the station name, ignoring case; null when none applies. Rules never stack."""
    return match_patterns(df, [F.col(station)], rules, F.lower("brand"),
                          carry=["brand", "amount"], order=["priority"], out=out)


def loyalty_match(df: DataFrame, rules: DataFrame, price: str = "price",
                  station: str = "station") -> DataFrame:
    """Add discount_rule (the brand as stored, or '-'), amount (0.00 without a rule) and
    net = price - amount, exact to the cent. A rule of amount 0.00 still sets the label."""
    matched = loyalty_rule(df, rules, station, "_rule")
    return (matched
            .withColumn("discount_rule", F.coalesce(F.col("_rule.brand"), F.lit(NO_RULE)))
            .withColumn("amount", F.coalesce(F.col("_rule.amount"), F.lit(0).cast(PRICE)))
            .withColumn("net", net_price(F.col(price), F.col("amount")))
            .drop("_rule"))


def near_miss_rules(df: DataFrame, rules: DataFrame, station: str = "station") -> DataFrame:
    """Add array ``near_brands`` of every rule brand whose spelling-insensitive form is a
    non-empty substring of the station's form."""
    brands = rules.select("brand").distinct().where(norm_name(F.col("brand")) != "")
    return match_patterns(df, [norm_name(F.col(station))], brands, norm_name(F.col("brand")),
                          carry=["brand"], order=["brand"], out="near_brands",
                          first_only=False)
