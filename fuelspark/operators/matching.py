"""Case-insensitive substring matching of rows against a table of patterns.

Every distinct text is matched once, by an equi-join on short n-grams: a pattern is keyed by
its first (up to) three characters and a text emits its substrings of such lengths, so only
pairs that share a key are compared. The texts that match something are written as a stage
table, whose size is then known: while they are few, the join back to the rows needs no
shuffle. Tables of any length take the same path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelspark.session import checkpoint

GRAM = 3


def match_patterns(df: DataFrame, texts: list[Column], patterns: DataFrame, needle: Column,
                   carry: list[str], order: list[str], out: str, *,
                   first_only: bool = True) -> DataFrame:
    """Add column ``out`` with the patterns whose needle occurs in one of ``texts``.

    ``needle`` is an expression over ``patterns`` that is compared against the lowercased
    texts; callers lowercase or normalize it themselves. ``carry`` names the pattern columns
    to return and ``order`` the columns that rank patterns (ascending). With
    ``first_only`` the column is a struct of the first matching pattern, or null; otherwise
    an array of all matching patterns in rank order.
    """
    names = [f"_text{i}" for i in range(len(texts))]
    rows = df.select("*", *[F.lower(text).alias(name) for name, text in zip(names, texts)])
    distinct = rows.select(F.explode(F.array(*names)).alias("_text")).distinct()
    hit = F.struct(*[F.col(c).alias(f"_rank{i}") for i, c in enumerate(order)], *carry)
    keyed = (patterns.select(needle.alias("_needle"), hit.alias("_hit"))
             .where("_needle IS NOT NULL").withColumn("_gram", F.substring("_needle", 1, GRAM)))
    pairs = (_grams(distinct, keyed).join(keyed, "_gram")
             .where(F.col("_text").contains(F.col("_needle"))))
    found = checkpoint(pairs.groupBy("_text").agg(
        (F.min("_hit") if first_only else F.collect_set("_hit")).alias("_hit")))

    hits = [f"_hit{i}" for i in range(len(texts))]
    for name, column in zip(names, hits):
        rows = rows.join(found.select(F.col("_text").alias(name), F.col("_hit").alias(column)),
                         name, "left")

    def carried(entry: Column) -> Column:
        return F.struct(*[entry[c].alias(c) for c in carry])

    if first_only:
        first = F.least(*hits) if len(hits) > 1 else F.col(hits[0])
        value = F.when(first.isNotNull(), carried(first))
    else:
        none = F.array().cast(found.schema["_hit"].dataType)
        every = F.array_distinct(F.concat(*[F.coalesce(h, none) for h in hits]))
        value = F.transform(F.array_sort(every), carried)
    return rows.select(*[F.col(f"`{c}`") for c in df.columns if c != out], value.alias(out))


def _grams(texts: DataFrame, keyed: DataFrame) -> DataFrame:
    """Every text with each of its substrings that are as long as some pattern's key."""
    sizes = [row[0] for row in keyed.select(F.length("_gram")).distinct().collect()]  # 0 to GRAM
    starts = F.sequence(F.lit(1), F.greatest(F.length("_text"), F.lit(1)))
    return (texts.where("_text IS NOT NULL")
            .select("_text", F.explode(starts).alias("_at"))
            .select("*", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("_size"))
            .select("_text", F.expr("substring(_text, _at, _size)").alias("_gram")))
