"""Mixing sources to target weights.

Each source is cut into blocks of documents by a hash, and its target becomes an exact quota
of block draws: whole passes over all its blocks, then blocks in a fixed random order, and
part of one last block. All draws then go down a splitting tree: every node sends a random
half of its draws to the left and the rest to the right, until each leaf holds the draws of
one output shard. The number of draws per source that go left is thereby multivariate
hypergeometric, quotas add up exactly at every level, and no two draws share a block of the
same pass. Documents are shuffled within their shard only.

Everything is DataFrame operations. Draws are as many as there are blocks, whose number is a
parameter; documents meet their draws in a join with that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelspark.session import checkpoint

WEIGHTS = (5, 2, 1)
LIMIT = 3
BLOCKS = 4096  # over all sources; a power of two
MIN_DOCS = 64  # in a block, about
FILLS = 6


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """Add weight and target to ``sources`` (source, source_size).

    Weights repeat over the sources in string order, null last. Targets share the sum of all
    sizes by weight; none exceeds ``limit`` times its source's size, and what is cut off is
    shared by weight among the others. Sorted by room per weight, the sources that hit their
    limit come first, and the level up to which the others are filled follows from running
    sums. These windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    room = F.col("source_size") * limit
    by_room = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", F.get(F.lit(list(weights)), nth).cast("double"))
            .withColumn("level", (F.sum("source_size").over(everyone) - full) / open_weight)
            .withColumn("level", F.max(F.when(room / F.col("weight") >= F.col("level"), F.col("level")))
                        .over(everyone))
            .withColumn("target", F.least(room.cast("double"), F.col("level") * F.col("weight")))
            .drop("level"))


def _split(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Add the shard of each draw: the leaf it reaches after ``levels`` random halvings."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        chance = F.xxhash64(F.lit(seed + level), "source", "block", "draw")
        place = F.row_number().over(node.orderBy(chance, "source", "block", "draw"))
        draws = (draws.withColumn("place", place).withColumn("all", F.count("*").over(node))
                 .withColumn("shard", F.expr("2 * shard + int(2 * place > all + shard % 2)"))
                 .drop("place", "all"))
    return draws


def _keyed(docs: DataFrame, keep: list[str], seed: int) -> DataFrame:
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "source",
                       key.alias("key"), word_count(F.col("text")).alias("size"))


def mixing_plan(docs: DataFrame, weights: tuple = WEIGHTS, limit: int = LIMIT, shard_bits: int = 4,
                blocks: int = BLOCKS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """(sources, draws) of a mix with 2**shard_bits output shards.

    sources: source, source_size, target, blocks. draws: source, block, shards (one entry
    for each whole draw), last_shard and last_words (of a partial draw, else null).
    """
    buckets = checkpoint(_keyed(docs, [], seed)
                         .groupBy("source", F.pmod("key", F.lit(blocks)).alias("bucket"))
                         .agg(F.sum("size").alias("words"), F.count("*").alias("docs")))
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("docs").alias("docs"))
    total = F.sum("source_size").over(Window.partitionBy())
    share = F.col("source_size") * blocks / F.greatest(total, F.lit(1))
    most = F.greatest(F.lit(1), F.least(share, F.col("docs") / MIN_DOCS))
    sources = checkpoint(
        source_targets(sizes.withColumn("blocks", F.pow(2, F.floor(F.log2(most) + 1e-9)).cast("long")),
                       weights, limit)
        .select("source", "source_size", "target", "blocks"))

    same = F.expr("b.source <=> s.source")
    per_block = (buckets.alias("b").join(sources.alias("s"), same)
                 .groupBy("s.source", "source_size", "target", F.expr("bucket % blocks").alias("block"))
                 .agg(F.sum("words").alias("words")))
    order = (Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
             .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = (F.col("target") - F.col("passes") * F.col("source_size")
            - F.coalesce(F.sum("words").over(order), F.lit(0)))
    quotas = (per_block.withColumn("passes", passes).withColumn("left", left)
              .withColumn("whole", F.expr("passes + int(left >= words and words > 0)"))
              .withColumn("last_words", F.expr("CASE WHEN left > 0 AND left < words THEN left END")))
    quotas = checkpoint(quotas.select("source", "block", "whole", "last_words"))
    draws = quotas.select("source", "block", "whole", F.explode(F.expr(
        "sequence(0L, whole + int(last_words IS NOT NULL))")).alias("draw")).where("draw > 0")
    drawn = _split(draws, shard_bits, seed).groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.expr("CASE WHEN draw <= whole THEN shard END"))).alias("shards"),
        F.max(F.expr("CASE WHEN draw > whole THEN shard END")).alias("last_shard"))
    plan = (quotas.alias("q").join(drawn.alias("d"),
                                   F.expr("q.source <=> d.source AND q.block = d.block"), "left")
            .select("q.source", "q.block", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
                    "last_shard", "last_words"))
    return sources, checkpoint(plan)


def drawn_documents(docs: DataFrame, keep: list[str] | None = None, seed: int = 11, **plan) -> DataFrame:
    """One line per row of ``docs`` (doc_id, text, source): ``row`` with the columns to
    ``keep`` (all by default), size, source_size, target, and shards, the output shard of
    each copy the mix takes (empty if it takes none).

    Of a partly drawn block the documents are taken in random order as long as they fit, and
    then, a few times, the largest one that still fits, and last the one that comes closest
    to what is missing. Null texts have size 0, null is a
    source like any other, and repeated rows are drawn each.
    """
    sources, draws = mixing_plan(docs, seed=seed, **plan)
    keyed = _keyed(docs, docs.columns if keep is None else keep, seed)
    placed = (keyed.alias("k").join(sources.alias("s"), F.expr("k.source <=> s.source"))
              .select("k.*", "source_size", "target", F.expr(f"pmod(key, {plan.get('blocks', BLOCKS)}) % blocks")
                      .alias("block"))
              .alias("p").join(draws.alias("d"), F.expr("p.source <=> d.source AND p.block = d.block"))
              .select("p.*", "shards", "last_shard", "last_words"))
    result = ["row", "size", "source_size", "target", "shards"]
    whole = placed.where("last_words IS NULL").select(result)

    block = Window.partitionBy("source")  # at most one block of a source is partly drawn
    order = block.orderBy("key", "size")
    everyone = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    partly = (placed.where("last_words IS NOT NULL")
              .withColumn("nth", F.row_number().over(order))
              .withColumn("taken", running <= F.col("last_words")))
    for fill in range(FILLS):
        missing = F.col("last_words") - F.coalesce(
            F.sum(F.expr("CASE WHEN taken THEN size END")).over(everyone), F.lit(0))
        close = "size <= missing AND size > 0" if fill < FILLS - 1 else "abs(size - missing) < missing"
        fits = F.expr(f"CASE WHEN NOT taken AND {close} THEN struct(-abs(size - missing), nth) END")
        partly = (partly.withColumn("missing", missing).withColumn("filler", F.max(fits).over(everyone))
                  .withColumn("taken", F.expr("taken OR nth <=> filler.nth")))
    partly = partly.withColumn("shards", F.expr(
        "CASE WHEN taken THEN concat(shards, array(last_shard)) ELSE shards END"))
    return whole.unionByName(partly.select(result))


def mixed_documents(docs: DataFrame, seed: int = 11, **plan) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as they are taken, laid out by
    output shard and in random order within each."""
    drawn = drawn_documents(docs, seed=seed, **plan)
    copies = drawn.select("row", F.posexplode("shards").alias("copy", "shard"))
    chance = F.xxhash64(F.lit(seed), "copy", "row.doc_id", "row.text")
    return (copies.withColumn("chance", chance).repartition("shard", F.pmod("chance", F.lit(16)))
            .sortWithinPartitions("shard", "chance").select("row.*"))
