"""Sharding documents along a Hilbert curve over their metadata.

Several metadata columns are quantised into equally full steps and become the axes of a
grid. A Hilbert curve visits the cells of that grid so that neighbours on the curve are
neighbours in every column; documents sorted by their place on the curve and cut into runs of
equal length give shards whose files each cover a small range of every column. A reader that
filters by any of them skips most files by their statistics.

Everything is DataFrame operations. Only the first row of each shard and the row count of each
grid cell come to the driver; the texts are moved once, when the shards are written.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelspark.session import checkpoint

BITS = 4


def hilbert_place(cell: tuple[int, ...], bits: int) -> int:
    """The place of a grid cell on the Hilbert curve through 2**bits cells per axis.

    From the coarsest halves down, coordinates are mirrored or swapped so that every half is
    entered where the one before was left; what remains is a Gray code.
    """
    at = list(cell)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, value in enumerate(at):
            if value >> level & 1:
                at[0] ^= below
            else:
                swap = (at[0] ^ at[i]) & below
                at[0] ^= swap
                at[i] ^= swap
    for i in range(1, len(at)):
        at[i] ^= at[i - 1]
    flips = 0
    for level in range(bits - 1, 0, -1):
        if at[-1] >> level & 1:
            flips ^= (1 << level) - 1
    place = 0
    for level in range(bits - 1, -1, -1):
        for value in at:
            place = place << 1 | (value ^ flips) >> level & 1
    return place


def _as_number(column: Column, kind: T.DataType) -> Column:
    """A number that sorts like the column; strings count by their first seven bytes."""
    if isinstance(kind, T.StringType):
        start = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(start, 16, 10).cast("long")
    return column.cast("long")


def _looked_up(values: list, kind: str, at: Column) -> Column:
    """The value at a place of a constant list."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>"), at)


def curve_place(numbers: list[Column], limits: list[list[int]], bits: int = BITS) -> Column:
    """The place on the curve of a row with these ``numbers``, each cut into steps at its
    ``limits``. Nulls take the lowest step."""
    steps = 1 << bits
    cell = F.lit(0)
    for number, cuts in zip(numbers, limits):
        below = F.aggregate(F.lit(cuts).cast("array<long>"), F.lit(0), _count_below(number))
        cell = cell * steps + F.coalesce(below, F.lit(0))
    places = [hilbert_place(at, bits) for at in product(range(steps), repeat=len(numbers))]
    return _looked_up(places, "int", cell)


def _count_below(number: Column):
    return lambda count, limit: count + F.when(limit < number, 1).otherwise(0)


def _ranked(keys: DataFrame, parts: int) -> DataFrame:
    """Every row's _key and its rank from 0 on in the order of keys."""
    ordered = checkpoint(keys.repartitionByRange(parts, "_key").sortWithinPartitions("_key")
                         .select("_key", F.monotonically_increasing_id().alias("at")))
    # Such an id holds the partition above bit 33, and below it the row's number there.
    ranked = ordered.select("_key", F.shiftright("at", 33).alias("part"),
                            F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("nth"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.groupBy("part").agg(F.count("*").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return ranked.join(F.broadcast(offsets), "part").select(
        "_key", (F.col("before") + F.col("nth")).alias("rank"))


def shard_documents(docs: DataFrame, path: str, axes: list[Column], shards: int = 40,
                    bits: int = BITS) -> DataFrame:
    """Write all rows of ``docs`` (doc_id, text, more) to ``path``, one folder per shard, and
    return them as read from there, with shard and slot (their place in it, from 0 on).

    Row counts of the shards differ by at most one. Rows at one place of the curve are
    ordered by a hash of text and id; rows that are equal in both may be parted by a cut.
    Null texts are kept as null. Columns named shard or slot are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbers = [_as_number(axis, field.dataType) for axis, field in zip(axes, docs.select(*axes).schema)]
    hashed = F.xxhash64("text", "doc_id")

    # Limits, ranks and cuts come from a few numbers per row, so texts are read once for them.
    names = [f"a{i}" for i in range(len(numbers))]
    narrow = checkpoint(docs.select(*[n.alias(a) for n, a in zip(numbers, names)], hashed.alias("hash")))
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    limits = [cuts or [0] for cuts in narrow.select(
        *[F.percentile_approx(a, shares, 1000) for a in names]).first()]
    ranked = _ranked(narrow.select(F.struct(curve_place([F.col(a) for a in names], limits, bits)
                                            .alias("place"), "hash").alias("_key")), parts)
    total = max(1, narrow.count())
    shard_of = f"CAST(({{}}) * {shards} DIV {total} AS INT)"
    first_rows = ranked.where(f"rank > 0 AND {shard_of.format('rank')} > {shard_of.format('rank - 1')}")
    cuts = (ranked.join(F.broadcast(first_rows.select("_key").distinct()), "_key")
            .groupBy("_key").agg(F.min("rank").alias("low"), F.max("rank").alias("high")))
    cuts = checkpoint(cuts.withColumn("after", F.expr(shard_of.format("high"))))  # one row a shard

    keyed = docs.withColumn("_key", F.struct(curve_place(numbers, limits, bits).alias("place"),
                                             hashed.alias("hash")))
    shard, parted = F.lit(0), False
    for row in cuts.collect():
        key = F.struct(F.lit(row["_key"]["place"]).alias("place"),
                       F.lit(row["_key"]["hash"]).cast("long").alias("hash"))
        shard = F.greatest(shard, F.when(F.col("_key") >= key, F.lit(row["after"])).otherwise(0))
        parted |= row["low"] < row["high"]
    placed = keyed.withColumn("shard", shard)
    if parted:  # equal rows on both sides of a cut are told apart by a running number
        nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key")) - 1
        at_cut = (keyed.join(F.broadcast(cuts.select("_key", "low")), "_key").withColumn("nth", nth)
                  .withColumn("shard", F.expr(shard_of.format("low + nth"))).select(placed.columns))
        placed = placed.join(F.broadcast(cuts.select("_key")), "_key", "left_anti").select(
            placed.columns).unionByName(at_cut)

    # Hashes are spread evenly, so a row's rank is about known from its place and its hash.
    # That cuts each shard into files along the curve without sampling the texts first.
    files = -(-parts // shards)
    first, rows = [0] * (1 << bits * len(axes)), [0] * (1 << bits * len(axes))
    for at, low, n in ranked.groupBy("_key.place").agg(F.min("rank"), F.count("*")).collect():
        first[at], rows[at] = low, n
    place = F.col("_key.place")
    rank = (_looked_up(first, "long", place)
            + _looked_up(rows, "long", place) * (F.col("_key.hash") / float(1 << 64) + 0.5))
    file = F.floor(rank * (shards * files / total)) - F.col("shard") * files
    file = F.col("shard") * files + F.greatest(F.lit(0), F.least(F.lit(files - 1), file))
    (placed.repartitionById(shards * files, file.cast("int")).sortWithinPartitions("shard", "_key")
     .drop("_key").write.partitionBy("shard").parquet(path))
    return read_shards(spark, path, docs.schema)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The written rows with their shard and slot. Files are numbered along the curve."""
    written = T.StructType([*schema.fields, T.StructField("shard", T.IntegerType())])
    rows = spark.read.schema(written).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_nth"))
    before = (Window.partitionBy("shard").orderBy("number", "_file")
              .rowsBetween(Window.unboundedPreceding, -1))
    files = (rows.groupBy("shard", "_file").agg(F.count("*").alias("n"))
             .withColumn("number", F.regexp_extract("_file", r"part-(\d+)", 1).cast("long"))
             .select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    # There are about as many files as shuffle partitions, so their list is safe to broadcast.
    return rows.join(F.broadcast(files), "_file").select(
        *[f"`{c}`" for c in schema.names], "shard", (F.col("_before") + F.col("_nth")).alias("slot"))
