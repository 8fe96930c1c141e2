"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of
the text's word shingles. Documents whose fingerprints differ in few bits are linked, and
linked documents form components.

Close fingerprints are found through a *segment-popcount embedding*. A fingerprint is cut
into segments, and the number of set bits in each segment is one coordinate of a point on
an integer grid. Flipping a bit moves the point by one step, so the Manhattan distance of
two points never exceeds the number of bits in which the fingerprints differ. Two points
at distance 2r or less have a grid cell within r steps of both, so each fingerprint is
listed in all cells within r steps and an equi-join on the cell finds every candidate
pair, which is then compared exactly.

Cells that hold many fingerprints are not paired up. Their fingerprints move to the finest
grid, with one bit per segment, where the Manhattan distance *is* the number of differing
bits: the members of one fine cell are linked through its least member, one link each.
Copies share a fingerprint and are one row throughout, so groups of any size stay linear.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelspark.llm.components import connected_components
from fuelspark.session import checkpoint

SEED = 42
SEGMENTS = 16
CROWDED = 32
_FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))  # A-Z to a-z


def fingerprint_text(text: str, words: int) -> int:
    """The fingerprint of one text as an unsigned integer; 0 without words."""
    # bytes.split() cuts at the six ASCII white space characters only.
    tokens = text.encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = [0]
    for token in tokens:
        starts.append(starts[-1] + len(token) + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[words:])]
    if not hashes:
        hashes = [digest(joined, SEED)]
    counts = np.zeros(64, dtype=np.int64)
    values = np.array(hashes, dtype="<u8")
    for first in range(0, len(values), 1 << 16):
        part = values[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit column; null counts as an empty text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint_text(t, words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return of(F.coalesce(text, F.lit("")))


def _masks(steps: int) -> list[int]:
    """Every 64-bit mask with at most ``steps`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(steps + 1)
             for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _moves(steps: int, segments: int, bits: int) -> list[int]:
    """Every sum of at most ``steps`` unit steps on the grid, in packed coordinates."""
    units = [1 << bits * i for i in range(segments)]
    moves = {0}
    for _ in range(steps):
        moves |= {m + s * u for m in moves for u in units for s in (1, -1)}
    return sorted(moves)


def _grid_cells(fp: Column, steps: int, segments: int) -> Column:
    """All cells within ``steps`` steps of a fingerprint's point; a cell is one long that
    packs the coordinates, each raised by ``steps`` so that none is negative."""
    width = 64 // segments
    bits = (width + 2 * steps).bit_length()
    if bits * segments > 62:
        raise ValueError("too many segments for this distance")
    point = F.lit(0).cast("long")
    for i in range(segments):
        part = F.shiftrightunsigned(fp, i * width).bitwiseAND(F.lit((1 << width) - 1))
        point = point + F.shiftleft((F.bit_count(part) + steps).cast("long"), bits * i)
    moves = F.lit(_moves(steps, segments, bits)).cast("array<long>")
    return F.transform(moves, lambda move: point + move)


def close_fingerprints(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp) at ``max_bits`` or fewer
    differing bits; ``max_bits`` is even.

    Each returned link is within the distance. Of fingerprints in crowded cells only as
    many links are returned as it takes to connect them.

    The joins on cells are sort-merge joins by name: Spark sizes an exploded table by the
    table before it, and would send every cell of every fingerprint through the driver.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    steps = max_bits // 2
    segments = SEGMENTS if steps < 2 else SEGMENTS // 2
    cells = prints.select("fp", F.explode(_grid_cells(F.col("fp"), steps, segments)).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    members = checkpoint(cells.join(shared.hint("merge"), "cell"))

    few = members.where(F.col("n") <= crowded)
    pairs = (few.select("cell", F.col("fp").alias("a"))
             .join(few.select("cell", F.col("fp").alias("b")).hint("merge"), "cell")
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))

    masks = F.lit(_masks(steps)).cast("array<long>")
    fine = (members.where(F.col("n") > crowded).select("fp").distinct()
            .select("fp", F.explode(F.transform(masks, lambda m: F.col("fp").bitwiseXOR(m)))
                    .alias("cell")))
    least = fine.groupBy("cell").agg(F.min("fp").alias("b"), F.max("fp").alias("most")) \
        .where("b < most").select("cell", "b")
    stars = fine.join(least.hint("merge"), "cell").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(stars).distinct()


def _linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, component) of the fingerprints that are linked to another one."""
    links = checkpoint(close_fingerprints(prints, max_bits))
    return connected_components(links).select(F.col("node").alias("fp"), "component")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (doc_id, fp, component_id) per row of ``docs`` (doc_id, text).

    component_id is the least doc_id among all documents reachable over links, null ids
    aside (null if there is no other). Null texts count as empty; empty texts have
    fingerprint zero and are linked like any other. Repeated rows give repeated rows, other
    columns are ignored, and an empty table gives an empty result. No table that grows with
    the documents is broadcast.
    """
    marked = checkpoint(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")))
    prints = checkpoint(marked.groupBy("fp").agg(F.min("doc_id").alias("least")))
    linked = _linked(prints.select("fp"), max_bits)
    grouped = (prints.join(linked.hint("merge"), "fp", "left")
               .select("fp", "least", F.coalesce("component", "fp").alias("component")))
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids.hint("merge"), "component").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the least
    doc_id (null ids last; ties by the text's hash). All columns stay as they are."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    marked = checkpoint(docs.select(row.alias("row"), fingerprint(F.col("text"), words).alias("fp")))
    linked = _linked(marked.select("fp").distinct(), max_bits)
    rank = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.xxhash64("row.text"))
    return (marked.join(linked, "fp", "left")
            .groupBy(F.coalesce("component", "fp").alias("component"))
            .agg(F.min_by("row", rank).alias("row")).select("row.*"))
