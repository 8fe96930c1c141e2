"""Texts as arrays of code points: words, lines of tokens and their hashes, for whole batches.

Everything here works on *slabs*: texts joined with a line feed into one array of code
points, so a few array operations handle about a million characters at once. A text is
never cut; one that is longer than a slab forms a slab of its own.
"""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import TaskContext
from pyspark.sql import SparkSession

SLAB_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
WORD, OTHER = 1, 2


def per_worker(key, build: Callable):
    """A value built once per Python worker process and kept for its later tasks.

    Functions reach the workers by value, so their module's globals start afresh with
    each task; what is costly to build is kept in a module of its own instead. When another
    stage takes the worker over, the values that only the earlier stage used are let go.
    """
    name = "_fuelspark_kept"
    module = sys.modules.setdefault(name, types.ModuleType(name))
    kept = module.__dict__.setdefault("values", {})
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if others := [k for k, (used, _) in kept.items() if used != stage and k != key]:
        for other in others:
            del kept[other]
        _return_memory()
    value = kept[key][1] if key in kept else build()
    kept[key] = (stage, value)
    return value


def _return_memory() -> None:
    """Give freed memory back to the system, where the C library can (glibc)."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python workers in jobs that run inside the block.

    Spark's own 10,000 rows fill an executor's memory when each holds long arrays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def slabs(texts: list[str], chars: int = SLAB_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) for runs of texts of about ``chars`` characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by a line feed, and where each text starts
    (with the total length as last entry)."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return codes, starts


def is_space(codes: np.ndarray) -> np.ndarray:
    """True for the ASCII white space characters: tab to carriage return, and space."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base, by repeated doubling."""
    out = np.ones(1, dtype=np.uint64)
    factor = _BASE
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(factor)))
        factor = factor * factor & _MASK
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of code points; runs are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    if len(within) == len(codes):
        values = codes
    else:
        values = codes[np.repeat(starts, lengths) + within]
    values = (values + np.uint32(1)).astype(np.uint64) * _powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, first))


def owners(positions: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """The index of the text that each (sorted) position lies in."""
    counts = np.diff(np.searchsorted(positions, text_starts))
    return np.repeat(np.arange(len(text_starts) - 1), counts)


def letter_table() -> np.ndarray:
    """For every code point: 1 for letters, marks and digits, 0 for white space, 2 for others."""
    def build():
        chars = map(chr, range(0x110000))
        table = np.fromiter((WORD if c.isalnum() else 0 if c.isspace() else OTHER
                             for c in chars), dtype=np.uint8, count=0x110000)
        return table
    return per_worker("letter_table", build)
