"""Cutting stock: fill bins of one capacity with items of few sizes, using few bins.

The linear program over filling patterns is solved by column generation: a knapsack over
the dual prices finds the pattern that would help most, until none does. Patterns are then
rounded down, and the few items left over are packed one bin at a time. The work depends on
the number of sizes, not on the number of items.
"""

from __future__ import annotations

import numpy as np

Pattern = dict[int, int]  # size -> items of that size


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling; prices[s - 1] is the value of an item of size s."""
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        offers = prices[:room] + value[room - 1::-1][:room]
        size = int(np.argmax(offers)) + 1
        if offers[size - 1] > value[room - 1]:
            value[room], taken[room] = offers[size - 1], size
        else:
            value[room] = value[room - 1]
    counts, room = np.zeros(capacity, dtype=np.int64), capacity
    while room > 0:
        if taken[room]:
            counts[taken[room] - 1] += 1
            room -= int(taken[room])
        else:
            room -= 1
    return float(value[capacity]), counts


def first_patterns(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(patterns as columns, how often each is used): fill with the largest sizes first,
    using each pattern, in fractions too, until one of its sizes is used up."""
    left, unmet, columns, used = demand.astype(float), demand > 0, [], []
    while unmet.any():
        column, room = np.zeros(capacity), capacity
        for index in np.flatnonzero(unmet)[::-1]:
            column[index] = min(room // (index + 1), max(1, int(left[index])))
            room -= int(column[index]) * (index + 1)
        present = np.flatnonzero(column)
        ratios = left[present] / column[present]
        left[present] = np.maximum(left[present] - ratios.min() * column[present], 0.0)
        unmet[present[np.argmin(ratios)]] = False  # one size per pattern, for a full basis
        columns.append(column)
        used.append(ratios.min())
    return np.array(columns).T, np.array(used)


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination with pivoting. (Linear-algebra libraries start threads,
    which can stall in a driver process that has forked.)"""
    n = len(matrix)
    work = np.hstack([matrix.astype(float), np.eye(n)])
    for i in range(n):
        pivot = i + int(np.argmax(np.abs(work[i:, i])))
        work[[i, pivot]] = work[[pivot, i]]
        work[i] /= work[i, i]
        factors = work[:, i].copy()
        factors[i] = 0.0
        rows = np.flatnonzero(factors)
        work[rows] -= factors[rows, None] * work[i]
    return work[:, n:]


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return (matrix * vector).sum(axis=1)


def relaxed_patterns(demand: np.ndarray, capacity: int,
                     gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """(patterns as columns, how often each is used) of the linear program over patterns,
    within ``gap`` of its optimum.

    demand[s - 1] is the number of items of size s. The basis starts with the patterns of
    ``first_patterns``, one for each size, and changes one column per step (the revised
    simplex method). With prices at which the best pattern is worth v, no plan needs fewer
    than 1/v of the bins at hand, which tells when to stop.
    """
    sizes = np.flatnonzero(demand)
    wanted = demand[sizes].astype(float)
    columns, used = first_patterns(demand, capacity)
    columns = columns[sizes]
    inverse = _inverse(columns)
    for step in range(10 * len(sizes)):
        prices = np.full(capacity, -1.0)
        prices[sizes] = inverse.sum(axis=0)
        value, counts = best_pattern(prices, capacity)
        if value <= 1 + gap:
            break
        entering = counts[sizes].astype(float)
        change = _times(inverse, entering)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1.0), np.inf)
        leaving = int(np.argmin(ratios))
        amount = ratios[leaving]
        used = np.maximum(used - amount * change, 0.0)
        used[leaving] = amount
        columns[:, leaving] = entering
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        if step % 100 == 99:  # rounding errors do not build up
            inverse = _inverse(columns)
            used = np.maximum(_times(inverse, wanted), 0.0)
    full = np.zeros((capacity, len(sizes)), dtype=np.int64)
    full[sizes] = columns.round().astype(np.int64)
    return full, used


def _fill(left: np.ndarray, capacity: int) -> Pattern:
    """One bin from the items left: the largest item, then the sizes that fill it best."""
    first = int(np.flatnonzero(left)[-1]) + 1
    left[first - 1] -= 1
    pattern, room = {first: 1}, capacity - first
    # reach[r]: the last size added on some way to fill exactly r, 0 if there is none
    reach, count = np.zeros(room + 1, dtype=np.int64), np.zeros(room + 1, dtype=np.int64)
    filled = np.zeros(room + 1, dtype=bool)
    filled[0] = True
    for size in (np.flatnonzero(left[:room]) + 1)[::-1]:
        count[:] = 0
        for r in range(size, room + 1):
            if not filled[r] and filled[r - size] and count[r - size] < left[size - 1]:
                filled[r], reach[r], count[r] = True, size, count[r - size] + 1
        if filled[room]:
            break
    at = int(np.flatnonzero(filled)[-1])
    while at:
        size = int(reach[at])
        pattern[size] = pattern.get(size, 0) + 1
        left[size - 1] -= 1
        at -= size
    return pattern


def cutting_plan(demand: np.ndarray, capacity: int) -> list[tuple[int, Pattern]]:
    """(times used, pattern) covering every item exactly once; demand[s - 1] items of size
    s, sizes 1 to ``capacity``."""
    left = demand.astype(np.int64).copy()
    plan: list[tuple[int, Pattern]] = []
    if not left.any():
        return plan
    patterns, used = relaxed_patterns(left, capacity)
    for column, times in zip(patterns.T, np.floor(used + 1e-6).astype(np.int64)):
        present = np.flatnonzero(column)
        times = int(min(times, (left[present] // column[present]).min(initial=times)))
        if times > 0 and len(present):
            plan.append((times, {int(s) + 1: int(column[s]) for s in present}))
            left -= times * column
    while left.any():
        plan.append((1, _fill(left, capacity)))
    return plan
