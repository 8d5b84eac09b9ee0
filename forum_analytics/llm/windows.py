"""Hashes of overlapping windows over an array, and anchors that equal passages agree on."""

from __future__ import annotations

import numpy as np


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash from two; sums wrap around."""
    both = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return both ^ (both >> np.uint64(32))


def widen(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every ``length`` consecutive values, by doubling; ``join`` may see a value twice."""
    size = 1
    while 2 * size <= length:
        values, size = join(values[:-size], values[size:]), 2 * size
    rest = length - size
    return join(values[:-rest], values[rest:]) if rest else values


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window of ``length`` units."""
    return widen(units, length, mix)


def spread(at: np.ndarray, back: int, ahead: int, size: int) -> np.ndarray:
    """Marks of the places from ``back`` before to ``ahead`` after any of ``at``, in an array of ``size``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(at - back, 0, size), 1)
    np.add.at(change, np.clip(at + ahead + 1, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def anchors(hashes: np.ndarray, span: int, smallest: np.ndarray | None = None) -> np.ndarray:
    """Marks of the hashes that are the smallest of some ``span`` consecutive ones.

    Two equal runs of ``span`` hashes mark the same places, wherever they are,
    so comparing the marked ones, about two in ``span``, misses no equal run.
    ``smallest`` is the least hash of each run, if it is known already.
    """
    if span == 1:
        return np.ones(len(hashes), bool)
    smallest = widen(hashes, span, np.minimum) if smallest is None else smallest
    padded = np.concatenate([np.zeros(span - 1, np.uint64), smallest, np.zeros(span - 1, np.uint64)])
    return widen(padded, span, np.maximum) == hashes
