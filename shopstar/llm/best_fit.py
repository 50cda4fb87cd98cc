"""Best-fit-decreasing packing of a size histogram into bins of one capacity.

Items of one size are interchangeable, so the packer works on (size, count) classes and on runs of equal bins. Its
work depends on the number of classes, never on the number of items, and its answer is a short list of
:class:`Placement` runs that executors use to find the bin of "the n-th item of this size".
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Items ``first .. first + each * bins`` of ``size``: ``each`` to a bin, at ``offset`` in it."""

    size: int
    first: int
    each: int
    bin: int
    bins: int
    offset: int


class _Node:
    __slots__ = ("key", "bins", "rank", "left", "right")

    def __init__(self, key: tuple[int, int], bins: int, rank: float):
        self.key, self.bins, self.rank, self.left, self.right = key, bins, rank, None, None


class CapacityTree:
    """Balanced search tree (a treap) of bin runs by remaining capacity."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(7)

    def add(self, room: int, first_bin: int, bins: int) -> None:
        low, high = self._split(self._root, (room, first_bin))
        node = _Node((room, first_bin), bins, self._random.random())
        self._root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int, int] | None:
        """Removes and returns the run with the least room that still holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        parent, node = None, high
        while node.left is not None:
            parent, node = node, node.left
        if parent is None:
            high = node.right
        else:
            parent.left = node.right
        self._root = self._merge(low, high)
        return node.key[0], node.key[1], node.bins

    def _split(self, node, key):
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low.rank > high.rank:
            low.right = self._merge(low.right, high)
            return low
        high.left = self._merge(low, high.left)
        return high


def pack(classes: Iterable[tuple[int, int, int]], capacity: int, open_runs: Iterable[tuple[int, int, int]] = (),
         next_bin: int = 0, max_bins: int | None = None) -> tuple[list[Placement], int] | None:
    """Packs (size, first item, count) classes; returns the placements and the number of bins then in use.

    ``open_runs`` are (room, first bin, bins) left by earlier work. ``None`` if ``max_bins`` would be exceeded.
    Sizes must not exceed ``capacity``.
    """
    tree, placed = CapacityTree(), []
    for run in open_runs:
        tree.add(*run)
    for size, first, count in sorted(classes, reverse=True):
        while count:
            run = tree.take_tightest(size)
            if run is None:
                bins = -(-count // (capacity // size))
                run = (capacity, next_bin, bins)
                next_bin += bins
                if max_bins is not None and next_bin > max_bins:
                    return None
            room, at, bins = run
            each = min(room // size, count)
            full = min(bins, count // each)
            placed.append(Placement(size, first, each, at, full, capacity - room))
            if room > each * size:
                tree.add(room - each * size, at, full)
            if full < bins:
                tree.add(room, at + full, bins - full)
            first, count = first + each * full, count - each * full
    return placed, next_bin


class Finder:
    """Looks up bins and offsets for arrays of (size, number within that size)."""

    SHIFT = 1 << 40

    def __init__(self, placements: Iterable[Placement]):
        rows = sorted(placements)
        self.rows = np.array(rows, np.int64).reshape(len(rows), 6)
        self.sizes = np.unique(self.rows[:, 0])
        self.keys = np.searchsorted(self.sizes, self.rows[:, 0]) * self.SHIFT + self.rows[:, 1]

    def find(self, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, np.searchsorted(self.sizes, size) * self.SHIFT + number, side="right") - 1
        _, first, each, start, _, offset = self.rows[at].T
        bins, place = np.divmod(number - first, each)
        return start + bins, offset + place * size
