"""Cover trees over blocks of integer vectors, which assign whole subtrees to their nearest codebook entry.

A level of the tree is a net: every vector lies within a certain radius of its node's centre, and centres below the same
parent are farther apart than that. The radius shrinks from level to level. A node knows how far its farthest vector is,
how many vectors it has, and their sum. If its centre is closer to one entry than to all others by more than twice that
distance, the triangle inequality gives all its vectors to that entry, and its sum is all that is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Radius of a net as a share of its parent's extent, and the number of vectors that are not divided any more.
SHRINK, LEAF_ROWS = 0.5, 8
#: Differences of distances that are left to exact integers.
ROUNDING = 1e-3


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


def places(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the ranges ``start[i]`` to ``stop[i]``, and the ``i`` of each."""
    owner = np.repeat(np.arange(len(start)), stop - start)
    return np.arange(len(owner)) - (np.cumsum(stop - start) - stop)[owner], owner


@dataclass
class Level:
    """The nodes of one level: their place in the level above, and what lies in each."""

    parent: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    total: np.ndarray


def _net(vectors: np.ndarray, group: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each vector's centre, and its distance. Each group has a net of its own.

    Again and again, the first vector of a group that no centre covers becomes one.
    """
    centre, distance = np.empty(len(vectors), np.int64), np.zeros(len(vectors))
    left = np.arange(len(vectors))
    while len(left):
        _, first, member = np.unique(group[left], return_index=True, return_inverse=True)
        chosen = left[first][member]
        away = np.sqrt(squared(vectors[left], vectors[chosen]))
        covered = away <= radius[left]
        centre[left[covered]], distance[left[covered]] = chosen[covered], away[covered]
        left = left[~covered]
    return centre, distance


class CoverTree:
    """A tree over integer vectors with components of 32 bits, whose squared distances fit 64 bits.

    ``order`` lists the vectors' places before they were arranged by nodes.
    """

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        self.order = np.arange(n)
        radius = np.sqrt(squared(vectors, vectors[:1])).max(keepdims=True)
        self.levels = [Level(np.zeros(1, np.int64), vectors[:1], radius, np.zeros(1, np.int64), np.full(1, n), vectors.sum(axis=0, keepdims=True))]
        while True:
            above = self.levels[-1]
            wide = np.flatnonzero((above.stop - above.start > LEAF_ROWS) & (above.radius > 0))
            if not len(wide):
                break
            at, owner = places(above.start[wide], above.stop[wide])
            some = vectors[self.order[at]]
            centre, distance = _net(some, owner, SHRINK * above.radius[wide][owner])
            by_node = np.lexsort((centre, owner))
            self.order[at] = self.order[at][by_node]
            centre = centre[by_node]
            first = np.flatnonzero(np.append(True, centre[1:] != centre[:-1]))
            size = np.diff(np.append(first, len(at)))
            self.levels.append(Level(wide[owner[by_node][first]], some[centre[first]], np.maximum.reduceat(distance[by_node], first), at[first], at[first] + size,
                                     np.add.reduceat(some[by_node], first, axis=0)))
        self.vectors = vectors[self.order].astype(np.int32)

    def assign(self, book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Nearest entries of ``book`` (of equally near ones the first) for parts that cover all vectors.

        Yields the entries, and the start, stop and sum of the vectors that each holds for.
        """
        _, kept = np.unique(book, axis=0, return_index=True)  # an entry that repeats an earlier one is never nearest
        kept.sort()
        nodes = np.zeros(1, np.int64)
        for level, below in zip(self.levels, [*self.levels[1:], None]):
            away = squared(level.centre[nodes, None], book[kept])
            best = away.argmin(axis=1)
            roots = np.sqrt(np.partition(away, min(1, len(kept) - 1), axis=1)[:, :2])
            sure = (level.radius[nodes] == 0) | (len(kept) == 1) | (roots[:, -1] - roots[:, 0] > 2 * level.radius[nodes] + ROUNDING)
            settled, open_ = nodes[sure], nodes[~sure]
            yield kept[best[sure]], level.start[settled], level.stop[settled], level.total[settled]
            inner = np.flatnonzero(np.isin(below.parent, open_)) if below else np.empty(0, np.int64)
            ends = np.setdiff1d(open_, below.parent) if below else open_
            at, _ = places(level.start[ends], level.stop[ends])
            some = self.vectors[at].astype(np.int64)
            yield kept[squared(some[:, None], book[kept]).argmin(axis=1)], at, at + 1, some
            nodes = inner

    def sums(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many vectors are nearest to each entry, and their sums."""
        count, total = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
        for entry, start, stop, part in self.assign(book):
            np.add.at(count, entry, stop - start)
            np.add.at(total, entry, part)
        return count, total

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector, in their order before, and the squared distance."""
        arranged = np.empty(len(self.vectors), np.int64)
        for entry, start, stop, _ in self.assign(book):
            at, owner = places(start, stop)
            arranged[at] = entry[owner]
        found = np.empty_like(arranged)
        found[self.order] = arranged
        error = np.empty_like(arranged)
        error[self.order] = squared(self.vectors, book[arranged])
        return found, error
