"""Best-fit-decreasing bin packing on a histogram of sizes.

The best-fit bin for an item remains the best fit for further items of the same size until it runs
out of capacity. Items of one size can therefore be placed in bulk, so the running time scales with
the number of distinct sizes and bins rather than the number of items.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Bin(NamedTuple):
    room: int
    number: int


class Placement(NamedTuple):
    """Assignment of the next ``items`` items, in decreasing size order, to bin ``number``."""

    items: int
    number: int


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int, max_bins: int | None = None
) -> Iterator[Placement]:
    """Assign each item, largest first, to the bin with the least remaining capacity that fits it.

    ``size_counts`` maps each positive size to its item count. An item that fits in no bin opens a
    new one, even if it exceeds ``capacity``. Once ``max_bins`` is reached, it goes to the bin with
    the most remaining capacity instead.
    """
    bins, num_bins = BinTree(), 0
    for size, remaining in sorted(size_counts.items(), reverse=True):
        while remaining:
            target = bins.pop_tightest(size)
            if target is None and num_bins == max_bins:
                target = bins.pop_emptiest()
            elif target is None:
                target = Bin(capacity, num_bins)
                num_bins = num_bins + 1
            count = min(remaining, max(1, target.room // size))
            bins.add(Bin(target.room - count * size, target.number))
            remaining -= count
            yield Placement(count, target.number)


def compute_balanced_capacity(size_counts: Mapping[int, int], num_bins: int) -> int:
    """Return the capacity that fills ``num_bins`` bins evenly.

    Oversized items and the bins they occupy are excluded from the calculation.
    """
    total = sum(size * count for size, count in size_counts.items())
    for size, count in sorted(size_counts.items(), reverse=True):
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return total // num_bins


@dataclass
class _TreapNode:
    bin: Bin
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class BinTree:
    """A treap (randomized binary search tree) of bins, ordered by remaining capacity."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._random = random.Random(0)

    def add(self, entry: Bin) -> None:
        """Insert a bin. To update a bin's remaining capacity, pop it and reinsert it."""
        left, right = _split(self._root, entry)
        self._root = _merge_treaps(
            _merge_treaps(left, _TreapNode(entry, self._random.random())), right
        )

    def pop_tightest(self, size: int) -> Bin | None:
        """Pop the best-fit bin for ``size``, if any, breaking ties by lowest bin number."""
        node, best = self._root, None
        while node:
            node, best = (
                (node.left, node.bin) if node.bin.room >= size else (node.right, best)
            )
        if best:
            left, right = _split(self._root, best)
            self._root = _merge_treaps(
                left, _split(right, Bin(best.room, best.number + 1))[1]
            )
        return best

    def pop_emptiest(self) -> Bin:
        """Pop the bin with the most remaining capacity, breaking ties by lowest bin number."""
        node = self._root
        while node.right:
            node = node.right
        return self.pop_tightest(node.bin.room)


def _split(
    node: _TreapNode | None, key: Bin
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into the bins less than ``key`` and those greater than or equal to it."""
    if node is None:
        return None, None
    if node.bin < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge_treaps(
    left: _TreapNode | None, right: _TreapNode | None
) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
