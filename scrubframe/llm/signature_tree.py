"""Signature trees: find the pairs of sets in a group that could overlap enough.

Each set is summarised by its size and a bitmap (bit `shingle mod width`) about as wide as the set is
large. Widths are powers of two, so a wide bitmap folds to a narrower one. In the tree all are folded
to `WIDTH`; pairs that pass are looked at once more in full width. Leaves are ordered by
size and combined, a few at a time, into nodes that hold the OR of the bitmaps, the range of sizes
and the smallest number of bits set below. The tree is walked against itself from the root: a pair
of nodes is dropped when even the largest overlap its bitmaps and sizes allow is too small, or when
all sets below it are already known to be connected. The walk handles many groups at once, with one
tree per group, and expands a bounded number of node pairs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WIDTH = 2048
WORDS = WIDTH // 64
FANOUT = 8
PAIRS_AT_ONCE = 20_000


def signature(shingles: np.ndarray) -> bytes:
    width = max(WIDTH, 1 << (len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=np.uint8)
    bits[shingles % np.uint64(width)] = 1
    return np.packbits(bits).tobytes()


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    return np.bitwise_or.reduce(np.frombuffer(bitmap, dtype=np.uint64).reshape(-1, width // 64), axis=0)


def signatures(column: list[bytes]) -> np.ndarray:
    narrow = [x if len(x) == WIDTH // 8 else _folded(x, WIDTH).tobytes() for x in column]
    return np.frombuffer(b"".join(narrow), dtype=np.uint64).reshape(-1, WORDS)


def possible_in_full(bitmap_a: bytes, size_a: int, bitmap_b: bytes, size_b: int, percent: int) -> bool:
    """Judge one pair by its bitmaps at the width of the narrower one."""
    width = 8 * min(len(bitmap_a), len(bitmap_b))
    if width == WIDTH:
        return True  # already judged at this width
    a, b = (_folded(x, width)[None] for x in (bitmap_a, bitmap_b))
    return bool(possible_pairs(a, np.array([size_a]), b, np.array([size_b]), percent)[0])


def can_link(most_shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes reach a Jaccard similarity of `percent` when they share that much."""
    return 100 * most_shared >= percent * (size_a + size_b - most_shared)


def possible_pairs(bits_a, size_a, bits_b, size_b, percent: int) -> np.ndarray:
    """Which rows of two aligned lists of sets may still be similar enough, judged by their bitmaps.

    A bit set in only one bitmap stands for at least one shingle that the other set lacks.
    """
    only_a = np.bitwise_count(bits_a & ~bits_b).sum(axis=1, dtype=np.int64)
    only_b = np.bitwise_count(bits_b & ~bits_a).sum(axis=1, dtype=np.int64)
    return can_link(np.minimum(size_a - only_a, size_b - only_b), size_a, size_b, percent)


@dataclass
class _Level:
    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    fewest_bits: np.ndarray
    label_low: np.ndarray
    label_high: np.ndarray
    group: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def _levels(group, size, label, bits) -> list[_Level]:
    """Leaves first; all arrays are ordered by group, and no node holds leaves of two groups."""
    none = np.zeros(len(group), dtype=np.int64)
    levels = [_Level(bits, size, size, np.bitwise_count(bits).sum(axis=1, dtype=np.int64), label, label, group, none, none)]
    while len(levels[-1].group) > len(np.unique(levels[-1].group)):
        x = levels[-1]
        group_start = np.flatnonzero(np.r_[True, x.group[1:] != x.group[:-1]])
        within = np.arange(len(x.group)) - np.repeat(group_start, np.diff(np.r_[group_start, len(x.group)]))
        start = np.flatnonzero(within % FANOUT == 0)
        levels.append(
            _Level(
                np.bitwise_or.reduceat(x.bits, start, axis=0),
                np.minimum.reduceat(x.low, start),
                np.maximum.reduceat(x.high, start),
                np.minimum.reduceat(x.fewest_bits, start),
                np.minimum.reduceat(x.label_low, start),
                np.maximum.reduceat(x.label_high, start),
                x.group[start],
                start,
                np.diff(np.r_[start, len(x.group)]),
            )
        )
    return levels


def _worth_opening(x: _Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    one_label = (x.label_low[a] == x.label_high[a]) & (x.label_low[b] == x.label_high[b]) & (x.label_low[a] == x.label_low[b])
    sizes = (100 * x.high[a] >= percent * x.low[b]) & (100 * x.high[b] >= percent * x.low[a])
    keep = ~one_label & sizes
    at = np.flatnonzero(keep)
    shared = np.bitwise_count(x.bits[a[at]] & x.bits[b[at]]).sum(axis=1, dtype=np.int64)
    missing_a = np.maximum(0, x.fewest_bits[a[at]] - shared)
    missing_b = np.maximum(0, x.fewest_bits[b[at]] - shared)
    most_shared = np.minimum(x.high[a[at]] - missing_a, x.high[b[at]] - missing_b)
    least_union = np.maximum(np.maximum(x.low[a[at]], x.low[b[at]]), most_shared)
    keep[at] = 100 * most_shared >= percent * least_union
    return keep


def similar_candidates(
    group: np.ndarray, size: np.ndarray, label: np.ndarray, bits: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs `(i, j)` within a group, with different labels, that may reach `percent`.

    Rows must be ordered by group and, for good pruning, by size within it. No pair that reaches the
    similarity is left out.
    """
    if not len(group):
        return
    levels = _levels(group, size, label, bits)
    roots = np.arange(len(levels[-1].group))
    stack = [(len(levels) - 1, roots[i : i + PAIRS_AT_ONCE], roots[i : i + PAIRS_AT_ONCE]) for i in range(0, len(roots), PAIRS_AT_ONCE)]
    grid_a, grid_b = (g.ravel() for g in np.indices((FANOUT, FANOUT)))
    while stack:
        depth, a, b = stack.pop()
        x = levels[depth]
        if depth == 0:
            differ = label[a] != label[b]
            a, b = a[differ], b[differ]
            keep = possible_pairs(bits[a], size[a], bits[b], size[b], percent)
            if keep.any():
                yield a[keep], b[keep]
            continue
        keep = _worth_opening(x, a, b, percent)
        a, b = a[keep], b[keep]
        per_turn = max(1, PAIRS_AT_ONCE // FANOUT**2)
        for i in range(0, len(a), per_turn):
            p, q = a[i : i + per_turn, None], b[i : i + per_turn, None]
            valid = (grid_a < x.children[p]) & (grid_b < x.children[q]) & ((p != q) | (grid_a <= grid_b))
            if depth == 1:
                valid &= (p != q) | (grid_a < grid_b)
            stack.append((depth - 1, (x.first_child[p] + grid_a)[valid], (x.first_child[q] + grid_b)[valid]))
