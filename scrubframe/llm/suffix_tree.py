"""Suffix trees of number sequences: longest common extensions in constant time, and suffix order.

Ukkonen's construction adds one symbol at a time and keeps the tree of all suffixes read so far. A tour
of the finished tree, children in order, passes the leaves in the order of their suffixes. Between two
leaves it turns round at their lowest common ancestor, whose depth is the length of their common start.
The least depth between neighbouring leaves is kept, with minima over every power of two of them, so
that the depth for any two leaves is the smaller of two table entries.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffixes of `symbols`, whole numbers from 1 on. A symbol 0 that comes before all others is added at the end."""

    def __init__(self, symbols: list[int]):
        self._text = [*symbols, 0]
        self._base = max(self._text) + 1
        self._build()
        self.rank, low = self._tour(reverse=False)
        self._minima = [low]
        while 2 << len(self._minima) - 1 <= len(low):
            half, last = 1 << len(self._minima) - 1, self._minima[-1]
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def _build(self) -> None:
        text, base = self._text, self._base
        size = len(text)
        start, stop, link = [0], [0], [0]
        edges: dict[int, int] = {}
        suffix = [-1]  # of leaves: where their suffix starts
        node = along = 0  # the place reached: `along` symbols below `node`, towards the symbol at `first`
        first = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    first = i
                key = node * base + text[first]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    parent = node
                else:
                    length = min(stop[child], i + 1) - start[child]
                    if along >= length:
                        node, first, along = child, first + length, along - length
                        continue
                    if text[start[child] + along] == symbol:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = edges[key] = len(start)
                    start.append(start[child]), stop.append(start[child] + along), link.append(0), suffix.append(-1)
                    start[child] += along
                    edges[parent * base + text[start[child]]] = child
                    edges[parent * base + symbol] = len(start)
                start.append(i), stop.append(size), link.append(0), suffix.append(i + 1 - waiting)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    first = i + 1 - waiting
        self._edges, self._suffix = edges, suffix
        self._length = np.array(stop) - np.array(start)

    def _tour(self, reverse: bool) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's place in the order of the tour, and the least depth passed before each place."""
        keys = np.fromiter(self._edges.keys(), np.int64, len(self._edges))
        child = np.fromiter(self._edges.values(), np.int64, len(self._edges))
        parent, symbol = np.divmod(keys, self._base)
        if reverse:
            symbol = np.where(symbol > 0, self._base - symbol, 0)
        # The stack returns the last child first.
        order = np.lexsort((-symbol, parent))
        begins = np.searchsorted(parent[order], np.arange(len(self._length) + 1)).tolist()
        child, length, suffix = child[order].tolist(), self._length.tolist(), self._suffix
        depth = [0] * len(length)
        leaves, low = [], []
        above = {0: 0}
        stack, least = [0], 0
        while stack:
            node = stack.pop()
            least = min(least, above.pop(node))
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                low.append(least)
                least = len(suffix)
                continue
            depth[node] += length[node]
            children = child[begins[node] : begins[node + 1]]
            for c in children:
                above[c] = depth[c] = depth[node]
            stack += children
        rank = np.empty(len(leaves), dtype=np.int64)
        rank[leaves] = np.arange(len(leaves))
        return rank, np.array(low, dtype=np.int32)

    def reverse_rank(self) -> np.ndarray:
        """Places of the suffixes if larger symbols came first; the end still comes before all symbols."""
        return self._tour(reverse=True)[0]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from `a` and from `b` share at their start, for different `a` and `b`."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            table = self._minima[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return out
