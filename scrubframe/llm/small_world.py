"""A hierarchical navigable small-world graph over one shard of vectors, kept in flat arrays.

Nodes are ordered by level, highest first, so the nodes of level `l` are the first `sizes[l]` rows and
each level's neighbours are one array with a row per node (-1 where unused).

Nearness is the largest inner product, for links as for queries. Long vectors thus get the most links,
and they are what most searches look for.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np

LINKS = 16
EF_BUILD = 64


def scaled(vectors: np.ndarray) -> np.ndarray:
    """In single precision, with a largest component of 1. One factor for all leaves their order by nearness as it is."""
    return (vectors / max(np.abs(vectors).max(initial=0.0), np.finfo(float).tiny)).astype(np.float32)


class SmallWorld:
    def __init__(self, points: np.ndarray, sizes: list[int], neighbours: list[np.ndarray]):
        self.points, self.sizes, self.neighbours = points, sizes, neighbours
        self._seen, self._turn = np.zeros(len(points), dtype=np.int64), 0

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 7) -> tuple[SmallWorld, np.ndarray]:
        """The graph, and the row of `vectors` that each of its nodes stands for."""
        n = len(vectors)
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        order = np.argsort(-levels, kind="stable")
        sizes = [int((levels >= level).sum()) for level in range(levels.max(initial=0) + 1)]
        width = [2 * LINKS] + [LINKS] * (len(sizes) - 1)
        graph = cls(scaled(vectors[order]), sizes, [np.full((s, w), -1, dtype=np.int32) for s, w in zip(sizes, width)])
        graph._near = [np.full(x.shape, np.inf, dtype=np.float32) for x in graph.neighbours]
        for node in range(1, n):
            graph._insert(node, int(levels[order[node]]))
        del graph._near
        return graph, order

    def _insert(self, node: int, level: int) -> None:
        point, entry = self.points[node], 0
        for at in range(len(self.sizes) - 1, -1, -1):
            found = self._search(point, entry, EF_BUILD if at <= level else 1, at, node)
            entry = found[0][1]
            if at <= level:
                chosen = self._spread(found)
                self.neighbours[at][node, : len(chosen)] = [x for _, x in chosen]
                self._near[at][node, : len(chosen)] = [s for s, _ in chosen]
                for nearness, other in chosen:
                    self._link_back(at, other, node, nearness)

    def _spread(self, found: list[tuple[float, int]]) -> list[tuple[float, int]]:
        """Up to `LINKS` of the found nodes: those not nearer to a chosen one first, then the nearest."""
        nodes = [x for _, x in found]
        between = self.points[nodes] @ self.points[nodes].T
        closest, chosen, others = np.full(len(found), -np.inf, dtype=np.float32), [], []
        for i, pair in enumerate(found):
            if pair[0] > closest[i]:
                chosen.append(pair)
                if len(chosen) == LINKS:
                    return chosen
                np.maximum(closest, between[i], out=closest)
            else:
                others.append(pair)
        return chosen + others[: LINKS - len(chosen)]

    def _link_back(self, level: int, node: int, new: int, nearness: float) -> None:
        """Use a free place of `node`, or that of its farthest neighbour if the new one is nearer."""
        row, near = self.neighbours[level][node], self._near[level][node]
        free = np.flatnonzero(row < 0)
        place = int(free[0]) if len(free) else int(near.argmin())
        if len(free) or near[place] < nearness:
            row[place], near[place] = new, nearness

    def _search(self, point: np.ndarray, entry: int, ef: int, level: int, before: int | None = None) -> list[tuple[float, int]]:
        """The `ef` nearest nodes found from `entry`, nearest first, as `(inner product, node)`."""
        self._turn += 1
        seen, turn, links, points = self._seen, self._turn, self.neighbours[level], self.points
        start = float(points[entry] @ point)
        seen[entry] = turn
        if before is not None:
            seen[before] = turn
        ahead, best = [(-start, entry)], [(start, entry)]
        while ahead:
            nearness, node = heappop(ahead)
            if len(best) == ef and -nearness < best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[seen[near] != turn]
            if not len(near):
                continue
            seen[near] = turn
            for s, x in zip((points[near] @ point).tolist(), near.tolist()):
                if len(best) < ef:
                    heappush(best, (s, x))
                elif s > best[0][0]:
                    heapreplace(best, (s, x))
                else:
                    continue
                heappush(ahead, (-s, x))
        return sorted(best, reverse=True)

    def nearest(self, vector: np.ndarray, ef: int) -> list[int]:
        point, entry = scaled(vector), 0
        for level in range(len(self.sizes) - 1, 0, -1):
            entry = self._search(point, entry, 1, level)[0][1]
        return [x for _, x in self._search(point, entry, ef, 0)]
