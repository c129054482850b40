"""A tree of balls over sparse vectors, for exact search by inner product.

Every node knows the centre of its vectors, the radius that reaches the farthest
of them, and the greatest value of each coordinate. A query's product with any vector
below is at most its product with the centre plus its own length times the
radius, and at most its product with the greatest values. The lesser bound counts;
the first is the closer one among near copies, the second where few vectors have a
coordinate.
"""

from __future__ import annotations

import heapq
from bisect import insort

import numpy as np

# Bounds are computed in doubles. This much more covers their rounding, so a
# subtree is never given up wrongly.
ROUNDING = 1 + 1e-9


class Queries:
    """Sparse integer vectors to look for, and the best vectors seen for each."""

    def __init__(self, weights: np.ndarray, k: int):
        """``weights`` has a row per coordinate and a column per query."""
        self.weights, self.k = weights, k
        self.reals = weights.astype(np.float64)
        self.lengths = np.sqrt((self.reals ** 2).sum(0))
        # Per query up to k pairs (-score, name), best first.
        self.best: list[list[tuple[int, int]]] = [[] for _ in range(weights.shape[1])]

    def least(self, query: int) -> int:
        """The score that a vector must reach to be among the best."""
        best = self.best[query]
        return -best[-1][0] if len(best) == self.k else 1

    def offer(self, query: int, scores: np.ndarray, names: np.ndarray) -> None:
        best = self.best[query]
        for at in np.flatnonzero(scores >= self.least(query)):
            found = (-int(scores[at]), int(names[at]))
            if len(best) < self.k or found < best[-1]:
                insort(best, found)
                del best[self.k:]


class BallTree:
    """Vectors without negative values, each with one coordinate or more:
    vector i has ``values[starts[i]:starts[i + 1]]`` at ``coordinates`` of the same places."""

    def __init__(self, names: np.ndarray, starts: np.ndarray, coordinates: np.ndarray, values: np.ndarray,
                 size: int, leaf: int = 16):
        self.names, self.starts, self.coordinates, self.values = names, starts, coordinates, values
        self.leaf, self.dense = leaf, np.zeros(size)
        self.nodes: list[tuple] = []
        self._grow(np.arange(len(names)))

    def _entries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the vectors' values, and where each vector begins among them."""
        many = self.starts[vectors + 1] - self.starts[vectors]
        begins = np.cumsum(many) - many
        return np.arange(many.sum()) + np.repeat(self.starts[vectors] - begins, many), begins

    def _product(self, places: np.ndarray, begins: np.ndarray, coordinates: np.ndarray, values: np.ndarray) -> np.ndarray:
        self.dense[coordinates] = values
        out = np.add.reduceat(self.values[places] * self.dense[self.coordinates[places]], begins)
        self.dense[coordinates] = 0
        return out

    def _grow(self, vectors: np.ndarray) -> int:
        places, begins = self._entries(vectors)
        at, values = self.coordinates[places], self.values[places].astype(np.float64)
        order = np.argsort(at, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(at[order]) != 0))
        has = at[order][edges]
        centre = np.add.reduceat(values[order], edges) / len(vectors)
        greatest = np.maximum.reduceat(values[order], edges)
        squares = np.add.reduceat(values ** 2, begins)
        away = squares - 2 * self._product(places, begins, has, centre) + (centre ** 2).sum()
        # A difference of large squares loses digits; the radius may only grow by it.
        radius = np.sqrt(max(away.max(), 0) + 1e-12 * squares.max())
        number = len(self.nodes)
        self.nodes.append(())
        below = None
        if len(vectors) > self.leaf:
            def distances(i: int) -> np.ndarray:
                """Squared distances from vector i, less its own square."""
                own = slice(self.starts[vectors[i]], self.starts[vectors[i] + 1])
                return squares - 2 * self._product(places, begins, self.coordinates[own], self.values[own])
            one = distances(int(away.argmax()))
            other = distances(int(one.argmax()))
            side = np.argsort(one - other, kind="stable")
            half = len(vectors) // 2
            below = self._grow(vectors[side[:half]]), self._grow(vectors[side[half:]])
        self.nodes[number] = (has, centre, radius, greatest, below, vectors)
        return number

    def bounds(self, number: int, queries: Queries) -> np.ndarray:
        """What no vector below the node exceeds, for every query."""
        has, centre, radius, greatest, _, _ = self.nodes[number]
        centre, greatest = np.stack([centre, greatest]) @ queries.reals[has]
        return np.minimum(centre + radius * queries.lengths, greatest) * ROUNDING

    def search(self, queries: Queries) -> None:
        """Offer the queries every vector that can be among their best, the most
        promising subtrees first."""
        known: dict[int, np.ndarray] = {0: self.bounds(0, queries)}
        leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for query in range(len(queries.best)):
            waiting = [(-known[0][query], 0)]
            while waiting and -waiting[0][0] >= queries.least(query):
                _, number = heapq.heappop(waiting)
                below, vectors = self.nodes[number][4:]
                if below is None:
                    if number not in leaves:
                        leaves[number] = self._entries(vectors)
                    places, begins = leaves[number]
                    scores = np.add.reduceat(self.values[places] * queries.weights[self.coordinates[places], query], begins)
                    queries.offer(query, scores, self.names[vectors])
                    continue
                for child in below:
                    if child not in known:
                        known[child] = self.bounds(child, queries)
                    heapq.heappush(waiting, (-known[child][query], child))
