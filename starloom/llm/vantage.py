"""Nearest neighbours by inner product with vantage-point trees.

An extra component makes all candidates of a shard equally long. Then the
nearest vector by distance is the one with the largest inner product, and
the triangle inequality can prune. Each shard of candidates has a tree:
every node splits its vectors by their distance to a vantage point, and a
side is skipped when no hit can lie there. A ``slack`` above 1 also skips
sides that hold a hit only with luck; at 1 the search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import best_first, search_in_blocks, usable_vectors

LEAF = 512
#: Sums of products in another order differ by less than this share.
_ROUNDING = 1e-12


@dataclass
class Node:
    """``rows`` of the vectors here; an inner node also has its vantage point, the distance that splits, and two sides."""

    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    sides: list[Node] = field(default_factory=list)


def distances(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((points * points).sum(axis=1) + one @ one - 2 * (points @ one), 0))


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Split at the median distance to the vector that is farthest from the first one, until a leaf is small."""
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) <= LEAF:
        return Node(rows)
    vantage = points[rows[distances(points[rows], points[rows[0]]).argmax()]]
    apart = distances(points[rows], vantage)
    radius = float(np.median(apart))
    inner = apart <= radius
    if inner.all():  # many copies of one vector
        return Node(rows)
    return Node(rows, vantage, radius, [build_tree(points, rows[inner]), build_tree(points, rows[~inner])])


class TreeSearch:
    """The k best hits of many queries in one tree."""

    def __init__(self, slack: float) -> None:
        self.slack = slack

    def __call__(self, q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.q_ids, self.q, self.ids, self.x, self.k = q_ids, q, ids, x, k
        norms = (x * x).sum(axis=1)
        self.longest = norms.max()
        points = np.hstack([x, np.sqrt(np.maximum(self.longest - norms, 0))[:, None]])
        self.asked = np.hstack([q, np.zeros((len(q), 1))])
        self.q_norms = (q * q).sum(axis=1)
        self.least = np.full(len(q), -np.inf)  # score of the k-th hit so far
        self.hits = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
        self.home = np.full(len(q), -1)
        tree = build_tree(points)
        self._visit(tree, np.arange(len(q)), first=True)
        self._visit(tree, np.arange(len(q)), first=False)
        return self.hits[0], self.hits[1], self.hits[2]

    def _visit(self, node: Node, active: np.ndarray, first: bool) -> None:
        """First each query goes to the leaf where it lies itself, which bounds its hits; then to all others that may hold one."""
        if not len(active):
            return
        if not node.sides:
            if first:
                self.home[active] = node.rows[0]
            else:
                active = active[self.home[active] != node.rows[0]]
            self._scan(node.rows, active)
            return
        apart = distances(self.asked[active], node.vantage)
        inside = apart <= node.radius
        if first:
            here = [inside, ~inside]
        else:
            reach = np.sqrt(np.maximum(self.q_norms[active] + self.longest - 2 * self.least[active], 0)) * (1 + 1e-9) / self.slack
            here = [inside | (apart - reach <= node.radius), ~inside | (apart + reach >= node.radius)]
        for side, chosen in zip(node.sides, here, strict=True):
            self._visit(side, active[chosen], first)

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        for at in range(0, len(rows), LEAF):
            own = rows[at : at + LEAF]
            score = self.q[active] @ self.x[own].T
            bound = self.least[active] - _ROUNDING * (1 + np.abs(self.least[active]))
            a, c = np.nonzero((score >= bound[:, None]) & (self.q_ids[active][:, None] != self.ids[own]))
            if not len(a):
                continue
            query, row = active[a], own[c]
            exact = np.einsum("ij,ij->i", self.q[query], self.x[row])
            touched = np.isin(self.hits[0], active)
            pool = [np.concatenate([h[touched], new]) for h, new in zip(self.hits, (query, row, exact), strict=True)]
            best = best_first(pool[0], self.ids[pool[1]], pool[2], self.k)
            pool = [p[best] for p in pool]
            self.hits = [np.concatenate([h[~touched], p]) for h, p in zip(self.hits, pool, strict=True)]
            last = np.flatnonzero(np.diff(np.append(pool[0], -1)))
            full = np.bincount(pool[0], minlength=len(self.q))[pool[0][last]] >= self.k
            self.least[pool[0][last[full]]] = pool[2][last[full]]


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, slack: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score``: the k nearest rows by inner product, ties to the smaller id.

    ``is_query`` is an SQL condition on ``id`` that picks the queries; all
    other rows are candidates of each. ``id_col`` is unique. Rows with a null
    id, or with a vector that is null, empty, all zero, or has null or
    non-finite components, take no part. Fewer than k candidates give fewer
    rows, an empty table none.
    """
    rows = usable_vectors(vectors, id_col, vector_col).filter(F.exists("vector", lambda v: v != 0))
    return search_in_blocks(rows.filter(is_query), rows, TreeSearch(slack), k, "double")
