"""A packed R-tree over whole-number vectors, searched for the highest inner products within score windows."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 512
FANOUT = 16


LOWEST, HIGHEST = -2**63, 2**63 - 1


@dataclass
class Wanted:
    """The best ``k`` products found so far whose score lies from ``low`` to ``high``."""
    low: int
    high: int
    k: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))

    @property
    def floor(self) -> int:
        """Least score that can still enter; a score equal to the last one may win by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.floor) & (scores <= self.high))
        if len(fits):
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]


class BoxTree:
    """Rows packed into boxes by sort-tile-recursive order along the coordinates that spread most.

    ``vectors`` hold whole numbers, as floats where all products are exact and as integers otherwise.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        axes = np.argsort(-vectors.astype(np.float64).var(axis=0), kind="stable")
        order, edges = self._tile(vectors, np.arange(len(ids)), axes)
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.array(edges[:-1])
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        self.levels = [(np.array(edges), low, high)]
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            edges = np.append(starts, len(low))
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((edges, low, high))

    @staticmethod
    def _tile(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Rows in packed order with the edges of the leaves: slabs along one axis, tiled along the next."""
        done, edges, open_ = [], [0], [(rows, 0)]
        while open_:
            rows, depth = open_.pop()
            leaves = -(-len(rows) // LEAF_ROWS)
            if leaves <= 1:
                done.append(rows)
                edges.append(edges[-1] + len(rows))
                continue
            axis_count = max(1, min(len(axes) - depth, int(np.ceil(np.log2(leaves)))))
            slabs = int(np.ceil(leaves ** (1 / axis_count)))
            rows = rows[np.argsort(vectors[rows, axes[depth % len(axes)]], kind="stable")]
            size = -(-leaves // slabs) * LEAF_ROWS
            open_ += [(rows[at:at + size], depth + 1) for at in range(0, len(rows), size)][::-1]
        return np.concatenate(done), edges

    def search(self, query: np.ndarray, wanted: list[Wanted], leave_out: int | None = None) -> None:
        """Offer to each of ``wanted`` what can belong to its best rows; the row ``leave_out`` takes no part.

        A box bounds each coordinate's share of the product and with it the product. Boxes wait in a queue, the
        highest bound first. A box is passed over if its bounds lie outside every window or strictly below its last score.
        """
        above, below = np.maximum(query, 0), np.minimum(query, 0)

        def push(level: int, begin: int, end: int) -> None:
            _, low, high = self.levels[level]
            most = high[begin:end] @ above + low[begin:end] @ below
            least = low[begin:end] @ above + high[begin:end] @ below
            for i, top, bottom in zip(range(begin, end), most.tolist(), least.tolist()):
                heapq.heappush(queue, (-top, bottom, level, i))

        queue: list = []
        push(len(self.levels) - 1, 0, len(self.levels[-1][1]))
        while queue:
            top, bottom, level, i = heapq.heappop(queue)
            if all(-top < w.low for w in wanted):
                return
            useful = [w for w in wanted if -top >= w.floor and bottom <= w.high]
            if not useful:
                continue
            begin, end = self.levels[level][0][i:i + 2]
            if level:
                push(level - 1, begin, end)
                continue
            scores, ids = (self.vectors[begin:end] @ query).astype(np.int64), self.ids[begin:end]
            if leave_out is not None:
                others = ids != leave_out
                scores, ids = scores[others], ids[others]
            for w in useful:
                w.offer(scores, ids)
