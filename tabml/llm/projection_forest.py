"""Approximate nearest neighbours by cosine, in a forest of random-projection trees.

Each tree halves the vectors again and again by a plane between two of them drawn at random.
A query descends all trees through one priority queue: the branch that it missed by the
smallest margin, in whichever tree, is opened next. Once enough candidates have come up,
their exact cosines decide.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import read
from tabml.llm.vector_search import fitted, highest, search_all

TREES, LEAF = 24, 32
#: Rows of a block at least; a query brings up a smaller share of a larger block.
LEAST_ROWS = 1 << 13


def budget(rows: int) -> int:
    """Candidates that all trees of a block together bring up for each query, repeats counted.

    Set so that blocks of 2,000 to 51,000 unrelated vectors of 64 components have a recall of 0.94 and more.
    """
    return int(34 * rows**0.57)


class ProjectionForest:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.rows = ids, vectors
        scale = np.abs(vectors).max(axis=1, keepdims=True)
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.unit = vectors / scale
        self.unit /= np.sqrt((self.unit**2).sum(axis=1, keepdims=True))
        self.rng = np.random.default_rng(23)
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.trees = [self._split(np.arange(len(ids))) for _ in range(TREES)]
        self.planes = np.array(self.normals).reshape(len(self.normals), vectors.shape[1])
        self.shifts = np.array(self.offsets)
        self.enough = budget(len(ids))

    def _split(self, places: np.ndarray) -> tuple | np.ndarray:
        """A leaf's places, or (plane, far side, near side)."""
        if len(places) <= LEAF:
            return places
        a, b = self.unit[places[self.rng.integers(0, len(places), 2)]]
        normal = a - b
        length = np.sqrt(normal @ normal)
        if length > 1e-12:
            normal = normal / length
        side = self.unit[places] @ normal
        middle = float(np.median(side))
        over = side > middle
        if not over.any():  # many alike: deal them evenly
            over = np.arange(len(places)) % 2 == 0
        plane = len(self.normals)
        self.normals.append(normal)
        self.offsets.append(middle)
        return plane, self._split(places[~over]), self._split(places[over])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.sqrt((queries**2).sum(axis=1))
        q = fitted(queries, self.rows.shape[1])
        margins = (q / lengths[:, None]) @ self.planes.T - self.shifts
        found = []
        for i, margin in enumerate(margins):
            looked = np.zeros(len(self.ids), bool)
            looked[self._candidates(margin.tolist())] = True
            if own[i] >= 0:
                looked[own[i]] = False
            places = np.flatnonzero(looked)
            cosines = (self.rows[places] * q[i]).sum(axis=1) / (self.lengths[places] * lengths[i])
            if len(places) > k:
                near = np.flatnonzero(cosines >= np.partition(cosines, len(cosines) - k)[len(cosines) - k])
                places, cosines = places[near], cosines[near]
            found.append((np.full(len(places), i), places, cosines))
        query, place, score = (np.concatenate(parts) for parts in zip(*found))
        best = highest(query, score, self.ids[place], k)
        return query[best], place[best], score[best]

    def _candidates(self, margins: list[float]) -> np.ndarray:
        """Places in the leaves that the query reaches by missing planes least, in all trees together."""
        heap, made, leaves, seen = [(0.0, i, tree) for i, tree in enumerate(self.trees)], len(self.trees), [], 0
        while heap and seen < self.enough:
            missed, _, node = heapq.heappop(heap)
            while isinstance(node, tuple):
                plane, under, over = node
                margin = margins[plane]
                made += 1
                heapq.heappush(heap, (max(missed, abs(margin)), made, under if margin > 0 else over))
                node = over if margin > 0 else under
            leaves.append(node)
            seen += len(node)
        return np.concatenate(leaves)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found, by cosine, for every fiftieth vector."""
    return search_all(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, ProjectionForest, 5, "double", nonzero=True, least_rows=LEAST_ROWS)
