"""Exact search for the highest integer inner products in an M-tree.

Vectors lie in pages. A page has a routing vector, a covering radius, and for each entry its
distance to that routing vector. With a query q, no vector x within distance r of p can score
more than q.p + |q| r. Pages are opened in the order of that bound, each for all queries
whose k-th score it could still raise. The stored distances give such a bound for each entry of a page
too, and only entries that some query needs have their products computed, in one matrix product for the page.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import read
from tabml.llm.vector_search import fitted, highest, search_all

PAGE, FANOUT = 256, 16
SCALE = 1024


class _Page:
    """An inner page lists pages; a leaf lists places of vectors. `apart`: entries' distances to `centre`."""

    def __init__(self, centre: np.ndarray):
        self.centre, self.radius = centre, 0.0
        self.pages: list[_Page] = []
        self.places = self.apart = self.radii = self.rows = np.zeros(0)


class MetricTree:
    """An M-tree over vectors whose components are floor(1024 x).

    Products are exact while they fit the 53 bits of a double, thus for components of up to
    some millions at usual lengths; beyond that they are computed in 64-bit integers.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.rows = ids, np.floor(vectors * SCALE)
        largest = np.abs(self.rows).max(initial=0)
        self.largest, self.rng = largest, np.random.default_rng(7)
        self.top = self._page(np.arange(len(ids)), self.rows[0] if len(ids) else np.zeros(vectors.shape[1]))

    def _page(self, places: np.ndarray, centre: np.ndarray) -> _Page:
        page = _Page(centre)
        rows = self.rows[places]
        apart = np.sqrt(((rows - centre) ** 2).sum(axis=1))
        page.radius = float(apart.max(initial=0))
        if len(places) <= PAGE:
            page.places, page.apart, page.rows = places, apart, rows
            return page
        routes = rows[self.rng.choice(len(places), FANOUT, replace=False)]
        nearest = ((routes**2).sum(axis=1) - 2 * rows @ routes.T).argmin(axis=1)
        groups = [np.flatnonzero(nearest == g) for g in range(FANOUT)]
        if max(map(len, groups)) > 0.9 * len(places):  # nearly all alike: deal them evenly
            groups = np.array_split(np.argsort(apart, kind="stable"), FANOUT)
        page.pages = [self._page(places[g], rows[g[0]] if len(g) and apart[g].max() == apart[g].min() else rows[g].mean(axis=0))
                      for g in groups if len(g)]
        page.rows = np.stack([p.centre for p in page.pages])
        page.apart = np.sqrt(((page.rows - centre) ** 2).sum(axis=1))
        page.radii = np.array([p.radius for p in page.pages])
        return page

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        q = fitted(np.floor(queries * SCALE), self.rows.shape[1])
        lengths = np.sqrt((q**2).sum(axis=1))
        whole = self.largest * np.abs(q).max(initial=0) * max(q.shape[1], 1) >= 2**53
        slack = 1e-9 * (1 + lengths * float(np.sqrt(q.shape[1] + 1)) * (self.largest + 1))
        query, place = np.zeros(0, np.int64), np.zeros(0, np.int64)
        score, least = np.zeros(0, np.int64 if whole else np.float64), np.full(len(q), -np.inf)
        first = q @ self.top.centre
        heap, made = [(0.0, 0, self.top, np.arange(len(q)), first, first + lengths * self.top.radius)], 0
        while heap:
            _, _, page, asking, at_centre, bound = heapq.heappop(heap)
            open_ = bound + slack[asking] >= least[asking]
            asking, at_centre = asking[open_], at_centre[open_]
            if not len(asking):
                continue
            reach = at_centre[:, None] + lengths[asking, None] * (page.apart + (page.radii if page.pages else 0)) + slack[asking, None]
            needed = np.flatnonzero((reach >= least[asking, None]).any(axis=0))
            if page.pages:
                products = q[asking] @ page.rows[needed].T
                bounds = products + lengths[asking, None] * page.radii[needed]
                for i, entry in enumerate(needed.tolist()):
                    some = np.flatnonzero(bounds[:, i] + slack[asking] >= least[asking])
                    if len(some):
                        made += 1
                        heapq.heappush(heap, (-bounds[some, i].max(), made, page.pages[entry], asking[some], products[some, i], bounds[some, i]))
                continue
            rows = page.rows[needed]
            products = q[asking].astype(np.int64) @ rows.astype(np.int64).T if whole else q[asking] @ rows.T
            a, b = np.nonzero(products >= least[asking, None])
            others = page.places[needed[b]] != own[asking[a]]
            a, b = a[others], b[others]
            if not len(a):
                continue
            query, place = np.concatenate([query, asking[a]]), np.concatenate([place, page.places[needed[b]]])
            score = np.concatenate([score, products[a, b]])
            best = highest(query, score, self.ids[place], k)
            query, place, score = query[best], place[best], score[best]
            full = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
            least[query[full]] = score[full]
        return query, place, score.astype(np.int64)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector with all others."""
    return search_all(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, MetricTree, 10, "long")
