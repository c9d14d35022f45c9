"""Hard negatives: for an anchor and its nearest rows of the same label, the near rows of other labels.

Scores are inner products of whole numbers. Rows are searched in length buckets. A bucket
keeps its unit vectors' coordinates as sorted lists. A row can only reach the score an anchor
needs if the angle between them is small enough, which leaves a range of feasible values in
each coordinate. The anchor's ranges in its focus coordinates, those in which it is longest, are cut
out of the lists and intersected, and exact products decide among the rest. Where the ranges leave much
of a bucket, the exact products of all its rows cost less than looking them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed
from tabml.llm.vector_search import BLOCK_ROWS, LEAST_BLOCKS, LEAST_ROWS, QUERIES, fitted, highest, matrix, usable_vectors

SCALE = 256
#: The first buckets are small: they soon show which scores are worth looking for.
FIRST_BUCKET, BUCKET = 64, 1 << 12
#: A bucket ends where lengths fall below this share of its longest.
ALIKE = 0.8
FOCUS, FEW = 3, 0.1


class LengthBucket:
    """Rows of similar length, `places[i]` of the block, with sorted lists of their unit coordinates."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, places: np.ndarray):
        self.rows, self.places, self.longest = rows, places, float(lengths[0])
        self.unit = rows / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0).astype(np.int32)
        self.values = np.take_along_axis(self.unit, self.order, axis=0)

    def reaching(self, queries: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, place in the bucket, score) of all rows that score `least` or more with a query."""
        open_ = np.flatnonzero(lengths * self.longest * (1 + 1e-9) >= least)
        if not len(open_):
            return open_, open_, open_.astype(float)
        q, needed = queries[open_], least[open_]
        unit = q / np.maximum(lengths[open_], 1e-300)[:, None]
        cosine = np.where(needed > 0, needed / np.maximum(lengths[open_] * self.longest, 1e-300), -1.0)
        angle = np.arccos(np.clip(cosine, -1, 1))[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        from_axis = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        low = np.cos(np.minimum(from_axis + angle, np.pi)) - 1e-7
        high = np.cos(np.maximum(from_axis - angle, 0)) + 1e-7
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            own = focus == f
            first[own] = np.searchsorted(self.values[:, f], low[own])
            last[own] = np.searchsorted(self.values[:, f], high[own], "right")
        width = np.maximum(last - first, 0)
        shortest, each = width.argmin(axis=1), np.arange(len(q))
        few = width[each, shortest] <= FEW * len(self.rows)
        found = [self._from_all(q, needed, np.flatnonzero(~few)), self._from_lists(q, needed, focus, low, high, first, width, shortest, np.flatnonzero(few))]
        query, place, score = (np.concatenate(parts) for parts in zip(*found))
        return open_[query], place, score

    def _from_all(self, q: np.ndarray, needed: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = q[chosen] @ self.rows.T
        query, place = np.nonzero(scores >= needed[chosen, None])
        return chosen[query], place, scores[query, place]

    def _from_lists(self, q, needed, focus, low, high, first, width, shortest, chosen) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Looks through the shortest list's range, and keeps what lies within the other ranges too."""
        sizes = width[chosen, shortest[chosen]]
        query = np.repeat(chosen, sizes)
        along = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        by = shortest[query]
        place = self.order[first[query, by] + along, focus[query, by]].astype(np.int64)
        for i in range(focus.shape[1]):
            value = self.unit[place, focus[query, i]]
            inside = (value >= low[query, i]) & (value <= high[query, i])
            query, place = query[inside], place[inside]
        scores = np.einsum("ij,ij->i", q[query], self.rows[place])
        reached = scores >= needed[query]
        return query[reached], place[reached], scores[reached]


class LengthBuckets:
    """A block's rows (`ids`, `tags`, `rows`), longest first."""

    def __init__(self, ids: np.ndarray, tags: np.ndarray, rows: np.ndarray):
        self.ids, self.tags, self.width = ids, tags, rows.shape[1]
        lengths = np.sqrt((rows**2).sum(axis=1))
        order = np.lexsort((ids, -lengths))
        self.buckets, at, size = [], 0, FIRST_BUCKET
        while at < len(order):
            alike = np.searchsorted(-lengths[order[at:at + size]], -ALIKE * lengths[order[at]], "right")
            own = order[at:at + max(int(alike), 1)]
            self.buckets.append(LengthBucket(rows[own], lengths[own], own))
            at, size = at + len(own), min(2 * size, BUCKET)

    def search(self, queries: np.ndarray, tags: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query, window, place, score): for each query and window the k highest scores from `low` to `high`.

        A query doesn't meet rows that bear its own tag.
        """
        lengths, windows = np.sqrt((queries**2).sum(axis=1)), low.shape[1]
        least = np.where(low <= high, low, np.inf)
        group, place, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for bucket in self.buckets:
            query, at, found = bucket.reaching(queries, lengths, least.min(axis=1, initial=np.inf))
            at = bucket.places[at]
            apart = self.tags[at] != tags[query]
            query, at, found = query[apart], at[apart], found[apart]
            groups, places, scores = [group], [place], [score]
            for window in range(windows):
                own = (found >= least[query, window]) & (found <= high[query, window])
                groups.append(query[own] * windows + window)
                places.append(at[own])
                scores.append(found[own])
            if sum(map(len, groups)) == len(group):
                continue
            group, place, score = np.concatenate(groups), np.concatenate(places), np.concatenate(scores)
            best = highest(group, score, self.ids[place], k)
            group, place, score = group[best], place[best], score[best]
            full = np.flatnonzero(np.arange(len(group)) - np.searchsorted(group, group) == k - 1)
            least.reshape(-1)[group[full]] = score[full]
        return group // max(windows, 1), group % max(windows, 1), place, score


def _search(rows: DataFrame, anchors: DataFrame, keys: list[str], k: int) -> DataFrame:
    """(row, window, vec_id, score): the k best rows for each window of each anchor, within each block.

    Both have `keys`, which name the block, `tag` and `embedding`; rows have vec_id, and anchors `row` and their
    windows `low` and `high`. A task holds one block and one batch of anchors, which are sorted after the rows.
    """
    together = rows.withColumn("asks", F.lit(False)).unionByName(anchors.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def windows(column: pa.Array, width: int) -> np.ndarray:
        return np.array([w + [None] * (width - len(w)) for w in column.to_pylist()], float).reshape(len(column), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, index = None, [], None
        for batch in batches:
            names = list(zip(*(batch[c].to_pylist() for c in [*keys, "asks"]), strict=True))
            cuts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            for a, b in zip(cuts, [*cuts[1:], len(names)]):
                (*own, asks), part = names[a], batch.slice(a, b - a)
                if own != block:
                    block, waiting, index = own, [], None
                if not asks:
                    waiting.append(part)
                    continue
                if waiting:
                    vectors = [np.floor(matrix(p["embedding"]) * SCALE) for p in waiting]
                    width = max(v.shape[1] for v in vectors)
                    index = LengthBuckets(np.concatenate([p["vec_id"].to_numpy(zero_copy_only=False) for p in waiting]),
                                          np.array([t for p in waiting for t in p["tag"].to_pylist()]), np.concatenate([fitted(v, width) for v in vectors]))
                    waiting = []
                if index is None:
                    continue
                for start in range(0, len(part), QUERIES):
                    asked = part.slice(start, QUERIES)
                    most = max(map(len, asked["low"].to_pylist()))
                    low, high = windows(asked["low"], most), windows(asked["high"], most)
                    queries = fitted(np.floor(matrix(asked["embedding"]) * SCALE), index.width)
                    query, window, place, score = index.search(queries, np.array(asked["tag"].to_pylist()), low, high, k)
                    yield pa.RecordBatch.from_pydict({
                        "row": asked["row"].to_numpy()[query], "window": window, "vec_id": index.ids[place], "score": score.astype(np.int64)})

    found = together.repartition(*keys).sortWithinPartitions(*keys, "asks").mapInArrow(run, "row long, window long, vec_id long, score long")
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _blocks(rows: Column) -> Column:
    """How many blocks to deal so many rows into."""
    return F.greatest(F.ceil(rows / BLOCK_ROWS), F.least(F.lit(LEAST_BLOCKS), F.ceil(rows / LEAST_ROWS)))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id, embedding and label. Components x count as floor(256 x), and scores are inner products, exact below
    2^53; higher ones come first, ties by smaller vec_id. An anchor's positives are its first other rows of the same label. For each
    of them come the first rows of other labels that score from `lowest` to `most` percent of its score. Rows without
    label, or whose vector is null or has null or non-finite components, take no part. Vectors of different lengths
    compare as if filled up with zeros. A repeated row is a row of its own: it finds its copies, and a repeated anchor
    is answered each time. Other columns are not read.
    """
    rows = checkpointed(usable_vectors(vectors.filter("label is not null"), "label").withColumn("row", F.monotonically_increasing_id()))
    anchors, at = rows.filter(is_anchor), F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block")

    def everywhere(asked: DataFrame) -> DataFrame:
        return asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")

    sizes = rows.groupBy("label").agg(_blocks(F.count("*")).alias("blocks"))
    whole = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    near = _search(
        rows.join(sizes, "label").select("label", at, F.col("row").alias("tag"), "vec_id", "embedding"),
        everywhere(anchors.join(sizes, "label").select("label", "blocks", F.col("row").alias("tag"), "row", "embedding", whole[0].alias("low"), whole[1].alias("high"))),
        ["label", "block"], positives)

    # below zero, no score lies between the two shares
    pairs = near.filter("score >= 0").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    known = checkpointed(anchors.join(pairs, "row"))
    blocks = rows.agg(_blocks(F.count("*"))).first()[0]
    low = F.transform("positives", lambda p: F.ceil(p["score"] * lowest / 100).cast("double"))
    high = F.transform("positives", lambda p: F.floor(p["score"] * most / 100).cast("double"))
    found = _search(
        rows.withColumn("blocks", F.lit(blocks)).select(at, F.col("label").alias("tag"), "vec_id", "embedding"),
        everywhere(known.select(F.lit(blocks).alias("blocks"), F.col("label").alias("tag"), "row", "embedding", low.alias("low"), high.alias("high"))),
        ["block"], negatives)
    named = known.select("row", F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("window", "positive"))
    return found.join(named, ["row", "window"]).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
