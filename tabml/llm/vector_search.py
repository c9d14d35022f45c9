"""Searching all vectors for a stated set of queries, block by block.

The vectors are dealt evenly into blocks of bounded size, wherever they lie and however alike
they are. Each block is indexed in the task that receives it, and the queries follow, streamed
in batches, so a task holds one block and one batch. The best of each block are merged for each
query. Queries are much smaller than the data, so it is they that are sent to every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed

BLOCK_ROWS = 1 << 16
#: Smaller inputs are cut into up to so many blocks, of so many rows at least.
LEAST_BLOCKS, LEAST_ROWS = 24, 1 << 11
#: Queries searched for together.
QUERIES = 512


class Index(Protocol):
    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, place, score) of up to k best vectors for each query, leaving out the place it has itself (-1: none)."""


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    bounds = np.asarray(column.offsets)
    values = np.asarray(column.values, np.float64)[bounds[0]:bounds[-1]]
    sizes = np.diff(bounds)
    width = int(sizes.max(initial=0))
    if len(values) == width * len(sizes):
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def fitted(rows: np.ndarray, width: int) -> np.ndarray:
    """Rows of exactly `width` columns; what a row lacks is zero, and what it has beyond meets zeros."""
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))[:, :width]


def highest(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each group, ties to the smaller id; sorted by group."""
    order = np.lexsort((ids, -scores, group))
    own = group[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < k]


def usable_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """vec_id, embedding and `others` of the rows whose vector is not null and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding", *others).filter(F.col("embedding").isNotNull() & finite)


def search_all(vectors: DataFrame, is_query: Column, index: type, k: int, score: str,
               nonzero: bool = False, least_rows: int = LEAST_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) with the k best of all other rows for each query row.

    `vectors` has vec_id and embedding. `index(ids, rows)` indexes a block. Vectors that are
    null or hold null or non-finite components take no part, nor do those of only zeros with
    `nonzero`. Vectors of different lengths are compared as if filled up with zeros. A row is left
    out of its own result only, so a repeated row finds its copies, and a repeated query is
    answered each time.
    """
    usable = usable_vectors(vectors)
    if nonzero:
        usable = usable.filter(F.exists("embedding", lambda x: x != 0))
    usable = checkpointed(usable.withColumn("row", F.monotonically_increasing_id()))
    n = usable.count()
    blocks = max(-(-n // BLOCK_ROWS), min(LEAST_BLOCKS, -(-n // least_rows)), 1)
    dealt = usable.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).withColumn("query", F.lit(False))
    asked = usable.filter(is_query).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("query", F.lit(True))
    together = dealt.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions("block", "query")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, found = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            kind = np.asarray(batch["block"]).astype(np.int64) * 2 + batch["query"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for a, b in zip(cuts, cuts[1:]):
                part, (own, asks) = batch.slice(a, b - a), divmod(int(kind[a]), 2)
                if own != block:
                    block, waiting, found = own, [], None
                if not asks:
                    waiting.append(part)
                    continue
                if found is None:
                    rows = [matrix(p["embedding"]) for p in waiting]
                    width = max((r.shape[1] for r in rows), default=0)
                    places = {int(r): i for i, r in enumerate(np.concatenate([p["row"] for p in waiting]))} if waiting else {}
                    ids = np.concatenate([p["vec_id"].to_numpy(zero_copy_only=False) for p in waiting]) if waiting else np.zeros(0, np.int64)
                    found, waiting = index(ids, np.concatenate([fitted(r, width) for r in rows])) if rows else None, []
                if found is None:
                    continue
                for start in range(0, len(part), QUERIES):
                    some = part.slice(start, QUERIES)
                    asking, asking_ids = some["row"].to_numpy(), some["vec_id"].to_numpy(zero_copy_only=False)
                    itself = np.array([places.get(row, -1) for row in asking.tolist()])
                    query, at, scores = found.search(matrix(some["embedding"]), itself, k)
                    yield pa.RecordBatch.from_pydict({"row": asking[query], "query_id": asking_ids[query], "vec_id": ids[at], "score": scores})

    near = together.mapInArrow(run, f"row long, query_id long, vec_id long, score {score}")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
